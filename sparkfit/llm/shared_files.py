"""Files that tasks write and read themselves, in storage that all executors share.

Spark's own writers have no format for archives or framed binaries.  Tasks open
such files through Arrow's file systems, which know local and mounted folders,
S3, GCS, Azure and, where the Hadoop libraries are installed, HDFS.  Every task
attempt writes a file of its own name, and only the names in the table that
Spark commits count, so a repeated or lost attempt leaves no trace in a result.
"""

from __future__ import annotations

import os
import uuid

from pyarrow import fs


def locate(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system of a URI or an absolute path, and the path in it."""
    return fs.FileSystem.from_uri(uri)


def new_file(folder: str, suffix: str):
    """Create a file of a fresh name in ``folder``; returns its URI and the open stream."""
    uri = os.path.join(folder, f"{uuid.uuid4().hex}{suffix}")
    system, path = locate(uri)
    system.create_dir(os.path.dirname(path), recursive=True)
    return uri, system.open_output_stream(path, compression=None)


def open_file(uri: str):
    """Open a file for reading at any position."""
    system, path = locate(uri)
    return system.open_input_file(path)
