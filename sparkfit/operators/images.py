"""Image-table transforms: decode, resize, tensor conversion and per-image reductions.

Each operator is one ``mapInArrow`` stage: Spark partitions the images and
the Python worker handles an Arrow batch at a time with NumPy.  Output is
yielded in slices of ``slice_rows`` rows so that steps which enlarge images
(a 128 x 128 tensor is 196,608 bytes) keep Arrow batches small.  Filter and
project before these stages: Catalyst cannot see inside them.
"""

from __future__ import annotations

import struct
from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

from sparkfit.functions import imaging

UNDECODABLE = "undecodable"


def list_array(values: Sequence[np.ndarray | None], value_type: pa.DataType, elements_null: bool = True) -> pa.Array:
    """Build an Arrow list array from per-row NumPy vectors (None gives NULL).

    ``elements_null=False`` is for fields whose type rules out NULL elements.
    """
    lengths = np.array([0 if v is None else len(v) for v in values], dtype=np.int64)
    offsets = np.zeros(len(values) + 1, dtype=np.int32)
    np.cumsum(lengths, out=offsets[1:])
    flat = [v for v in values if v is not None]
    data = np.concatenate(flat) if flat else np.zeros(0)
    mask = pa.array([v is None for v in values], type=pa.bool_())
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(data, type=value_type), mask=mask,
                                    type=pa.list_(pa.field("element", value_type, nullable=elements_null)))


def arrow_map(df: DataFrame, drop: Sequence[str], new_fields: Sequence[T.StructField],
              compute: Callable[[pa.RecordBatch], dict], slice_rows: int = 64) -> DataFrame:
    """Run ``compute`` over Arrow slices, keeping the other columns and adding ``new_fields``.

    ``compute`` returns {name: Arrow array or Python list} for the new fields,
    plus an optional boolean list ``_keep`` to drop rows.
    """
    keep = [f for f in df.schema.fields if f.name not in set(drop)]
    keep_names = [f.name for f in keep]
    new_names = [f.name for f in new_fields]
    arrow_types = [to_arrow_type(f.dataType) for f in new_fields]
    out_schema = T.StructType(keep + list(new_fields))

    def run(batches):
        for batch in batches:
            for start in range(0, batch.num_rows, slice_rows):
                part = batch.slice(start, slice_rows)
                cols = compute(part)
                arrays = [part.column(part.schema.get_field_index(n)) for n in keep_names]
                for name, typ in zip(new_names, arrow_types):
                    v = cols[name]
                    arrays.append(v if isinstance(v, pa.Array) else pa.array(v, type=typ))
                out = pa.RecordBatch.from_arrays(arrays, names=keep_names + new_names)
                if not all(cols.get("_keep", ())):  # filtering copies the rows
                    out = out.filter(pa.array(cols["_keep"], type=pa.bool_()))
                yield out

    return df.mapInArrow(run, out_schema)


def _decoded(contents):
    """Decode a column of bytes; yields an RGB array or None per row."""
    for buf in contents:
        try:
            yield imaging.decode_rgb(buf)
        except (imaging.DecodeError, ValueError, IndexError, struct.error):
            yield None


def decode_images(df: DataFrame, content_col: str = "content", keep_pixels: bool = True,
                  only_decodable: bool = False, keep_undecodable: bool = False) -> DataFrame:
    """Decode ``content`` to 8-bit RGB: height, width, data (row-major R, G, B bytes) and error.

    Undecodable or empty files get NULL pixels and error 'undecodable', or are
    dropped with ``only_decodable``.  With ``keep_undecodable`` their content stays, for another decoder.
    """
    fields = [T.StructField("height", T.IntegerType()), T.StructField("width", T.IntegerType())]
    if keep_pixels:
        fields.append(T.StructField("data", T.BinaryType()))
    if not only_decodable:
        fields.append(T.StructField("error", T.StringType()))
    if keep_undecodable:
        fields.append(T.StructField(content_col, T.BinaryType()))

    def compute(part):
        contents = part.column(part.schema.get_field_index(content_col)).to_pylist()
        imgs = list(_decoded(contents))
        out = {
            "height": [None if im is None else im.shape[0] for im in imgs],
            "width": [None if im is None else im.shape[1] for im in imgs],
        }
        if keep_pixels:
            out["data"] = [None if im is None else im.tobytes() for im in imgs]
        if only_decodable:
            out["_keep"] = [im is not None for im in imgs]
        else:
            out["error"] = [UNDECODABLE if im is None else None for im in imgs]
        if keep_undecodable:
            out[content_col] = [buf if im is None else None for buf, im in zip(contents, imgs)]
        return out

    return arrow_map(df, [content_col], fields, compute)


def rgb_of_image_source(df: DataFrame) -> DataFrame:
    """Rows of Spark's image source (struct ``image``) as height, width, RGB data and error.

    The source decodes in the JVM, and gives blue, green, red and alpha, or grey.
    Grey is copied to all channels and alpha dropped without blending.
    """
    fields = [T.StructField("height", T.IntegerType()), T.StructField("width", T.IntegerType()),
              T.StructField("data", T.BinaryType()), T.StructField("error", T.StringType())]

    def compute(part):
        out = {f.name: [] for f in fields}
        for row in part.column(part.schema.get_field_index("image")).to_pylist():
            good = row is not None and row["height"] > 0 and row["width"] > 0
            pixels = np.frombuffer(row["data"], np.uint8).reshape(-1, row["nChannels"]) if good else None
            out["height"].append(row["height"] if good else None)
            out["width"].append(row["width"] if good else None)
            out["data"].append(pixels[:, [2, 1, 0] if pixels.shape[1] > 1 else [0, 0, 0]].tobytes() if good else None)
            out["error"].append(None if good else UNDECODABLE)
        return out

    return arrow_map(df, ["image"], fields, compute)


def _pixels(part, data_col="data"):
    hs = part.column(part.schema.get_field_index("height")).to_pylist()
    ws = part.column(part.schema.get_field_index("width")).to_pylist()
    ds = part.column(part.schema.get_field_index(data_col)).to_pylist()
    for h, w, d in zip(hs, ws, ds):
        yield None if d is None else np.frombuffer(d, dtype=np.uint8).reshape(h, w, 3)


def resize_images(df: DataFrame, size: tuple[int, int] = (128, 128)) -> DataFrame:
    """Antialiased bilinear resize of decoded images to (height, width), ignoring aspect ratio."""
    oh, ow = size
    fields = [T.StructField("height", T.IntegerType()), T.StructField("width", T.IntegerType()),
              T.StructField("data", T.BinaryType())]

    def compute(part):
        imgs = [None if im is None else imaging.resize_rgb(im, oh, ow) for im in _pixels(part)]
        return {"height": [None if im is None else oh for im in imgs],
                "width": [None if im is None else ow for im in imgs],
                "data": [None if im is None else im.tobytes() for im in imgs]}

    return arrow_map(df, ["height", "width", "data"], fields, compute, slice_rows=32)


#: Pixel values are never NULL; without that in the type, Spark looks for NULL at each of an image's 49,152 values.
TENSOR_FIELDS = [T.StructField("shape", T.ArrayType(T.IntegerType())),
                 T.StructField("values", T.ArrayType(T.FloatType(), containsNull=False))]


def _tensor_columns(imgs):
    return {"shape": [None if im is None else [3, im.shape[0], im.shape[1]] for im in imgs],
            "values": list_array([None if im is None else imaging.to_tensor(im) for im in imgs], pa.float32(),
                                 elements_null=False)}


def images_to_tensors(df: DataFrame) -> DataFrame:
    """Decoded RGB bytes to channel-first float tensors in [0, 1]: shape [3, h, w] and flat values."""
    def compute(part):
        return _tensor_columns(list(_pixels(part)))

    return arrow_map(df, ["height", "width", "data"], TENSOR_FIELDS, compute, slice_rows=32)


def resize_step(size: tuple[int, int] = (128, 128)) -> Callable[[np.ndarray], np.ndarray]:
    """Transform step: antialiased bilinear resize of an (h, w, 3) uint8 image."""
    return lambda img: imaging.resize_rgb(img, size[0], size[1])


def tensor_step() -> Callable[[np.ndarray], np.ndarray]:
    """Transform step: (h, w, 3) uint8 to a (3, h, w) float32 tensor in [0, 1]."""
    return lambda img: imaging.to_tensor(img).reshape(3, img.shape[0], img.shape[1])


def transform_images(df: DataFrame, size: tuple[int, int] = (128, 128), content_col: str = "content",
                     steps: Sequence[Callable[[np.ndarray], np.ndarray]] | None = None) -> DataFrame:
    """Decode, then apply transform steps in order, all in one stage (default: resize, tensor).

    Each step maps a NumPy array to a NumPy array; the last result is stored
    as its shape and flat float values.  Undecodable files are dropped, and
    no intermediate image leaves the Python worker.
    """
    chain = list(steps) if steps is not None else [resize_step(size), tensor_step()]

    def apply(img):
        for step in chain:
            img = step(img)
        return np.asarray(img)

    def compute(part):
        outs = [None if im is None else apply(im)
                for im in _decoded(part.column(part.schema.get_field_index(content_col)).to_pylist())]
        return {"shape": [None if o is None else list(o.shape) for o in outs],
                "values": list_array([None if o is None else o.astype(np.float32, copy=False).ravel() for o in outs],
                                     pa.float32(), elements_null=False),
                "_keep": [o is not None for o in outs]}

    return arrow_map(df, [content_col], TENSOR_FIELDS, compute, slice_rows=32)


def grid_features(df: DataFrame, size: tuple[int, int] = (128, 128), grid: int = 2,
                  content_col: str = "content", only_decodable: bool = True) -> DataFrame:
    """Pooling stand-in backbone: decode, resize, scale to [0, 1], then the mean of each
    channel over each cell of a grid x grid split (3 * grid^2 features).  Undecodable files are
    dropped, or get NULL features without ``only_decodable``."""
    oh, ow = size

    def compute(part):
        feats, keep = [], []
        for im in _decoded(part.column(part.schema.get_field_index(content_col)).to_pylist()):
            if im is None:
                feats.append(None)
                keep.append(not only_decodable)
            else:
                values = imaging.to_tensor(imaging.resize_rgb(im, oh, ow))
                feats.append(imaging.grid_channel_means(values, oh, ow, grid))
                keep.append(True)
        return {"features": list_array(feats, pa.float64()), "_keep": keep}

    return arrow_map(df, [content_col], [T.StructField("features", T.ArrayType(T.DoubleType()))], compute)


def pixel_sums(df: DataFrame, content_col: str = "content") -> DataFrame:
    """Per decodable image: n_pixels and the sums of its R, G and B bytes."""
    fields = [T.StructField(n, T.LongType()) for n in ("n_pixels", "sum_r", "sum_g", "sum_b")]

    def compute(part):
        out = {n.name: [] for n in fields}
        keep = []
        for im in _decoded(part.column(part.schema.get_field_index(content_col)).to_pylist()):
            keep.append(im is not None)
            if im is None:
                for n in out:
                    out[n].append(None)
            else:
                s = im.reshape(-1, 3).sum(axis=0, dtype=np.int64)
                out["n_pixels"].append(im.shape[0] * im.shape[1])
                out["sum_r"].append(int(s[0]))
                out["sum_g"].append(int(s[1]))
                out["sum_b"].append(int(s[2]))
        out["_keep"] = keep
        return out

    return arrow_map(df, [content_col], fields, compute)


def tensor_shape_counts(decoded: DataFrame) -> DataFrame:
    """(shape, n): number of decoded images per tensor shape [3, height, width]."""
    return (decoded.where(F.col("height").isNotNull())
                   .groupBy(F.array(F.lit(3), F.col("height"), F.col("width")).alias("shape"))
                   .agg(F.count(F.lit(1)).alias("n")))


def embed_images(df: DataFrame, backbone, size: tuple[int, int] = (128, 128), batch_size: int = 32,
                 content_col: str = "content", out_col: str = "features") -> DataFrame:
    """Decode, resize, tensorize and run ``backbone`` in one stage; only the feature vector
    leaves the Python worker.  ``backbone`` is a factory returning a batch function from
    (N, 3, H, W) float32 to (N, F); it is built once per task.  Undecodable files are dropped."""
    oh, ow = size
    state = {}

    def compute(part):
        if "predict" not in state:
            state["predict"] = backbone()
        tensors, keep = [], []
        for im in _decoded(part.column(part.schema.get_field_index(content_col)).to_pylist()):
            keep.append(im is not None)
            if im is not None:
                tensors.append(imaging.to_tensor(imaging.resize_rgb(im, oh, ow)).reshape(3, oh, ow))
        feats = iter(state["predict"](np.stack(tensors)) if tensors else [])
        out = [np.asarray(next(feats), dtype=np.float32).ravel() if k else None for k in keep]
        return {out_col: list_array(out, pa.float32()), "_keep": keep}

    return arrow_map(df, [content_col], [T.StructField(out_col, T.ArrayType(T.FloatType()))], compute,
                     slice_rows=batch_size)
