"""The tree of common beginnings of conversations, with totals for every subtree.

Conversations that begin with the same turns share the nodes of these turns.
Totals go up the tree in time-forward order: nodes are sorted by level, deepest
first, and each sends its totals to its parent through a priority queue, where
they lie sorted until the parent's turn comes.  So a pass needs one sort and no
lookups, and what the queue can't hold is written out.

A node that many conversations share is crowded.  There are few of these.  Every
subtree below them is small, and is passed through whole by one task beside
others like it.  The crowded nodes follow, starting from the sums of the small
subtrees' roots.
"""

from __future__ import annotations

import hashlib
import heapq
import pickle
from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sparkfit.llm.shared_files import locate, new_file
from sparkfit.session import new_output_dir, write_table

#: A node is crowded if it has more than CROWD conversations, or more if there would be over CROWDED_NODES of them.
CROWD, CROWDED_NODES = 100, 50_000
#: Messages that a queue holds in memory, and messages that are written and read at once.
QUEUED, PAGE = 200_000, 10_000
NODE = ["depth", "key", "key2"]
PARENT = ["parent_key", "parent_key2"]
TOTALS = ["n_children", "n_leaves", "saved_tokens"]


class SpillingQueue:
    """A priority queue of tuples that writes those it needs last to files in ``folder`` when it is full."""

    def __init__(self, folder: str, limit: int = QUEUED):
        self.folder, self.limit = folder, limit
        self.heap, self.runs = [], []

    def push(self, item: tuple) -> None:
        """Add an item."""
        heapq.heappush(self.heap, item)
        if len(self.heap) > self.limit:
            self.heap.sort()
            late = self.heap[self.limit // 2:]
            del self.heap[self.limit // 2:]
            self._follow(self._run(late), len(self.runs))

    def _run(self, items: list[tuple]) -> Iterator[tuple]:
        uri, stream = new_file(self.folder, ".queue")
        with stream:
            for i in range(0, len(items), PAGE):
                pickle.dump(items[i:i + PAGE], stream)
        return self._read(uri, len(items))

    @staticmethod
    def _read(uri: str, count: int) -> Iterator[tuple]:
        system, path = locate(uri)
        with system.open_input_stream(path) as stream:
            while count:
                page = pickle.load(stream)
                count -= len(page)
                yield from page
        system.delete_file(path)

    def _follow(self, run: Iterator[tuple], number: int) -> None:
        head = next(run, None)
        if head is not None:
            heapq.heappush(self.runs, (head, number, run))

    def take(self, key: tuple) -> Iterator[tuple]:
        """Remove all items that begin with ``key``, which must be the smallest or none; in any order."""
        while True:
            if self.heap and self.heap[0][:len(key)] == key:
                yield heapq.heappop(self.heap)
            elif self.runs and self.runs[0][0][:len(key)] == key:
                head, number, run = heapq.heappop(self.runs)
                self._follow(run, number)
                yield head
            else:
                return


def pass_totals(nodes: DataFrame, folder: str, queued: int) -> DataFrame:
    """Sum up every subtree of each partition; a partition has whole trees.

    ``nodes`` has a row per node with its keys, ``top`` (whether its tree ends with
    it), ``conv_id``, ``n_convs``, and totals that it starts from.  Returns the nodes
    with their totals and ``parent_conv_id``, null for tops.
    """
    fields = [*NODE, *PARENT, "top", "conv_id", "n_convs", *TOTALS]
    results = [*NODE, *PARENT, "top", "parent_conv_id", "conv_id", "n_convs", *TOTALS]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queue, out = SpillingQueue(folder, queued), []
        for batch in batches:
            for row in zip(*[batch[name].to_pylist() for name in fields], strict=True):
                depth, key, key2, parent_key, parent_key2, top, conv_id, n_convs, children, leaves, saved = row
                for child in queue.take((-depth, key, key2)):
                    children, leaves, saved = children + 1, leaves + child[-2], saved + child[-1]
                    out.append((depth + 1, *child[3:5], key, key2, False, conv_id, *child[5:]))
                totals = (conv_id, n_convs, children, leaves or 1, saved)
                if top:
                    out.append((depth, key, key2, parent_key, parent_key2, True, None, *totals))
                else:
                    queue.push((1 - depth, parent_key, parent_key2, key, key2, *totals))
                if len(out) >= PAGE:
                    yield pa.RecordBatch.from_pylist([dict(zip(results, r, strict=True)) for r in out], schema)
                    out = []
        if out:
            yield pa.RecordBatch.from_pylist([dict(zip(results, r, strict=True)) for r in out], schema)

    schema = pa.schema([(name, pa.bool_() if name == "top" else pa.int64()) for name in results])
    ordered = nodes.select(*fields).sortWithinPartitions(F.desc("depth"), "key", "key2")
    return ordered.mapInArrow(run, ", ".join(f"{name} {'boolean' if name == 'top' else 'long'}" for name in results))


def digest_ends(ends: DataFrame) -> DataFrame:
    """SHA-256 of the ascending, comma-joined ``conv_id`` of each node's rows.

    Ids are joined in pieces first, in sorted ranges that may cut a node's rows
    anywhere, so a node at which most conversations end is spread over many tasks
    and only its pieces come together.
    """
    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = zip(*[batch[name].to_pylist() for name in (*NODE, "conv_id")], strict=True)
            joined = [(*node, [r[-1] for r in same]) for node, same in groupby(rows, lambda r: r[:-1])]
            yield pa.RecordBatch.from_arrays([*[pa.array(c, pa.int64()) for c in list(zip(*joined, strict=True))[:3]],
                                              pa.array([ids[0] for *_, ids in joined], pa.int64()),
                                              pa.array([",".join(map(str, ids)) for *_, ids in joined])], [*NODE, "first", "ids"])

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, digest = None, None
        for batch in batches:
            done = []
            for *at, ids in zip(*[batch[name].to_pylist() for name in (*NODE, "ids")], strict=True):
                if at == node:
                    digest.update(f",{ids}".encode())
                    continue
                if node is not None:
                    done.append((*node, digest.hexdigest()))
                node, digest = at, hashlib.sha256(ids.encode())
            if done:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*done, strict=True)], [*NODE, "ends_sha256"])
        if node is not None:
            yield pa.RecordBatch.from_arrays([pa.array([c]) for c in (*node, digest.hexdigest())], [*NODE, "ends_sha256"])

    keys = "depth long, key long, key2 long"
    ordered = ends.select(*NODE, "conv_id").repartitionByRange(*NODE, "conv_id").sortWithinPartitions(*NODE, "conv_id")
    joined = ordered.mapInArrow(pieces, f"{keys}, first long, ids string")
    return joined.repartition(*NODE).sortWithinPartitions(*NODE, "first").mapInArrow(digests, f"{keys}, ends_sha256 string")


def paths(turns: DataFrame) -> DataFrame:
    """Each conversation's nodes: a row per turn with its depth, the keys of all turns up to it, and its text's length.

    A key is the exclusive or of hashes of the turns, each taken with its depth, so
    it stands for the whole sequence; two of 64 bits make it unique.
    """
    by_turn = Window.partitionBy("conv_id").orderBy(F.asc_nulls_first("turn"), "content")
    so_far = by_turn.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    rows = turns.where("conv_id is not null").select(
        F.col("conv_id").cast("long").alias("conv_id"), "turn", F.length(text).cast("long").alias("size"),
        F.md5(F.concat_ws(":", F.length(role).cast("string"), role, text)).alias("content"))
    rows = rows.withColumn("depth", F.row_number().over(by_turn).cast("long"))
    rows = rows.withColumn("own", F.xxhash64("depth", "content")).withColumn("own2", F.xxhash64("content", "depth"))
    rows = rows.withColumn("key", F.bit_xor("own").over(so_far)).withColumn("key2", F.bit_xor("own2").over(so_far))
    return rows.select("conv_id", *NODE, F.expr("key ^ own").alias("parent_key"), F.expr("key2 ^ own2").alias("parent_key2"), "size")


def prefix_trie(turns: DataFrame, conversations: DataFrame, queued: int = QUEUED) -> DataFrame:
    """A row for each distinct beginning of the conversations, from the empty one at depth 0.

    ``turns`` has (conv_id, turn, role, text) and ``conversations`` every ``conv_id``,
    with or without turns.  A node's members are the conversations that begin with
    its turns, and it is named by the smallest.  Returns ``conv_id``, ``depth``,
    ``parent_conv_id`` (null for the root), ``n_convs`` (members), ``n_children``, and
    for the subtree, the node included, ``n_leaves`` (nodes without children) and
    ``saved_tokens``: what is saved by storing or computing each node's last turn
    once instead of for each member, in characters of text.  ``ends_sha256`` digests
    the ids of the members that end at the node.

    A task holds up to ``queued`` nodes that wait for their parents in memory.

    Turns are ordered by number, null first; those of one number by a hash of their
    content.  Null roles and texts count as empty, and turns without ``conv_id``, or
    of one that ``conversations`` lacks, are left out.  Repeated ids count once.
    Without conversations there are no rows.
    """
    spark = turns.sparkSession
    folder = new_output_dir(spark, "trie")
    convs = conversations.select(F.col("conv_id").cast("long").alias("conv_id")).dropna().distinct()
    steps = write_table(paths(turns).join(convs, "conv_id", "left_semi"), f"{folder}/paths")
    crowd = max(CROWD, steps.count() // CROWDED_NODES)

    nodes = steps.groupBy(*NODE, *PARENT).agg(
        F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), F.max("size").alias("size"))
    nodes = write_table(nodes.withColumn("saved_tokens", F.expr("(n_convs - 1) * size")).drop("size"), f"{folder}/nodes")
    crowded = nodes.where(F.col("n_convs") > crowd)  # CROWDED_NODES at most: each has more rows of `steps` than `crowd`
    # Where each conversation leaves the crowded nodes, and where it ends.
    marked = steps.join(F.broadcast(crowded.select(*NODE, F.lit(True).alias("crowded"))), NODE, "left")
    node = F.struct(*NODE)
    routes = marked.groupBy("conv_id").agg(F.max(node).alias("end"), F.min(F.when(F.col("crowded").isNull(), node)).alias("top"))
    routes = write_table(convs.join(routes, "conv_id", "left"), f"{folder}/routes")

    start = lambda df: df.withColumns({"n_children": F.lit(0).cast("long"), "n_leaves": F.lit(0).cast("long")})
    small = nodes.where(F.col("n_convs") <= crowd).join(routes.select("conv_id", F.col("top").alias("tree")), "conv_id")
    small = start(small).withColumn("top", F.col("depth") == F.col("tree.depth")).repartition("tree")
    small = write_table(pass_totals(small, f"{folder}/queues", queued), f"{folder}/small-trees")

    tops = small.where("top")
    sums = tops.groupBy(*[F.col(p).alias(k) for p, k in zip(PARENT, NODE[1:], strict=True)], (F.col("depth") - 1).alias("depth")).agg(
        F.count("*").alias("n_children"), F.sum("n_leaves").alias("n_leaves"), F.sum("saved_tokens").alias("saved_below"))
    root = convs.agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs")).where("n_convs > 0").selectExpr(
        "0L depth", "0L key", "0L key2", "0L parent_key", "0L parent_key2", "conv_id", "n_convs", "0L saved_tokens")
    upper = crowded.unionByName(root).join(sums, NODE, "left").fillna(0, ["n_children", "n_leaves", "saved_below"])
    upper = upper.withColumn("saved_tokens", F.expr("saved_tokens + saved_below")).withColumn("top", F.col("depth") == 0)
    upper = write_table(pass_totals(upper.repartition(1), f"{folder}/queues", queued), f"{folder}/crowded")

    names = upper.select((F.col("depth") + 1).alias("depth"), F.col("key").alias("parent_key"), F.col("key2").alias("parent_key2"),
                         F.col("conv_id").alias("above"))
    found = small.join(F.broadcast(names), ["depth", *PARENT], "left").withColumn("parent_conv_id", F.coalesce("parent_conv_id", "above"))
    found = found.drop("above").unionByName(upper)
    ends = routes.select("conv_id", *[F.coalesce(f"end.{c}", F.lit(0)).alias(c) for c in NODE])
    return found.join(digest_ends(ends), NODE, "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", *TOTALS, F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"))
