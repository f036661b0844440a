"""Near duplicates, repeated passages and archives against brute force."""

import gzip
import hashlib
import re
from collections import defaultdict

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import functions as F

from sparkfit.llm import components, queries, simhash, substring_dedup
from tests.llm.conftest import same_rows

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def slow_fingerprint(text: str | None) -> int:
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def smallest_reachable(prints: list[int], ids: list) -> list:
    """Smallest id in each row's group, comparing every pair of fingerprints."""
    distinct = sorted(set(prints))
    group = {p: p for p in distinct}
    root = lambda p: p if group[p] == p else root(group[p])
    for i, a in enumerate(distinct):
        for b in distinct[i + 1:]:
            if (a ^ b).bit_count() <= 3:
                group[root(b)] = root(a)
    least = defaultdict(list)
    for p, i in zip(prints, ids, strict=True):
        if i is not None:
            least[root(p)].append(i)
    return [min(least[root(p)], default=None) for p in prints]


def test_near_duplicates(spark, tables, read):
    docs = read("documents")
    prints, ids = [slow_fingerprint(d["text"]) for d in docs], [d["doc_id"] for d in docs]
    same_rows(queries.near_duplicate_groups(spark, tables),
              [(i, f"{p:016x}", c) for i, p, c in zip(ids, prints, smallest_reachable(prints, ids), strict=True)])


def test_anchors_find_every_close_pair(spark):
    rng = np.random.default_rng(3)
    values = [int(v) for v in rng.integers(0, 1 << 64, 60, np.uint64)]
    for v in list(values):
        for bits in range(1, 6):
            values.append(v ^ sum(1 << int(b) for b in rng.choice(64, bits, replace=False)))
    values = sorted({v - (1 << 64) if v >> 63 else v for v in values})
    expected = [(a, b) for i, a in enumerate(values) for b in values[i + 1:] if ((a ^ b) & (1 << 64) - 1).bit_count() <= 3]
    found = simhash.linked_fingerprints(spark.createDataFrame([(v,) for v in values], "fingerprint long"), 3)
    assert {tuple(r) for r in found.collect()} == set(expected)


def test_fingerprints_are_not_broadcast(spark):
    links = simhash.linked_fingerprints(spark.range(100).withColumnRenamed("id", "fingerprint"), 3)
    assert "Broadcast" not in links._jdf.queryExecution().executedPlan().toString()


def test_links_are_not_broadcast(spark):
    links = components._to_smallest(spark.range(1, 100).selectExpr("id as a", "id - 1 as b"), larger_only=True)
    assert "Broadcast" not in links._jdf.queryExecution().executedPlan().toString()


def test_components_of_chains_and_stars(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 130)] + [(-5, -4), (-4, -5), (-4, -4)]
    found = {r.node: r.component for r in components.components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {**dict.fromkeys(range(41), 0), **dict.fromkeys(range(100, 130), 100), -5: -5, -4: -5}


def slow_cut(docs: list[dict]) -> list[tuple]:
    order = lambda d: float("inf") if d["doc_id"] is None else d["doc_id"]
    words = [WORD.findall(d["text"] or "") for d in docs]
    first: dict = {}
    for d, w in zip(docs, words, strict=True):
        for i in range(len(w) - 12):
            first[tuple(w[i:i + 13])] = min(order(d), first.get(tuple(w[i:i + 13]), float("inf")))
    out = []
    for d, w in zip(docs, words, strict=True):
        gone = {j for i in range(len(w) - 12) if first[tuple(w[i:i + 13])] < order(d) for j in range(i, i + 13)}
        left = " ".join(x for j, x in enumerate(w) if j not in gone)
        out.append((d["doc_id"], len(w), len(gone), hashlib.sha256(left.encode()).hexdigest()))
    return out


def test_repeated_passages(spark, tables, read):
    same_rows(queries.repeated_passages(spark, tables), slow_cut(read("documents")))


def test_other_columns_stay_whatever_their_names(spark, corpora):
    docs = queries.table(spark, corpora["odd"], "documents")
    docs = docs.withColumns({n: F.lit(n) for n in ("_cut", "_cut_block", "_cut_id", "_cut_n_words", "repeats")})
    cut = substring_dedup.remove_repeated_passages(docs)
    assert cut.columns == [*docs.drop("repeats").columns, "repeats"]
    assert cut.where("_cut = '_cut' and _cut_block = '_cut_block' and _cut_id = '_cut_id' and _cut_n_words = '_cut_n_words'").count() == docs.count()
    assert cut.where("text is null").count() == 1


def test_a_column_named_like_file_metadata(spark, tmp_path):
    text = " ".join(map(str, range(20)))
    docs = spark.createDataFrame([(1, text, "a"), (2, text, "b")], "doc_id long, text string, _metadata string")
    docs.write.parquet(str(tmp_path / "docs"))
    for df in (docs, spark.read.parquet(str(tmp_path / "docs"))):
        found = substring_dedup.remove_repeated_passages(df).collect()
        assert sorted((r.doc_id, r.text, r._metadata) for r in found) == [(1, text, "a"), (2, "", "b")]
