"""Quality rules, toxicity, licences, decontamination and the whole pipeline."""

import hashlib
import os
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from sparkfit.llm import bpe, decontamination, licenses, quality, queries, toxicity
from tests.llm.conftest import same_rows

WORD = re.compile(r"[^\x20\x09-\x0D]+")
TERM = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def lower(text: str | None) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def slow_stats(text: str | None) -> tuple:
    words, text = WORD.findall(text or ""), text or ""
    lines = [line for line in text.split("\n") if WORD.search(line)]
    windows = Counter(tuple(words[i:i + 8]) for i in range(len(words) - 7))
    repeated = {j for i in range(len(words) - 7) if windows[tuple(words[i:i + 8])] > 1 for j in range(i, i + 8)}
    failed = len(words) < 20 or 100 * len(repeated) > 30 * len(words)
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated), failed


def test_quality_counts(spark, tables, read):
    found = queries.document_quality(spark, tables)
    counts = found.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed")
    same_rows(counts, [(d["doc_id"], *slow_stats(d["text"])) for d in read("documents")])
    assert found.where("base_failed and kept").count() == 0


def test_documents_of_boilerplate_are_rejected(spark, frame):
    own = lambda i: " ".join(f"w{'x' * abs(i)}{'y' * j}{i < 0}" for j in range(30))
    shared = " ".join(f"menu{'y' * j}" for j in range(40))
    docs = frame([f"{own(i)}\n{shared} {i + 100}" if i < 15 else f"{own(i)} {own(-i)}\n{shared} {i + 100}" if i < 30 else own(i) for i in range(100)])
    found = quality.judge(docs.withColumn("source", F.lit("host")))
    assert {r.doc_id for r in found.where("not kept").collect()} == set(range(15))


def test_unrelated_documents_do_not_hide_boilerplate(spark, frame):
    docs = frame([f"Story {'x' * i}\nAll about our shop" if i < 30 else f"Other {'y' * (i % 60)} {'z' * (i // 60)}" for i in range(3_030)])
    found = quality.judge(docs.withColumn("source", F.lit("host")))
    assert {r.doc_id for r in found.where("n_boilerplate_words = 4").collect()} == set(range(30))


def test_boilerplate_lines_are_removed_from_texts(spark, frame):
    texts = [f"Story {'x' * i} begins\n  Read MORE at page {i + 100}\n\nand ends" for i in range(30)] + [None, "", "Read more at page 100"]
    docs = frame(texts).withColumn("source", F.when(F.col("doc_id") < 32, "a").otherwise("b"))
    found = {r.doc_id: (r.text, r.n_boilerplate_words) for r in quality.judge(docs, min_line_docs=20).collect()}
    # "and ends" stands in all texts of the host, too; the last text is of another host.
    assert found == {i: (f"Story {'x' * i} begins\n", 7) for i in range(30)} | {30: (None, 0), 31: ("", 0), 32: (texts[32], 0)}


def test_toxicity_on_held_out_labels(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    scored = queries.toxicity_scores(spark, folder).where("held_out").join(queries.table(spark, folder, "labels"), "doc_id")
    rows = scored.select("score", "predicted", "toxic").toPandas()
    assert (rows["predicted"] == rows["toxic"]).mean() > 0.97
    assert rows.loc[rows["toxic"] == 1, "predicted"].mean() > 0.85


def test_toxicity_scores_every_row(spark, tables, read):
    rows = queries.toxicity_scores(spark, tables).collect()
    assert sorted(map(str, (r.doc_id for r in rows))) == sorted(str(d["doc_id"]) for d in read("documents"))
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.5) for r in rows)


def test_pairs_of_terms_are_learned():
    hashes = np.arange(1, 5, dtype=np.uint64)
    # Made-up labels: either of the first two terms is harmless alone, and both together are toxic.
    texts = [hashes[[0]], hashes[[1]], hashes[[0, 1]], hashes[[2]]] * 50
    labels = np.array([0, 0, 1, 0] * 50)
    model = toxicity.fit(texts, labels, steps=600)
    owner, term = model.known(np.repeat(np.arange(4), [1, 1, 2, 1]), np.concatenate(texts[:4]))
    assert (toxicity.sigmoid(model.margins(owner, term, 4)[0]) > 0.5).tolist() == [False, False, True, False]


def test_pairs_of_terms_are_learned_from_documents(spark, frame):
    # Made-up labels: either word is harmless alone, and both together are toxic.
    texts = ["lout", "folk", "lout folk", "tree"]
    docs = frame(texts * 50)
    model = toxicity.train(docs, docs.select("doc_id", (F.col("doc_id") % 4 == 2).cast("int").alias("toxic")))
    assert (model.score([t.encode() for t in texts]) > 0.5).tolist() == [False, False, True, False]


def test_license_scan(spark, frame):
    model = licenses.train(spark)
    texts = ["A story.\nReleased under the MIT License.\nThe end", "Licensed under the Apache License, Version 2.0", None, "",
             "She studied at MIT and lost her fishing license", "This work is licensed under CC BY-SA 4.0.\n(c) 2020. All rights reserved"]
    docs = frame(texts).withColumns({"grams": F.lit(1), "features": F.lit(1), "license": F.lit(1)})
    found = {r.doc_id: r.licenses for r in licenses.scan(docs, model).collect()}
    assert found == {0: ["mit"], 1: ["apache-2.0"], 2: [], 3: [], 4: [], 5: ["all-rights-reserved", "cc-by-sa"]}
    plan = licenses.scan(docs, model)._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Arrow" not in plan
    assert licenses.scan(docs.limit(0), model).count() == 0


def test_short_names_declare_a_license(spark, frame):
    texts = {"MIT License": ["mit"], "Licensed under MIT": ["mit"], "licensed under Apache-2.0": ["apache-2.0"],
             "GNU General Public License v3.0": ["gpl"], "GNU Lesser General Public License": ["lgpl"], "BSD 3-Clause License": ["bsd"],
             "CC BY 4.0": ["cc-by"], "CC BY-NC-SA 4.0": ["cc-by-nc"], "Ungte mit.": []} | {text: [] for text in licenses.OTHER}
    found = {r.doc_id: r.licenses for r in licenses.scan(frame(list(texts)), licenses.train(spark)).collect()}
    assert found == dict(enumerate(texts.values()))


def test_all_licenses_of_a_line_are_found(spark, frame):
    both = ["apache-2.0", "mit"]
    texts = {"Apache License, Version 2.0 or the MIT License": both, "MIT OR Apache-2.0": both,
             "A story. Released under the MIT License. More of it. This work is licensed under CC BY-SA 4.0. The end": ["cc-by-sa", "mit"],
             "This work is licensed under the GNU General Public License, version 3.": ["gpl"],
             "Licensed under the GNU Lesser General Public License, version 3": ["lgpl"], "Licensed under CC BY-NC-SA 4.0": ["cc-by-nc"]}
    found = {r.doc_id: r.licenses for r in licenses.scan(frame(list(texts)), licenses.train(spark)).collect()}
    assert found == dict(enumerate(texts.values()))


def slow_overlap(docs: list[dict], items: list[dict]) -> list[tuple]:
    windows = []
    for item in items:
        words = TERM.findall(lower(item["text"]))
        size = min(13, len(words))
        windows.append((item["item_id"], size, {tuple(words[i:i + size]) for i in range(len(words) - size + 1)} if size else set()))
    out = []
    for d in docs:
        words, hit, found = TERM.findall(lower(d["text"])), set(), set()
        for size in {s for _, s, w in windows if w}:
            here = {}
            for i in range(len(words) - size + 1):
                here.setdefault(tuple(words[i:i + size]), []).append(i)
            for item, s, wanted in windows:
                if s == size:
                    for w in wanted & here.keys():
                        found.add(str(item))
                        hit.update(j for i in here[w] for j in range(i, i + size))
        names = ",".join(sorted(found))
        out.append((d["doc_id"], len(words), len(hit), len(found), hashlib.sha256(names.encode()).hexdigest(),
                    bool(hit) and 20 * len(hit) >= len(words)))
    return out


def test_benchmark_overlap(spark, tables, read):
    same_rows(queries.benchmark_overlap(spark, tables), slow_overlap(read("documents"), read("benchmark")))


def test_a_large_benchmark_takes_several_passes(spark, corpora):
    docs, items = (queries.table(spark, corpora["odd"], n) for n in ("documents", "benchmark"))
    docs = docs.withColumns({n: F.lit(n) for n in ("_overlap", "_overlap_n", "_overlap_in_0", "contamination")})
    once = decontamination.find_contamination(docs, items)
    parts = decontamination.find_contamination(docs, items, block_bytes=500)
    assert once.columns == docs.columns
    digest = lambda df: sorted(map(str, df.selectExpr("doc_id", "_overlap_n", "contamination.n_hit", "array_sort(contamination.items)").collect()))
    assert digest(once) == digest(parts)


@pytest.mark.parametrize("name", ["small", "odd", "empty"])
def test_pipeline(spark, corpora, name):
    folder = corpora[name]
    docs = queries.table(spark, folder, "documents")
    encoder, _ = bpe.encoder_for(queries.tokenizer_file("byte_bpe_50k.tiktoken"))
    for _, stage in corpus_pipeline.STAGES[:-1]:
        after = stage(spark, docs, folder)
        assert after.columns == docs.columns
        kept = after.collect()
        assert len(kept) <= docs.count()
        docs = spark.createDataFrame(kept, docs.schema)
    expected = sorted((str(r.doc_id), encoder.encode(r.text or "")) for r in docs.collect())
    found = corpus_pipeline.run(spark, folder).collect()
    assert sorted((str(r.doc_id), np.frombuffer(r.ids, "<u4").tolist()) for r in found) == expected
