"""Folders of tables that the corpus jobs are compared with brute force on.

All rows of the ``odd`` corpus are made up for the tests.
"""

import os
import random

import pandas as pd
import pytest

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars int, ids string, block long"


def odd_documents() -> list[tuple]:
    """Nulls, empty and very long texts, repeated rows and ids, near copies, shared passages and strange characters."""
    rng = random.Random(5)
    vocabulary = [f"{a}{b}" for a in ("ka", "lo", "mi", "Nu", "ße", "東") for b in ("ra", "ten", "sol", "42", "é", "")]
    prose = lambda n: " ".join(rng.choices(vocabulary, k=n))
    passage, line, copied = prose(60), "Read more at page 7", prose(300)
    texts = [
        None, "", " \n\t ", "one", "Two words", "two WORDS", "a\x1cb \x85 c　d e", "<|endoftext|> don't I'LL 'sx  \n\n x",
        copied, copied, copied.replace("ka", "lo", 1), f"{prose(50)} {passage} {prose(5)}", f"{passage}\n{prose(80)}", passage,
        f"{prose(2000)} {passage} " + "x" * 30_000 + " " + prose(20_000), "ha " * 200, f"{prose(12)}.", "🙂🙂 é กำ ½ ²",
        *[f"{prose(40)}\n{line}\n{line.replace('7', '9')}\n{prose(9)}" for _ in range(25)], prose(13), "## $5 | <b> & 100%",
    ]
    rows = [(100 - i, t, "en" if i % 3 else None, "web" if i % 4 else None, None, "kept", i) for i, t in enumerate(texts)]
    return [*rows, rows[11], rows[8], (rows[12][0], prose(70) + " " + passage, "en", "web", 1, None, None), (None, passage, "en", "web", 1, None, None)]


@pytest.fixture(scope="session")
def corpora(spark, small, tmp_path_factory):
    """Folders by name: a small corpus, made-up odd rows, and empty tables."""
    out = {"small": small}
    docs = odd_documents()
    labels = [(i, i % 2, int(i % 3 == 0)) for i in range(60, 100)] + [(99, None, None), (None, 1, 1)]
    pages = [(i, f"http://a.example/{i}", t) for i, t, *_ in docs if i is not None]
    benchmark = [(7, docs[11][1]), (70, "two words"), (8, None), (9, "..."), (10, docs[13][1].upper()), (11, docs[13][1].upper())]
    for name in ("odd", "empty"):
        folder = str(tmp_path_factory.mktemp(name))
        keep = len(docs) if name == "odd" else 0
        for table, rows, columns in (("documents", docs, DOCUMENTS), ("labels", labels, "doc_id long, quality int, toxic int"),
                                     ("pages", pages, "page_id long, url string, html string"),
                                     ("benchmark", benchmark, "item_id long, text string")):
            spark.createDataFrame(rows[:keep], columns).write.parquet(os.path.join(folder, f"{table}.parquet"))
        out[name] = folder
    return out


@pytest.fixture(params=["small", "odd", "empty"])
def tables(request, corpora):
    return corpora[request.param]


@pytest.fixture
def read(spark, tables):
    """Rows of a table as a list of dicts, with None for null."""
    def rows(name: str) -> list[dict]:
        return [r.asDict() for r in spark.read.parquet(os.path.join(tables, f"{name}.parquet")).collect()]

    return rows


def same_rows(found, expected: list[tuple]) -> None:
    """Compare a DataFrame with rows in any order."""
    order = lambda rows: sorted((tuple(r) for r in rows), key=lambda r: [(v is not None, v) if not isinstance(v, list) else v for v in r])
    got, want = order(found.collect()), order(expected)
    assert len(got) == len(want)
    differing = [(a, b) for a, b in zip(got, want, strict=True) if a != b]
    assert not differing, differing[:3]


@pytest.fixture(scope="session")
def frame(spark):
    """Build a DataFrame of (doc_id, text)."""
    return lambda texts: spark.createDataFrame(pd.DataFrame({"doc_id": range(len(texts)), "text": texts}), "doc_id long, text string")
