"""Toxicity scores by a factorization machine over hashed terms.

Beside a weight, each term has a short vector, and the product of two terms'
vectors is the weight of their pair.  So a score can depend on which words meet
in a text, such as an insult and the group it is aimed at, without a weight for
every possible pair.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkfit.llm.words import NOT_ALPHANUMERIC, as_bytes, chunks, split_words, word_hashes
from sparkfit.session import new_output_dir, write_table

#: At most so many labelled rows, the first in a fixed pseudo-random order, are used to fit the model.
TRAINING_ROWS = 20_000
#: Beside each word, its beginnings of so many bytes are terms, so that all forms of a word count together.
BEGINNINGS = (4, 5, 6, 7)
#: Vectors learn at this share of the pace of weights: in texts of many terms their products would grow out of bounds.
PAIR_PACE = 0.1
#: Steps after which terms without a weight or vector are given up.
CHOOSING_STEPS = 80


def terms_of(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The hashed terms of some texts, and the index of the text of each."""
    words = split_words([t.lower() for t in texts], NOT_ALPHANUMERIC)
    owners, hashes = [words.text_of], [words.hashes()]
    for size in BEGINNINGS:
        longer = np.flatnonzero(words.ends - words.starts > size)
        starts = words.starts[longer]
        owners.append(owners[0][longer])
        hashes.append(~word_hashes(words.data, starts, starts + size))
    return np.concatenate(owners), np.concatenate(hashes)


@dataclass
class FactorizationMachine:
    """Weights of a fitted model; ``terms`` are the sorted hashes of the terms it knows."""

    terms: np.ndarray
    bias: float
    weights: np.ndarray
    vectors: np.ndarray

    def known(self, owner: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(text, index of a known term) pairs, each once."""
        size = len(self.terms)
        if not size:
            return np.empty(0, np.int64), np.empty(0, np.int64)
        at = np.minimum(np.searchsorted(self.terms, hashes), size - 1)
        hit = self.terms[at] == hashes
        pairs = np.unique(owner[hit] * size + at[hit])
        return pairs // size, pairs % size

    def margins(self, owner: np.ndarray, term: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Raw scores of ``n`` texts, and the sum of term vectors of each."""
        v = self.vectors[term]
        sums = np.stack([np.bincount(owner, v[:, f], n) for f in range(v.shape[1])], axis=1)
        squares = np.bincount(owner, (v * v).sum(axis=1), n)
        linear = np.bincount(owner, self.weights[term], n)
        return self.bias + linear + 0.5 * ((sums * sums).sum(axis=1) - squares), sums

    def score(self, texts: list[bytes]) -> np.ndarray:
        """Probability that each text is toxic."""
        owner, hashes = terms_of(texts)
        owner, term = self.known(owner, hashes)
        return sigmoid(self.margins(owner, term, len(texts))[0])


def sigmoid(x: np.ndarray) -> np.ndarray:
    """Logistic function without overflow."""
    return 0.5 * (1 + np.tanh(0.5 * x))


def frequent_terms(rows: DataFrame, min_texts: int = 5) -> np.ndarray:
    """Sorted hashes of the terms that at least ``min_texts`` rows have in ``terms``, the distinct ones of a text.

    Labels play no part: a term that tells nothing alone may do so beside another.
    """
    counted = rows.select(F.explode("terms").alias("term")).groupBy("term").agg(F.count("*").alias("n"))
    found = counted.where(F.col("n") >= min_texts).select("term").toArrow()["term"]
    return np.sort(found.to_numpy().view(np.uint64))


def fit(texts: list[np.ndarray], labels: np.ndarray, **options) -> FactorizationMachine:
    """Fit a model to texts, each given as the distinct hashes of its terms; ``options`` are those of ``fit_known``."""
    terms = np.unique(np.concatenate([np.empty(0, np.uint64), *texts]))
    return fit_known(terms, [np.searchsorted(terms, t) for t in texts], labels, **options)


def fit_known(terms: np.ndarray, texts: list[np.ndarray], labels: np.ndarray, factors: int = 4, steps: int = 300,
              batch_rows: int = 512, rate: float = 0.05, penalty: float = 3e-3, seed: int = 7) -> FactorizationMachine:
    """Fit a model to texts, each given as indices of its distinct terms, by mini-batch Adam on the logistic loss.

    The penalty on absolute values takes weights to exactly zero unless the
    labels keep them up.  Otherwise thousands of terms that tell nothing would
    add up to a score in a long text.  The model holds only terms with a weight
    left.  Without rows, or with one label only, it gives every text the share of
    that label.
    """
    labels, n, size = np.asarray(labels, float), len(texts), len(terms)
    mean = float(np.clip(labels.mean(), 1e-4, 1 - 1e-4)) if n else 0.5
    bias = float(np.log(mean / (1 - mean)))
    if not size or labels.min() == labels.max():
        return FactorizationMachine(terms[:0], bias, np.empty(0), np.empty((0, factors)))
    random = np.random.default_rng(seed)
    values = np.concatenate([[bias], np.zeros(size), random.normal(0, 0.01, size * factors)])
    first, second, order = np.zeros_like(values), np.zeros_like(values), np.empty(0, np.int64)
    model = lambda: FactorizationMachine(terms, float(values[0]), values[1:size + 1], values[size + 1:].reshape(factors, size).T)
    for step in range(1, steps + 1):
        order = order if len(order) else random.permutation(n)
        batch, order = order[:batch_rows], order[batch_rows:]
        owner, term = np.repeat(np.arange(len(batch)), [len(texts[i]) for i in batch]), np.concatenate([texts[i] for i in batch])
        now = model()
        margin, sums = now.margins(owner, term, len(batch))
        error = (sigmoid(margin) - labels[batch]) / len(batch)
        on_pair = error[owner]
        slopes = [np.bincount(term, on_pair * (sums[owner, f] - now.vectors[term, f]), size) for f in range(factors)]
        slope = np.concatenate([[error.sum()], np.bincount(term, on_pair, size), *slopes])
        first, second = 0.9 * first + 0.1 * slope, 0.999 * second + 0.001 * slope ** 2
        pace = rate * (1 - step / (steps + 1)) / (np.sqrt(second / (1 - 0.999 ** step)) + 1e-8)
        pace[size + 1:] *= PAIR_PACE
        values = values - pace * first / (1 - 0.9 ** step)
        values[1:] = np.sign(values[1:]) * np.maximum(np.abs(values[1:]) - pace[1:] * penalty, 0)
    fitted = model()
    left = (fitted.weights != 0) | (fitted.vectors != 0).any(axis=1)
    return FactorizationMachine(terms[left], fitted.bias, fitted.weights[left], fitted.vectors[left])


def choose_and_fit(terms: np.ndarray, texts: list[np.ndarray], labels: np.ndarray, penalty: float = 3e-3) -> FactorizationMachine:
    """Find the terms that keep a weight or a vector under a penalty, and fit these again under a tenth of it.

    The penalty that silences all other terms also makes the weights of the chosen ones too small.
    """
    chosen = np.isin(terms, fit_known(terms, texts, labels, steps=CHOOSING_STEPS, penalty=penalty).terms, assume_unique=True)
    at = np.cumsum(chosen, dtype=np.int32) - np.int32(1)
    return fit_known(terms[chosen], [at[t[chosen[t]]] for t in texts], labels, penalty=penalty / 10)


def train(docs: DataFrame, labels: DataFrame, max_rows: int = TRAINING_ROWS) -> FactorizationMachine:
    """Fit on labelled documents: ``docs`` (doc_id, text) and ``labels`` (doc_id, toxic).

    Uses up to ``max_rows`` labels, the first by a hash of the id, so one task can
    fit the model; the driver gets only the hashes of the sample's frequent terms and
    the fitted weights.  Null labels and ids are left out; a null text has no terms.
    """
    sample = labels.select("doc_id", "toxic").where("toxic is not null and doc_id is not null")
    sample = sample.orderBy(F.xxhash64("doc_id"), "toxic").limit(max_rows)

    @F.pandas_udf("array<long>")
    def distinct_terms(texts: pd.Series) -> pd.Series:
        return pd.Series([np.unique(terms_of([t or b""])[1]).view(np.int64) for t in texts])

    texts = docs.select("doc_id", F.col("text").cast("binary").alias("text")).join(F.broadcast(sample), "doc_id")
    rows = write_table(texts.select(distinct_terms("text").alias("terms"), F.col("toxic").cast("long")), new_output_dir(docs.sparkSession, "terms"))
    frequent = frequent_terms(rows)

    def fit_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, toxic = [], []
        for batch in batches:
            toxic.append(batch["toxic"].to_numpy())
            for terms in batch["terms"]:
                hashes = terms.values.to_numpy().view(np.uint64)
                place = np.searchsorted(frequent[:-1], hashes)
                known.append(place[frequent[place] == hashes].astype(np.int32) if len(frequent) else place[:0])
        model = choose_and_fit(frequent, known, np.concatenate([np.empty(0, np.int64), *toxic]))
        yield pa.RecordBatch.from_pylist([{"model": pickle.dumps(model)}])

    # Without a shuffle, the rows keep their order, so a repeated run fits the same model.
    fitted = rows.coalesce(1).mapInArrow(fit_rows, "model binary").first()
    return pickle.loads(fitted["model"]) if fitted else choose_and_fit(frequent, [], np.empty(0))


def toxicity(model: FactorizationMachine, text_column: str = "text") -> Column:
    """Score of every whole text, 0 to 1.  Null and empty texts get the score of a text without known terms."""
    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(np.concatenate([np.empty(0), *[model.score(part) for _, part in chunks(as_bytes(texts))]]))

    return score(F.col(text_column).cast("binary"))
