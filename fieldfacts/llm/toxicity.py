"""Toxicity scores from a factorization machine over hashed words.

Besides a weight for each word the model learns a vector for each, and the product of
two vectors is the weight of that pair of words. So it can learn that an insult next to
the name of a group means more than the two apart, which a sum of weights can't.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldfacts.llm.words import rows

BUCKETS = 1 << 18
FACTORS = 8
# Labelled texts that the model is fitted on at most, drawn by hash.
TRAIN_ROWS = 12_000
_WORD = re.compile(r"[^\W\d_]+")


@dataclass
class FactorizationMachine:
    """Logistic model: bias, a weight and a vector of factors per bucket."""

    bias: float
    weights: np.ndarray
    factors: np.ndarray

    def score(self, terms: np.ndarray) -> float:
        """Probability of label 1 for a text with these distinct buckets."""
        return float(1 / (1 + math.exp(-max(-30.0, min(30.0, self.raw(terms))))))

    def raw(self, terms: np.ndarray) -> float:
        factors = self.factors[terms]
        summed = factors.sum(axis=0)
        return float(self.bias + self.weights[terms].sum() + 0.5 * (summed @ summed - np.vdot(factors, factors)))


def terms_of(text: str | None) -> np.ndarray:
    """Distinct buckets of a text's words in lower case."""
    words = list(set(_WORD.findall((text or "").lower())))
    # Multiplying spreads the hash before its top bits choose the bucket.
    hashed = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    return np.unique(hashed >> np.uint64(64 - BUCKETS.bit_length() + 1)).astype(np.int64)


def fit(labels: np.ndarray, texts: list[np.ndarray], epochs: int = 40, batch: int = 64, rate: float = 0.05,
        least_difference: float = 4.0, decay: float = 1e-4, seed: int = 7) -> FactorizationMachine:
    """Fit by mini-batches with per-parameter step sizes.

    Only buckets whose share of texts differs between the labels by ``least_difference``
    standard errors take part; the others stay at zero, or the model would learn texts by heart.
    """
    draw = np.random.default_rng(seed)
    weights = np.zeros(BUCKETS, np.float32)
    factors = np.zeros((BUCKETS, FACTORS), np.float32)
    if not len(labels):
        return FactorizationMachine(0.0, weights, factors)
    share = (labels.sum() + 0.5) / (len(labels) + 1)
    bias = float(np.log(share / (1 - share)))
    seen = np.bincount(np.concatenate(texts), minlength=BUCKETS)
    marked = np.bincount(np.concatenate([texts[k] for k in np.flatnonzero(labels)] or [np.empty(0, np.int64)]), minlength=BUCKETS)
    positive, negative = labels.sum() + 1, len(labels) - labels.sum() + 1
    mean = (seen + 0.5) / (len(labels) + 1)
    error = np.sqrt(mean * (1 - mean).clip(1e-9) * (1 / positive + 1 / negative))
    used = abs(marked / positive - (seen - marked) / negative) >= least_difference * error
    texts = [terms[used[terms]] for terms in texts]
    factors[used] = draw.normal(0, 0.01, (int(used.sum()), FACTORS))
    weight_steps, factor_steps = np.full(BUCKETS, 1e-6, np.float32), np.full((BUCKETS, FACTORS), 1e-6, np.float32)
    for _ in range(epochs):
        order = draw.permutation(len(labels))
        for start in range(0, len(order), batch):
            chosen = [k for k in order[start:start + batch] if len(texts[k])]
            if not chosen:
                continue
            sizes = np.array([len(texts[k]) for k in chosen])
            terms = np.concatenate([texts[k] for k in chosen])
            first = np.r_[0, np.cumsum(sizes)[:-1]]
            own = factors[terms]
            summed = np.add.reduceat(own, first)
            raw = (bias + np.add.reduceat(weights[terms], first)
                   + 0.5 * ((summed ** 2).sum(1) - np.add.reduceat((own ** 2).sum(1), first)))
            error = 1 / (1 + np.exp(-np.clip(raw, -30, 30))) - labels[chosen]
            spread = np.repeat(error, sizes).astype(np.float32)
            ids, where = np.unique(terms, return_inverse=True)
            for table, steps, gradient in (
                    (weights, weight_steps, spread),
                    (factors, factor_steps, spread[:, None] * (np.repeat(summed, sizes, axis=0) - own))):
                total = np.zeros((len(ids), *gradient.shape[1:]), np.float32)
                np.add.at(total, where, gradient)
                total = total / len(chosen) + decay * table[ids]
                steps[ids] += total ** 2
                table[ids] -= rate * total / np.sqrt(steps[ids])
    return FactorizationMachine(bias, weights, factors)


def learn_toxicity(docs: DataFrame, labels: DataFrame, label: str = "toxic", train_rows: int = TRAIN_ROWS,
                   **settings) -> FactorizationMachine:
    """Fit the model on at most ``train_rows`` documents.

    ``docs`` has ``doc_id`` and ``text``, ``labels`` has ``doc_id`` and the 0/1 column ``label``. More
    labels are thinned by a hash of the id, before any text is read. Only bucket numbers reach
    the driver, of all words of a text. Null labels and ids teach nothing.
    """
    def buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [terms_of(text.as_py()).astype(np.int32) for text in batch.column("text")]
            yield pa.record_batch([batch.column("draw"), batch.column("label"), pa.array(found, pa.list_(pa.int32()))],
                                  names=["draw", "label", "terms"])

    drawn = (labels.where(F.col(label).isNotNull() & F.col("doc_id").isNotNull())
             .select("doc_id", F.col(label).cast("int").alias("label"), F.xxhash64("doc_id").alias("draw"))
             .orderBy("draw", "label").limit(train_rows))
    # The drawn labels are few by definition, so they can go to the texts.
    taught = (docs.select("doc_id", "text").join(F.broadcast(drawn), "doc_id").select("draw", "label", "text")
              .mapInArrow(buckets, "draw bigint, label int, terms array<int>").orderBy("draw", "label", "terms").toArrow())
    texts = [np.asarray(terms.values, np.int64) for terms in taught.column("terms")]
    return fit(taught.column("label").to_numpy().astype(np.float32), texts, **settings)


def score_toxicity(docs: DataFrame, model: FactorizationMachine, threshold: float = 0.7,
                   keep: tuple[str | Column, ...] = ("doc_id",)) -> DataFrame:
    """Score every whole text: the ``keep`` columns, ``score`` from 0 to 1 and ``predicted`` 0 or 1.

    A null or empty text has no words and gets the base rate. Repeated rows score alike;
    an empty table gives an empty one. The model has a fixed size, whatever it was fitted on.
    """
    used = np.flatnonzero(model.weights != 0)
    shared = docs.sparkSession.sparkContext.broadcast((model.bias, used, model.weights[used], model.factors[used]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bias, at, weights, factors = shared.value
        whole = FactorizationMachine(bias, np.zeros(BUCKETS, np.float32), np.zeros((BUCKETS, FACTORS), np.float32))
        whole.weights[at], whole.factors[at] = weights, factors
        for batch in batches:
            scores = [whole.score(terms_of(text.as_py())) for (text,) in rows([batch], "text")]
            kept = [name for name in batch.schema.names if name != "text"]
            yield pa.record_batch([*(batch.column(name) for name in kept), pa.array(scores, pa.float64()),
                                   pa.array([int(s >= threshold) for s in scores], pa.int32())],
                                  names=[*kept, "score", "predicted"])

    docs = docs.select(*keep, "text")
    fields = [f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema if f.name != "text"]
    return docs.mapInArrow(run, ", ".join([*fields, "score double", "predicted int"]))
