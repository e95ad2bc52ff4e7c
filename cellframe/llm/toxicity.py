"""Toxicity: a chain of linear classifiers over hashed words and word beginnings.

Each category's model also sees the log-odds of the categories before it.  While training, those come from models
that have not seen the row (out-of-fold predictions), so later models learn how far to trust them.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellframe.sources.tables import read_table

from .words import word_hashes

#: Hashed features; lengths of word beginnings, in bytes, which catch inflected forms not seen in training.
FEATURE_BITS, BEGINNINGS = 20, (4, 5, 6)
#: Labelled documents used for training: the first ones by a hash of their ids.
TRAINING_ROWS = 6000
#: Features kept for a category, the least number of training documents that have one, and folds.
KEPT, LEAST_DOCUMENTS, FOLDS = 4000, 5, 5
PENALTY, ITERATIONS = 0.5, 150


def features(texts: pa.Array) -> Iterator[np.ndarray]:
    """The distinct features of each text."""
    salts = np.arange(1 + len(BEGINNINGS), dtype=np.uint64)[:, None] * np.uint64(0x9E3779B97F4A7C15)
    for words in word_hashes(texts, letters_only=True, prefixes=BEGINNINGS):
        yield np.unique(((words + salts) >> np.uint64(64 - FEATURE_BITS)).astype(np.int32))


@dataclass
class Linear:
    """A logistic model over selected features, earlier log-odds and a constant."""

    chosen: np.ndarray  # sorted feature numbers
    weights: np.ndarray
    earlier: np.ndarray
    constant: float

    def log_odds(self, rows: list[np.ndarray], before: np.ndarray) -> np.ndarray:
        flat = np.concatenate(rows) if rows else np.zeros(0, np.int32)
        of = np.repeat(np.arange(len(rows)), [len(r) for r in rows])
        place = np.minimum(np.searchsorted(self.chosen, flat), len(self.chosen) - 1)
        known = self.chosen[place] == flat
        total = np.bincount(of[known], self.weights[place[known]], minlength=len(rows))
        return np.clip(total + before @ self.earlier + self.constant, -30, 30)


def fit(rows: list[np.ndarray], before: np.ndarray, labels: np.ndarray) -> Linear:
    """Logistic regression on the features that differ most between the classes, by accelerated gradient steps."""
    of, flat = np.repeat(np.arange(len(rows)), [len(r) for r in rows]), np.concatenate(rows)
    n, positive = np.bincount(flat, minlength=1 << FEATURE_BITS), np.bincount(flat, labels[of], minlength=1 << FEATURE_BITS)
    share = (labels.sum() + 0.5) / (len(labels) + 1)
    score = np.where(n >= LEAST_DOCUMENTS, np.abs(positive - n * share) / np.sqrt(np.maximum(n, 1) * share * (1 - share)), 0)
    chosen = np.sort(np.argsort(-score, kind="stable")[:KEPT]).astype(np.int32)
    place = np.minimum(np.searchsorted(chosen, flat), len(chosen) - 1)
    known = chosen[place] == flat
    of, place = of[known], place[known]
    scale = before.std(axis=0) + 1e-9
    dense = np.column_stack([before / scale, np.ones(len(rows))])
    weights, constants = np.zeros(len(chosen)), np.zeros(dense.shape[1])
    constants[-1] = np.log(share / (1 - share))
    speed = np.concatenate([weights, constants]) * 0
    # A bound of the curvature gives a step that can't overshoot.
    size = np.bincount(of, minlength=len(rows)) + (dense ** 2).sum(axis=1)
    column = np.bincount(place, size[of], minlength=len(chosen))
    step = 1 / (0.25 * np.concatenate([column, (dense ** 2 * size[:, None]).sum(axis=0)]) + PENALTY)
    for i in range(ITERATIONS):
        ahead = speed * (i / (i + 3))
        w, c = weights + ahead[:len(weights)], constants + ahead[len(weights):]
        odds = np.bincount(of, w[place], minlength=len(rows)) + dense @ c
        error = 1 / (1 + np.exp(-np.clip(odds, -30, 30))) - labels
        gradient = np.concatenate([np.bincount(place, error[of], minlength=len(chosen)) + PENALTY * w, dense.T @ error])
        new = np.concatenate([w, c]) - step * gradient
        speed = new - np.concatenate([weights, constants])
        weights, constants = new[:len(weights)], new[len(weights):]
    return Linear(chosen, weights, constants[:-1] / scale, float(constants[-1]))


def fit_chain(rows: list[np.ndarray], labels: np.ndarray) -> list[Linear]:
    """One model for each column of ``labels``, in order."""
    before, models = np.zeros((len(rows), 0)), []
    fold = np.arange(len(rows)) % FOLDS
    for category in labels.T.astype(float):
        models.append(fit(rows, before, category))
        unseen = np.zeros(len(rows))
        for k in range(FOLDS):
            inside, outside = np.flatnonzero(fold != k), np.flatnonzero(fold == k)
            if len(inside) and len(outside):
                part = fit([rows[i] for i in inside], before[inside], category[inside])
                unseen[outside] = part.log_odds([rows[i] for i in outside], before[outside])
        before = np.column_stack([before, unseen])
    return models


def train(docs: DataFrame, labels: DataFrame, categories: list[str], most_rows: int = TRAINING_ROWS) -> list[Linear]:
    """Fit the chain on at most ``most_rows`` labelled documents; rows with a null label or id are left out.

    Of rows that repeat an id, one text is used, the first in order.
    """
    chosen = (labels.select("doc_id", *categories).dropna().dropDuplicates(["doc_id"])
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(most_rows))

    def run(batches: Iterator[pa.RecordBatch]):
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                yield pa.RecordBatch.from_arrays([pa.array(list(features(part.column("text"))), pa.list_(pa.int32())),
                                                  part.column("labels")], ["features", "labels"])

    texts = (docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).join(F.broadcast(chosen.select("doc_id")), "doc_id")
             .groupBy("doc_id").agg(F.min("text").alias("text")))
    rows = (texts.join(F.broadcast(chosen), "doc_id").orderBy("doc_id")
            .select("text", F.array(*(F.col(c).cast("double") for c in categories)).alias("labels"))
            .mapInArrow(run, "features array<int>, labels array<double>").toPandas())
    if rows.empty:
        return []
    return fit_chain([np.asarray(x, np.int32) for x in rows["features"]], np.stack(rows["labels"]))


def classify(docs: DataFrame, models: list[Linear], categories: list[str], threshold: float = 0.5) -> DataFrame:
    """``doc_id``, ``p_<category>`` for each category, and the last category as a boolean, for each row of ``docs``.

    Null and blank texts get the models' constants, as texts without known words do; without models all
    probabilities are 0.
    """
    names = [f"p_{c}" for c in categories]

    def run(batches: Iterator[pa.RecordBatch]):
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                rows = list(features(part.column("text")))
                odds = np.zeros((len(rows), 0))
                for model in models:
                    odds = np.column_stack([odds, model.log_odds(rows, odds)])
                p = 1 / (1 + np.exp(-odds)) if models else np.zeros((len(rows), len(names)))
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), *map(pa.array, p.T)], ["doc_id", *names])

    scored = (docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
              .mapInArrow(run, f"doc_id {dict(docs.dtypes)['doc_id']}, " + ", ".join(f"{n} double" for n in names)))
    return scored.withColumn(categories[-1], F.col(names[-1]) >= threshold)


def toxic_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Probabilities of low quality and of toxicity for every document, learned from the labelled ones."""
    docs = read_table(spark, tables_dir, "documents")
    labels = read_table(spark, tables_dir, "labels").withColumn("low_quality", 1 - F.col("quality"))
    categories = ["low_quality", "toxic"]
    return classify(docs, train(docs, labels, categories), categories)
