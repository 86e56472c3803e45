"""Quality classifier learned from trusted good texts and unlabelled web text only.

The classifier minimises the non-negative unbiased risk of positive-unlabelled
learning: unlabelled texts stand for bad ones after the share that good texts
have in them (the class prior) is subtracted, and that difference is kept from
going below zero, so the model cannot overfit by calling every trusted text good.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pitwall.llm.wordhash import NOT_SPACE, find_words, text_blocks

#: Classes of bytes: lower case, upper case, digits, non-ASCII, blank, line end, and single signs with the rest behind them.
_SIGNS = b".,!?|*#$%&@<>{}[]()/\\_=+-:;'\"~^`"
_CLASS = np.full(256, 6 + len(_SIGNS), dtype=np.int64)
_CLASS[97:123], _CLASS[65:91], _CLASS[48:58], _CLASS[128:], _CLASS[32], _CLASS[10] = 0, 1, 2, 3, 4, 5
_CLASS[list(_SIGNS)] = np.arange(6, 6 + len(_SIGNS))
_CLASSES = int(_CLASS.max()) + 1
FEATURES = _CLASSES + 36 + 7


def text_features(column: pa.Array) -> np.ndarray:
    """One row of numbers per text: shares of byte classes and of their neighbours, repetition, and lengths."""
    out = np.zeros((len(column), FEATURES), dtype=np.float32)
    for block in text_blocks(column):
        texts = len(block.bounds) - 1
        words = find_words(block, NOT_SPACE)
        kind = _CLASS[block.data]
        text = np.repeat(np.arange(texts), np.diff(block.bounds))
        single = np.bincount(text * _CLASSES + kind, minlength=texts * _CLASSES).reshape(texts, -1)
        coarse = np.where(kind == 3, 0, np.minimum(np.where(kind > 3, kind - 1, kind), 5))
        pairs = np.bincount(text[1:] * 36 + coarse[:-1] * 6 + coarse[1:], minlength=texts * 36).reshape(texts, -1)
        own = out[block.first:block.first + texts]
        size = np.maximum(np.diff(block.bounds), 1)[:, None]
        own[:, :_CLASSES] = np.sqrt(single / size)
        own[:, _CLASSES:_CLASSES + 36] = np.sqrt(pairs / size)
        count = np.diff(words.bounds)
        owner = np.repeat(np.arange(texts), count)
        same = words.hashes[1:] == words.hashes[:-1]
        again = np.bincount(owner[1:][same], minlength=texts)
        drone = np.bincount(owner[2:][same[1:] & same[:-1]], minlength=texts)
        order = np.lexsort((words.hashes, owner))
        fresh = np.ones(len(order), dtype=bool)
        fresh[1:] = (words.hashes[order][1:] != words.hashes[order][:-1]) | (owner[order][1:] != owner[order][:-1])
        distinct = np.bincount(owner[order][fresh], minlength=texts)
        some = np.maximum(count, 1)
        own[:, -7:] = np.stack((np.sqrt(np.minimum(again / some, 1)), np.sqrt(np.minimum(drone / some, 1)), np.minimum(drone, 8) / 8, distinct / some, np.log1p(count) / 10,
                                np.log1p(distinct) / 10, np.log1p(size[:, 0] / some)), axis=1)
    return out


class Model(NamedTuple):
    """A network with one hidden layer over standardised features."""

    mean: np.ndarray
    scale: np.ndarray
    weights: tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]

    def scores(self, features: np.ndarray) -> np.ndarray:
        w, b, v, c = self.weights
        return 1 / (1 + np.exp(-(np.tanh((features - self.mean) / self.scale @ w + b) @ v + c)))


def fit_positive_unlabelled(positive: np.ndarray, unlabelled: np.ndarray, prior: float, hidden: int = 24, steps: int = 300,
                            batch: int = 3000, rate: float = 0.004, decay: float = 1e-4, seed: int = 7) -> Model:
    """Minimise ``prior * R(positive, 1) + max(0, R(unlabelled, 0) - prior * R(positive, 0))`` with the logistic loss."""
    rng = np.random.default_rng(seed)
    everything = np.concatenate((positive, unlabelled))
    mean, scale = everything.mean(axis=0), everything.std(axis=0) + 1e-2
    positive, unlabelled = (positive - mean) / scale, (unlabelled - mean) / scale
    weights = [rng.normal(0, FEATURES ** -0.5, (FEATURES, hidden)), np.zeros(hidden), rng.normal(0, hidden ** -0.5, hidden), np.zeros(1)]
    first, second = [0 * w for w in weights], [0 * w for w in weights]
    for step in range(1, steps + 1):
        p, u = (x[rng.choice(len(x), min(batch, len(x)), replace=False)] for x in (positive, unlabelled))
        x = np.concatenate((p, u))
        layer = np.tanh(x @ weights[0] + weights[1])
        score = 1 / (1 + np.exp(-(layer @ weights[2] + weights[3])))
        loss = -np.log1p(-np.minimum(score, 1 - 1e-7))  # of calling a text bad
        slope = np.concatenate((prior * (score[:len(p)] - 1) / len(p), np.zeros(len(u))))
        if loss[len(p):].mean() > prior * loss[:len(p)].mean():
            slope[:len(p)] -= prior * score[:len(p)] / len(p)
            slope[len(p):] = score[len(p):] / len(u)
        inner = slope[:, None] * weights[2] * (1 - layer ** 2)
        for i, change in enumerate((x.T @ inner, inner.sum(axis=0), layer.T @ slope, slope.sum(keepdims=True))):
            change = change + decay * weights[i]
            first[i] = 0.9 * first[i] + 0.1 * change
            second[i] = 0.999 * second[i] + 0.001 * change ** 2
            weights[i] = weights[i] - rate * (first[i] / (1 - 0.9 ** step)) / (np.sqrt(second[i] / (1 - 0.999 ** step)) + 1e-8)
    return Model(mean, scale, tuple(weights))


def learn_quality(docs: DataFrame, labels: DataFrame, learn_from: Column, id_column: str = "doc_id", text_column: str = "text",
                  sample: int = 12_000) -> Model:
    """Fit the model on at most ``sample`` trusted texts (label 1) and ``sample`` unlabelled ones.

    Labels count only where ``learn_from``, a condition on ``doc_id``, holds; the share of label 1 among them
    estimates the class prior.  Without any trusted text every score is the prior, 0.5 if that is unknown too.
    """
    trusted = labels.select(F.col(id_column).alias("doc_id"), "quality").filter("quality is not null and doc_id is not null").filter(learn_from)
    known, good = trusted.agg(F.count("*"), F.sum("quality")).first()
    prior = min(max((good or 0) / known, 0.01), 0.99) if known else 0.5
    ids = docs.select(F.col(id_column).alias("doc_id")).filter("doc_id is not null")
    mixed = lambda rows: rows.select("doc_id").distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample)
    chosen = mixed(trusted.filter("quality = 1")).withColumn("trusted", F.lit(True)).union(mixed(ids).withColumn("trusted", F.lit(False)))
    texts = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).cast("string").alias("text")).join(
        F.broadcast(chosen), "doc_id").select("text", "trusted")  # at most two samples of ids

    def measure(batches):
        for batch in batches:
            rows = text_features(batch.column(0))
            yield pa.record_batch([pa.array([r.tobytes() for r in rows], pa.binary()), batch.column(1)], names=["features", "trusted"])

    rows = texts.mapInArrow(measure, "features binary, trusted boolean").toPandas()
    features = np.frombuffer(b"".join(rows["features"]), dtype=np.float32).reshape(-1, FEATURES).astype(np.float64)
    is_trusted = rows["trusted"].to_numpy(dtype=bool)
    if not is_trusted.any() or is_trusted.all():
        zeros = np.zeros(FEATURES)
        return Model(zeros, zeros + 1, (np.zeros((FEATURES, 1)), np.zeros(1), np.zeros(1), np.array([np.log(prior / (1 - prior))])))
    order = np.lexsort(features.T[:8])  # the same model whatever order tasks end in
    features, is_trusted = features[order], is_trusted[order]
    return fit_positive_unlabelled(features[is_trusted], features[~is_trusted], prior)


def score_quality(docs: DataFrame, model: Model, text_column: str = "text") -> DataFrame:
    """``docs`` with ``quality_score`` (0 to 1, higher is better) for every whole text, replacing a column of that name; null counts as empty."""
    docs = docs.drop("quality_score")
    place = docs.columns.index(text_column)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches):
        for batch in batches:
            yield pa.record_batch(batch.columns + [pa.array(shared.value.scores(text_features(batch.column(place))), pa.float64())],
                                  names=batch.schema.names + ["quality_score"])

    return docs.mapInArrow(score, T.StructType(docs.schema.fields + [T.StructField("quality_score", T.DoubleType())]))


def document_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quality scores of the ``documents``; a third of them, picked by a checksum of the id, is held out from learning."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    model = learn_quality(docs, spark.read.parquet(f"{source_dir}/labels.parquet"), ~held_out)
    return score_quality(docs, model).select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), F.col("quality_score").alias("score"),
                                             (F.col("quality_score") >= 0.5).cast("int").alias("predicted"))
