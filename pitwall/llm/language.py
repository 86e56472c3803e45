"""Language identification with a bidirectional gated recurrent network over bytes.

The network reads a text's UTF-8 bytes in both directions, gives every position
a probability for each language, and the mean over all positions decides.  It
is trained here, in numpy, by backpropagation through time on windows of
labelled texts.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitwall.llm.wordhash import LOWER, text_blocks

UNKNOWN = "und"
PIECE_BYTES = 40


def _sigmoid(x: np.ndarray) -> np.ndarray:
    x *= 0.5
    np.tanh(x, out=x)
    x += 1
    x *= 0.5
    return x


class ByteTagger:
    """Gated recurrent units in both directions and one output layer.

    States have one column per sequence.  For each direction ``table`` holds what each byte adds to the two gates and
    the candidate state, ``state`` what the previous state adds.
    """

    def __init__(self, languages: list[str], hidden: int = 8, seed: int = 3):
        rng = np.random.default_rng(seed)
        self.languages, self.hidden = languages, hidden
        draw = lambda *shape, scale: rng.normal(0, scale, shape).astype(np.float32)
        self.weights = {f"{part}{d}": value for d in (0, 1) for part, value in (
            ("table", draw(3 * hidden, 256, scale=0.5)), ("state", draw(3 * hidden, hidden, scale=hidden ** -0.5)),
            ("out", draw(len(languages), hidden, scale=0.3)))} | {"bias": np.zeros((len(languages), 1), dtype=np.float32)}

    def _steps(self, rows: np.ndarray, direction: int, keep: bool = False) -> Iterator[tuple]:
        """Walk over ``rows`` (positions by sequences); yields the position, the new state and, for training, what led to it."""
        h = self.hidden
        table, weight = self.weights[f"table{direction}"], self.weights[f"state{direction}"]
        state = np.zeros((h, rows.shape[1]), dtype=np.float32)
        for t in range(len(rows))[::-1 if direction else 1]:
            given, carried = np.take(table, rows[t], axis=1), weight @ state
            gates = _sigmoid(given[:2 * h] + carried[:2 * h])
            new = np.tanh(given[2 * h:] + gates[h:] * carried[2 * h:])
            before, state = state, new + gates[:h] * (state - new)
            yield (t, state, before, gates, new, carried[2 * h:]) if keep else (t, state)

    def probabilities(self, rows: np.ndarray, used: np.ndarray) -> np.ndarray:
        """Sum of the language probabilities over the ``used`` positions of each sequence."""
        w, total = self.weights, np.zeros((len(self.languages), rows.shape[1]), dtype=np.float32)
        ahead = np.empty((len(rows), len(self.languages), rows.shape[1]), dtype=np.float32)
        for t, state in self._steps(rows, 0):
            np.matmul(w["out0"], state, out=ahead[t])
        for t, state in self._steps(rows, 1):
            score = ahead[t]
            score += w["out1"] @ state
            score += w["bias"]
            np.exp(score, out=score)
            score *= used[t] / score.sum(axis=0)
            total += score
        return total

    def gradients(self, rows: np.ndarray, used: np.ndarray, language: np.ndarray) -> tuple[float, dict[str, np.ndarray]]:
        """Mean cross-entropy over all used positions and its gradient for every weight."""
        w, h, many = self.weights, self.hidden, rows.shape[1]
        walks = [sorted(self._steps(rows, d, keep=True), key=lambda s: s[0]) for d in (0, 1)]
        states = [np.stack([s[1] for s in walk]) for walk in walks]
        score = w["out0"] @ states[0] + w["out1"] @ states[1] + w["bias"]
        score = np.exp(score - score.max(axis=1, keepdims=True))
        score /= score.sum(axis=1, keepdims=True)
        count = used.sum()
        loss = -(np.log(score[:, language, np.arange(many)] + 1e-9) * used).sum() / count
        score[:, language, np.arange(many)] -= 1
        score *= (used / count)[:, None, :]
        slopes = {"bias": score.sum(axis=(0, 2))[:, None]}
        for d in (0, 1):
            slopes[f"out{d}"] = np.einsum("tcn,thn->ch", score, states[d], optimize=True)
            from_out = w[f"out{d}"].T @ score
            table, weight = np.zeros_like(w[f"table{d}"]), np.zeros_like(w[f"state{d}"])
            back = np.zeros((h, many), dtype=np.float32)
            for t in range(len(rows))[::1 if d else -1]:
                _, _, before, gates, new, carried = walks[d][t]
                update, reset = gates[:h], gates[h:]
                back = back + from_out[t]
                into_new = back * (1 - update) * (1 - new * new)
                into = np.concatenate((back * (before - new) * update * (1 - update), into_new * carried * reset * (1 - reset), into_new))
                one = np.zeros((many, 256), dtype=np.float32)
                one[np.arange(many), rows[t]] = 1
                table += into @ one
                into[2 * h:] *= reset
                weight += into @ before.T
                back = back * update + w[f"state{d}"].T @ into
            slopes[f"table{d}"], slopes[f"state{d}"] = table, weight
        return float(loss), slopes

    def train(self, texts: list[list[bytes]], languages: np.ndarray, steps: int = 260, batch: int = 256, length: int = 40, seed: int = 5) -> None:
        """Fit on random stretches of the texts, each given in pieces, as many of each language."""
        rng = np.random.default_rng(seed)
        by_language = [np.flatnonzero(languages == k) for k in range(len(self.languages))]
        first = {k: np.zeros_like(v) for k, v in self.weights.items()}
        second = {k: np.zeros_like(v) for k, v in self.weights.items()}
        for step in range(1, steps + 1):
            wanted = np.arange(batch) % len(by_language)
            rows, used = np.full((length, batch), 32, dtype=np.uint8), np.zeros((length, batch), dtype=np.float32)
            for i, k in enumerate(wanted):
                pieces = texts[rng.choice(by_language[k])]
                text = pieces[rng.integers(len(pieces))]
                size = int(rng.integers(6, length + 1))
                at = int(rng.integers(0, max(1, len(text) - size + 1)))
                own = np.frombuffer(text[at:at + size], dtype=np.uint8)
                rows[:len(own), i], used[:len(own), i] = own, 1
            _, slopes = self.gradients(rows, used, wanted)
            norm = max(1.0, float(np.sqrt(sum((s * s).sum() for s in slopes.values()))))
            rate = 0.03 * min(1, 2 - 2 * step / (steps + 1))
            for k, slope in slopes.items():
                first[k] = 0.9 * first[k] + 0.1 * slope / norm
                second[k] = 0.99 * second[k] + 0.01 * (slope / norm) ** 2
                self.weights[k] = (self.weights[k] - rate * (first[k] / (1 - 0.9 ** step)) / (np.sqrt(second[k] / (1 - 0.99 ** step)) + 1e-6)
                                   ).astype(np.float32)

    def text_probabilities(self, column: pa.Array, length: int = 64, at_once: int = 2048) -> np.ndarray:
        """Mean position probabilities of each whole text; rows of empty texts are zero."""
        out = np.zeros((len(column), len(self.languages)))
        for block in text_blocks(column):
            sizes = np.diff(block.bounds)
            pieces = -(-sizes // length)
            owner = np.repeat(np.arange(len(sizes)), pieces)
            place = np.arange(len(owner)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
            starts, ends = block.bounds[owner] + place * length, block.bounds[owner + 1]
            data = LOWER[block.data]
            for i in range(0, len(owner), at_once):
                at = starts[i:i + at_once] + np.arange(length)[:, None]
                used = at < ends[i:i + at_once]
                rows = np.where(used, data[np.minimum(at, len(data) - 1)], np.uint8(32))
                np.add.at(out, block.first + owner[i:i + at_once], self.probabilities(rows, used.astype(np.float32)).T)
            out[block.first:block.first + len(sizes)] /= np.maximum(sizes, 1)[:, None]
        return out


def learn_languages(docs: DataFrame, learn_from: Column, id_column: str = "doc_id", text_column: str = "text", language_column: str = "lang",
                    sample: int = 1000, pieces: int = 16) -> ByteTagger | None:
    """Train on at most ``sample`` texts of each language, among the rows where ``learn_from``, a condition on ``doc_id``, holds.

    Of a text too long to be sent whole, ``pieces`` stretches are drawn from all over it; training itself reads stretches no
    longer than these.  Rows that share an id and a language count as one.  None if no row has a language and a text.
    """
    rows = docs.select(F.col(id_column).alias("doc_id"), F.col(language_column).alias("lang"), F.col(text_column).alias("text"))
    labelled = rows.select("doc_id", "lang").filter("lang is not null and doc_id is not null").filter(learn_from).distinct()
    # The sample holds the lowest hashes of each language.  All hashes above twice the share it needs go before the sort, so a
    # language with most of the rows is never gathered in one task.  The counts have one row for each language.
    share = F.xxhash64("doc_id").cast("double") / 2.0 ** 64 + 0.5
    low = labelled.join(F.broadcast(labelled.groupBy("lang").agg(F.count("*").alias("n"))), "lang").filter(share * F.col("n") <= 2 * sample + 100)
    order = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    chosen = low.select("doc_id", "lang", F.row_number().over(order).alias("place")).filter(F.col("place") <= sample).drop("place")
    texts = rows.join(F.broadcast(chosen), ["doc_id", "lang"]).select("lang", "text")

    def draw(batches):
        for batch in batches:
            drawn = []
            for text in batch.column(1):
                data = (text.as_py() or "").encode().translate(LOWER.tobytes())
                starts = np.random.default_rng(zlib.crc32(data)).integers(0, max(1, len(data) - PIECE_BYTES), pieces)
                drawn.append([data[a:a + PIECE_BYTES] for a in starts.tolist()] if len(data) > pieces * PIECE_BYTES else [data])
            yield pa.record_batch([batch.column(0), pa.array(drawn, pa.list_(pa.binary()))], names=["lang", "pieces"])

    found = texts.mapInArrow(draw, "lang string, pieces array<binary>").filter("length(pieces[0]) > 0").toPandas()
    if not len(found):
        return None
    found = found.assign(order=[bytes(p[0]) for p in found["pieces"]]).sort_values(["lang", "order"])
    languages = sorted(found["lang"].unique())
    model = ByteTagger(languages)
    model.train([[bytes(p) for p in own] for own in found["pieces"]], np.searchsorted(languages, found["lang"].to_numpy(dtype=str)))
    return model


def identify_languages(docs: DataFrame, model: ByteTagger | None, text_column: str = "text") -> DataFrame:
    """``docs`` with ``lang_pred`` and ``lang_score`` for every whole text, replacing columns of those names.

    Texts that are null or have no letter are ``und`` with score 0, and so is every text without a model.
    """
    docs = docs.drop("lang_pred", "lang_score")
    place, shared = docs.columns.index(text_column), docs.sparkSession.sparkContext.broadcast(model)

    def identify(batches):
        for batch in batches:
            column, model = batch.column(place), shared.value
            letters = [model is not None and any(map(str.isalpha, t.as_py() or "")) for t in column]
            chances = model.text_probabilities(column) if model else np.zeros((len(letters), 1))
            best = chances.argmax(axis=1)
            yield pa.record_batch(batch.columns + [
                pa.array([model.languages[b] if known else UNKNOWN for b, known in zip(best, letters)], pa.string()),
                pa.array(np.where(letters, np.clip(chances.max(axis=1), 0, 1), 0.0), pa.float64())],
                names=batch.schema.names + ["lang_pred", "lang_score"])

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema)
    return docs.mapInArrow(identify, f"{schema}, lang_pred string, lang_score double")


def document_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Predicted languages of the ``documents``; a quarter of them, picked by a checksum of the id, is held out from learning."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    found = identify_languages(docs.select("doc_id", "text"), learn_languages(docs, ~held_out))
    return found.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "lang_pred", F.col("lang_score").alias("score"))
