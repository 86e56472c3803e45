"""Byte-level tokenisation with the tiktoken library: texts to token ids, and ids back to the exact bytes.

The vocabulary is a local file of ranks, read once in every Python process.
Long texts are cut where the split pattern always ends a match, between a
character and the white space after it, so the ids are those of the whole text.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: What the vocabularies of this kind merge within: contractions, letters, digits, signs and white space.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Code points of Unicode's white space, which is what ``\s`` means in the split pattern.
SPACES = [*range(0x09, 0x0E), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]
_SPACE = "".join(map(chr, SPACES))
_LONG_SPACE = re.compile(f"[{_SPACE}]{{1000,}}")
_WORD_END = re.compile(f"[^{_SPACE}](?=[{_SPACE}])")


def safe_parts(text: str, part_chars: int = 1 << 16) -> Iterator[tuple[str, bool]]:
    """``text`` in parts that tokenise on their own, each with whether it is a single match of the split pattern.

    A part is cut at the first word end after ``part_chars`` characters.  A long run of white space, which the pattern's
    backtracking could not take in, is a match of its own but for its last character, which belongs to what follows.
    """
    if len(text) < 1000:
        yield text, False
        return
    start, size = 0, len(text)
    spaces = [(m.start(), m.end() - (m.end() < size)) for m in _LONG_SPACE.finditer(text)]
    for space, after in spaces + [(size, size)]:
        while space - start > part_chars:
            end = _WORD_END.search(text, start + part_chars, space)
            if not end:
                break
            yield text[start:end.end()], False
            start = end.end()
        if start < space:
            yield text[start:space], False
        if space < after:
            yield text[space:after], True
        start = after


@lru_cache(maxsize=2)
def encoding(ranks_path: str, pattern: str = SPLIT_PATTERN) -> tiktoken.Encoding:
    """This process's tokenizer, from lines of a token in base64 and its rank."""
    with open(ranks_path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding(os.path.basename(ranks_path), pat_str=pattern, mergeable_ranks=ranks, special_tokens={})


def token_ids(text: str | None, tokens: tiktoken.Encoding) -> np.ndarray:
    """The ids of a whole text; none for null."""
    found = [tokens._encode_single_piece(part) if single else tokens.encode_ordinary(part)
             for part, single in safe_parts(text or "")]
    return np.concatenate([np.array(ids, dtype=np.int32) for ids in found])


def _with_column(rows: DataFrame, source: str, name: str, kind: T.DataType, convert) -> DataFrame:
    """``rows`` with the column ``name`` computed from the values of ``source``, replacing a column of that name."""
    place = rows.columns.index(source)
    kept = [i for i, c in enumerate(rows.columns) if c.lower() != name.lower()]
    schema = T.StructType([rows.schema.fields[i] for i in kept] + [T.StructField(name, kind)])

    def fill(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column(i) for i in kept] + [convert(batch.column(place))], names=schema.names)
    return rows.mapInArrow(fill, schema)


def encode_texts(docs: DataFrame, ranks_path: str, text_column: str = "text", pattern: str = SPLIT_PATTERN) -> DataFrame:
    """``docs`` with the token ``ids`` of every whole text, without special tokens; a null or empty text has none.

    Each row is encoded on its own, so repeated rows and ids stay as they are.  A column named ``ids`` is replaced.
    """
    def convert(texts: pa.Array) -> pa.Array:
        tokens = encoding(ranks_path, pattern)
        found = [token_ids(text.as_py(), tokens) for text in texts]
        ends = np.cumsum([0] + [len(ids) for ids in found])
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(found or [np.zeros(0, np.int32)])))
    text = docs.withColumn(text_column, F.col(text_column).cast("string"))
    return _with_column(text, text_column, "ids", T.ArrayType(T.IntegerType()), convert)


def decode_ids(rows: DataFrame, ranks_path: str, ids_column: str = "ids") -> DataFrame:
    """``rows`` with the ``bytes`` that their token ids stand for, null for null ids; a column of that name is replaced.

    They are bytes, not text, since a sequence may be cut within a character.
    """
    def convert(ids: pa.Array) -> pa.Array:
        tokens = encoding(ranks_path)
        return pa.array([None if own.as_py() is None else tokens.decode_bytes(own.as_py()) for own in ids], pa.binary())
    return _with_column(rows, ids_column, "bytes", T.BinaryType(), convert)


def document_tokens(spark: SparkSession, source_dir: str, ranks_path: str | None = None) -> DataFrame:
    """Number and digest of the token ids of each of the ``documents``, and a digest of what they decode to."""
    path = ranks_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    ids = encode_texts(spark.read.parquet(f"{source_dir}/documents.parquet").select("doc_id", "text"), path).drop("text")
    return decode_ids(ids, path).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("bytes", 256).alias("decoded_sha256"))
