"""Prepares a text corpus for training: from raw documents to packed sequences.

``STAGES`` names the steps in order.  Each takes ``(spark, docs, source_dir)``,
works on all documents that its predecessor kept, and returns documents again,
except for the last, which returns the token ids of every piece of text and
where it lies in the training sequences.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.llm.decontamination import remove_benchmark_passages
from pitwall.llm.jaccard_join import near_duplicates
from pitwall.llm.line_dedup import drop_repeated_lines
from pitwall.llm.packing import pack, token_pieces
from pitwall.llm.quality import learn_quality, score_quality
from pitwall.llm.store import stored


def _documents(changed: DataFrame, docs: DataFrame) -> DataFrame:
    """The columns of ``docs``, with the length of the changed text."""
    if "n_chars" in docs.columns:
        changed = changed.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return changed.select(docs.columns)


def keep_good_texts(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drops documents that the quality classifier scores below 0.5; it learns from the ``labels`` of two thirds of the ids."""
    labels = spark.read.parquet(f"{source_dir}/labels.parquet")
    model = learn_quality(docs, labels, F.crc32(F.col("doc_id").cast("string")) % 3 != 1)
    return score_quality(docs, model).filter("quality_score >= 0.5").select(docs.columns)


def drop_common_lines(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Removes lines that at least ten documents repeat; a document that loses all its lines stays, with an empty text."""
    return _documents(drop_repeated_lines(docs), docs)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keeps the document with the smallest id of each group of near copies.

    Rows that share an id stay or go together.
    """
    kept = near_duplicates(docs).filter("doc_id <=> component_id").select(F.col("doc_id").alias("kept_id")).distinct()
    return docs.join(kept, docs["doc_id"].eqNullSafe(kept["kept_id"]), "left_semi")


def remove_benchmark_text(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Cuts passages of the ``benchmark`` table out of the texts."""
    return _documents(remove_benchmark_passages(docs, spark.read.parquet(f"{source_dir}/benchmark.parquet")), docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Packs the tokenised documents into sequences of 4096 tokens."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack(token_pieces(docs, path))


STAGES = [
    ("quality classifier", keep_good_texts),
    ("line dedup", drop_common_lines),
    ("near duplicates", keep_one_of_near_copies),
    ("benchmark decontamination", remove_benchmark_text),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """All stages over the ``documents`` table, each stored before the next begins."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, source_dir), name.replace(" ", "-"))
    return docs
