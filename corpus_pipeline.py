"""Turns raw documents into packed training sequences.

Toxic documents go first, then poor ones; of near-duplicates one stays; secrets are
masked; what is left is tokenized and packed.  Each stage is written before the next
one reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattline.llm import packing, quality, queries, secrets, simhash, toxicity
from wattline.session import new_run_dir


def _labels(spark: SparkSession, sf_dir: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/labels.parquet")


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents that the toxicity model does not reject."""
    model = queries.toxicity_model(docs, _labels(spark, sf_dir))
    return toxicity.keep_clean(docs, model, queries.TOXIC_SCORE)


def drop_poor(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents that the quality model does not reject."""
    model = queries.quality_model(docs, _labels(spark, sf_dir))
    return quality.keep_good(docs, model, queries.GOOD_SCORE)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates: the one with the smallest doc_id."""
    return simhash.keep_one_per_group(docs)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with their secrets replaced by a mark."""
    return secrets.redact_secrets(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents' tokens in sequences of 2048, one row per piece."""
    return packing.pack(docs, queries.tokenizer("word_bpe_49k.json"))


STAGES = [("toxicity", drop_toxic), ("quality", drop_poor),
          ("near-duplicates", drop_near_duplicates), ("secrets", mask_secrets), ("packing", pack)]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the folder's documents and returns the packed pieces."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    folder = new_run_dir(spark, "corpus")
    for number, (name, stage) in enumerate(STAGES):
        path = f"{folder}/{number}-{name}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
