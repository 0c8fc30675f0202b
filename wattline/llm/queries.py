"""Jobs ``job(spark, folder)`` that apply each operator to a folder's whole tables.

Texts, files and spans are the operators' own results.  These jobs return digests
of them beside the integer keys, so that results can be compared by value.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattline.llm import (bpe, exact, neighbours, packing, quality, rules, secrets, sharding,
                          simhash, token_files, toxicity)
from wattline.llm.labelled import fold, labelled_texts
from wattline.session import new_run_dir

# Labelled documents that a model is fitted on, at most, of each label.
TRAINING_ROWS = 1500

GOOD_SCORE = 0.3
TOXIC_SCORE = 0.7


def tokenizer(name: str) -> str:
    """The path of a tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def pack_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into sequences of 2048 tokens, one row per piece."""
    pieces = packing.pack(_table(spark, folder, "documents"), tokenizer("word_bpe_49k.json"))
    return pieces.select("doc_id", "start", "length", F.crc32("tokens").alias("ids_crc32"),
                         "doc_tokens", "sequence_id", "offset")


def write_token_ids(spark: SparkSession, folder: str) -> DataFrame:
    """All documents written as token files, as the files give them back."""
    target = new_run_dir(spark, "token-files")
    token_files.write_token_files(_table(spark, folder, "documents"),
                                  tokenizer("byte_bpe_50k.json"), target)
    return token_files.read_token_files(spark, target).select(
        "doc_id", "start", "n_tokens", F.crc32("tokens").alias("ids_crc32"))


def shard_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents dealt to eight shards whose counts differ by one at most."""
    text = F.coalesce("text", F.lit(""))
    rows = _table(spark, folder, "documents").select(
        "doc_id", (F.octet_length(text) + 1).cast("bigint").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"))
    return sharding.assign_shards(rows, 8).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def group_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The fingerprint and near-duplicate group of every document."""
    groups = simhash.near_duplicates(_table(spark, folder, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
                         .alias("fingerprint"), "component_id")


def quality_model(docs: DataFrame, labels: DataFrame) -> quality.QualityModel:
    """A quality model fitted on four of five folds; fold 0 stays unseen."""
    return quality.train_quality(
        *labelled_texts(docs, labels.where(fold(5) != 0), "quality", TRAINING_ROWS))


def score_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The quality score of every document."""
    docs = _table(spark, folder, "documents")
    scores = quality.score_quality(docs, quality_model(docs, _table(spark, folder, "labels")))
    return scores.select("doc_id", (fold(5) == 0).alias("held_out"), "score",
                         (F.col("score") >= GOOD_SCORE).cast("int").alias("predicted"))


def encode_by_automaton(spark: SparkSession, folder: str) -> DataFrame:
    """Every document encoded by the token automaton and decoded again."""
    decoded = bpe.encode_and_decode(_table(spark, folder, "documents"), tokenizer("byte_bpe_50k.json"))
    return decoded.select(
        "doc_id", F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join("ids", ","), 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"))


def toxicity_model(docs: DataFrame, labels: DataFrame) -> toxicity.ToxicityModel:
    """A toxicity model fitted on two of three folds; fold 1 stays unseen."""
    return toxicity.train_toxicity(
        *labelled_texts(docs, labels.where(fold(3) != 1), "toxic", TRAINING_ROWS))


def score_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """The toxicity score of every document."""
    docs = _table(spark, folder, "documents")
    scores = toxicity.score_toxicity(docs, toxicity_model(docs, _table(spark, folder, "labels")))
    return scores.select("doc_id", (fold(3) == 1).alias("held_out"), "score",
                         (F.col("score") >= TOXIC_SCORE).cast("int").alias("predicted"))


def apply_quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """The statistics of every document and the verdict of the quality rules."""
    docs = _table(spark, folder, "documents")
    model = rules.train_rules(*labelled_texts(
        docs, _table(spark, folder, "labels"), "quality", TRAINING_ROWS))
    return rules.apply_rules(docs, model).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "base_failed", "kept")


def find_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest vectors of every hundredth vector."""
    return neighbours.nearest_neighbours(_table(spark, folder, "embeddings"),
                                         F.col("vec_id") % 100 == 0)


def find_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """The secrets of every document, in plain sight and under encodings."""
    def written(spans):
        return F.array_join(F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind):
        return F.size(F.filter("plain", lambda s: s["kind"] == kind)).cast("bigint")

    found = secrets.scan_secrets(_table(spark, folder, "documents")).withColumn(
        "plain", F.filter("spans", lambda s: s["depth"] == 0))
    return found.select("doc_id", *[count(k).alias(f"n_{k}") for k in secrets.KINDS],
                        F.sha2(written("plain"), 256).alias("base_sha256"),
                        written("spans").alias("spans"))


def find_exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The group of equal texts of every document, and which one of it stays."""
    return exact.exact_duplicates(_table(spark, folder, "documents"))
