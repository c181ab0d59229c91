"""The corpus operators over a folder of Parquet tables, each with its usual parameters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scholarspark.llm import (
    decontamination,
    exact_dedup,
    fingerprints,
    line_dedup,
    lm_scores,
    mixing,
    near_dedup,
    quality,
    sharding,
    substring_dedup,
    toxicity,
)
from scholarspark.session import read_table


def dedup_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: lines, lines dropped because three or more documents hold them, and
    a digest of what is left."""
    kept = line_dedup.dedup_lines(read_table(spark, data_dir, "documents"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("kept_text", 256).alias("kept_sha256"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: its group of near duplicates, and whether it stands for the group."""
    return near_dedup.near_duplicates(read_table(spark, data_dir, "documents"))


def merkle_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint every document and a copy whose last quarter comes from the next
    document, and tell how alike the fingerprints are."""
    rows = fingerprints.next_texts(read_table(spark, data_dir, "documents"))
    length = F.char_length("text")
    edited = F.expr("concat(left(text, char_length(text) - char_length(text) DIV 4), left(next_text, char_length(text) DIV 4))")
    printed = rows.select("doc_id", length.cast("long").alias("n_chars"), "text", edited.alias("edited"), "next_text").select(
        "doc_id",
        "n_chars",
        F.sha2("edited", 256).alias("edited_sha256"),
        fingerprints.fingerprint(F.col("text")).alias("fingerprint"),
        fingerprints.fingerprint(F.col("edited")).alias("edited_fingerprint"),
        fingerprints.fingerprint(F.col("next_text")).alias("next_fingerprint"),
    )
    near = lambda other: fingerprints.likeness(F.col("fingerprint"), F.col(other))
    return printed.withColumns({"near_edited": near("edited_fingerprint"), "near_next": near("next_fingerprint")}).drop("next_fingerprint")


def shard_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Put every document into one of 24 shards of near equal bytes."""
    placed = sharding.shard_documents(read_table(spark, data_dir, "documents"))
    text = F.coalesce("document.text", F.lit(""))
    rows = placed.select(
        "document.doc_id", (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(text).alias("text_crc32"), F.lit("bytes").alias("law"), "shard"
    )
    return sharding.number_slots(rows, "doc_id", "text_crc32").withColumn("grown_shard", F.lit(None).cast("int"))


def mix_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words the mix takes of each document, with its source's target."""
    taken = mixing.repetitions(read_table(spark, data_dir, "documents"))
    return taken.select("document.doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold a benchmark item, whole or edited, and where."""
    return decontamination.find_leaks(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity. A third of the doc_ids is held out of training,
    to measure accuracy on."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))
    labels = read_table(spark, data_dir, "labels").filter(~held_out)
    scored = toxicity.score_toxicity(read_table(spark, data_dir, "documents"), labels)
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for quality and tell whether a corpus should keep it."""
    scored = quality.score_quality(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))
    return scored.select("document.doc_id", "quality_score", (F.col("quality_score") >= 0.5).alias("kept"))


def drop_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: words, words removed because an earlier document has the passage, and
    a digest of what is left."""
    kept = substring_dedup.drop_repeated_passages(read_table(spark, data_dir, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document by how well the whole corpus predicts its words."""
    return lm_scores.score_documents(read_table(spark, data_dir, "documents"))


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: the copy of its text that stays, white space aside."""
    return exact_dedup.exact_duplicates(read_table(spark, data_dir, "documents"))
