"""Turn a raw ``documents`` table into training shards.

Each stage takes what the one before kept, and its result is written to the shared work
folder and read back, so a lost executor never sends the pipeline to its start. All but
the last stage return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from scholarspark.llm import decontamination, mixing, near_dedup, quality, sharding
from scholarspark.session import new_output_dir, read_table


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return quality.drop_low_quality(docs, read_table(spark, sf_dir, "labels"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return near_dedup.drop_near_duplicates(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return decontamination.drop_leaks(docs, read_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return mixing.mix_sources(docs)


def assign_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """A column ``shard`` that the documents have already is replaced."""
    kept = [f"document.`{name}`" for name in docs.columns if name != "shard"]
    return sharding.shard_documents(docs).select(*kept, "shard")


STAGES = [
    ("quality", keep_good_quality),
    ("near_duplicates", drop_near_duplicates),
    ("benchmark", drop_benchmark_leaks),
    ("mixing", mix_sources),
    ("sharding", assign_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Documents that pass every stage, repeated as the mix asks, each with its shard."""
    docs, folder = read_table(spark, sf_dir, "documents"), new_output_dir(spark, "corpus_pipeline")
    for name, stage in STAGES:
        path = f"{folder}/{name}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
