"""A table stored in one folder per year (or other value), updated delivery by delivery."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scholarspark.session import reliable_checkpoint
from scholarspark.sources.writers import clustered


def store(rows: DataFrame, path: str, by: str) -> None:
    """Write ``rows`` as a new store, replacing any that is there."""
    clustered(rows, by).write.mode("overwrite").partitionBy(by).parquet(path)


def read_store(spark: SparkSession, path: str, key: str) -> DataFrame:
    return spark.read.parquet(path).filter(F.col(key).isNotNull())


def apply_delivery(delivery: DataFrame, path: str, key: str, by: str, version: str) -> DataFrame:
    """Put the rows of ``delivery``, one per ``key``, in place of stored ones with that key,
    and add the others. Returns the values of ``by`` whose folders were rewritten.

    Only folders that gain, lose or replace a row are written. A row whose ``version`` is
    stored already changes nothing, so a delivery can be applied again. A folder that loses
    its last row keeps one without a key, which ``read_store`` leaves out.
    """
    spark = delivery.sparkSession
    stored = read_store(spark, path, key)
    delivery = delivery.select(*stored.columns)
    held = stored.select(key, F.col(by).alias("old_value"), F.struct(version).alias("old_version"))
    changes = delivery.join(held, key, "left").filter(F.col("old_version").isNull() | ~F.struct(version).eqNullSafe(F.col("old_version")))
    changes = reliable_checkpoint(changes)
    touched = reliable_checkpoint(changes.select(by).union(changes.filter("old_version is not null").select("old_value")).distinct())
    changes = changes.select(*stored.columns)
    in_touched = F.col(by).eqNullSafe(F.col("touched"))
    kept = stored.join(touched.select(F.col(by).alias("touched")), in_touched, "left_semi").join(changes.select(key), key, "left_anti")
    rows = reliable_checkpoint(kept.select(*stored.columns).union(changes))
    emptied = touched.join(rows.select(F.col(by).alias("touched")), in_touched, "left_anti")
    marks = emptied.select(*[F.col(by) if c == by else F.lit(None).cast(t).alias(c) for c, t in stored.dtypes])
    clustered(rows.union(marks), by).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(by).parquet(path)
    return touched
