"""Incremental staging: batches arriving over time are staged once each."""

from __future__ import annotations

import os
import tempfile

from scholarspark.streaming import stage_new_files

SCHEMA = "id string, year bigint"


def write_batch(spark, folder, rows):
    spark.createDataFrame(rows, SCHEMA).write.mode("append").json(folder)


def test_each_file_is_staged_once(spark):
    base = tempfile.mkdtemp(prefix="stage-")
    landing, staged, ckpt = (os.path.join(base, x) for x in ("landing", "staged", "ckpt"))
    write_batch(spark, landing, [("W1", 2001), ("W2", None)])
    stage_new_files(spark, landing, staged, SCHEMA, checkpoint=ckpt)
    write_batch(spark, landing, [("W3", 2003)])
    stage_new_files(spark, landing, staged, SCHEMA, checkpoint=ckpt)
    stage_new_files(spark, landing, staged, SCHEMA, checkpoint=ckpt)  # nothing new: no repeat
    got = sorted((r.id, r.year) for r in spark.read.parquet(staged).collect())
    assert got == [("W1", 2001), ("W2", None), ("W3", 2003)]
