"""Staged tables hold every column and value of their dump."""

from __future__ import annotations

import json
from scholarspark.operators.quality import check_key_format
from scholarspark.streaming.staging import stage_new_files


def test_key_with_a_line_end_is_reported(spark):
    keys = spark.createDataFrame([("12",), ("12\n",), ("1a",), (None,)], "key string")
    assert {r.key for r in check_key_format(keys, "key").collect()} == {"12\n", "1a"}


def test_one_landing_folder_fills_two_outputs(spark, tmp_path):
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "a.json").write_text('{"a": 1}\n')
    for out in ("one", "two"):
        stage_new_files(spark, str(tmp_path / "in"), str(tmp_path / out / "works"), "a long")
        assert spark.read.parquet(str(tmp_path / out / "works")).count() == 1
