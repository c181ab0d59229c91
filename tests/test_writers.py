"""Sinks: dialects survive awkward text, exports are ordered, outputs are overwritten."""

from __future__ import annotations

import glob
import os
import tempfile

from pyspark.sql import functions as F

from scholarspark.jobs import checks, wos
from scholarspark.sources import writers

# Awkward values made up for the test: tabs, quotes, line breaks, padding, empty text.
AWKWARD = [("a\tb", 1), ('say "hi"', 2), ("line1\nline2", 3), ("  padded  ", 4), ("", 5), (None, 6), ("cr\rhere", 7)]


def test_rerun_overwrites(spark, data_dir):
    out = tempfile.mkdtemp(prefix="edges-")
    first = wos.citation_edge_table(spark, data_dir, out).count()
    second = wos.citation_edge_table(spark, data_dir, out).count()
    assert first == second > 0


def test_sorted_export_is_globally_ordered(spark, data_dir):
    out = tempfile.mkdtemp(prefix="sorted-")
    wos.sorted_citation_export(spark, data_dir, out)
    keys = []
    for part in sorted(glob.glob(os.path.join(out, "part-*"))):
        with open(part, encoding="utf-8") as fh:
            rows = [line.rstrip("\n").split("\t") for line in fh][1:]
        keys.extend((cited, citing) for citing, cited in rows)
    assert keys and keys == sorted(keys)


def test_field_count_check_sets_bad_lines_aside(spark, data_dir):
    out = tempfile.mkdtemp(prefix="fields-")
    report = checks.export_field_count_check(spark, data_dir, out).first()
    bad = spark.read.parquet(f"{out}/bad_lines")
    assert bad.count() == report.bad and report.lines == report.bad + report.good
    assert bad.where(F.col("file").isNull()).count() == 0


def test_partitioned_write_one_folder_per_value(spark):
    df = spark.createDataFrame([("a", 2001), ("b", 2001), ("c", None)], "id string, year int")
    out = tempfile.mkdtemp(prefix="years-")
    writers.write_partitioned(df, out, by="year")
    folders = sorted(os.path.basename(p) for p in glob.glob(os.path.join(out, "year=*")))
    assert folders == ["year=2001", "year=__HIVE_DEFAULT_PARTITION__"]
    assert spark.read.parquet(out).count() == 3


def test_a_busy_year_is_written_by_several_tasks(spark):
    """Nine tenths of the rows fall in one year. Most others get one file; the few whose
    hash puts them beside the busy year are cut along with it."""
    rows = spark.range(0, 40_000, 1, 8).selectExpr("sha2(string(id), 256) AS id", "if(id % 10 > 0, 2001, 1950 + id % 400 div 10) AS year")
    size, out = "spark.sql.adaptive.advisoryPartitionSizeInBytes", tempfile.mkdtemp(prefix="busy-")
    usual = spark.conf.get(size)
    spark.conf.set(size, "300k")
    try:
        writers.write_partitioned(rows, out, by="year")
    finally:
        spark.conf.set(size, usual)
    files = {folder: len(glob.glob(f"{folder}/part-*")) for folder in glob.glob(f"{out}/year=*")}
    busy = files.pop(f"{out}/year=2001")
    assert busy >= 4 and sum(n == 1 for n in files.values()) > len(files) / 2
    assert spark.read.parquet(out).select("id").distinct().count() == 40_000


def test_delimited_export_round_trips_the_paper_table(spark, data_dir):
    out = tempfile.mkdtemp(prefix="papers-")
    back = wos.delimited_export(spark, data_dir, out, dialect="quote_as_needed")
    table = wos.paper_table(spark, data_dir)
    as_text = table.select(*[F.col(c).cast("string").alias(c) for c in table.columns])
    assert back.count() == as_text.count()
    assert back.exceptAll(as_text).count() == 0 and as_text.exceptAll(back).count() == 0
