"""Export checks over a data folder: field counts and line counts of delimited exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scholarspark.operators import quality
from scholarspark.operators.quarantine import quarantine_orphans
from scholarspark.plans.patent_records import entries, stacked
from scholarspark.session import job_output_dir, read_table
from scholarspark.sources import readers, writers

#: Checked columns of each edge table, with the vertex table that must hold their values.
#: The last four tables are lists of the patent records.
EDGE_ENDS = {
    "mag_references": {"paper_id": "mag_papers", "paper_reference_id": "mag_papers"},
    "mag_paper_authors": {"paper_id": "mag_papers"},
    "mag_paper_fields": {"paper_id": "mag_papers", "field_of_study_id": "mag_fields"},
    "mag_field_children": {"field_of_study_id": "mag_fields", "child_field_of_study_id": "mag_fields"},
    "patent_citations": {"patent_id": "patents", "citation_patent_id": "patents"},
    "patent_inventors": {"patent_id": "patents", "location_id": "patent_locations"},
    "patent_cpc": {"patent_id": "patents"},
    "assignees": {"patent_id": "patents", "location_id": "patent_locations"},
    "attorneys": {"patent_id": "patents"},
    "gov_orgs": {"patent_id": "patents"},
    "applications": {"patent_id": "patents"},
}
RECORD_LISTS = ("assignees", "attorneys", "gov_orgs", "applications")


def orphan_edges(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Count the edge rows whose end has no vertex, per edge column, and write them to a
    quarantine table for each edge table."""
    out = out or job_output_dir(spark, "orphan_edges", data_dir)
    counts = []
    for name, ends in EDGE_ENDS.items():
        edges = entries(read_table(spark, data_dir, "patent_records"), name) if name in RECORD_LISTS else read_table(spark, data_dir, name)
        vertices = {column: read_table(spark, data_dir, table) for column, table in ends.items()}
        found = quarantine_orphans(edges, vertices, f"{out}/{name}")
        counts.append(found.select(F.lit(name).alias("edge_table"), "edge_column", "edge_rows", "orphan_rows", "orphan_ids"))
    return stacked(counts)


def export_field_count_check(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Write the paper table as raw, unquoted tab-separated lines and count lines whose
    field count is wrong (the sign of tabs or line breaks inside values).

    Bad lines are set aside with their file name under ``out/bad_lines``.
    """
    out = out or job_output_dir(spark, "export_field_count", data_dir)
    papers = read_table(spark, data_dir, "mag_papers")
    writers.write_lines(papers, f"{out}/export", sep="\t")
    report, bad = quality.check_field_count(readers.read_lines(spark, f"{out}/export"), len(papers.columns), "\t")
    writers.write_parquet(bad, f"{out}/bad_lines")
    return report.agg(
        F.sum("lines").cast("long").alias("lines"),
        F.sum("bad").cast("long").alias("bad"),
        F.sum("good").cast("long").alias("good"),
    ).fillna(0)


def export_line_count_check(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Write papers and patents as quoted CSV and compare parsed rows with physical lines.

    Every part file carries its own header; ``lines`` counts the header once, so
    ``extra = lines - 1 - rows`` is the number of line breaks inside values.
    """
    out = out or job_output_dir(spark, "export_line_count", data_dir)
    parts = []
    for name in ("mag_papers", "patents"):
        table = read_table(spark, data_dir, name)
        path = f"{out}/{name}"
        writers.write_delimited(table, path, dialect="quote_as_needed", sep=",")
        schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in table.schema.fields)
        per_file = quality.check_line_counts(spark, path, schema, sep=",")
        parts.append(
            per_file.agg(
                F.sum("rows").alias("rows"),
                (F.sum("lines") - F.count(F.lit(1)) + 1).alias("lines"),
            ).select(F.lit(name).alias("table_name"), "rows", "lines")
        )
    both = parts[0].unionByName(parts[1])
    return both.select(
        "table_name",
        F.col("rows").cast("long"),
        F.col("lines").cast("long"),
        (F.col("lines") - 1 - F.col("rows")).cast("long").alias("extra"),
    )
