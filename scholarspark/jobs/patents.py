"""Patent-office jobs over a data folder holding the ``patent*`` tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scholarspark.operators.graph_mapping import graph_rows
from scholarspark.plans import patent_records, patents
from scholarspark.session import job_output_dir, read_table
from scholarspark.sources import writers


def _t(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_table(spark, data_dir, name)


def patent_vertices(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Patent vertices written as a headed tab-separated table (null as empty text)."""
    out = out or job_output_dir(spark, "patent_vertices", data_dir)
    table = patents.patent_vertices(_t(spark, data_dir, "patents"))
    writers.write_delimited(table, out, dialect="quote_as_needed", sep="\t")
    return table


def inventor_vertices(spark: SparkSession, data_dir: str) -> DataFrame:
    return patents.inventor_vertices(_t(spark, data_dir, "patent_inventors"))


def spelling_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    return patents.spelling_conflicts(_t(spark, data_dir, "patent_inventors"))


def coinventor_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    return patents.coinventor_edges(_t(spark, data_dir, "patent_inventors"))


def inventor_of_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    return patents.inventor_of_edges(_t(spark, data_dir, "patent_inventors"))


def inventor_location_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    return patents.inventor_location_edges(_t(spark, data_dir, "patent_inventors"))


def citation_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    return patents.citation_edges(_t(spark, data_dir, "patents"), _t(spark, data_dir, "patent_citations"))


def cpc_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    return patents.cpc_classes(_t(spark, data_dir, "patent_cpc"))


def cpc_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    return patents.cpc_edges(_t(spark, data_dir, "patents"), _t(spark, data_dir, "patent_cpc"))


def patents_by_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Paths from every known location through its inventors to their patents."""
    inventors = _t(spark, data_dir, "patent_inventors")
    locations = inventors.select("location_id").where(F.col("location_id").isNotNull())
    return patents.patents_by_location(inventors, locations)


def forward_citations(spark: SparkSession, data_dir: str) -> DataFrame:
    return patents.forward_citations(_t(spark, data_dir, "patents"), _t(spark, data_dir, "patent_citations"))


def party_vertices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Applications, assignees, attorneys, locations and government organizations, and their edges."""
    names = ("patent_records", "patent_locations", "patent_inventors", "patents")
    return patents.party_graph(*[_t(spark, data_dir, name) for name in names])


def party_edges(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Party edges of five labels, also written as one headed tab-separated table each."""
    out = out or job_output_dir(spark, "patent_party_edges", data_dir)
    edges = patent_records.party_edges(_t(spark, data_dir, "patent_records"), _t(spark, data_dir, "patents"))
    for label, df in edges.items():
        writers.write_delimited(df, f"{out}/{label}", dialect="quote_as_needed", sep="\t")
    return patent_records.stacked([df.select(F.lit(label).alias("label"), "from_id", "to_id") for label, df in edges.items()])


def class_vertices(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Class vertices of the USPC, WIPO, IPC and NBER schemes; the distinct patent-to-class
    edges of each scheme are written as Parquet."""
    out = out or job_output_dir(spark, "patent_classes", data_dir)
    records = _t(spark, data_dir, "patent_records")
    for scheme in patent_records.CLASS_SCHEMES:
        writers.write_parquet(patent_records.class_edges(records, scheme), f"{out}/{scheme}")
    return patent_records.class_vertices(records)


def patents_by_assignee_location(spark: SparkSession, data_dir: str, state_fips: str = "18") -> DataFrame:
    """From a state to the assignees located there and on to all their patents."""
    tables = [_t(spark, data_dir, t) for t in ("patent_locations", "patent_records", "patents")]
    return patent_records.patents_by_assignee_location(*tables, state_fips)


def application_citations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cited applications, with the patents that they became."""
    return patent_records.application_citations(_t(spark, data_dir, "patent_records"))


def processing_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days from application to grant, next to the average of the patent's main classes."""
    return patent_records.class_processing_days(_t(spark, data_dir, "patents"), _t(spark, data_dir, "patent_records"))


def release_with_counts(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """The earlier release's graph with examiners, NBER classes, interest statements and
    counts. Each table is written as headed tab-separated text, and all are returned as one."""
    out = out or job_output_dir(spark, "patent_release", data_dir)
    names = ("patents", "patent_records", "patent_inventors", "patent_locations", "patent_citations")
    vertices, edges = patent_records.release_with_counts(*[_t(spark, data_dir, t) for t in names])
    for kind, tables in (("nodes", vertices), ("edges", edges)):
        for label, df in tables.items():
            writers.write_delimited(df, f"{out}/{kind}/{label}", dialect="crlf_null", sep="\t")
    return graph_rows(vertices, edges)


def disruption_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tell patents that replace earlier technology from those that build on it."""
    return patents.disruption_index(_t(spark, data_dir, "patents"), _t(spark, data_dir, "patent_citations"))
