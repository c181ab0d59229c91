"""Open-catalogue jobs over a data folder holding ``openalex_works.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scholarspark.functions import year_of
from scholarspark.operators import partitioned_store
from scholarspark.operators.graph_mapping import graph_rows
from scholarspark.operators.relational import first_per_group
from scholarspark.plans import openalex
from scholarspark.session import job_output_dir, read_table, table_path
from scholarspark.sources import writers
from scholarspark.sources.schemas import OPENALEX_WORK_DDL


def works(spark: SparkSession, data_dir: str) -> DataFrame:
    """The works table read with the declared schema (abstract index as a map)."""
    return spark.read.schema(OPENALEX_WORK_DDL).parquet(table_path(data_dir, "openalex_works"))


def work_vertices(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Work vertices, also written as headed, unquoted tab-separated text."""
    out = out or job_output_dir(spark, "openalex_works", data_dir)
    table = openalex.work_vertices(works(spark, data_dir))
    writers.write_delimited(table, out, dialect="never_quote", sep="\t")
    return table


def abstract_text(spark: SparkSession, data_dir: str) -> DataFrame:
    return openalex.abstract_text(works(spark, data_dir))


def concept_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    return openalex.concept_edges(works(spark, data_dir))


def author_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    return openalex.author_edges(works(spark, data_dir))


def institution_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    return openalex.institution_edges(works(spark, data_dir))


def venue_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    return openalex.venue_edges(works(spark, data_dir))


def concept_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    return openalex.concept_lists(works(spark, data_dir))


def latest_works(spark: SparkSession, data_dir: str) -> DataFrame:
    return openalex.latest_works(works(spark, data_dir))


def author_vertices(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Author vertices of the author dump, also written as headed tab-separated text, with
    the edges from authors to their concepts beside them."""
    out = out or job_output_dir(spark, "openalex_authors", data_dir)
    dump = read_table(spark, data_dir, "openalex_authors")
    vertices = openalex.entity_vertices(dump, "author")
    writers.write_delimited(vertices, f"{out}/authors", dialect="never_quote", sep="\t")
    edges = openalex.entity_edges(dump, "x_concepts").toDF("openalex_author_id", "openalex_concept_id")
    writers.write_delimited(edges, f"{out}/author_concepts", dialect="never_quote", sep="\t")
    return vertices


def entity_vertices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Author, concept, institution and venue vertices and their edges as one table.

    Authors come with all columns of their dump. The other entities are those that works
    refer to, with the number of such works.
    """
    dump, all_works = read_table(spark, data_dir, "openalex_authors"), works(spark, data_dir)
    referenced = openalex.referenced_entities(all_works)
    vertices = {"author": openalex.entity_vertices(dump, "author").distinct()}
    vertices |= {label: referenced.filter(F.col("label") == label).select("entity_id", "works") for label in ("concept", "institution", "venue")}
    edges = {
        "author_concept": openalex.entity_edges(dump, "x_concepts"),
        "work_author": openalex.author_edges(all_works),
        "work_concept": openalex.concept_edges(all_works),
        "work_institution": openalex.institution_edges(all_works),
        "work_venue": openalex.venue_edges(all_works),
    }
    return graph_rows(vertices, {label: df.dropna(subset=df.columns[:2]).distinct() for label, df in edges.items()})


def reference_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Work -> referenced work edges, one per list element (repeats kept)."""
    return openalex.reference_edges(works(spark, data_dir), "referenced_works").withColumnRenamed(
        "other_work_id", "referenced_work_id"
    )


def related_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Work -> related work edges, one per list element (repeats kept)."""
    return openalex.reference_edges(works(spark, data_dir), "related_works").withColumnRenamed(
        "other_work_id", "related_work_id"
    )


def yearly_update(spark: SparkSession, data_dir: str, since: str = "2022-12-25", out: str | None = None) -> DataFrame:
    """Store the works updated before ``since`` in one folder per year, apply all later ones
    as a new delivery, and tell which works lie in years that it rewrote."""
    out = out or job_output_dir(spark, "openalex_by_year", data_dir)
    dated = works(spark, data_dir).withColumn("year", year_of("publication_date").cast("int"))
    newest = [F.desc_nulls_last("updated_date"), F.desc_nulls_last("cited_by_count"), F.asc_nulls_last("title")]
    latest = lambda rows: first_per_group(rows, ["id"], newest)
    is_new = F.coalesce(F.col("updated_date") >= since, F.lit(False))
    partitioned_store.store(latest(dated.filter(~is_new)), out, "year")
    touched = partitioned_store.apply_delivery(latest(dated.filter(is_new)), out, "id", "year", "updated_date")
    touched = touched.select(F.col("year").alias("touched"), F.lit(True).alias("rewritten"))
    stored = partitioned_store.read_store(spark, out, "id").select("id", "year", "updated_date", "cited_by_count")
    return stored.join(touched, F.col("year").eqNullSafe(F.col("touched")), "left").drop("touched").fillna(False, "rewritten")
