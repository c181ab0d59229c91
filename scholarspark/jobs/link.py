"""Cross-corpus linkage jobs over a data folder holding all corpora's tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from scholarspark.jobs.openalex import works
from scholarspark.jobs.wos import records
from scholarspark.plans import link, publications
from scholarspark.session import read_table


def mag_wos_dois(spark: SparkSession, data_dir: str) -> DataFrame:
    return link.mag_wos_dois(read_table(spark, data_dir, "mag_papers"), records(spark, data_dir))


def mag_wos_citations(spark: SparkSession, data_dir: str) -> DataFrame:
    return link.mag_wos_citations(read_table(spark, data_dir, "mag_papers"), records(spark, data_dir))


def pubmed_wos_citations(spark: SparkSession, data_dir: str) -> DataFrame:
    return link.pubmed_wos_citations(works(spark, data_dir), records(spark, data_dir))


def cited_years(spark: SparkSession, data_dir: str) -> DataFrame:
    return link.cited_years(records(spark, data_dir))


def openalex_mag_enrich(spark: SparkSession, data_dir: str) -> DataFrame:
    return link.openalex_mag_enrich(works(spark, data_dir), read_table(spark, data_dir, "mag_papers"))


def openalex_wos_dois(spark: SparkSession, data_dir: str) -> DataFrame:
    return link.openalex_wos_dois(works(spark, data_dir), records(spark, data_dir))


def publication_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """One publication id across the three paper corpora, from shared identifiers."""
    identifiers = publications.record_identifiers(read_table(spark, data_dir, "mag_papers"), records(spark, data_dir), works(spark, data_dir))
    return publications.publication_clusters(identifiers)


def unified_citations(spark: SparkSession, data_dir: str) -> DataFrame:
    """One citation graph of all publications, and which corpora know each citation."""
    clusters = publication_clusters(spark, data_dir)
    return publications.unified_citations(clusters, read_table(spark, data_dir, "mag_references"), records(spark, data_dir), works(spark, data_dir))


def matched_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ids and years of the works that records with a PubMed id cite."""
    return link.matched_references(records(spark, data_dir))


def author_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Authors of the author dump and index names with a similar spelling."""
    return link.author_names(read_table(spark, data_dir, "openalex_authors"), records(spark, data_dir))
