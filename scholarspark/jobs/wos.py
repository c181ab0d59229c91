"""Citation-index jobs over a data folder holding ``wos_records.parquet``."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scholarspark.functions import first_by_tag
from scholarspark.operators import relational as rel
from scholarspark.operators import search, search_index
from scholarspark.plans import wos
from scholarspark.session import job_output_dir, read_table, table_path
from scholarspark.sources import readers, writers
from scholarspark.sources.schemas import WOS_RECORD_DDL

# Default parameters of the runnable jobs.
DEFAULT_ORGANIZATION = "%University%"
DEFAULT_TERMS = ("bel", "belbra")
DEFAULT_AUTHOR_QUERIES = ("Rinselvelost, Dreren", "Taix, Hemcor", "Lotas, Zota")
DEFAULT_SIMILARITY = 0.4
DEFAULT_REPORT_YEAR = 2010


def records(spark: SparkSession, data_dir: str) -> DataFrame:
    """The record table, read with the declared nested schema."""
    return spark.read.schema(WOS_RECORD_DDL).parquet(table_path(data_dir, "wos_records"))


def citation_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per paper, the years it was cited in, ascending with repeats."""
    return wos.citation_history(records(spark, data_dir))


def citation_edge_table(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Resolved citation edges, written as a headed tab-separated table and read back."""
    out = out or job_output_dir(spark, "wos_citation_edges", data_dir)
    writers.write_delimited(wos.citation_edges(records(spark, data_dir)), out, dialect="quote_as_needed")
    return readers.read_delimited(spark, out, "citing string, cited string", header=True, quote='"', multi_line=True)


def reference_edge_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every reference as an edge, resolved or not, with the cited year text."""
    return wos.reference_edges(records(spark, data_dir))


def sorted_citation_export(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Resolved citation edges written as headed tab-separated text in global
    (cited, citing) order: a range-partitioned sort, so part ``i`` holds keys below part
    ``i + 1`` and each part is sorted. Returned read back, in that order."""
    out = out or job_output_dir(spark, "wos_sorted_citations", data_dir)
    edges = rel.sort_edges(wos.citation_edges(records(spark, data_dir)), ["cited", "citing"])
    writers.write_delimited(edges, out, dialect="quote_as_needed")
    back = readers.read_delimited(spark, out, "citing string, cited string", header=True, quote='"', multi_line=True)
    return back.orderBy("cited", "citing")


def paper_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 46-column paper table."""
    return wos.papers(records(spark, data_dir))


def delimited_export(
    spark: SparkSession, data_dir: str, out: str | None = None, dialect: str = "quote_as_needed"
) -> DataFrame:
    """The paper table written as delimited text in a dialect, parsed back."""
    out = out or job_output_dir(spark, "wos_paper_table", data_dir)
    table = wos.papers(records(spark, data_dir))
    writers.write_delimited(table, out, dialect=dialect, sep="\t")
    schema = ", ".join(f"`{f.name}` string" for f in table.schema.fields)
    quote = None if dialect == "never_quote" else '"'
    return readers.read_delimited(spark, out, schema, sep="\t", header=True, quote=quote, multi_line=quote is not None)


def compact_records(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Useful subtrees lifted to top-level columns, written as JSON lines and read back."""
    out = out or job_output_dir(spark, "wos_compact", data_dir)
    compacted = wos.compact(records(spark, data_dir))
    writers.write_json(compacted, out)
    return spark.read.schema(compacted.schema).json(out)


def tagged_fields(spark: SparkSession, data_dir: str, categories: bool = True) -> DataFrame:
    """Two-letter field-tag table (21 columns with keywords and categories)."""
    return wos.tagged_fields(records(spark, data_dir), categories_too=categories)


def institution_report(
    spark: SparkSession, data_dir: str, year: int = DEFAULT_REPORT_YEAR, pattern: str = DEFAULT_ORGANIZATION
) -> DataFrame:
    """One institution's papers for one year."""
    return wos.institution_report(records(spark, data_dir), year, pattern)


def yearly_tables(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Author-detail table written as one tab-separated folder per year, read back."""
    out = out or job_output_dir(spark, "wos_yearly", data_dir)
    table = wos.yearly_table(records(spark, data_dir))
    writers.write_partitioned(
        table.withColumn("pub_year", F.col("year")), out, by="pub_year", fmt="parquet"
    )
    return spark.read.parquet(out).drop("pub_year")


def editions_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    return wos.editions(records(spark, data_dir))


def contributor_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    return wos.contributor_lists(records(spark, data_dir))


def papers_by_organization(
    spark: SparkSession, data_dir: str, pattern: str = DEFAULT_ORGANIZATION, year: int | None = None
) -> DataFrame:
    return wos.papers_by_organization(records(spark, data_dir), pattern, year)


def _search_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    return wos.unique_records(
        records(spark, data_dir),
        {
            "title": first_by_tag(wos.TITLES, "item", "_type", "_VALUE"),
            "abstract": F.array_join(F.col(wos.ABSTRACT_PARAGRAPHS), " "),
            "journal": first_by_tag(wos.TITLES, "source", "_type", "_VALUE"),
        },
    )


def token_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token postings over title, abstract and journal title."""
    fields = _search_fields(spark, data_dir)
    return search.token_postings(fields, "UID", {"title": "title", "abstract": "abstract", "journal": "journal"})


def keyword_search(spark: SparkSession, data_dir: str, terms: Sequence[str] = DEFAULT_TERMS) -> DataFrame:
    """Records holding all the terms in title, abstract or journal title."""
    postings = token_postings(spark, data_dir)
    return search.search_tokens(postings, search.term_table(spark, terms), "UID")


def author_fuzzy_search(
    spark: SparkSession,
    data_dir: str,
    queries: Sequence[str] = DEFAULT_AUTHOR_QUERIES,
    threshold: float = DEFAULT_SIMILARITY,
) -> DataFrame:
    """Records with an author name similar to a query name."""
    uniq = wos.unique_records(records(spark, data_dir), {"names": wos.NAMES})
    names = uniq.select("UID", F.explode("names.full_name").alias("full_name"))
    postings = search.trigram_postings(names, "UID", "full_name")
    q = spark.createDataFrame([(x,) for x in queries], "query string")
    return search.search_similar(postings, q, threshold, "UID").withColumnRenamed("name", "full_name")


def categories(spark: SparkSession, data_dir: str) -> DataFrame:
    return wos.categories(records(spark, data_dir))


def export_by_year(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Record summaries written as one folder per year in one pass, read back."""
    out = out or job_output_dir(spark, "wos_by_year", data_dir)
    summaries = wos.record_summaries(records(spark, data_dir))
    writers.write_partitioned(summaries, out, by="year")
    return spark.read.parquet(out).select("UID", F.col("year").cast("bigint"), "title")


def abstract_text(spark: SparkSession, data_dir: str) -> DataFrame:
    return wos.abstract_text(records(spark, data_dir))


def open_access(spark: SparkSession, data_dir: str) -> DataFrame:
    return wos.open_access(records(spark, data_dir))


def author_name_list(spark: SparkSession, data_dir: str) -> DataFrame:
    return wos.author_name_lists(records(spark, data_dir))


def record_identifiers(spark: SparkSession, data_dir: str) -> DataFrame:
    return wos.identifiers(records(spark, data_dir))


def duplicate_uids(spark: SparkSession, data_dir: str) -> DataFrame:
    return wos.duplicate_uids(records(spark, data_dir))


def singleton_uids(spark: SparkSession, data_dir: str) -> DataFrame:
    return wos.singleton_uids(records(spark, data_dir))


def year_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return wos.year_counts(records(spark, data_dir))


def doctype_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return wos.doctype_counts(records(spark, data_dir))


def identifier_type_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return wos.identifier_type_counts(records(spark, data_dir))


def long_abstracts(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Abstracts too long for an index term, set aside; kept and excluded are written."""
    out = out or job_output_dir(spark, "wos_abstract_split", data_dir)
    kept, excluded = wos.split_long_abstracts(records(spark, data_dir))
    writers.write_parquet(kept, f"{out}/kept")
    writers.write_parquet(excluded, f"{out}/excluded")
    return spark.read.parquet(f"{out}/excluded").select("UID", "bytes", "chars")


def reprint_author_position(spark: SparkSession, data_dir: str) -> DataFrame:
    return wos.reprint_author_position(records(spark, data_dir))


def page_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    return wos.page_ranges(records(spark, data_dir))


def stage_unique_records(
    spark: SparkSession, data_dir: str, table: str = "wos_unique_records", buckets: int = 64
) -> DataFrame:
    """Stage one row per UID as a table bucketed by UID, for facet jobs to reuse."""
    return wos.stage_unique_records(records(spark, data_dir), table, buckets)


def times_cited(spark: SparkSession, data_dir: str) -> DataFrame:
    return wos.times_cited(records(spark, data_dir))


def ranked_search(spark: SparkSession, data_dir: str, k: int = 20, out: str | None = None) -> DataFrame:
    """The ``k`` best records for every field of study, from a stored text index. Records of
    the latest year are added to the index as a delivery of their own."""
    out = out or job_output_dir(spark, "wos_text_index", data_dir)
    fields = _search_fields(spark, data_dir)
    years = records(spark, data_dir).select("UID", f"{wos.PUB}._pubyear")
    latest = years.agg(F.max("_pubyear").alias("latest"))
    newest = years.join(F.broadcast(latest), F.col("_pubyear") == F.col("latest")).select("UID").distinct()
    texts = fields.select(F.col("UID").alias("id"), F.concat_ws(" ", "title", "abstract", "journal").alias("text"))
    earlier = texts.join(newest.withColumnRenamed("UID", "id"), "id", "left_anti")
    search_index.add_delivery(earlier, out, "earlier")
    search_index.add_delivery(texts, out, "latest")
    queries = read_table(spark, data_dir, "mag_fields").select(F.col("field_of_study_id").alias("query_id"), F.col("normalized_name").alias("text"))
    best = search_index.search_ranked(queries, out, k)
    named = best.join(queries, "query_id")
    return named.select(F.col("query_id").alias("field_of_study_id"), F.col("text").alias("query"), "rank", F.col("id").alias("UID"), "score")


def related_papers(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every cited paper, the ten that are most often cited together with it."""
    return wos.related_papers(records(spark, data_dir))
