"""Academic-graph jobs over a data folder holding the ``mag_*`` tables.

Seeds of multi-hop traversals default to the most-cited papers of the reference table
(computed by Spark from the data, never collected); one-hop lookups default to every
paper, so they run over the whole tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scholarspark.functions import trim_unicode
from scholarspark.operators import graph
from scholarspark.operators import graph_mapping as graph_mapping_ops
from scholarspark.plans import impact, mag
from scholarspark.session import job_output_dir, read_table, reliable_checkpoint
from scholarspark.sources import graph_import, readers, writers
from scholarspark.sources.schemas import MAG_PAPERS_2021

TABLES = (
    "mag_papers",
    "mag_paper_authors",
    "mag_references",
    "mag_paper_fields",
    "mag_fields",
    "mag_field_children",
)

# Default parameters of the runnable jobs.
DEFAULT_SEEDS = 3  # most-cited papers used as traversal seeds
DEFAULT_DIRECTION = "in"
DEFAULT_K = 4
DEFAULT_REACH = (1, 3)
DEFAULT_WALK_K = 3
DEFAULT_PATHS = ("out", 1, 4)
DEFAULT_TOP_N = 20
DEFAULT_TOP_FIELDS = 3
DEFAULT_TITLE_PATTERN = "%belbra%"
DEFAULT_HIERARCHY_ROOT = "computer science"
DEFAULT_SUBSET_FIELD = "data processing"
DEFAULT_MEASURE = "paper_count"


def tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """The academic-graph tables of a data folder by name."""
    return {t: read_table(spark, data_dir, t) for t in TABLES}


def _t(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_table(spark, data_dir, name)


def _seeds(spark: SparkSession, data_dir: str) -> DataFrame:
    return mag.most_cited_seeds(_t(spark, data_dir, "mag_references"), DEFAULT_SEEDS)


def _all_papers(spark: SparkSession, data_dir: str) -> DataFrame:
    return _t(spark, data_dir, "mag_papers").select(F.col("paper_id").alias("seed"))


def most_cited_papers(spark: SparkSession, data_dir: str, n: int = DEFAULT_TOP_N) -> DataFrame:
    return mag.most_cited(_t(spark, data_dir, "mag_references"), _t(spark, data_dir, "mag_papers"), n)


def title_control_strip(spark: SparkSession, data_dir: str) -> DataFrame:
    return mag.title_control_strip(_t(spark, data_dir, "mag_papers"))


def citation_bfs_levels(
    spark: SparkSession, data_dir: str, direction: str = DEFAULT_DIRECTION, k: int = DEFAULT_K
) -> DataFrame:
    """Papers first reached at hop 1..k from the most-cited papers (shortest-path levels)."""
    edges = mag.citation_edges(_t(spark, data_dir, "mag_references"))
    return graph.bfs_levels(edges, _seeds(spark, data_dir), direction, k, "paper_id")


def reachable_papers(
    spark: SparkSession, data_dir: str, direction: str = DEFAULT_DIRECTION, lo: int = DEFAULT_REACH[0], hi: int = DEFAULT_REACH[1]
) -> DataFrame:
    """Distinct ends of citation walks of lo..hi hops from the most-cited papers."""
    edges = mag.citation_edges(_t(spark, data_dir, "mag_references"))
    return graph.reachable(edges, _seeds(spark, data_dir), direction, lo, hi, "paper_id")


def walk_counts(
    spark: SparkSession, data_dir: str, direction: str = DEFAULT_DIRECTION, k: int = DEFAULT_WALK_K
) -> DataFrame:
    """Number of k-hop citation walks from each most-cited paper to each paper."""
    edges = mag.citation_edges(_t(spark, data_dir, "mag_references"))
    return graph.walk_counts(edges, _seeds(spark, data_dir), direction, k, "paper_id")


def citation_paths(
    spark: SparkSession,
    data_dir: str,
    direction: str = DEFAULT_PATHS[0],
    lo: int = DEFAULT_PATHS[1],
    hi: int = DEFAULT_PATHS[2],
) -> DataFrame:
    """Every edge-unique citation path of lo..hi hops from the most-cited papers."""
    edges = mag.citation_edges(_t(spark, data_dir, "mag_references"))
    return graph.paths(edges, _seeds(spark, data_dir), direction, lo, hi)


def paper_citers(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every paper, its distinct citers and the reference rows behind each."""
    return mag.paper_citers(_t(spark, data_dir, "mag_references"), _all_papers(spark, data_dir))


def paper_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every paper, the distinct papers it cites and the rows behind each."""
    return mag.paper_references(_t(spark, data_dir, "mag_references"), _all_papers(spark, data_dir))


def authors_of_papers(spark: SparkSession, data_dir: str) -> DataFrame:
    return mag.authors_of_papers(_t(spark, data_dir, "mag_paper_authors"), _all_papers(spark, data_dir))


def paper_by_title(spark: SparkSession, data_dir: str) -> DataFrame:
    """Papers looked up by exact normalized title. The queries are the dump's original
    titles, trimmed and lower-cased, so the result pairs each original title with every
    paper carrying that normalized title (repeated titles show as several papers)."""
    papers = _t(spark, data_dir, "mag_papers")
    queries = papers.select(F.lower(trim_unicode(F.col("original_title"))).alias("query"))
    return mag.papers_by_title(papers, queries)


def authors_by_title(spark: SparkSession, data_dir: str, pattern: str = DEFAULT_TITLE_PATTERN) -> DataFrame:
    return mag.authors_by_title(_t(spark, data_dir, "mag_papers"), _t(spark, data_dir, "mag_paper_authors"), pattern)


def fields_of_journal(spark: SparkSession, data_dir: str) -> DataFrame:
    papers = _t(spark, data_dir, "mag_papers")
    journals = papers.select("journal_id").where(F.col("journal_id").isNotNull())
    return mag.fields_of_journal(papers, _t(spark, data_dir, "mag_paper_fields"), journals)


def citers_of_field(spark: SparkSession, data_dir: str) -> DataFrame:
    fields = _t(spark, data_dir, "mag_fields").select("field_of_study_id")
    return mag.citers_of_field(_t(spark, data_dir, "mag_paper_fields"), _t(spark, data_dir, "mag_references"), fields)


def field_descendants(spark: SparkSession, data_dir: str, name: str = DEFAULT_HIERARCHY_ROOT) -> DataFrame:
    return mag.field_descendants(_t(spark, data_dir, "mag_fields"), _t(spark, data_dir, "mag_field_children"), name)


def field_subtree_total(
    spark: SparkSession, data_dir: str, name: str = DEFAULT_HIERARCHY_ROOT, measure: str = DEFAULT_MEASURE
) -> DataFrame:
    return mag.field_subtree_total(
        _t(spark, data_dir, "mag_fields"), _t(spark, data_dir, "mag_field_children"), name, measure
    )


def field_tree_citers(spark: SparkSession, data_dir: str, name: str = DEFAULT_HIERARCHY_ROOT) -> DataFrame:
    return mag.field_tree_citers(
        _t(spark, data_dir, "mag_fields"),
        _t(spark, data_dir, "mag_field_children"),
        _t(spark, data_dir, "mag_paper_fields"),
        _t(spark, data_dir, "mag_references"),
        name,
    )


def subset_corpus(
    spark: SparkSession, data_dir: str, name: str = DEFAULT_SUBSET_FIELD, out: str | None = None
) -> DataFrame:
    """Cut the sub-corpus, write each reduced table as Parquet, return the id manifest."""
    out = out or job_output_dir(spark, "mag_subset", data_dir)
    parts = mag.subset_corpus(tables(spark, data_dir), name)
    for part, df in parts.items():
        writers.write_parquet(df, f"{out}/{part}")
    written = {part: spark.read.parquet(f"{out}/{part}") for part in parts}
    return mag.subset_manifest(written)


def subset_bfs_levels(
    spark: SparkSession,
    data_dir: str,
    name: str = DEFAULT_SUBSET_FIELD,
    direction: str = DEFAULT_DIRECTION,
    k: int = DEFAULT_K,
) -> DataFrame:
    """The benchmark flow: cut a field's sub-corpus, then BFS levels inside it.

    Seeds are the sub-corpus's most-cited papers.
    """
    parts = mag.subset_corpus(tables(spark, data_dir), name)
    # The cut references are read once per hop; store them once instead of redoing
    # the semi-join chain each time.
    refs = reliable_checkpoint(parts["references"].select("paper_id", "paper_reference_id"))
    seeds = mag.most_cited_seeds(refs, DEFAULT_SEEDS)
    return graph.bfs_levels(mag.citation_edges(refs), seeds, direction, k, "paper_id")


def paper_table(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Typed paper vertices, also written as a headed tab-separated table."""
    out = out or job_output_dir(spark, "mag_papers", data_dir)
    table = mag.paper_table(_t(spark, data_dir, "mag_papers"), MAG_PAPERS_2021)
    writers.write_delimited(table, out, dialect="quote_as_needed", sep="\t")
    return table


def field_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return mag.field_table(_t(spark, data_dir, "mag_fields"))


def edge_tables(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Edge tables written one headed table per label, read back as one labelled table."""
    out = out or job_output_dir(spark, "mag_edges", data_dir)
    per_label = mag.edge_tables(tables(spark, data_dir))
    for label, df in per_label.items():
        writers.write_delimited(df, f"{out}/{label}", dialect="quote_as_needed", sep="\t")
    parts = [
        readers.read_delimited(spark, f"{out}/{label}", "src bigint, dst bigint, weight float", header=True, quote='"')
        .select(F.lit(label).alias("label"), "src", "dst", "weight")
        for label in per_label
    ]
    result = parts[0]
    for p in parts[1:]:
        result = result.unionByName(p)
    return result


def vertex_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return mag.vertex_counts(tables(spark, data_dir))


def edge_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return mag.edge_counts(tables(spark, data_dir))


def namespaced_vertices(spark: SparkSession, data_dir: str) -> DataFrame:
    return mag.namespaced_vertices(tables(spark, data_dir))


def top_fields_per_paper(spark: SparkSession, data_dir: str, k: int = DEFAULT_TOP_FIELDS) -> DataFrame:
    return mag.top_fields_per_paper(_t(spark, data_dir, "mag_paper_fields"), k)


def paper_author_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    return mag.paper_author_lists(_t(spark, data_dir, "mag_papers"), _t(spark, data_dir, "mag_paper_authors"))


def multiplicity_check(spark: SparkSession, data_dir: str) -> DataFrame:
    return mag.multiplicity_check(_t(spark, data_dir, "mag_papers"), _t(spark, data_dir, "mag_paper_authors"))


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Null and non-null counts per column of the paper dump."""
    return mag.null_profile(_t(spark, data_dir, "mag_papers"))


def stray_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    return mag.stray_quotes(_t(spark, data_dir, "mag_papers"))


def page_format_check(spark: SparkSession, data_dir: str) -> DataFrame:
    return mag.page_format_check(_t(spark, data_dir, "mag_papers"))


def year_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Papers per (year, document type)."""
    return mag.year_counts(_t(spark, data_dir, "mag_papers"))


def graph_mapping(spark: SparkSession, data_dir: str) -> DataFrame:
    """The typed vertices and edges of the declarative mapping, as one table (kind, label,
    id, target, properties)."""
    return graph_mapping_ops.graph_rows(*mag.mapped_graph(tables(spark, data_dir)))


def graph_import_files(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """The mapped graph written in bulk-import layout; the manifest is read back from
    the files (kind, label, header, rows)."""
    out = out or job_output_dir(spark, "mag_import", data_dir)
    vertices, edges = mag.mapped_graph(tables(spark, data_dir))
    ends = {e.label: (e.src_label, e.dst_label) for e in mag.MAG_EDGE_SPECS}
    paths = graph_import.write_graph_import(
        vertices, {label: (df, *ends[label]) for label, df in edges.items()}, out
    )
    return graph_import.import_manifest(spark, paths)


def extended_graph(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Older-layout export with prefixed ids, written as Parquet per table and read back as
    one table (kind, label, id, target, properties)."""
    out = out or job_output_dir(spark, "mag_extended", data_dir)
    vertices, edges = mag.extended_graph(tables(spark, data_dir))
    for kind, group in (("vertices", vertices), ("edges", edges)):
        for label, df in group.items():
            writers.write_parquet(df, f"{out}/{kind}/{label}")
    back_v = {label: spark.read.parquet(f"{out}/vertices/{label}") for label in vertices}
    back_e = {label: spark.read.parquet(f"{out}/edges/{label}") for label in edges}
    return graph_mapping_ops.graph_rows(back_v, back_e)


def citation_year_lags(spark: SparkSession, data_dir: str) -> DataFrame:
    return mag.citation_year_lags(_t(spark, data_dir, "mag_references"), _t(spark, data_dir, "mag_papers"))


def author_productivity(spark: SparkSession, data_dir: str) -> DataFrame:
    return mag.author_productivity(_t(spark, data_dir, "mag_paper_authors"), _t(spark, data_dir, "mag_papers"))


def paper_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Papers ranked by the rank of the papers citing them; the ranks add up to 1."""
    return impact.paper_pagerank(_t(spark, data_dir, "mag_papers"), _t(spark, data_dir, "mag_references"))


def journal_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two-year impact factor of every journal for every year."""
    return impact.journal_impact(_t(spark, data_dir, "mag_papers"), _t(spark, data_dir, "mag_references"))


def affiliation_collaboration(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many papers each two affiliations share."""
    return impact.affiliation_collaboration(_t(spark, data_dir, "mag_paper_authors"))


def affiliation_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Citations of each affiliation's papers, relative to papers of the same field and year."""
    return impact.affiliation_impact(*[_t(spark, data_dir, t) for t in ("mag_papers", "mag_references", "mag_paper_fields", "mag_paper_authors")])
