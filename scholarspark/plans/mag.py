"""Academic-graph (MAG) jobs: typed vertex tables, edge tables, lookups and traversals.

The dump's tables are papers, authorships (paper-author-affiliation rows), references,
paper-field links, fields of study and the field hierarchy. Edges are derived from
foreign keys and stored once; traversals choose their direction per hop.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from scholarspark.functions import strip_control_chars
from scholarspark.functions.text import trim_unicode
from scholarspark.operators import graph
from scholarspark.operators import relational as rel
from scholarspark.operators.graph_mapping import EdgeSpec, VertexSpec, build_graph
from scholarspark.sources import readers
from scholarspark.sources.schemas import LAYOUTS, MAG_FIELDS_2021, MAG_PAPERS_2021, Layout

# Vertex labels and the id column of the table each comes from.
VERTEX_LABELS = (
    "paper",
    "author",
    "affiliation",
    "journal",
    "conference_instance",
    "conference_series",
    "field",
)

EDGE_LABELS = (
    "author_of",
    "affiliated_with",
    "published_in",
    "presented_at",
    "instance_of",
    "belongs_to",
    "child_of",
    "references",
)

PREFIXES = {
    "paper": "p:",
    "author": "au:",
    "affiliation": "af:",
    "journal": "j:",
    "field": "f:",
    "conference_series": "cs:",
    "conference_instance": "ci:",
}


# ---------------------------------------------------------------------------------
# Typed tables
# ---------------------------------------------------------------------------------


def paper_table(papers: DataFrame, layout: Layout = MAG_PAPERS_2021) -> DataFrame:
    """Typed, cleaned paper vertices, columns mapped by position through ``layout``."""
    return rel.apply_layout(papers, layout)


def field_table(fields: DataFrame, layout: Layout = MAG_FIELDS_2021) -> DataFrame:
    """Typed, cleaned field-of-study vertices."""
    return rel.apply_layout(fields, layout)


def entity_table(raw: DataFrame, label: str, version: str = "2021") -> DataFrame:
    """Typed, cleaned vertex table of one entity file (Authors, Affiliations, Journals,
    ConferenceSeries, ConferenceInstances, FieldsOfStudy, Papers) by its layout."""
    return rel.apply_layout(raw, LAYOUTS[(label, version)])


def read_entity_file(spark: SparkSession, path: str, label: str, version: str = "2021") -> DataFrame:
    """Read a headerless, unquoted TSV entity file and type it by its layout."""
    layout = LAYOUTS[(label, version)]
    schema = ", ".join(f"`c{i}` string" for i in range(len(layout.columns)))
    raw = readers.read_delimited(spark, path, schema, sep="\t", header=False, quote=None, mode="PERMISSIVE")
    return entity_table(raw, label, version)


def title_control_strip(papers: DataFrame) -> DataFrame:
    """Original titles with Unicode control characters deleted, and whether that changed."""
    stripped = strip_control_chars("original_title")
    return papers.select(
        "paper_id",
        stripped.alias("original_title"),
        F.coalesce(stripped != F.col("original_title"), F.lit(False)).alias("changed"),
    )


# ---------------------------------------------------------------------------------
# Vertices and edges
# ---------------------------------------------------------------------------------


def vertex_ids(tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """Distinct ids per vertex label, each as a one-column ``id`` table."""
    papers, authorships, fields = tables["mag_papers"], tables["mag_paper_authors"], tables["mag_fields"]

    def ids(df: DataFrame, col: str) -> DataFrame:
        return df.select(F.col(col).alias("id")).where(F.col("id").isNotNull()).distinct()

    return {
        "paper": ids(papers, "paper_id"),
        "author": ids(authorships, "author_id"),
        "affiliation": ids(authorships, "affiliation_id"),
        "journal": ids(papers, "journal_id"),
        "conference_instance": ids(papers, "conference_instance_id"),
        "conference_series": ids(papers, "conference_series_id"),
        "field": ids(fields, "field_of_study_id"),
    }


def vertex_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Vertices per label and in total."""
    return graph.label_counts(vertex_ids(tables), "vertices")


def namespaced_vertices(tables: Mapping[str, DataFrame]) -> DataFrame:
    """One vertex table across labels with label-prefixed text ids."""
    parts = [
        df.select(F.concat(F.lit(PREFIXES[label]), F.col("id").cast("string")).alias("id"), F.lit(label).alias("label"))
        for label, df in vertex_ids(tables).items()
    ]
    return rel.union_tables(parts)


def edge_tables(tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """The edge tables per label: ``(src, dst, weight)``; null ends dropped, repeats kept.

    ``instance_of`` holds distinct (instance, series) pairs; only ``belongs_to`` has a
    weight (the field score).
    """
    papers = tables["mag_papers"]
    authorships = tables["mag_paper_authors"]
    paper_fields = tables["mag_paper_fields"]
    children = tables["mag_field_children"]
    references = tables["mag_references"]
    no_weight = {"weight": F.lit(None).cast("float")}
    return {
        "author_of": rel.edges_from_columns(authorships, "author_id", "paper_id", no_weight),
        "affiliated_with": rel.edges_from_columns(authorships, "author_id", "affiliation_id", no_weight),
        "published_in": rel.edges_from_columns(papers, "paper_id", "journal_id", no_weight),
        "presented_at": rel.edges_from_columns(papers, "paper_id", "conference_instance_id", no_weight),
        "instance_of": rel.edges_from_columns(
            papers, "conference_instance_id", "conference_series_id", no_weight
        ).distinct(),
        "belongs_to": rel.edges_from_columns(
            paper_fields, "paper_id", "field_of_study_id", {"weight": F.col("score").cast("float")}
        ),
        "child_of": rel.edges_from_columns(children, "child_field_of_study_id", "field_of_study_id", no_weight),
        "references": rel.edges_from_columns(references, "paper_id", "paper_reference_id", no_weight),
    }


def labelled_edges(tables: Mapping[str, DataFrame]) -> DataFrame:
    """All edge tables stacked as ``(label, src, dst, weight)``."""
    parts = [
        df.select(F.lit(label).alias("label"), "src", "dst", "weight")
        for label, df in edge_tables(tables).items()
    ]
    return rel.union_tables(parts)


def edge_counts(tables: Mapping[str, DataFrame], both_ends: bool = False) -> DataFrame:
    """Edges per label and in total, each edge counted once (twice with ``both_ends``)."""
    counts = graph.label_counts(edge_tables(tables), "edges")
    if both_ends:
        return counts.select("label", (F.col("edges") * 2).alias("edges"))
    return counts


def citation_edges(references: DataFrame) -> DataFrame:
    """References as ``(src, dst)`` = (citing, cited)."""
    return references.select(F.col("paper_id").alias("src"), F.col("paper_reference_id").alias("dst"))


# ---------------------------------------------------------------------------------
# Aggregates and checks
# ---------------------------------------------------------------------------------


def most_cited(references: DataFrame, papers: DataFrame, n: int) -> DataFrame:
    """The ``n`` papers cited by the most reference rows, with 1-based rank.

    Counting is an aggregate with partial counts per task, so the paper cited by a large
    share of all rows costs one row per task in the shuffle. Ties order by paper id.
    """
    counts = references.groupBy(F.col("paper_reference_id").alias("paper_id")).agg(
        F.count(F.lit(1)).alias("citations")
    )
    top = rel.first_n(counts, n, [F.col("citations").desc(), F.col("paper_id").asc()])
    ranked = top.join(papers.select("paper_id", "year"), on="paper_id", how="left")
    return ranked.select(
        "paper_id",
        "citations",
        "year",
        # A window over the n kept rows only, so one partition is fine here.
        F.row_number().over(Window.orderBy(F.col("citations").desc(), F.col("paper_id").asc())).cast("int").alias("rank"),
    )


def most_cited_seeds(references: DataFrame, n: int) -> DataFrame:
    """The ids of the ``n`` most-cited papers (ties by id), as a one-column ``seed`` table."""
    counts = references.groupBy(F.col("paper_reference_id").alias("seed")).agg(F.count(F.lit(1)).alias("c"))
    return rel.first_n(counts, n, [F.col("c").desc(), F.col("seed").asc()]).select("seed")


def year_counts(papers: DataFrame) -> DataFrame:
    return rel.value_counts(papers, "year", "doc_type", name="papers")


def null_profile(papers: DataFrame) -> DataFrame:
    return rel.profile_nulls(papers)


def stray_quotes(papers: DataFrame) -> DataFrame:
    """(paper_id, column) for each text value starting or ending with ``"``."""
    text_cols = [f.name for f in papers.schema.fields if f.dataType.simpleString() == "string"]
    flagged = F.filter(
        F.array(
            *[
                F.when(F.startswith(F.col(c), F.lit('"')) | F.endswith(F.col(c), F.lit('"')), F.lit(c))
                for c in text_cols
            ]
        ),
        lambda x: x.isNotNull(),
    )
    return papers.select("paper_id", F.explode(flagged).alias("column_name"))


def page_format_check(papers: DataFrame) -> DataFrame:
    """Rows whose page values are present but not plain ASCII digits."""

    def bad(c: str) -> Column:
        return F.coalesce(~F.regexp_like(F.col(c), F.lit(r"^[0-9]+\z")), F.lit(False))

    flagged = papers.select(
        "paper_id", "first_page", "last_page", bad("first_page").alias("first_bad"), bad("last_page").alias("last_bad")
    )
    return flagged.where(F.col("first_bad") | F.col("last_bad"))


def multiplicity_check(papers: DataFrame, authorships: DataFrame) -> DataFrame:
    """Sources with more than one target on a many-to-one edge label."""
    published = graph.multiplicity_violations(papers, ["paper_id"], "journal_id").select(
        F.lit("published_in").alias("check"),
        F.col("paper_id").alias("src"),
        F.lit(None).cast("int").alias("slot"),
        "targets",
    )
    slots = graph.multiplicity_violations(authorships, ["paper_id", "author_sequence_number"], "author_id").select(
        F.lit("author_slot").alias("check"),
        F.col("paper_id").alias("src"),
        F.col("author_sequence_number").cast("int").alias("slot"),
        "targets",
    )
    return published.unionByName(slots)


def paper_author_lists(papers: DataFrame, authorships: DataFrame) -> DataFrame:
    """Per paper, its authorship names ordered by sequence, name and author id."""
    folded = authorships.groupBy("paper_id").agg(
        F.array_sort(
            F.collect_list(F.struct("author_sequence_number", "original_author", "author_id"))
        ).alias("_rows")
    )
    text = F.array_join(F.transform(F.col("_rows"), lambda r: r["original_author"]), "|")
    lists = folded.select("paper_id", text.alias("authors"), F.size("_rows").cast("long").alias("n_rows"))
    return (
        papers.select("paper_id")
        .join(lists, on="paper_id", how="left")
        .select(
            "paper_id",
            F.coalesce(F.col("authors"), F.lit("")).alias("authors"),
            F.coalesce(F.col("n_rows"), F.lit(0)).cast("long").alias("n_rows"),
        )
    )


# ---------------------------------------------------------------------------------
# Lookups and join chains
# ---------------------------------------------------------------------------------


def papers_by_title(papers: DataFrame, queries: DataFrame) -> DataFrame:
    """Papers whose ``paper_title`` equals a query exactly."""
    q = queries.select(F.col(queries.columns[0]).alias("query")).where(F.col("query").isNotNull()).distinct()
    return q.join(papers, q["query"] == papers["paper_title"], "inner").select("query", "paper_id", "year", "doi")


def paper_citers(references: DataFrame, seeds: DataFrame) -> DataFrame:
    return graph.neighbors(citation_edges(references), seeds, "in", "citer").select(
        "seed", "citer", F.col("edges").cast("long")
    )


def paper_references(references: DataFrame, seeds: DataFrame) -> DataFrame:
    return graph.neighbors(citation_edges(references), seeds, "out", "cited").select(
        "seed", "cited", F.col("edges").cast("long")
    )


def authors_of_papers(authorships: DataFrame, seeds: DataFrame) -> DataFrame:
    """Authors of each seed paper with the name as written (smallest text on conflict)."""
    s = graph.seeds_frame(seeds)
    rows = authorships.join(s, authorships["paper_id"] == s["seed"], "left_semi")
    return rows.groupBy(F.col("paper_id").alias("seed"), "author_id", "author_sequence_number").agg(
        F.min("original_author").alias("original_author")
    )


def authors_by_title(papers: DataFrame, authorships: DataFrame, pattern: str) -> DataFrame:
    """Authors of papers whose title matches a LIKE pattern, with their matching-paper count."""
    matching = papers.where(F.col("paper_title").like(pattern)).select("paper_id")
    pairs = authorships.join(matching, on="paper_id", how="left_semi").select("paper_id", "author_id").distinct()
    per_author = pairs.groupBy("author_id").agg(F.count(F.lit(1)).alias("papers"))
    return pairs.join(per_author, on="author_id", how="inner").select("paper_id", "author_id", "papers")


def fields_of_journal(papers: DataFrame, paper_fields: DataFrame, journals: DataFrame) -> DataFrame:
    """Journal -> papers -> fields: distinct papers and row pairs per (journal, field).

    Counted in two aggregates (rows per journal, field and paper; then papers and rows
    per journal and field), each with partial aggregation before its shuffle.
    """
    j = journals.select(F.col(journals.columns[0]).alias("journal_id")).distinct()
    jp = papers.select("paper_id", "journal_id").join(j, on="journal_id", how="left_semi")
    joined = jp.join(paper_fields.select("paper_id", "field_of_study_id"), on="paper_id", how="inner")
    per_paper = joined.groupBy("journal_id", "field_of_study_id", "paper_id").agg(F.count(F.lit(1)).alias("n"))
    return per_paper.groupBy("journal_id", "field_of_study_id").agg(
        F.count(F.lit(1)).alias("papers"), F.sum("n").cast("long").alias("paths")
    )


def citers_of_field(paper_fields: DataFrame, references: DataFrame, fields: DataFrame) -> DataFrame:
    """Field -> papers -> citing papers: distinct citers and paths per field (0 if none).

    Paths are counted without materializing them: each (field, paper) multiplicity is
    multiplied by the paper's citation-row count per citer, both from partial
    aggregates; the per-(field, citer) sums then give distinct citers as a plain count.
    """
    f = fields.select(F.col(fields.columns[0]).alias("field_of_study_id")).distinct()
    fp = paper_fields.select("paper_id", "field_of_study_id").join(f, on="field_of_study_id", how="left_semi")
    fp_counted = fp.groupBy("field_of_study_id", "paper_id").agg(F.count(F.lit(1)).alias("m"))
    cited = references.select(F.col("paper_reference_id").alias("paper_id"), F.col("paper_id").alias("citer"))
    per_citer = cited.groupBy("paper_id", "citer").agg(F.count(F.lit(1)).alias("r"))
    joined = rel.skew_safe_join(per_citer, fp_counted, "paper_id")
    per_field_citer = joined.groupBy("field_of_study_id", "citer").agg(F.sum(F.col("m") * F.col("r")).alias("p"))
    agg = per_field_citer.groupBy("field_of_study_id").agg(
        F.count(F.lit(1)).alias("citers"), F.sum("p").alias("paths")
    )
    return f.join(agg, on="field_of_study_id", how="left").select(
        "field_of_study_id",
        F.coalesce(F.col("citers"), F.lit(0)).cast("long").alias("citers"),
        F.coalesce(F.col("paths"), F.lit(0)).cast("long").alias("paths"),
    )


def top_fields_per_paper(paper_fields: DataFrame, k: int) -> DataFrame:
    """The ``k`` highest-scoring fields per paper (a field's best score counts)."""
    best = paper_fields.groupBy("paper_id", "field_of_study_id").agg(F.max("score").alias("score"))
    return rel.top_neighbors(best, k, "score", vertex="paper_id", other="field_of_study_id").select(
        "paper_id", "field_of_study_id", F.col("score").cast("float"), F.col("rank").cast("int")
    )


# ---------------------------------------------------------------------------------
# Field hierarchy
# ---------------------------------------------------------------------------------


def fold_name(c: Column) -> Column:
    """Trimmed (Unicode white space included) and lower-cased name."""
    return F.lower(trim_unicode(c))


def roots_by_name(fields: DataFrame, name: str) -> DataFrame:
    """Fields whose trimmed, lower-cased normalized name equals the trimmed, lower-cased name."""
    wanted = name.strip().lower()
    return fields.where(fold_name(F.col("normalized_name")) == F.lit(wanted)).select(
        F.col("field_of_study_id").alias("seed")
    )


def field_descendants(fields: DataFrame, children: DataFrame, name: str) -> DataFrame:
    """A named field and everything below it: ``(root_id, field_of_study_id, depth)``."""
    roots = roots_by_name(fields, name)
    tree = graph.descendants(children, roots, "field_of_study_id", "child_field_of_study_id")
    return tree.select(
        F.col("root").alias("root_id"), F.col("vertex").alias("field_of_study_id"), "depth"
    )


def field_subtree_total(fields: DataFrame, children: DataFrame, name: str, measure: str) -> DataFrame:
    """Per root: fields in the subtree and the sum of ``measure`` over them."""
    tree = field_descendants(fields, children, name).select(
        F.col("root_id").alias("root"), F.col("field_of_study_id").alias("vertex")
    )
    totals = graph.subtree_total(fields, tree, "field_of_study_id", measure)
    return totals.select(F.col("root").alias("root_id"), F.col("fields").cast("long"), "total")


def field_tree_citers(
    fields: DataFrame, children: DataFrame, paper_fields: DataFrame, references: DataFrame, name: str
) -> DataFrame:
    """Per root: subtree fields, subtree papers, distinct citers and citation rows."""
    tree = field_descendants(fields, children, name).select("root_id", "field_of_study_id")
    papers = (
        tree.join(paper_fields.select("field_of_study_id", "paper_id"), on="field_of_study_id", how="inner")
        .select("root_id", "paper_id")
        .distinct()
    )
    cites = references.groupBy(F.col("paper_reference_id").alias("paper_id"), F.col("paper_id").alias("citer")).agg(
        F.count(F.lit(1)).alias("r")
    )
    per_citer = rel.skew_safe_join(cites, papers, "paper_id").groupBy("root_id", "citer").agg(F.sum("r").alias("r"))
    citing = per_citer.groupBy("root_id").agg(F.count(F.lit(1)).alias("citers"), F.sum("r").alias("citations"))
    n_fields = tree.groupBy("root_id").agg(F.count_distinct("field_of_study_id").alias("fields"))
    n_papers = papers.groupBy("root_id").agg(F.count(F.lit(1)).alias("papers"))
    out = n_fields.join(n_papers, on="root_id", how="left").join(citing, on="root_id", how="left")
    return out.select(
        "root_id",
        F.col("fields").cast("long"),
        F.coalesce(F.col("papers"), F.lit(0)).cast("long").alias("papers"),
        F.coalesce(F.col("citers"), F.lit(0)).cast("long").alias("citers"),
        F.coalesce(F.col("citations"), F.lit(0)).cast("long").alias("citations"),
    )


# ---------------------------------------------------------------------------------
# Sub-corpus
# ---------------------------------------------------------------------------------


def subset_corpus(tables: Mapping[str, DataFrame], name: str) -> dict[str, DataFrame]:
    """Cut a consistent sub-corpus for one field, keeping foreign keys whole.

    Fields named ``name`` (trimmed, lower-cased; the column is compared as stored) ->
    their paper-field rows -> those papers -> authorships and references with both ends
    kept. The hierarchy table is copied whole. Every step is a semi-join against a
    distributed key set; no key set is collected.
    """
    wanted = name.strip().lower()
    fields = tables["mag_fields"].where(F.col("normalized_name") == F.lit(wanted))
    paper_fields = rel.filter_by_keys(tables["mag_paper_fields"], ["field_of_study_id"], fields, "field_of_study_id")
    papers = rel.filter_by_keys(tables["mag_papers"], ["paper_id"], paper_fields, "paper_id")
    authorships = rel.filter_by_keys(tables["mag_paper_authors"], ["paper_id"], papers, "paper_id")
    references = rel.filter_by_keys(
        tables["mag_references"], ["paper_id", "paper_reference_id"], papers, "paper_id"
    )
    return {
        "fields": fields,
        "paper_fields": paper_fields,
        "papers": papers,
        "authorships": authorships,
        "references": references,
        "field_children": tables["mag_field_children"],
        "journals": papers.select("journal_id").where(F.col("journal_id").isNotNull()).distinct(),
        "conference_series": papers.select("conference_series_id")
        .where(F.col("conference_series_id").isNotNull())
        .distinct(),
        "authors": authorships.select("author_id").where(F.col("author_id").isNotNull()).distinct(),
        "affiliations": authorships.select("affiliation_id").where(F.col("affiliation_id").isNotNull()).distinct(),
    }


# (part, first id column, second id column) of each sub-corpus table.
SUBSET_KEYS = {
    "fields": ("field_of_study_id", None),
    "paper_fields": ("paper_id", "field_of_study_id"),
    "papers": ("paper_id", None),
    "authorships": ("paper_id", "author_id"),
    "references": ("paper_id", "paper_reference_id"),
    "field_children": ("field_of_study_id", "child_field_of_study_id"),
    "journals": ("journal_id", None),
    "conference_series": ("conference_series_id", None),
    "authors": ("author_id", None),
    "affiliations": ("affiliation_id", None),
}


def subset_manifest(parts: Mapping[str, DataFrame]) -> DataFrame:
    """Stack sub-corpus tables as ``(part, id1, id2)`` rows."""
    frames = []
    for part, (k1, k2) in SUBSET_KEYS.items():
        df = parts[part]
        frames.append(
            df.select(
                F.lit(part).alias("part"),
                F.col(k1).cast("long").alias("id1"),
                (F.col(k2) if k2 else F.lit(None)).cast("long").alias("id2"),
            )
        )
    return rel.union_tables(frames)


# ---------------------------------------------------------------------------------
# Graph loading
# ---------------------------------------------------------------------------------

# The academic graph's label and property mapping (2021 layout), as data.
MAG_VERTEX_SPECS = (
    VertexSpec(
        "Paper",
        "mag_papers",
        "paper_id",
        {
            "rank": ("rank", "int"),
            "doi": ("doi", "string"),
            "docType": ("doc_type", "string"),
            "paperTitle": ("paper_title", "string"),
            "year": ("year", "int"),
            "date": ("date", "string"),
            "publisher": ("publisher", "string"),
            "referenceCount": ("reference_count", "bigint"),
            "citationCount": ("citation_count", "bigint"),
            "estimatedCitation": ("estimated_citation", "bigint"),
        },
    ),
    VertexSpec("Author", "mag_paper_authors", "author_id"),
    VertexSpec("Affiliation", "mag_paper_authors", "affiliation_id"),
    VertexSpec("Journal", "mag_papers", "journal_id"),
    VertexSpec("ConferenceInstance", "mag_papers", "conference_instance_id"),
    VertexSpec("ConferenceSeries", "mag_papers", "conference_series_id"),
    VertexSpec(
        "FieldOfStudy",
        "mag_fields",
        "field_of_study_id",
        {
            "normalizedName": ("normalized_name", "string"),
            "displayName": ("display_name", "string"),
            "level": ("level", "int"),
            "paperCount": ("paper_count", "bigint"),
            "citationCount": ("citation_count", "bigint"),
        },
    ),
)

MAG_EDGE_SPECS = (
    EdgeSpec("AuthorOf", "mag_paper_authors", "author_id", "paper_id", "Author", "Paper",
             {"sequence": ("author_sequence_number", "int")}),
    EdgeSpec("AffiliatedWith", "mag_paper_authors", "author_id", "affiliation_id", "Author", "Affiliation"),
    EdgeSpec("PublishedIn", "mag_papers", "paper_id", "journal_id", "Paper", "Journal", multiplicity="MANY2ONE"),
    EdgeSpec("PresentedAt", "mag_papers", "paper_id", "conference_instance_id", "Paper", "ConferenceInstance",
             multiplicity="MANY2ONE"),
    EdgeSpec("InstanceOf", "mag_papers", "conference_instance_id", "conference_series_id", "ConferenceInstance",
             "ConferenceSeries", multiplicity="MANY2ONE", distinct=True),
    EdgeSpec("BelongsTo", "mag_paper_fields", "paper_id", "field_of_study_id", "Paper", "FieldOfStudy",
             {"score": ("score", "float")}),
    EdgeSpec("ChildOf", "mag_field_children", "child_field_of_study_id", "field_of_study_id", "FieldOfStudy",
             "FieldOfStudy"),
    EdgeSpec("References", "mag_references", "paper_id", "paper_reference_id", "Paper", "Paper"),
)


def mapped_graph(tables: Mapping[str, DataFrame]) -> tuple[dict[str, DataFrame], dict[str, DataFrame]]:
    """Typed vertex and edge tables of the academic graph, from its declarative mapping."""
    return build_graph(tables, MAG_VERTEX_SPECS, MAG_EDGE_SPECS)


def extended_graph(tables: Mapping[str, DataFrame]) -> tuple[dict[str, DataFrame], dict[str, DataFrame]]:
    """Older-layout export: label-prefixed ids on every vertex and edge, papers carrying
    their ordered author-name list, and weighted field edges.

    Vertex ids get ``p:``, ``au:``, ``af:``, ``j:``, ``f:``, ``cs:``, ``ci:`` so one id
    space holds every label.
    """
    papers = tables["mag_papers"]
    listed = paper_author_lists(papers, tables["mag_paper_authors"]).select("paper_id", "authors")
    paper_v = papers.select("paper_id", "paper_title", "year", "doi").join(listed, on="paper_id", how="left")
    vertices = {
        "paper": paper_v.select(
            F.concat(F.lit(PREFIXES["paper"]), F.col("paper_id").cast("string")).alias("id"),
            "paper_title", "year", "doi", "authors",
        )
    }
    for label, df in vertex_ids(tables).items():
        if label == "paper":
            continue
        vertices[label] = df.select(F.concat(F.lit(PREFIXES[label]), F.col("id").cast("string")).alias("id"))
    ends = {
        "author_of": ("author", "paper"),
        "affiliated_with": ("author", "affiliation"),
        "published_in": ("paper", "journal"),
        "presented_at": ("paper", "conference_instance"),
        "instance_of": ("conference_instance", "conference_series"),
        "belongs_to": ("paper", "field"),
        "child_of": ("field", "field"),
        "references": ("paper", "paper"),
    }
    edges = {}
    for label, df in edge_tables(tables).items():
        s, d = ends[label]
        edges[label] = df.select(
            F.concat(F.lit(PREFIXES[s]), F.col("src").cast("string")).alias("src"),
            F.concat(F.lit(PREFIXES[d]), F.col("dst").cast("string")).alias("dst"),
            "weight",
        )
    return vertices, edges


# ---------------------------------------------------------------------------------
# Bibliometric summaries
# ---------------------------------------------------------------------------------


def citation_year_lags(references: DataFrame, papers: DataFrame) -> DataFrame:
    """Reference rows per (citing year, lag), lag = citing year - cited year.

    Both ends must be known papers with a year. The references are first counted per
    (citing, cited) pair, so repeated rows cost nothing extra, then joined to the two
    years; the much-cited paper's rows are spread by adaptive skew handling.
    """
    years = papers.select("paper_id", "year").where(F.col("year").isNotNull())
    pairs = references.groupBy("paper_id", "paper_reference_id").agg(F.count(F.lit(1)).alias("n"))
    citing = years.select(F.col("paper_id"), F.col("year").alias("citing_year"))
    cited = years.select(F.col("paper_id").alias("paper_reference_id"), F.col("year").alias("cited_year"))
    joined = rel.skew_safe_join(pairs.join(citing, on="paper_id", how="inner"), cited, "paper_reference_id")
    return joined.groupBy(
        F.col("citing_year").cast("int").alias("citing_year"),
        (F.col("citing_year") - F.col("cited_year")).cast("int").alias("lag"),
    ).agg(F.sum("n").cast("long").alias("references"))


def author_productivity(authorships: DataFrame, papers: DataFrame) -> DataFrame:
    """Per author: distinct papers, first and last publication year, and the summed
    citation counts of those papers (each paper once). Authorship rows are reduced to
    distinct (author, paper) pairs before the join."""
    pairs = authorships.select("author_id", "paper_id").distinct()
    facts = papers.select("paper_id", "year", "citation_count")
    joined = pairs.join(facts, on="paper_id", how="left")
    return joined.groupBy("author_id").agg(
        F.count(F.lit(1)).alias("papers"),
        F.min("year").alias("first_year"),
        F.max("year").alias("last_year"),
        F.coalesce(F.sum("citation_count"), F.lit(0)).cast("long").alias("citations"),
    )
