"""Open-catalogue (OpenAlex) jobs: work vertices, rebuilt abstracts and work edges.

Works arrive as nested JSON with URL ids; vertex and edge tables use the bare id after
the last ``.org/``. Every table here is a projection or an explode of the works table,
so none of them shuffles, except the latest-version pick, which groups by work id.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scholarspark.functions import add_text_from_index, clean_text, id_from_url, pipe_wrap
from scholarspark.operators import relational as rel

WORK_VERTEX_COLUMNS = (
    "openalex_work_id",
    "doi",
    "mag_id",
    "pmid",
    "cited_by_count",
    "created_date",
    "updated_date",
    "publication_date",
    "publication_name",
    "title",
    "is_oa",
    "oa_status",
    "oa_url",
    "type",
    "is_retracted",
    "is_paratext",
    "cited_by_api_url",
    "abstract",
)


def bare_id(col: str) -> Column:
    return id_from_url(col, "org")


def work_vertices(works: DataFrame) -> DataFrame:
    """Work vertices: bare id, cleaned title and rebuilt, cleaned abstract."""
    with_text = add_text_from_index(works, "abstract_inverted_index", "_abstract")
    return with_text.select(
        bare_id("id").alias("openalex_work_id"),
        "doi",
        F.col("ids.mag").alias("mag_id"),
        F.col("ids.pmid").alias("pmid"),
        "cited_by_count",
        "created_date",
        "updated_date",
        "publication_date",
        F.lower("display_name").alias("publication_name"),
        clean_text("title", "openalex").alias("title"),
        F.col("open_access.is_oa").alias("is_oa"),
        F.col("open_access.oa_status").alias("oa_status"),
        F.col("open_access.oa_url").alias("oa_url"),
        "type",
        "is_retracted",
        "is_paratext",
        "cited_by_api_url",
        clean_text("_abstract", "openalex").alias("abstract"),
    )


def abstract_text(works: DataFrame) -> DataFrame:
    """Per work row: the abstract rebuilt from its index and the positions kept."""
    rebuilt = add_text_from_index(works.select("id", "abstract_inverted_index"), "abstract_inverted_index", "abstract", "n_tokens")
    return rebuilt.select("id", "abstract", "n_tokens")


def concept_edges(works: DataFrame) -> DataFrame:
    """Work -> concept edges with the concept score; repeats and null ids kept."""
    exploded = works.select(bare_id("id").alias("openalex_work_id"), F.explode("concepts").alias("c"))
    return exploded.select(
        "openalex_work_id", bare_id("c.id").alias("openalex_concept_id"), F.col("c.score").alias("score")
    )


def author_edges(works: DataFrame) -> DataFrame:
    """Work -> author edges, one per authorship element."""
    exploded = works.select(bare_id("id").alias("openalex_work_id"), F.explode("authorships").alias("a"))
    return exploded.select("openalex_work_id", bare_id("a.author.id").alias("openalex_author_id"))


def institution_edges(works: DataFrame) -> DataFrame:
    """Work -> institution edges through each authorship's institutions (two levels)."""
    edges = rel.edges_from_array(
        works,
        bare_id("id"),
        "authorships",
        inner_path="institutions",
        inner_field="id",
        src_name="openalex_work_id",
        dst_name="_inst",
    )
    return edges.select("openalex_work_id", bare_id("_inst").alias("openalex_institution_id"))


def venue_edges(works: DataFrame) -> DataFrame:
    """Work -> host venue edges; the only work edge that drops a missing end."""
    return works.where(F.col("host_venue.id").isNotNull()).select(
        bare_id("id").alias("openalex_work_id"), bare_id("host_venue.id").alias("host_oa_venue_id")
    )


def reference_edges(works: DataFrame, field: str = "referenced_works") -> DataFrame:
    """Work -> referenced (or related) work edges with bare ids."""
    exploded = works.select(bare_id("id").alias("openalex_work_id"), F.explode(field).alias("w"))
    return exploded.select("openalex_work_id", bare_id("w").alias("other_work_id"))


def concept_lists(works: DataFrame) -> DataFrame:
    """Per work row: its concept ids as one pipe-wrapped list (null when none)."""
    ids = F.transform(F.col("concepts"), lambda c: id_from_url(c["id"], "org"))
    return works.select(bare_id("id").alias("openalex_work_id"), pipe_wrap(ids).alias("concept_ids"))


def latest_works(works: DataFrame) -> DataFrame:
    """One row per work id: the latest ``updated_date`` (text order); ties by greater
    ``cited_by_count``, then title ascending with nulls last. ``versions`` counts rows.

    The output carries only the winning date and count, which tied rows share, so the
    pick is one aggregate: the greatest (date, count) pair per id, nulls lowest. It is
    computed partially before the shuffle, so an id with many versions costs one row
    per task.
    """
    best = works.groupBy("id").agg(
        F.max(F.struct("updated_date", "cited_by_count")).alias("_b"), F.count(F.lit(1)).alias("versions")
    )
    return best.select(
        "id", F.col("_b.updated_date").alias("updated_date"), F.col("_b.cited_by_count").alias("cited_by_count"),
        F.col("versions").cast("long"),
    )


def referenced_entities(works: DataFrame) -> DataFrame:
    """Author, concept, institution and venue ids referenced by works, with work counts.

    One row per (label, bare id); ``works`` counts distinct work ids referencing it.
    """
    authors = author_edges(works).select(F.lit("author").alias("label"), F.col("openalex_author_id").alias("entity_id"), F.col("openalex_work_id").alias("work"))
    concepts = concept_edges(works).select(F.lit("concept").alias("label"), F.col("openalex_concept_id").alias("entity_id"), F.col("openalex_work_id").alias("work"))
    insts = institution_edges(works).select(F.lit("institution").alias("label"), F.col("openalex_institution_id").alias("entity_id"), F.col("openalex_work_id").alias("work"))
    venues = venue_edges(works).select(F.lit("venue").alias("label"), F.col("host_oa_venue_id").alias("entity_id"), F.col("openalex_work_id").alias("work"))
    stacked = rel.union_tables([authors, concepts, insts, venues]).where(F.col("entity_id").isNotNull())
    return stacked.groupBy("label", "entity_id").agg(F.count_distinct("work").alias("works"))


# ---------------------------------------------------------------------------------
# Entity dumps (authors, concepts, institutions, venues)
# ---------------------------------------------------------------------------------

AUTHOR_DDL = (
    "id string, display_name string, works_count bigint, cited_by_count bigint, created_date string, "
    "updated_date string, ids struct<mag: bigint, orcid: string, scopus: string, twitter: string, wikipedia: string>, "
    "display_name_alternatives array<string>, works_api_url string, x_concepts array<struct<id: string>>"
)
CONCEPT_DDL = (
    "id string, display_name string, works_count bigint, cited_by_count bigint, created_date string, "
    "updated_date string, wikidata string, level int, description string, "
    "ids struct<mag: bigint, wikipedia: string, umls_aui: array<string>, umls_cui: array<string>>, "
    "ancestors array<struct<id: string>>, related_concepts array<struct<id: string>>"
)
INSTITUTION_DDL = (
    "id string, display_name string, works_count bigint, cited_by_count bigint, created_date string, "
    "updated_date string, ror string, country_code string, homepage_url string, type string, "
    "ids struct<wikidata: string, grid: string, mag: bigint, wikipedia: string>, "
    "geo struct<city: string, country: string, geonames_city_id: string, latitude: double, longitude: double, region: string>, "
    "display_name_alternatives array<string>, display_name_acronyms array<string>, "
    "associated_institutions array<struct<id: string>>, x_concepts array<struct<id: string>>"
)
VENUE_DDL = (
    "id string, display_name string, works_count bigint, cited_by_count bigint, created_date string, "
    "updated_date string, issn_l string, abbreviated_title string, alternate_titles array<string>, "
    "publisher string, homepage_url string, apc_usd bigint, is_oa boolean, is_in_doaj boolean, "
    "ids struct<mag: bigint, issn: array<string>, fatcat: string, wikidata: string>, "
    "societies array<struct<url: string, organization: string>>, x_concepts array<struct<id: string>>"
)


def _piped(column: str) -> Column:
    """A list as ``|a|b|``; null if nothing is left to join."""
    joined = F.array_join(column, "|")
    return F.when(joined != "", F.concat(F.lit("|"), joined, F.lit("|")))


#: Vertex columns of each entity dump, as graph loaders name them: a column or path that is
#: copied, or an expression.
ENTITY_COLUMNS = {
    "author": lambda: {
        "openalex_author_id": bare_id("id"),
        "mag_id": "ids.mag",
        "orc_id": bare_id("ids.orcid"),
        "scopus_id": id_from_url("ids.scopus", "scopus"),
        "twitter_id": id_from_url("ids.twitter", "twitter"),
        "wiki_id": id_from_url("ids.wikipedia", "wiki"),
        **_copied("works_count", "cited_by_count", "created_date", "updated_date"),
        "author_name": F.lower("display_name"),
        "display_name": "display_name",
        "alternative_names": _piped("display_name_alternatives"),
        "works_api_url": "works_api_url",
    },
    "concept": lambda: {
        "openalex_concept_id": bare_id("id"),
        "wikidata_id": id_from_url("wikidata", "wiki"),
        "mag_id": "ids.mag",
        "wikipedia_id": id_from_url("ids.wikipedia", "wiki"),
        "umls_aui_id": _piped("ids.umls_aui"),
        "umls_cui_id": _piped("ids.umls_cui"),
        **_copied("works_count", "cited_by_count", "created_date", "updated_date"),
        "name": F.lower("display_name"),
        **_copied("level", "description"),
    },
    "institution": lambda: {
        "openalex_institution_id": bare_id("id"),
        "ror": id_from_url("ror", "ror"),
        "wikidata_id": id_from_url("ids.wikidata", "wiki"),
        "grid_id": "ids.grid",
        "mag_id": "ids.mag",
        "wikipedia_id": id_from_url("ids.wikipedia", "wiki"),
        **_copied("works_count", "cited_by_count", "created_date", "updated_date"),
        "name": F.lower("display_name"),
        "alternative_names": _piped("display_name_alternatives"),
        **{name: f"geo.{name}" for name in ("city", "country", "geonames_city_id", "latitude", "longitude", "region")},
        **_copied("country_code", "homepage_url", "type"),
        "display_name_acronyms": _piped("display_name_acronyms"),
    },
    "venue": lambda: {
        "openalex_venues_id": bare_id("id"),
        "issn_l": "issn_l",
        "mag_id": "ids.mag",
        "issns": _piped("ids.issn"),
        "fatcat_id": "ids.fatcat",
        "wikidata_id": id_from_url("ids.wikidata", "wiki"),
        **_copied("works_count", "cited_by_count", "created_date", "updated_date"),
        "venue_name": F.lower("display_name"),
        "display_name": "display_name",
        "alternative_titles": _piped("alternate_titles"),
        **_copied("abbreviated_title", "publisher", "homepage_url", "apc_usd", "is_oa", "is_in_doaj"),
    },
}


def _copied(*names: str) -> dict[str, str]:
    return dict(zip(names, names))


def entity_vertices(dump: DataFrame, label: str) -> DataFrame:
    """Vertices of an entity dump, one per row: bare external ids, a lower-case name and
    pipe-wrapped lists. ``label`` is author, concept, institution or venue."""
    return rel.select_paths(dump, ENTITY_COLUMNS[label]())


def societies(venue_df: DataFrame) -> DataFrame:
    """One society row per (venue, society); societies without a URL or name are dropped."""
    exploded = venue_df.select(bare_id("id").alias("openalex_venue_id"), F.explode("societies").alias("s"))
    return rel.drop_incomplete(
        exploded.select("openalex_venue_id", F.col("s.url").alias("url"), F.col("s.organization").alias("organization")),
        ["url", "organization"],
        how="all",
        blank=True,
    )


def entity_edges(df: DataFrame, label: str) -> DataFrame:
    """Edges of an entity dump by label: ``x_concepts`` (entity -> concept),
    ``ancestors``/``related_concepts`` (concept -> concept), ``associated_institutions``
    (institution -> institution). Null ends are kept, as the dump gives them."""
    exploded = df.select(bare_id("id").alias("src"), F.explode(label).alias("e"))
    return exploded.select("src", bare_id("e.id").alias("dst"))
