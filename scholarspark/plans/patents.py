"""Patent-office (PatentsView) jobs: patent, inventor and class vertices and their edges.

Input tables: ``patents`` (one row per patent), ``patent_inventors`` (authorship rows
with disambiguated names and locations), ``patent_citations`` and ``patent_cpc``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scholarspark.functions import clean_text, parse_date, year_of
from scholarspark.operators import relational as rel
from scholarspark.operators.graph_mapping import graph_rows
from scholarspark.plans.patent_records import entries, party_edges
from scholarspark.session import reliable_checkpoint

# Cooperative classification levels, coarse to fine, and the column holding each.
CPC_LEVELS = {
    "section": "cpc_section",
    "subsection": "cpc_class",
    "group": "cpc_subclass",
    "subgroup": "cpc_group",
}


def patent_vertices(patents: DataFrame) -> DataFrame:
    """Patent vertices with the grant year and export-cleaned title and abstract."""
    return patents.select(
        "patent_id",
        "patent_type",
        "patent_date",
        year_of("patent_date").cast("int").alias("year"),
        clean_text("patent_abstract", "patent_text").alias("patent_abstract"),
        clean_text("patent_title", "patent_text").alias("patent_title"),
        "wipo_kind",
        "num_claims",
    )


def inventor_vertices(inventors: DataFrame) -> DataFrame:
    """One vertex per distinct spelling of each inventor id, with display and lower-case
    names. An id with two spellings stays twice, as the vertex export keeps it."""
    spellings = inventors.select(
        "inventor_id", "disambig_inventor_name_first", "disambig_inventor_name_last", "male_flag"
    ).distinct()
    display = clean_text(
        F.concat_ws(" ", "disambig_inventor_name_first", "disambig_inventor_name_last"), "patent_name"
    )
    return spellings.select(
        "inventor_id",
        display.alias("inventor_display_name"),
        F.lower(display).alias("inventor_name"),
        "male_flag",
    )


def spelling_conflicts(inventors: DataFrame) -> DataFrame:
    """Inventor ids carried under more than one (first, last, flag) spelling.

    Two aggregates with partial aggregation: per spelling, then per id, so an inventor
    present in a third of all rows is counted without gathering its rows in one task.
    """
    per_spelling = inventors.groupBy(
        "inventor_id", "disambig_inventor_name_first", "disambig_inventor_name_last", "male_flag"
    ).agg(F.count(F.lit(1)).alias("n"))
    per_id = per_spelling.groupBy("inventor_id").agg(
        F.count(F.lit(1)).alias("variants"), F.sum("n").alias("rows")
    )
    return per_id.where(F.col("variants") > 1).select("inventor_id", "variants", F.col("rows").cast("long"))


def coinventor_edges(inventors: DataFrame) -> DataFrame:
    """Distinct ordered pairs of different inventors sharing a patent, both directions."""
    return rel.cooccurrence_edges(inventors, "patent_id", "inventor_id", ("inventor_id", "coinventor_id"))


def inventor_of_edges(inventors: DataFrame) -> DataFrame:
    """Patent -> inventor edges, one per authorship row (no existence check)."""
    return inventors.select("patent_id", "inventor_id")


def inventor_location_edges(inventors: DataFrame) -> DataFrame:
    """Location -> inventor edges for rows with a location; repeats kept."""
    return inventors.where(F.col("location_id").isNotNull()).select("location_id", "inventor_id")


def citation_edges(patents: DataFrame, citations: DataFrame) -> DataFrame:
    """Distinct citation edges whose both ends are known patents."""
    edges = citations.select(F.col("patent_id").alias("src"), F.col("citation_patent_id").alias("dst"))
    known = patents.select(F.col("patent_id").alias("id"))
    kept = rel.restrict_edges(edges, known, known, distinct=True)
    return kept.select(F.col("src").alias("patent_id"), F.col("dst").alias("citation_patent_id"))


def cpc_classes(cpc: DataFrame) -> DataFrame:
    """Classification vertices at four levels, one per distinct (id, level)."""
    return rel.taxonomy_nodes(cpc, CPC_LEVELS, id_name="cpc_id").select("cpc_id", "level", "label")


def cpc_edges(patents: DataFrame, cpc: DataFrame) -> DataFrame:
    """Distinct (patent, class) links at every level, for patents that exist."""
    known = rel.filter_by_keys(cpc, ["patent_id"], patents, "patent_id")
    return rel.taxonomy_edges(known, "patent_id", list(CPC_LEVELS.values()), class_name="cpc_id")


def patents_by_location(inventors: DataFrame, locations: DataFrame) -> DataFrame:
    """Location -> inventor -> patent paths: one row per distinct triple with its path count.

    Both hops are pre-aggregated (rows per (location, inventor) and per (inventor,
    patent)) before the join, so a prolific inventor multiplies two counts instead of
    two row sets.
    """
    locs = locations.select(F.col(locations.columns[0]).alias("location_id")).distinct()
    located = (
        inventors.join(locs, on="location_id", how="left_semi")
        .groupBy("location_id", "inventor_id")
        .agg(F.count(F.lit(1)).alias("a"))
    )
    authored = inventors.groupBy("inventor_id", "patent_id").agg(F.count(F.lit(1)).alias("b"))
    paths = rel.skew_safe_join(authored, located, "inventor_id")
    return paths.select(
        "location_id", "inventor_id", "patent_id", (F.col("a") * F.col("b")).cast("long").alias("paths")
    )


# ---------------------------------------------------------------------------------
# Party tables of the release (applications, assignees, attorneys, locations,
# government-interest organizations)
# ---------------------------------------------------------------------------------

PARTY_DDL = {
    "g_application": "application_id string, patent_id string, patent_application_type string, "
    "filing_date string, rule_47_flag boolean",
    "g_assignee_disambiguated": "patent_id string, assignee_id string, "
    "disambig_assignee_individual_name_first string, disambig_assignee_individual_name_last string, "
    "disambig_assignee_organization string, assignee_type int, location_id string",
    "g_attorney_disambiguated": "patent_id string, attorney_id string, disambig_attorney_name_first string, "
    "disambig_attorney_name_last string, disambig_attorney_organization string",
    "g_location_disambiguated": "location_id string, disambig_city string, disambig_state string, "
    "disambig_country string, latitude double, longitude double, county string, state_fips string, county_fips string",
    "g_gov_interest_org": "patent_id string, gi_organization_id int, fedagency_name string, level_one string, "
    "level_two string, level_three string",
}


def _of_lowest_patent(df: DataFrame, keys: list[str], columns: list[str]) -> DataFrame:
    """One row per ``keys`` with ``columns`` as the lowest patent id has them, then the
    lowest values. An aggregate, so a party of very many patents is no hot window."""
    first = F.min(F.struct(F.col("patent_id").isNull(), "patent_id", *columns)).alias("first")
    return df.groupBy(*keys).agg(first).select(*keys, *[f"first.{c}" for c in columns])


def _person_or_org(first: str, last: str, org: str) -> Column:
    person = clean_text(F.concat_ws(" ", first, last), "patent_name")
    return F.coalesce(clean_text(org, "patent_org"), F.when(person != "", person))


def application_vertices(applications: DataFrame) -> DataFrame:
    """One application per id (the row of the lowest patent id), with its filing year."""
    first = _of_lowest_patent(applications, ["application_id"], ["filing_date", "patent_application_type", "rule_47_flag"])
    return first.select(
        "application_id", "patent_application_type", "filing_date",
        year_of("filing_date").cast("int").alias("filing_year"), "rule_47_flag",
    )


def assignee_vertices(assignees: DataFrame) -> DataFrame:
    """One vertex per assignee id, type and spelling. The name is the organization's, or else
    the person's; ``individual_name`` keeps the person."""
    first, last, organization = ("disambig_assignee_individual_name_first", "disambig_assignee_individual_name_last", "disambig_assignee_organization")
    person = clean_text(F.concat_ws(" ", first, last), "patent_name")
    return assignees.select("assignee_id", "assignee_type", first, last, organization).distinct().select(
        "assignee_id",
        _person_or_org(first, last, organization).alias("assignee_name"),
        F.when(person != "", person).alias("individual_name"),
        "assignee_type",
    )


def attorney_vertices(attorneys: DataFrame) -> DataFrame:
    keys = ["attorney_id", "disambig_attorney_name_first", "disambig_attorney_name_last", "disambig_attorney_organization"]
    return attorneys.select(*keys).distinct().select(
        "attorney_id",
        _person_or_org("disambig_attorney_name_first", "disambig_attorney_name_last",
                       "disambig_attorney_organization").alias("attorney_name"),
    )


def location_vertices(locations: DataFrame) -> DataFrame:
    """One vertex per location id and spelling of its place."""
    return locations.select(
        "location_id", "disambig_city", "disambig_state", "disambig_country", "latitude", "longitude",
        "county", "state_fips", "county_fips",
    ).distinct()


def government_vertices(gov: DataFrame) -> DataFrame:
    return gov.select(
        "gi_organization_id", clean_text("fedagency_name", "patent_org").alias("fedagency_name"),
        "level_one", "level_two", "level_three",
    ).distinct()


def party_graph(records: DataFrame, locations: DataFrame, inventors: DataFrame, patents: DataFrame) -> DataFrame:
    """(kind, label, id, target, properties): all party vertices and their distinct edges.
    Government interest counts for known patents only."""
    vertices = {
        "application": application_vertices(entries(records, "applications")),
        "location": location_vertices(locations),
        "assignee": assignee_vertices(entries(records, "assignees")),
        "attorney": attorney_vertices(entries(records, "attorneys")),
        "government_organization": government_vertices(entries(records, "gov_orgs")),
    }
    edges = party_edges(records, patents) | {"inventor_located_in": inventors.select("location_id", "inventor_id").dropna()}
    return graph_rows(vertices, {label: df.distinct() for label, df in edges.items()})


def forward_citations(patents: DataFrame, citations: DataFrame) -> DataFrame:
    """Per known patent: citation rows from known patents and distinct citing patents,
    with the first and last grant year of its citers; zeros when never cited."""
    known = patents.select("patent_id", year_of("patent_date").cast("int").alias("year"))
    edges = rel.restrict_edges(
        citations.select(F.col("patent_id").alias("src"), F.col("citation_patent_id").alias("dst")),
        known.select(F.col("patent_id").alias("id")),
        known.select(F.col("patent_id").alias("id")),
        distinct=False,
    )
    with_year = edges.join(known.select(F.col("patent_id").alias("src"), "year"), on="src", how="inner")
    per_pair = with_year.groupBy("dst", "src", "year").agg(F.count(F.lit(1)).alias("n"))
    counts = per_pair.groupBy(F.col("dst").alias("patent_id")).agg(
        F.sum("n").cast("long").alias("citations"),
        F.count(F.lit(1)).cast("long").alias("citing_patents"),
        F.min("year").alias("first_citing_year"),
        F.max("year").alias("last_citing_year"),
    )
    return known.select("patent_id").join(counts, on="patent_id", how="left").select(
        "patent_id",
        F.coalesce(F.col("citations"), F.lit(0)).cast("long").alias("citations"),
        F.coalesce(F.col("citing_patents"), F.lit(0)).cast("long").alias("citing_patents"),
        "first_citing_year",
        "last_citing_year",
    )


def disruption_index(patents: DataFrame, citations: DataFrame) -> DataFrame:
    """(patent_id, patent_only, with_sources, sources_only, disruption) per patent: do later
    patents cite it alone, or together with the sources that it cites itself?

    The index is 1 if all later citers leave its sources out, and -1 if all cite them too.
    Patents without a valid date are neither before nor after others.
    """
    edges = citation_edges(patents, citations).filter("patent_id <> citation_patent_id")
    dated = patents.select("patent_id", parse_date("patent_date").alias("granted")).dropna().distinct()
    # Numbers follow the dates: patents later than p are those numbered above the last of its day.
    numbered = reliable_checkpoint(dated.orderBy("granted", "patent_id").withColumn("number", F.monotonically_increasing_id()))
    days = numbered.groupBy("granted").agg(F.max("number").alias("day_end"))
    numbered = reliable_checkpoint(numbered.join(days, "granted").select("patent_id", "number", "day_end"))
    cited = reliable_checkpoint(edges.join(numbered, "patent_id").select("number", "day_end", F.col("citation_patent_id").alias("source")).distinct())
    citers = reliable_checkpoint(cited.groupBy("source").agg(F.collect_list("number").alias("citers")))
    compared = citers.agg(F.sum(F.size("citers").cast("long") * F.size("citers"))).first()[0] or 0
    # Every patent gets the later citers of its sources (1) and its own (2), as lists of numbers.
    through = rel.skew_safe_join(cited, citers, "source", hot_rows=2_000).withColumn("kind", F.lit(1))
    direct = numbered.withColumnRenamed("patent_id", "source").join(citers, "source").withColumn("kind", F.lit(2))
    later = F.filter("citers", lambda citer: citer > F.col("day_end")).alias("later")
    sent = through.unionByName(direct).select("number", "kind", later).filter(F.size("later") > 0)
    sent = sent.repartition(rel.tasks_for(patents.sparkSession, compared // 2), "number")
    flagged = sent.select("number", "kind", F.explode("later").alias("later")).groupBy("number", "later").agg(F.bit_or("kind").alias("kind"))
    kinds = {"patent_only": 2, "with_sources": 3, "sources_only": 1}
    counts = flagged.groupBy("number").agg(*[F.count_if(F.col("kind") == k).alias(name) for name, k in kinds.items()])
    counts = counts.join(numbered, "number").select("patent_id", *kinds)
    every = patents.select("patent_id").join(counts, "patent_id", "left").fillna(0, list(kinds))
    total = F.col("patent_only") + F.col("with_sources") + F.col("sources_only")
    return every.withColumn("disruption", (F.col("patent_only") - F.col("with_sources")) / F.nullif(total, F.lit(0)))
