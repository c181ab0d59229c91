"""Tables of the patent release that lie nested in one record per patent: parties,
applications, classes, examiners and interest statements.

Each table is the entries of one list. A scan reads only the lists and fields it needs, so
building many tables reads each part of the records once.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scholarspark.functions import derived_document_key, parse_date
from scholarspark.operators.relational import filter_by_keys, join_on_derived_key, skew_safe_join

IPC_LEVELS = (
    "section", "ipc_class", "subclass", "main_group", "subgroup", "symbol_position", "classification_value", "classification_data_source",
)


def entries(records: DataFrame, column: str) -> DataFrame:
    """One row per entry of a list, with the record's patent_id; null entries are left out."""
    return records.select("patent_id", F.explode(column).alias("entry")).filter("entry is not null").select("patent_id", "entry.*")


def stacked(parts: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.union, parts)


def party_edges(records: DataFrame, patents: DataFrame) -> dict[str, DataFrame]:
    """(from_id, to_id) by label: who owns, represents, funds and applied for each patent,
    and where owners are. One edge per entry, but ``interested_in`` once per pair, and only
    for patents that exist. Entries with a missing end give none."""
    interest = filter_by_keys(entries(records, "gov_orgs"), ["patent_id"], patents, "patent_id")
    assignees = entries(records, "assignees")
    ends = {
        "assigned_to": (assignees, "patent_id", "assignee_id"),
        "assignee_located_in": (assignees, "location_id", "assignee_id"),
        "attorney_of": (entries(records, "attorneys"), "patent_id", "attorney_id"),
        "becomes": (entries(records, "applications"), "application_id", "patent_id"),
        "interested_in": (interest.select("patent_id", "gi_organization_id").distinct(), "patent_id", "gi_organization_id"),
    }
    text = lambda column, name: F.col(column).cast("string").alias(name)
    return {label: df.select(text(a, "from_id"), text(b, "to_id")).dropna() for label, (df, a, b) in ends.items()}


def _classes(scheme: str) -> Column:
    """The (class_id, level, label) rows of one list entry."""
    level = lambda class_id, name, label: F.struct(
        F.col(class_id).cast("string").alias("class_id"), F.lit(name).alias("level"), (F.col(label) if isinstance(label, str) else label).alias("label")
    )
    return F.array(
        *{
            "uspc": lambda: [
                level("uspc_mainclass_id", "mainclass", "uspc_mainclass_title"),
                level("uspc_subclass_id", "subclass", F.translate("uspc_subclass_title", "\t", "")),
            ],
            "wipo": lambda: [level("wipo_field_id", "field_title", "wipo_field_title"), level("wipo_field_id", "sector_title", "wipo_sector_title")],
            "ipc": lambda: [level("ipc_sequence", name, name) for name in IPC_LEVELS],
            "nber": lambda: [level("category_id", "category", "category_title"), level("subcategory_id", "sub_category", "subcategory_title")],
        }[scheme]()
    )


CLASS_SCHEMES = ("uspc", "wipo", "ipc", "nber")


def class_rows(records: DataFrame, scheme: str) -> DataFrame:
    """(patent_id, class_id, level, label) for each entry and level of a scheme."""
    return entries(records, scheme).select("patent_id", F.inline(_classes(scheme))).filter("class_id is not null")


def class_vertices(records: DataFrame) -> DataFrame:
    """(scheme, class_id, level, label): each class with each of its labels."""
    return stacked([class_rows(records, s).select(F.lit(s).alias("scheme"), "class_id", "level", "label").distinct() for s in CLASS_SCHEMES])


def class_edges(records: DataFrame, scheme: str) -> DataFrame:
    """The distinct (patent_id, class_id, level) of a scheme."""
    return class_rows(records, scheme).select("patent_id", "class_id", "level").distinct()


def patents_by_assignee_location(locations: DataFrame, records: DataFrame, patents: DataFrame, state_fips: str) -> DataFrame:
    """(location_id, assignee_id, patent_id, patent_title, patent_date): from the places of a
    state to the assignees there and on to all their patents."""
    places = locations.filter(F.col("state_fips") == state_fips).select("location_id").distinct()
    owned = entries(records, "assignees").filter("assignee_id is not null")
    located = owned.join(places, "location_id", "left_semi").select("location_id", "assignee_id").distinct()
    # An assignee may own a large share of all patents.
    found = skew_safe_join(owned.select("assignee_id", "patent_id").distinct(), located, "assignee_id")
    return found.join(patents.select("patent_id", "patent_title", "patent_date"), "patent_id").select(
        "location_id", "assignee_id", "patent_id", "patent_title", "patent_date"
    )


def application_citations(records: DataFrame) -> DataFrame:
    """(patent_id, citation_document_number, application_id, cited_patent_id) for each cited
    application that became a known patent.

    The document number ``YYYY/YYYY0NNNNNN`` names the application ``YY/NNNNNN``. Numbers of
    another form match nothing. Each citation counts once.
    """
    cited = entries(records, "application_citations").select("patent_id", "citation_document_number").dropna().distinct()
    granted = entries(records, "applications").select("application_id", F.col("patent_id").alias("cited_patent_id")).dropna().distinct()
    key = F.when(F.col("citation_document_number").rlike(r"^\d{4}/\d{11}$"), derived_document_key("citation_document_number"))
    return join_on_derived_key(cited, granted, key, "application_id").select("patent_id", "citation_document_number", "application_id", "cited_patent_id")


def processing_days(patents: DataFrame, records: DataFrame) -> DataFrame:
    """(patent_id, earliest_application_date, patent_processing_days) of each patent: days
    from its first application to its grant."""
    filed = entries(records, "applications").groupBy("patent_id").agg(F.min(parse_date("filing_date")).alias("earliest_application_date"))
    days = F.date_diff(parse_date("patent_date"), "earliest_application_date").alias("patent_processing_days")
    return patents.select("patent_id", "patent_date").join(filed, "patent_id", "left").select("patent_id", "earliest_application_date", days)


def class_processing_days(patents: DataFrame, records: DataFrame) -> DataFrame:
    """``processing_days`` next to the average of each main class of the patent."""
    days = processing_days(patents, records)
    classes = entries(records, "uspc").select("patent_id", "uspc_mainclass_id").dropna().distinct()
    classed = days.join(classes, "patent_id", "left")
    means = classed.filter("uspc_mainclass_id is not null").groupBy("uspc_mainclass_id").agg(F.avg("patent_processing_days").alias("mainclass_average_days"))
    return skew_safe_join(classed, means, "uspc_mainclass_id", how="left").select(
        "patent_id", "uspc_mainclass_id", "earliest_application_date", "patent_processing_days", "mainclass_average_days"
    )


# ---------------------------------------------------------------------------------
# The earlier release: one graph with examiners, statements and counts per party
# ---------------------------------------------------------------------------------


def _activity(pairs: DataFrame, party: str, dated: DataFrame, others: Mapping[str, tuple[DataFrame, str]]) -> DataFrame:
    """Per party: patents, first and last grant date, years between them (both counted), and
    how many other parties share a patent with it (``others``: count name -> pairs, id)."""
    pairs = pairs.select(party, "patent_id").dropna().distinct()
    counts = pairs.join(dated, "patent_id").groupBy(party).agg(
        F.count(F.lit(1)).alias("num_patents"), F.min("granted").alias("first_seen_date"), F.max("granted").alias("last_seen_date")
    ).withColumn("years_active", F.year("last_seen_date") - F.year("first_seen_date") + 1)
    for name, (other, other_id) in others.items():
        shared = pairs.join(other.select("patent_id", F.col(other_id).alias("other")).dropna().distinct(), "patent_id")
        counts = counts.join(shared.select(party, "other").distinct().groupBy(party).agg(F.count(F.lit(1)).alias(name)), party, "left").fillna(0, name)
    return counts


def release_with_counts(
    patents: DataFrame, records: DataFrame, inventors: DataFrame, locations: DataFrame, citations: DataFrame
) -> tuple[dict[str, DataFrame], dict[str, DataFrame]]:
    """Vertex and edge tables of the earlier release, by label.

    A vertex table starts with its id, an edge table with its two ends. Parties carry the
    counts that newer releases dropped, over the patents of ``patents``. Rows are distinct,
    so an id with several spellings has several rows.
    """
    dated = patents.select("patent_id", parse_date("patent_date").alias("granted"))
    assignees, attorneys, examiners = (entries(records, c) for c in ("assignees", "attorneys", "examiners"))
    orgs, statements = entries(records, "gov_orgs"), entries(records, "gov_statements")
    applications = entries(records, "applications")

    def named(df: DataFrame, key: str, columns: Mapping[str, str], others: Mapping[str, tuple[DataFrame, str]]) -> DataFrame:
        spelled = df.filter(F.col(key).isNotNull()).select(key, *[F.col(c).alias(n) for n, c in columns.items()]).distinct()
        return spelled.join(_activity(df, key, dated, others), key, "left")

    known = filter_by_keys(citations.select("patent_id", "citation_patent_id").dropna().distinct(), ["patent_id"], patents, "patent_id")
    citing = known.groupBy("patent_id").agg(F.count(F.lit(1)).alias("num_us_patents_cited"))
    cited = known.groupBy(F.col("citation_patent_id").alias("patent_id")).agg(F.count(F.lit(1)).alias("num_times_cited_by_us_patents"))
    cited_applications = entries(records, "application_citations").dropna().distinct().groupBy("patent_id").agg(F.count(F.lit(1)).alias("num_us_applications_cited"))
    counted = patents.join(processing_days(patents, records), "patent_id", "left")
    for counts in (citing, cited, cited_applications):
        counted = counted.join(counts, "patent_id", "left").fillna(0, counts.columns[1])

    places = stacked([df.select("location_id", "patent_id", F.lit(kind).alias("kind"), F.col(key).alias("party")) for df, kind, key in
                      ((inventors, "inventor", "inventor_id"), (assignees, "assignee", "assignee_id"))]).filter("location_id is not null")
    place_counts = places.groupBy("location_id").agg(
        F.count_distinct("patent_id").alias("num_patents"),
        *[F.count_distinct(F.when(F.col("kind") == k, F.col("party"))).alias(f"num_{k}s") for k in ("inventor", "assignee")],
    )
    interest = orgs.join(statements, "patent_id", "left")
    vertices = {
        "patent": counted,
        "inventor": named(
            inventors, "inventor_id", {"name_first": "disambig_inventor_name_first", "name_last": "disambig_inventor_name_last"},
            {"num_assignees": (assignees, "assignee_id")},
        ),
        "assignee": named(
            assignees, "assignee_id",
            {"type": "assignee_type", "name_first": "disambig_assignee_individual_name_first", "name_last": "disambig_assignee_individual_name_last",
             "organization": "disambig_assignee_organization"},
            {"num_inventors": (inventors, "inventor_id")},
        ),
        "lawyer": named(
            attorneys, "attorney_id",
            {"name_first": "disambig_attorney_name_first", "name_last": "disambig_attorney_name_last", "organization": "disambig_attorney_organization"},
            {"num_assignees": (assignees, "assignee_id"), "num_inventors": (inventors, "inventor_id")},
        ),
        "examiner": examiners.select("examiner_id", "name_first", "name_last", "role", "art_group").distinct(),
        "location": locations.distinct().join(place_counts, "location_id", "left"),
        "government_organization": interest.select(
            "gi_organization_id", "fedagency_name", "level_one", "level_two", "level_three", "gi_statement"
        ).distinct(),
        "application": applications.select("application_id", "patent_application_type", "filing_date").distinct(),
        "nber": class_rows(records, "nber").select("class_id", "level", "label").distinct(),
    }
    pairs = lambda df, a, b: df.select(a, b).dropna().distinct()
    edges = {
        "inventor_of": pairs(inventors, "patent_id", "inventor_id"),
        "inventor_located_in": pairs(inventors, "location_id", "inventor_id"),
        "assigned_to": pairs(assignees, "patent_id", "assignee_id"),
        "assignee_located_in": pairs(assignees, "location_id", "assignee_id"),
        "lawyer_of": pairs(attorneys, "patent_id", "attorney_id"),
        "examiner_of": pairs(examiners, "patent_id", "examiner_id"),
        "interested_in": pairs(orgs, "patent_id", "gi_organization_id"),
        "becomes": pairs(applications, "application_id", "patent_id"),
        "citation": known,
        "nber_category_of": class_edges(records, "nber"),
    }
    return vertices, edges
