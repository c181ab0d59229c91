"""Citation-index (WoS) record jobs: paper table, citation edges and per-record facets.

Input is one nested record per row, keyed by ``UID``. Records can repeat in a dump, so
most facets first reduce the table to one row per UID. Each job projects the nested
leaves it needs *before* that dedupe, so the scan reads only those leaves and the
dedupe shuffles narrow rows.

Per-record facets are computed with array functions inside the record (filter,
transform, sort, join): no facet explodes a list and regroups it, so the only shuffle
of a facet job is the dedupe.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scholarspark.functions import (
    all_by_tag,
    clean_text,
    first_by_tag,
    flatten_lists,
    join_nonempty,
    join_values,
    name_list,
    nth,
    page_range,
    position_of,
    sorted_by,
    utf8_length,
)
from scholarspark.operators import quality
from scholarspark.operators import relational as rel
from scholarspark.session import reliable_checkpoint

# Paths into a record.
SUMMARY = "static_data.summary"
FULL = "static_data.fullrecord_metadata"
PUB = f"{SUMMARY}.pub_info"
NAMES = f"{SUMMARY}.names.name"
TITLES = f"{SUMMARY}.titles.title"
IDENTIFIERS = "dynamic_data.cluster_related.identifiers.identifier"
OASES = "dynamic_data.ic_related.oases"
REFERENCES = f"{FULL}.references.reference"
ABSTRACT_PARAGRAPHS = f"{FULL}.abstracts.abstract.abstract_text.p"
ADDRESSES = f"{FULL}.addresses.address_name"
CATEGORIES = f"{FULL}.category_info"
CONFERENCES = f"{SUMMARY}.conferences.conference"
PUBLISHER = f"{SUMMARY}.publishers.publisher"

# Longest term a search index accepts, in UTF-8 bytes; abstracts at or over it are set
# aside before loading.
INDEX_TERM_LIMIT = 32766


def copy_preference(values: Sequence[Column]) -> Column:
    """Orders the copies of one UID: the copy with the smallest title list wins.

    So all jobs pick the same copy of a record that was sent again with other values. A
    hash of the values a job uses settles ties, so that a retried task picks the same.
    """
    titles = F.col(TITLES)
    return F.struct(titles.isNull().alias("missing"), titles.alias("titles"), F.xxhash64(*values).alias("tie"))


def unique_records(records: DataFrame, cols: Mapping[str, str | Column] | None = None) -> DataFrame:
    """One row per UID, carrying only the projected columns of one chosen copy.

    ``cols`` maps output names to paths or expressions evaluated on the record; they are
    projected first, so only the leaves a job uses, and the title list, are read and
    shuffled. All columns come from the same copy (see ``copy_preference``).
    """
    cols = dict(cols or {})
    if not cols:
        return records.select("UID").distinct()
    values = [F.col(e) if isinstance(e, str) else e for e in cols.values()]
    projected = rel.select_paths(records, {"UID": "UID", **cols, "_pick": copy_preference(values)})
    chosen = F.min_by(F.struct(*[F.col(f"`{c}`") for c in cols]), F.col("_pick")).alias("_v")
    return projected.groupBy("UID").agg(chosen).select("UID", "_v.*")


def stage_unique_records(records: DataFrame, table: str, buckets: int = 64) -> DataFrame:
    """Write one row per UID (the ``copy_preference`` copy) as a table bucketed and
    sorted by UID, and return it.

    Every facet job deduplicates by UID; reading this table instead, the dedupe
    aggregate finds its input already clustered by UID in the buckets and runs without
    a shuffle, so a corpus is shuffled once for all its facet jobs.
    """
    values = [F.col(f"`{c}`") for c, t in records.dtypes if c != "UID" and not t.startswith("map")]
    pick = copy_preference(values)
    staged = (
        records.withColumn("_pick", pick)
        .groupBy("UID")
        .agg(F.min_by(F.struct(*[F.col(f"`{c}`") for c in records.columns if c != "UID"]), F.col("_pick")).alias("_v"))
        .select("UID", "_v.*")
    )
    staged.write.mode("overwrite").bucketBy(buckets, "UID").sortBy("UID").saveAsTable(table)
    return staged.sparkSession.table(table)


def is_resolved(uid: Column) -> Column:
    """A reference is resolved when its id contains ``WOS:`` and no ``.``; null is not."""
    return F.coalesce(uid.contains("WOS:") & ~uid.contains("."), F.lit(False))


# ---------------------------------------------------------------------------------
# Edges
# ---------------------------------------------------------------------------------


def reference_edges(records: DataFrame, with_year: bool = False) -> DataFrame:
    """Every reference of every row: ``citing, cited, cited_year, resolved``.

    Repeated rows and repeated references give repeated edges; null ids are kept.
    ``with_year`` adds ``citing_year``, the citing record's publication year.
    """
    cols = [F.col("UID").alias("citing"), F.explode(F.col(REFERENCES)).alias("_r")]
    if with_year:
        cols.insert(1, F.col(f"{PUB}._pubyear").alias("citing_year"))
    exploded = records.select(*cols)
    out = [
        F.col("citing"),
        F.col("_r.uid").alias("cited"),
        F.col("_r.year").alias("cited_year"),
        is_resolved(F.col("_r.uid")).alias("resolved"),
    ]
    if with_year:
        out.append(F.col("citing_year"))
    return exploded.select(*out)


def citation_edges(records: DataFrame, with_year: bool = False) -> DataFrame:
    """``citing, cited`` per resolved reference; no dedupe, no existence check."""
    edges = reference_edges(records, with_year=with_year).where(F.col("resolved"))
    cols = ["citing", "cited"] + (["citing_year"] if with_year else [])
    return edges.select(*cols)


def citation_history(records: DataFrame) -> DataFrame:
    """Per distinct UID, the years of its citing records, ascending with repeats.

    Edges come from the deduplicated records; ``''`` for a paper never cited; cited
    ids absent from the table give no row.
    """
    uniq = unique_records(
        records, {"year": f"{PUB}._pubyear", "cited": f"{REFERENCES}.uid"}
    )
    edges = uniq.select(
        F.col("year").alias("citing_year"), F.explode("cited").alias("cited")
    ).where(is_resolved(F.col("cited")))
    vertices = uniq.select(F.col("UID").alias("paper_id"))
    return rel.citation_history(
        vertices, edges, vertex_id="paper_id", cited="cited", citing_year="citing_year"
    )


# ---------------------------------------------------------------------------------
# Per-record facets
# ---------------------------------------------------------------------------------

IDENTIFIER_TYPES = ("doi", "issn", "eissn", "isbn", "pmid", "art_no")


def identifiers(records: DataFrame) -> DataFrame:
    """Per UID, each identifier type's non-null values sorted as text, ``| ``-joined."""
    uniq = unique_records(records, {"ids": IDENTIFIERS})
    return uniq.select(
        "UID", *[all_by_tag("ids", t).alias(t) for t in IDENTIFIER_TYPES]
    )


def first_doi(ids: str | Column = IDENTIFIERS) -> Column:
    """The value of the first identifier, in stored order, typed exactly ``doi``."""
    return first_by_tag(ids, "doi")


def author_name_lists(records: DataFrame) -> DataFrame:
    """Numbered author, standard-name, researcher-id and ORCID lists per UID."""
    uniq = unique_records(records, {"names": NAMES})
    return uniq.select(
        "UID",
        name_list("names", "full_name").alias("authors"),
        name_list("names", "wos_standard").alias("standard_names"),
        name_list("names", "_r_id_tr").alias("rids"),
        name_list("names", "_orcid_id_tr").alias("orcids"),
        F.lower(name_list("names", "wos_standard")).alias("lc_standard_names"),
    )


def contributor_lists(records: DataFrame) -> DataFrame:
    """Numbered contributor names, researcher ids, ORCIDs and address-linked e-mails."""
    uniq = unique_records(
        records,
        {
            "contrib": F.transform(
                F.col("static_data.contributors.contributor"), lambda c: c["name"]
            ),
            "addr_names": flatten_lists(
                F.transform(F.col(ADDRESSES), lambda a: a["names"]["name"])
            ),
        },
    )
    return uniq.select(
        "UID",
        name_list("contrib", "full_name").alias("names"),
        name_list("contrib", "_r_id").alias("rids"),
        name_list("contrib", "_orcid_id").alias("orcids"),
        name_list("addr_names", "email_addr").alias("emails"),
    )


def abstract_text(records: DataFrame) -> DataFrame:
    """First abstract paragraph, cleaned for export, and the paragraph count."""
    uniq = unique_records(records, {"p": ABSTRACT_PARAGRAPHS})
    return uniq.select(
        "UID",
        clean_text(nth("p", 0), "wos").alias("abstract"),
        _size0(F.col("p")).cast("int").alias("n_paragraphs"),
    )


def _size0(arr: Column) -> Column:
    """List length, 0 for a null list."""
    return F.when(arr.isNull(), F.lit(0)).otherwise(F.size(arr))


def categories(records: DataFrame) -> DataFrame:
    """Headings, subheadings, first traditional (WC) and first extended (SC) subjects."""
    uniq = unique_records(records, {"cat": CATEGORIES})
    subjects = F.col("cat.subjects.subject")
    return uniq.select(
        "UID",
        join_nonempty("cat.headings.heading", "; ").alias("headings"),
        join_nonempty("cat.subheadings.subheading", "; ").alias("subheadings"),
        first_by_tag(subjects, "traditional", "_ascatype", "_VALUE").alias("WC"),
        first_by_tag(subjects, "extended", "_ascatype", "_VALUE").alias("SC"),
    )


def editions(records: DataFrame) -> DataFrame:
    """First edition, heading, subheading and subject, cleaned for delimited export."""
    uniq = unique_records(
        records,
        {"ed": f"{SUMMARY}.EWUID.edition", "cat": CATEGORIES},
    )
    return uniq.select(
        F.col("UID").alias("wosID"),
        clean_text(nth("ed", 0)["_value"], "basic").alias("Edition"),
        clean_text(nth("cat.headings.heading", 0), "basic").alias("heading"),
        clean_text(nth("cat.subheadings.subheading", 0), "basic").alias("subheading"),
        clean_text(nth("cat.subjects.subject", 0)["_VALUE"], "basic").alias("subject"),
    )


def open_access(records: DataFrame) -> DataFrame:
    """Open-access flag and ``| ``-joined open-access types (``''`` when none)."""
    uniq = unique_records(records, {"oa": OASES})
    return uniq.select(
        "UID",
        F.col("oa._is_OA").alias("isOpenAccess"),
        join_values(F.transform(F.col("oa.oas"), lambda o: o["_type"]), "| ").alias("openAccessType"),
    )


def page_ranges(records: DataFrame) -> DataFrame:
    """Page range text ``begin-end`` (``''`` if an end is missing) and page count."""
    uniq = unique_records(records, {"page": f"{PUB}.page"})
    return uniq.select(
        "UID",
        page_range("page._begin", "page._end").alias("pages"),
        F.col("page._page_count").alias("page_count"),
    )


def reprint_author_position(records: DataFrame) -> DataFrame:
    """1-based position of the first reprint author in ``_seq_no`` order; 0 if none."""
    uniq = unique_records(records, {"names": NAMES})
    ordered = sorted_by("names", "_seq_no")
    flags = F.transform(ordered, lambda n: F.coalesce(n["_reprint"] == "Y", F.lit(False)))
    return uniq.select(
        "UID",
        position_of(flags, True).alias("reprint_position"),
        _size0(F.col("names")).cast("int").alias("n_authors"),
    )


def doctype_counts(records: DataFrame) -> DataFrame:
    """Records per document-type list, the whole list (``; ``-joined) being the key."""
    uniq = unique_records(records, {"dt": f"{SUMMARY}.doctypes.doctype"})
    return rel.value_counts(
        uniq.select(join_nonempty("dt", "; ").alias("doctypes")), "doctypes", name="records"
    )


def year_counts(records: DataFrame) -> DataFrame:
    """Distinct records per publication year, null year as its own group."""
    uniq = unique_records(records, {"year": f"{PUB}._pubyear"})
    return rel.value_counts(uniq, "year", name="records")


def identifier_type_counts(records: DataFrame) -> DataFrame:
    """Identifier entries and distinct records per identifier type."""
    uniq = unique_records(records, {"ids": IDENTIFIERS})
    return rel.tag_counts(uniq, "ids", "_type", "UID").withColumnRenamed("_type", "id_type")


def duplicate_uids(records: DataFrame) -> DataFrame:
    """UIDs present in more than one row, with their row counts."""
    return (
        rel.value_counts(records.select("UID"), "UID", name="copies")
        .where(F.col("copies") > 1)
    )


def singleton_uids(records: DataFrame) -> DataFrame:
    """Records whose UID occurs exactly once; every copy of a repeated UID is dropped."""
    slim = records.select("UID", F.col(f"{PUB}._pubyear").alias("year"))
    return rel.drop_repeated_keys(slim, "UID")


def papers_by_organization(
    records: DataFrame, pattern: str, year: int | None = None
) -> DataFrame:
    """Records with an address organization matching a LIKE pattern (optionally a year).

    Copies of a record share its publication year, so the year filter is applied to the
    raw records, where Parquet skips row groups by their year statistics, before the
    dedupe.
    """
    if year is not None:
        records = records.where(F.col(f"{PUB}._pubyear") == F.lit(int(year)))
    uniq = unique_records(records, {"year": f"{PUB}._pubyear", "addr": ADDRESSES})
    counted = uniq.select(
        "UID", "year", rel.organization_matches(pattern, "addr").alias("n_matches")
    )
    return counted.where(F.col("n_matches") > 0)


def first_abstract(records: DataFrame) -> DataFrame:
    """Per UID, the first abstract paragraph with its UTF-8 byte and character lengths."""
    uniq = unique_records(records, {"abstract": F.get(F.col(ABSTRACT_PARAGRAPHS), 0)})
    return uniq.select(
        "UID",
        "abstract",
        utf8_length("abstract").cast("int").alias("bytes"),
        F.char_length("abstract").cast("int").alias("chars"),
    )


def split_long_abstracts(
    records: DataFrame, limit: int = INDEX_TERM_LIMIT
) -> tuple[DataFrame, DataFrame]:
    """(kept, excluded): excluded holds abstracts at or over ``limit`` UTF-8 bytes."""
    return quality.split_by_byte_length(first_abstract(records), "abstract", limit)


def record_summaries(records: DataFrame) -> DataFrame:
    """Per UID: publication year and the first ``item`` title."""
    uniq = unique_records(
        records, {"year": f"{PUB}._pubyear", "title": first_by_tag(TITLES, "item", "_type", "_VALUE")}
    )
    return uniq


# ---------------------------------------------------------------------------------
# Wide tables
# ---------------------------------------------------------------------------------


def _title(tag: str) -> Column:
    return first_by_tag(TITLES, tag, "_type", "_VALUE")


def _join_all(arr: Column, sep: str = "| ") -> Column:
    return join_nonempty(F.filter(arr, lambda v: v.isNotNull()), sep)


def _per_context(build):
    """Build a set of column expressions once per SparkContext.

    The wide tables are described by dozens of nested higher-order expressions; building
    them costs driver time per call, and they do not depend on the data, so they are
    reused while the same SparkContext is active.
    """
    owner, columns = None, {}

    def cached() -> dict[str, Column]:
        nonlocal owner, columns
        active = SparkContext._active_spark_context
        context = active and active._jsc
        if not columns or owner is not context:
            owner, columns = context, build()
        return dict(columns)

    cached.__doc__ = build.__doc__
    cached.__name__ = build.__name__
    return cached


# Columns of the paper table, in export order. Each is an expression over one record.
@_per_context
def paper_columns() -> dict[str, Column]:
    """The 46 paper-table columns as expressions over a record."""
    conf = F.col(CONFERENCES)

    def conf_loc(field: str) -> Column:
        return F.transform(conf, lambda c: c["conf_locations"]["conf_location"][field])

    names = F.col(NAMES)
    emails = flatten_lists(F.transform(F.col(ADDRESSES), lambda a: a["names"]["name"]))
    return {
        "wosID": F.col("UID"),
        "isOpenAccess": F.col(f"{OASES}._is_OA"),
        "openAccessType": join_values(F.transform(F.col(f"{OASES}.oas"), lambda o: o["_type"]), "| "),
        "abstract": F.get(F.col(ABSTRACT_PARAGRAPHS), 0),
        "fundingText": _join_all(F.col(f"{FULL}.fund_ack.fund_text.p"), " "),
        "citedReferenceCount": F.col(f"{FULL}.references._count"),
        "full_address": _join_all(F.transform(F.col(ADDRESSES), lambda a: a["address_spec"]["full_address"])),
        "reprintAddress": _join_all(
            F.transform(F.col(f"{FULL}.reprint_addresses.address_name"), lambda a: a["address_spec"]["full_address"])
        ),
        "articleNumber": all_by_tag(IDENTIFIERS, "art_no"),
        "publicationYear": F.col(f"{PUB}._pubyear"),
        "publicationDate": F.col(f"{PUB}._coverdate"),
        "volume": F.col(f"{PUB}._vol"),
        "issue": F.col(f"{PUB}._issue"),
        "partNumber": F.col(f"{PUB}._part_no"),
        "supplement": F.col(f"{PUB}._supplement"),
        "specialIssue": F.col(f"{PUB}._special_issue"),
        "earlyAccessDate": F.col(f"{PUB}._early_access_date"),
        "startPage": F.col(f"{PUB}.page._begin"),
        "endPage": F.col(f"{PUB}.page._end"),
        "numberOfPages": F.col(f"{PUB}.page._page_count"),
        "publisherCity": F.col(f"{PUBLISHER}.address_spec.city"),
        "publisherAddress": F.col(f"{PUBLISHER}.address_spec.full_address"),
        "publisher": F.col(f"{PUBLISHER}.names.name.full_name"),
        "keywordsPlus": _join_all(F.col("static_data.item.keywords_plus.keyword")),
        "conferenceDate": F.get(conf, 0)["conf_dates"]["conf_date"]["_VALUE"],
        "conferenceSponsor": _join_all(F.get(conf, 0)["sponsors"]["sponsor"]),
        "conferenceHost": _join_all(conf_loc("conf_host")),
        "conferenceTitle": _join_all(F.transform(conf, lambda c: c["conf_titles"]["conf_title"])),
        "documentType": _join_all(F.col(f"{SUMMARY}.doctypes.doctype")),
        "RID": name_list(names, "_r_id_tr"),
        "ORCID": name_list(names, "_orcid_id_tr"),
        "standardNames": name_list(names, "wos_standard"),
        "authors": name_list(names, "full_name"),
        "email": name_list(emails, "email_addr"),
        "paperTitle": _title("item"),
        "journalTitle": _title("source"),
        "journalAbbrev": _title("source_abbrev"),
        "journalISO": _title("abbrev_iso"),
        "issn": all_by_tag(IDENTIFIERS, "issn"),
        "doi": all_by_tag(IDENTIFIERS, "doi"),
        "eissn": all_by_tag(IDENTIFIERS, "eissn"),
        "isbn": all_by_tag(IDENTIFIERS, "isbn"),
        "pmid": all_by_tag(IDENTIFIERS, "pmid"),
        "conferenceLocation": _join_all(
            F.concat(conf_loc("conf_city"), conf_loc("conf_host"), conf_loc("conf_state"))
        ),
        "fundingOrgs": _join_all(
            F.transform(
                F.get(F.col(f"{FULL}.fund_ack.grants.grant"), 0)["grant_agency"], lambda g: g["_VALUE"]
            )
        ),
    }


NUMERIC_PAPER_COLUMNS = {"citedReferenceCount", "publicationYear", "numberOfPages"}


def papers(records: DataFrame) -> DataFrame:
    """The 46-column paper table: one row per UID, text cleaned for tab export.

    Records are deduplicated first, so repeated records never double a list. All
    facets come from one ``select`` over the record: no join and no Python UDF.
    Numeric columns stay numeric; ``lc_standard_names`` is the lower-cased standard
    names (null stays null).
    """
    cols = paper_columns()
    uniq = unique_records(records, {k: v for k, v in cols.items() if k != "wosID"})
    out = []
    for name in cols:
        c = F.col("UID") if name == "wosID" else F.col(name)
        if name not in NUMERIC_PAPER_COLUMNS and name != "wosID":
            c = clean_text(c, "wos")
        out.append(c.alias(name))
    out.append(F.lower(clean_text(F.col("standardNames"), "wos")).alias("lc_standard_names"))
    return uniq.select(*out)


def tagged_fields(records: DataFrame, categories_too: bool = False) -> DataFrame:
    """Two-letter field-tag table: 16 columns, or 21 with keywords and categories.

    ``DE`` (author keywords) and ``CT`` (conference titles) join with ``.`` in the
    short form and ``;`` in the long one.
    """
    sep = ";" if categories_too else "."
    names = F.col(NAMES)
    conf = F.col(CONFERENCES)
    cols: dict[str, Column] = {
        "PT": F.col(f"{PUB}._pubtype"),
        "PY": F.col(f"{PUB}._pubyear"),
        "EI": first_by_tag(IDENTIFIERS, "eissn"),
        "SN": first_by_tag(IDENTIFIERS, "issn"),
        "DI": first_by_tag(IDENTIFIERS, "doi"),
        "TI": _title("item"),
        "AB": F.array_join(F.col(ABSTRACT_PARAGRAPHS), " "),
        "DE": F.array_join(F.col(f"{FULL}.keywords.keyword"), sep),
    }
    if categories_too:
        cols["ID"] = F.array_join(F.col("static_data.item.keywords_plus.keyword"), ";")
    cols.update(
        {
            "CT": F.array_join(F.transform(conf, lambda c: c["conf_titles"]["conf_title"]), sep),
            "SO": _title("source"),
            "PU": F.col(f"{PUBLISHER}.names.name.full_name"),
            "FX": F.array_join(F.col(f"{FULL}.fund_ack.fund_text.p"), " "),
            "RP": F.array_join(
                F.transform(F.col(f"{FULL}.reprint_addresses.address_name"), lambda a: a["address_spec"]["full_address"]),
                "; ",
            ),
            "AU": F.array_join(F.transform(sorted_by(names, "_seq_no"), lambda n: n["wos_standard"]), "; "),
            "C1": F.array_join(F.transform(F.col(ADDRESSES), lambda a: a["address_spec"]["full_address"]), "; "),
        }
    )
    if categories_too:
        cat = F.col(CATEGORIES)
        cols.update(
            {
                "headings": F.array_join(cat["headings"]["heading"], "; "),
                "subheadings": F.array_join(cat["subheadings"]["subheading"], "; "),
                "WC": first_by_tag(cat["subjects"]["subject"], "traditional", "_ascatype", "_VALUE"),
                "SC": first_by_tag(cat["subjects"]["subject"], "extended", "_ascatype", "_VALUE"),
            }
        )
    uniq = unique_records(records, cols)
    return uniq.select(F.col("UID").alias("WoSid"), *[F.col(c) for c in cols])


def institution_report(records: DataFrame, year: int, pattern: str) -> DataFrame:
    """One institution's papers for one year, 21 report columns.

    An organization matches when any organization of any address matches the LIKE
    pattern. ``Eorg1``-``Eorg4`` are the first four organizations of the first address
    that has a match. Years compare as integers, so the filter reaches the scan.
    """
    addr = F.col(ADDRESSES)
    matching = F.filter(
        addr,
        lambda a: F.exists(
            F.coalesce(a["address_spec"]["organizations"]["organization"], F.array()),
            lambda o: F.coalesce(o["_VALUE"].like(pattern), F.lit(False)),
        ),
    )
    orgs = F.get(matching, 0)["address_spec"]["organizations"]["organization"]
    names = F.col(NAMES)
    reprint = F.get(F.filter(names, lambda n: n["_reprint"] == "Y"), 0)
    cols: dict[str, Column] = {
        "Year": F.col(f"{PUB}._pubyear"),
        "publicationType": F.col(f"{PUB}._pubtype"),
        "documentType": _join_all(F.col(f"{SUMMARY}.doctypes.doctype")),
        "publisher": F.col(f"{PUBLISHER}.names.name.full_name"),
        "publicationName": _title("source"),
        "pageCount": F.col(f"{PUB}.page._page_count"),
        "fundingText": _join_all(F.col(f"{FULL}.fund_ack.fund_text.p"), " "),
        "reprintAuthor": reprint["full_name"],
        "reprintAuthorAddress": F.get(F.col(f"{FULL}.reprint_addresses.address_name"), 0)["address_spec"]["full_address"],
        "full_address": _join_all(F.transform(addr, lambda a: a["address_spec"]["full_address"])),
        "standardNames": name_list(names, "wos_standard"),
        "issn": all_by_tag(IDENTIFIERS, "issn"),
        "doi": all_by_tag(IDENTIFIERS, "doi"),
        "eissn": all_by_tag(IDENTIFIERS, "eissn"),
        "isbn": all_by_tag(IDENTIFIERS, "isbn"),
        "pmid": all_by_tag(IDENTIFIERS, "pmid"),
        "Eorg1": F.get(orgs, 0)["_VALUE"],
        "Eorg2": F.get(orgs, 1)["_VALUE"],
        "Eorg3": F.get(orgs, 2)["_VALUE"],
        "Eorg4": F.get(orgs, 3)["_VALUE"],
    }
    chosen = records.where(
        (F.col(f"{PUB}._pubyear") == F.lit(int(year))) & (F.size(matching) > 0)
    )
    uniq = unique_records(chosen, cols)
    return uniq.select(F.col("UID").alias("wosId"), *[F.col(c) for c in cols])


def yearly_table(records: DataFrame) -> DataFrame:
    """27-column author-detail table; missing values are ``''``.

    Author columns hold one entry per author in ``_seq_no`` order joined with ``| ``;
    an author without a value contributes an empty entry, so the columns line up.
    """
    names = sorted_by(F.col(NAMES), "_seq_no")

    def per_author(expr) -> Column:
        return F.array_join(F.transform(names, lambda n: F.coalesce(expr(n), F.lit(""))), "| ")

    contrib = F.col("static_data.contributors.contributor")
    cols: dict[str, Column] = {
        "year": F.col(f"{PUB}._pubyear").cast("string"),
        "number": F.col(f"{PUB}._vol"),
        "issue": F.col(f"{PUB}._issue"),
        "pages": page_range(F.col(f"{PUB}.page._begin"), F.col(f"{PUB}.page._end")),
        "authors_full_name": per_author(lambda n: n["full_name"]),
        "authors_id_orcid": per_author(lambda n: n["_orcid_id_tr"]),
        "authors_id_dais": F.array_join(
            F.transform(contrib, lambda c: F.coalesce(c["name"]["_dais_id"], F.lit(""))), "| "
        ),
        "authors_id_research": per_author(lambda n: n["_r_id_tr"]),
        "authors_prefix": per_author(lambda n: F.lit(None).cast("string")),
        "authors_first_name": per_author(lambda n: n["first_name"]),
        "authors_middle_name": per_author(lambda n: F.lit(None).cast("string")),
        "authors_last_name": per_author(lambda n: n["last_name"]),
        "authors_suffix": per_author(lambda n: n["suffix"]),
        "authors_initials": per_author(
            lambda n: F.concat(F.substring(n["first_name"], 1, 1), F.substring(n["last_name"], 1, 1))
        ),
        "authors_display_name": per_author(lambda n: n["display_name"]),
        "authors_wos_name": per_author(lambda n: n["wos_standard"]),
        "authors_id_lang": per_author(lambda n: F.lit(None).cast("string")),
        "authors_email": per_author(lambda n: n["email_addr"]),
        "references": F.array_join(F.transform(F.col(REFERENCES), lambda r: r["uid"]), "| "),
        "issn": first_by_tag(IDENTIFIERS, "issn"),
        "doi": first_by_tag(IDENTIFIERS, "doi"),
        "title": _title("item"),
        "journal_name": _title("source"),
        "journal_abbrev": _title("source_abbrev"),
        "journal_iso": _title("abbrev_iso"),
        "abstract_paragraph": F.get(F.col(ABSTRACT_PARAGRAPHS), 0),
    }
    uniq = unique_records(records, cols)
    return uniq.select("UID", *[F.coalesce(F.col(c), F.lit("")).alias(c) for c in cols])


def compact(records: DataFrame) -> DataFrame:
    """Lift the useful subtrees to top-level columns, still nested."""
    return records.select(
        "UID",
        F.col(f"{PUB}").alias("pub_info"),
        F.col(f"{SUMMARY}.titles").alias("titles"),
        F.col(f"{SUMMARY}.names").alias("names"),
        F.col(f"{SUMMARY}.doctypes").alias("doctypes"),
        F.col(f"{FULL}.abstracts").alias("abstracts"),
        F.col(f"{FULL}.addresses").alias("addresses"),
        F.col(f"{FULL}.category_info").alias("category_info"),
        F.col(f"{FULL}.keywords").alias("keywords"),
        F.col(f"{FULL}.references").alias("references"),
        F.col("dynamic_data.cluster_related.identifiers").alias("identifiers"),
        F.col(OASES).alias("oases"),
    )


def times_cited(records: DataFrame) -> DataFrame:
    """Per distinct UID: resolved reference rows pointing at it from the deduplicated
    records (repeats counted) and the distinct records citing it; 0 and 0 if uncited.

    Counted per (cited, citing) pair before the per-paper count, both with partial
    aggregation, so the much-cited record costs one row per task and citer.
    """
    uniq = unique_records(records, {"cited": f"{REFERENCES}.uid"})
    edges = uniq.select(F.col("UID").alias("citing"), F.explode("cited").alias("cited")).where(
        is_resolved(F.col("cited"))
    )
    pairs = edges.groupBy("cited", "citing").agg(F.count(F.lit(1)).alias("n"))
    counts = pairs.groupBy(F.col("cited").alias("UID")).agg(
        F.sum("n").cast("long").alias("citations"), F.count(F.lit(1)).cast("long").alias("citing_records")
    )
    return uniq.select("UID").join(counts, on="UID", how="left").select(
        "UID",
        F.coalesce(F.col("citations"), F.lit(0)).cast("long").alias("citations"),
        F.coalesce(F.col("citing_records"), F.lit(0)).cast("long").alias("citing_records"),
    )


def related_papers(records: DataFrame, k: int = 10, hot_citers: int = 20_000) -> DataFrame:
    """(paper_id, rank, related_id, cocitations, similarity): for each cited paper, the ``k``
    papers most often cited together with it.

    Similarity is the share of records citing both among those citing either. Ties go to
    more common citations, then to the smaller id.

    Papers are numbered, and every cited paper gets whole reference lists of numbers, so its
    pairs are counted and ranked where they arise and only the nearest ones are sent on.
    """
    cited = reliable_checkpoint(citation_edges(records).distinct())
    papers = cited.groupBy("cited").agg(F.count(F.lit(1)).alias("n")).orderBy("cited")
    papers = reliable_checkpoint(papers.select("cited", "n", F.monotonically_increasing_id().alias("paper")))
    lists = rel.skew_safe_join(cited, papers, "cited").groupBy("citing").agg(F.collect_list(F.struct("paper", "n")).alias("refs"))
    lists = reliable_checkpoint(lists.select("refs"))
    compared = lists.agg(F.sum(F.size("refs").cast("long") * F.size("refs"))).first()[0] or 0
    # Each cited paper gets the lists that it stands in; a much-cited one is compared in parts.
    parts = F.ceil(F.col("n") / F.lit(hot_citers)).cast("int")
    sent = lists.select("refs", F.inline("refs")).select("refs", "paper", "n", parts.alias("parts"), F.explode(F.sequence(F.lit(0), parts - 1)).alias("part"))
    own = F.when(F.col("parts") == 1, F.col("refs")).otherwise(F.filter("refs", lambda r: F.pmod(r["paper"], F.col("parts")) == F.col("part")))
    sent = sent.withColumn("refs", own).select("paper", "part", "n", F.col("refs.paper").alias("related"), F.col("refs.n").alias("n_related"))
    sent = sent.repartition(rel.tasks_for(lists.sparkSession, compared), "paper", "part")
    pairs = sent.select("paper", "part", "n", F.inline(F.arrays_zip("related", "n_related"))).filter("paper <> related")
    together = pairs.groupBy("paper", "part", "n", "related", "n_related").agg(F.count(F.lit(1)).alias("cocitations"))
    alike = together.withColumn("similarity", F.col("cocitations") / (F.col("n") + F.col("n_related") - F.col("cocitations")))
    # Numbers follow the order of the ids, so ties end as they would by id.
    best = lambda *keys: F.row_number().over(Window.partitionBy(*keys).orderBy(F.desc("similarity"), F.desc("cocitations"), "related"))
    nearest = alike.withColumn("rank", best("paper", "part")).filter(F.col("rank") <= k).select("paper", "related", "cocitations", "similarity")
    ranked = nearest.withColumn("rank", best("paper")).filter(F.col("rank") <= k)
    named = lambda number, name: papers.select(F.col("paper").alias(number), F.col("cited").alias(name))
    ranked = rel.skew_safe_join(ranked.join(named("paper", "paper_id"), "paper"), named("related", "related_id"), "related")
    return ranked.select("paper_id", "rank", "related_id", "cocitations", "similarity")
