"""Declared input schemas and versioned positional layouts.

Declaring schemas avoids a full inference pass over the dumps and keeps types stable
across releases (inference reads ``vol="007"`` as 7, for instance). Layouts of
positional files are data: each release is a list of (name, type, cleaning) entries and
``operators.relational.apply_layout`` turns one into a single ``select``.
"""

from __future__ import annotations

from dataclasses import dataclass

# One citation-index record (row tag REC). Attributes are ``_name``; element text is
# ``_VALUE``; identifier values use ``_value`` only, so the two spellings never collide.
WOS_RECORD_DDL = """
UID string,
dynamic_data struct<
  cluster_related: struct<identifiers: struct<identifier: array<struct<_type: string, _value: string>>>>,
  ic_related: struct<oases: struct<_is_OA: string, oas: array<struct<_type: string>>>>>,
static_data struct<
  summary: struct<
    EWUID: struct<edition: array<struct<_value: string>>>,
    pub_info: struct<_pubyear: bigint, _pubtype: string, _coverdate: string, _vol: string,
      _issue: string, _part_no: string, _supplement: string, _special_issue: string,
      _early_access_date: string, page: struct<_begin: string, _end: string, _page_count: bigint>>,
    titles: struct<title: array<struct<_VALUE: string, _type: string>>>,
    names: struct<name: array<struct<_seq_no: bigint, _role: string, _reprint: string,
      _orcid_id_tr: string, _r_id_tr: string, display_name: string, full_name: string,
      wos_standard: string, first_name: string, last_name: string, suffix: string,
      email_addr: string>>>,
    doctypes: struct<doctype: array<string>>,
    conferences: struct<conference: array<struct<
      conf_titles: struct<conf_title: string>,
      conf_dates: struct<conf_date: struct<_VALUE: string>>,
      conf_locations: struct<conf_location: struct<conf_city: string, conf_host: string, conf_state: string>>,
      sponsors: struct<sponsor: array<string>>>>>,
    publishers: struct<publisher: struct<address_spec: struct<city: string, full_address: string>,
      names: struct<name: struct<full_name: string>>>>>,
  fullrecord_metadata: struct<
    abstracts: struct<abstract: struct<abstract_text: struct<p: array<string>>>>,
    addresses: struct<address_name: array<struct<
      address_spec: struct<full_address: string,
        organizations: struct<organization: array<struct<_VALUE: string, _pref: string>>>>,
      names: struct<name: array<struct<_seq_no: bigint, full_name: string, email_addr: string>>>>>>,
    reprint_addresses: struct<address_name: array<struct<address_spec: struct<full_address: string>>>>,
    category_info: struct<headings: struct<heading: array<string>>,
      subheadings: struct<subheading: array<string>>,
      subjects: struct<subject: array<struct<_VALUE: string, _ascatype: string>>>>,
    fund_ack: struct<fund_text: struct<p: array<string>>,
      grants: struct<grant: array<struct<grant_agency: array<struct<_VALUE: string>>>>>>,
    keywords: struct<keyword: array<string>>,
    references: struct<_count: bigint, reference: array<struct<uid: string, year: string, art_no: string>>>>,
  item: struct<keywords_plus: struct<keyword: array<string>>>,
  contributors: struct<contributor: array<struct<name: struct<_seq_no: bigint, _orcid_id: string,
    _r_id: string, _dais_id: string, full_name: string>>>>>
"""

# Open-catalogue works, with the abstract index forced to a map (its keys are words,
# so inference would otherwise make one struct field per distinct word).
OPENALEX_WORK_DDL = """
id string, doi string, title string, display_name string, publication_date string,
type string, cited_by_count bigint, is_retracted boolean, is_paratext boolean,
cited_by_api_url string, created_date string, updated_date string,
ids struct<mag: bigint, pmid: string>,
host_venue struct<id: string>,
open_access struct<is_oa: boolean, oa_status: string, oa_url: string>,
authorships array<struct<author: struct<id: string>, institutions: array<struct<id: string>>>>,
concepts array<struct<id: string, score: double>>,
referenced_works array<string>,
related_works array<string>,
abstract_inverted_index map<string, array<int>>
"""

# Fields of the catalogue dump whose objects have open key sets (forced to maps).
OPENALEX_MAP_FIELDS = {"abstract_inverted_index": "map<string, array<int>>"}

# The patent release's main tables as headed tab-separated files.
PATENT_TSV_DDL = {
    "g_patent": "patent_id string, patent_type string, patent_date string, patent_title string, "
    "patent_abstract string, wipo_kind string, num_claims int",
    "g_inventor_disambiguated": "patent_id string, inventor_id string, "
    "disambig_inventor_name_first string, disambig_inventor_name_last string, "
    "male_flag int, location_id string",
    "g_us_patent_citation": "patent_id string, citation_patent_id string",
    "g_cpc_current": "patent_id string, cpc_section string, cpc_class string, "
    "cpc_subclass string, cpc_group string",
}


@dataclass(frozen=True)
class Column:
    """One positional column: output name, Spark type and cleaning profile (or None)."""

    name: str
    dtype: str
    clean: str | None = None
    parse: str | None = None  # "date" parses yyyy-MM-dd text
    skip: bool = False  # present in the file, not kept


@dataclass(frozen=True)
class Layout:
    """A versioned positional layout of one dump file."""

    label: str
    version: str
    columns: tuple[Column, ...]

    @property
    def names(self) -> list[str]:
        return [c.name for c in self.columns]


# Academic-graph Papers, 2021 release: 25 columns, journal id at index 11.
MAG_PAPERS_2021 = Layout(
    "Papers",
    "2021",
    (
        Column("paperId", "bigint"),
        Column("rank", "int"),
        Column("doi", "string"),
        Column("docType", "string"),
        Column("paperTitle", "string"),
        Column("originalTitle", "string", clean="basic"),
        Column("bookTitle", "string", clean="basic"),
        Column("year", "int"),
        Column("date", "date", parse="date"),
        Column("onlineDate", "string"),
        Column("publisher", "string", clean="basic"),
        Column("journalId", "bigint"),
        Column("conferenceSeriesId", "bigint"),
        Column("conferenceInstanceId", "bigint"),
        Column("volume", "string"),
        Column("issue", "string"),
        Column("firstPage", "string"),
        Column("lastPage", "string"),
        Column("referenceCount", "bigint"),
        Column("citationCount", "bigint"),
        Column("estimatedCitation", "bigint"),
        Column("originalVenue", "string", clean="basic"),
        Column("familyId", "bigint"),
        Column("familyRank", "int"),
        Column("createdDate", "date", parse="date"),
    ),
)

# Older Papers layout: 22 columns (no online date, family id or family rank), so the
# journal id sits at index 10.
MAG_PAPERS_OLD = Layout(
    "Papers",
    "older",
    tuple(c for c in MAG_PAPERS_2021.columns if c.name not in {"onlineDate", "familyId", "familyRank"}),
)

MAG_FIELDS_2021 = Layout(
    "FieldsOfStudy",
    "2021",
    (
        Column("fieldOfStudyId", "bigint"),
        Column("rank", "int"),
        Column("normalizedName", "string"),
        Column("displayName", "string", clean="basic"),
        Column("mainType", "string"),
        Column("level", "int"),
        Column("paperCount", "bigint"),
        Column("paperFamilyCount", "bigint"),
        Column("citationCount", "bigint"),
        Column("createdDate", "date", parse="date"),
    ),
)

# The other 2021 entity files; ``skip`` marks columns the vertex tables leave out.
MAG_AUTHORS_2021 = Layout(
    "Authors",
    "2021",
    (
        Column("authorId", "bigint"),
        Column("rank", "int"),
        Column("normalizedName", "string"),
        Column("displayName", "string", clean="basic"),
        Column("lastKnownAffiliationId", "bigint"),
        Column("paperCount", "bigint"),
        Column("paperFamilyCount", "bigint", skip=True),
        Column("citationCount", "bigint"),
        Column("createdDate", "date", parse="date"),
    ),
)
MAG_AFFILIATIONS_2021 = Layout(
    "Affiliations",
    "2021",
    (
        Column("affiliationId", "bigint"),
        Column("rank", "int"),
        Column("normalizedName", "string"),
        Column("displayName", "string", clean="basic"),
        Column("gridId", "string"),
        Column("officialPage", "string"),
        Column("wikiPage", "string"),
        Column("paperCount", "bigint"),
        Column("paperFamilyCount", "bigint"),
        Column("citationCount", "bigint"),
        Column("iso3166Code", "string"),
        Column("latitude", "float"),
        Column("longitude", "float"),
        Column("createdDate", "date", parse="date"),
    ),
)
MAG_JOURNALS_2021 = Layout(
    "Journals",
    "2021",
    (
        Column("journalId", "bigint"),
        Column("rank", "int"),
        Column("normalizedName", "string"),
        Column("displayName", "string", clean="basic"),
        Column("issn", "string"),
        Column("publisher", "string", clean="basic"),
        Column("webpage", "string"),
        Column("paperCount", "bigint"),
        Column("paperFamilyCount", "bigint"),
        Column("citationCount", "bigint"),
        Column("createdDate", "date", parse="date"),
    ),
)
MAG_CONFERENCE_SERIES_2021 = Layout(
    "ConferenceSeries",
    "2021",
    (
        Column("conferenceSeriesId", "bigint"),
        Column("rank", "int"),
        Column("normalizedName", "string"),
        Column("displayName", "string", clean="basic"),
        Column("paperCount", "bigint"),
        Column("paperFamilyCount", "bigint"),
        Column("citationCount", "bigint"),
        Column("createdDate", "date", parse="date"),
    ),
)
# The instance file's count column holds paper counts, so it is named paperCount.
MAG_CONFERENCE_INSTANCES_2021 = Layout(
    "ConferenceInstances",
    "2021",
    (
        Column("conferenceInstanceId", "bigint"),
        Column("normalizedName", "string"),
        Column("displayName", "string", clean="basic"),
        Column("conferenceSeriesId", "bigint"),
        Column("location", "string", clean="basic"),
        Column("officialUrl", "string"),
        Column("startDate", "date", parse="date"),
        Column("endDate", "date", parse="date"),
        Column("abstractRegistrationDate", "date", parse="date"),
        Column("submissionDeadlineDate", "date", parse="date"),
        Column("notificationDueDate", "date", parse="date"),
        Column("finalVersionDueDate", "date", parse="date"),
        Column("paperCount", "bigint"),
        Column("paperFamilyCount", "bigint"),
        Column("citationCount", "bigint"),
        Column("latitude", "float"),
        Column("longitude", "float"),
        Column("createdDate", "date", parse="date"),
    ),
)

LAYOUTS = {
    ("Authors", "2021"): MAG_AUTHORS_2021,
    ("Affiliations", "2021"): MAG_AFFILIATIONS_2021,
    ("Journals", "2021"): MAG_JOURNALS_2021,
    ("ConferenceSeries", "2021"): MAG_CONFERENCE_SERIES_2021,
    ("ConferenceInstances", "2021"): MAG_CONFERENCE_INSTANCES_2021,
    ("Papers", "2021"): MAG_PAPERS_2021,
    ("Papers", "older"): MAG_PAPERS_OLD,
    ("FieldsOfStudy", "2021"): MAG_FIELDS_2021,
}
