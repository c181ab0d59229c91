"""Tables built from nested patent records, on a few records made up for the test."""

from __future__ import annotations

import json

import pytest

from scholarspark.plans import patent_records

SCHEMA = """patent_id string,
assignees array<struct<assignee_id: string, disambig_assignee_individual_name_first: string, disambig_assignee_individual_name_last: string,
  disambig_assignee_organization: string, assignee_type: int, location_id: string>>,
attorneys array<struct<attorney_id: string, disambig_attorney_name_first: string, disambig_attorney_name_last: string, disambig_attorney_organization: string>>,
examiners array<struct<examiner_id: string, name_first: string, name_last: string, role: string, art_group: string>>,
gov_orgs array<struct<gi_organization_id: long, fedagency_name: string, level_one: string, level_two: string, level_three: string>>,
gov_statements array<struct<gi_statement: string>>,
applications array<struct<application_id: string, patent_application_type: string, filing_date: string, rule_47_flag: boolean>>,
application_citations array<struct<citation_document_number: string>>,
nber array<struct<category_id: string, category_title: string, subcategory_id: string, subcategory_title: string>>"""


@pytest.fixture(scope="module")
def release(spark):
    ann, acme = ("a1", "Ann", "Lee", None, 4, "L1"), ("a2", None, None, "Acme", 2, None)
    records = [
        ("p1", [ann, acme, ann], [("t1", None, None, "Law Firm")], [("e1", "Ed", "Roe", "primary", "1700"), ("e1", "Ed", "Roe", "assistant", "1700")],
         [(7, "Agency", "a", None, None)], [("Made under a grant.",)], [("05/000001", "05", "2005-02-30", None), ("05/000001", "05", "2005-03-01", None)], [],
         [("1", "Chemical", "11", "Coating"), ("1", "Chemical", None, "None")]),
        ("p2", [acme], [("t1", None, None, "Law Firm")], [], [(7, "Agency", "a", None, None)], [], [("06/000002", "05", "2006-01-01", None)],
         [("2005/20050000001",), ("2005/20050000001",), ("20050000001",), (None,), ("2004/20040000009",)], []),
        ("gone", [ann], [], [], [], [], [], [], []),
    ]
    patents = spark.createDataFrame([("p1", "2007-03-01"), ("p2", "2009-06-01"), ("p3", "n/a")], "patent_id string, patent_date string")
    inventors = spark.createDataFrame(
        [("p1", "i1", "Io", "Ma", "L1"), ("p2", "i1", "Io", "Ma", "L1"), ("p1", "i2", "Bo", "Li", None)],
        "patent_id string, inventor_id string, disambig_inventor_name_first string, disambig_inventor_name_last string, location_id string",
    )
    places = spark.createDataFrame([("L1", "Ghent"), ("L1", "Ghent"), ("L2", "Bonn")], "location_id string, disambig_city string")
    citations = spark.createDataFrame([("p2", "p1"), ("p2", "p1"), ("p2", "older"), ("gone", "p1")], "patent_id string, citation_patent_id string")
    return patents, spark.createDataFrame(records, SCHEMA), inventors, places, citations


def test_release_with_counts(release):
    vertices, edges = patent_records.release_with_counts(*release)
    rows = lambda df, *columns: sorted((tuple(r) for r in df.select(*columns).collect()), key=str)
    assert rows(vertices["examiner"], "examiner_id", "role") == [("e1", "assistant"), ("e1", "primary")]
    assert rows(vertices["nber"], "class_id", "level", "label") == [("1", "category", "Chemical"), ("11", "sub_category", "Coating")]
    assert rows(vertices["government_organization"], "gi_organization_id", "gi_statement") == [(7, "Made under a grant."), (7, None)]
    patent = ("patent_id", "patent_processing_days", "num_us_patents_cited", "num_times_cited_by_us_patents", "num_us_applications_cited")
    assert rows(vertices["patent"], *patent) == [("p1", 730, 0, 1, 0), ("p2", 1247, 2, 0, 3), ("p3", None, 0, 0, 0)]
    assert rows(vertices["inventor"], "inventor_id", "num_patents", "years_active", "num_assignees") == [("i1", 2, 3, 2), ("i2", 1, 1, 2)]
    assert rows(vertices["assignee"], "assignee_id", "num_patents", "num_inventors") == [("a1", 1, 2), ("a2", 2, 2)]
    assert rows(vertices["lawyer"], "attorney_id", "num_patents", "num_assignees", "num_inventors") == [("t1", 2, 2, 2)]
    assert rows(vertices["location"], "location_id", "num_patents", "num_inventors", "num_assignees") == [("L1", 3, 1, 1), ("L2", None, None, None)]
    assert rows(edges["examiner_of"], "*") == [("p1", "e1")]
    assert rows(edges["nber_category_of"], "*") == [("p1", "1", "category"), ("p1", "11", "sub_category")]
    assert rows(edges["assigned_to"], "*") == [("gone", "a1"), ("p1", "a1"), ("p1", "a2"), ("p2", "a2")]


def test_cited_applications_lead_to_their_patents(release):
    found = patent_records.application_citations(release[1]).collect()
    assert [tuple(r) for r in found] == [("p2", "2005/20050000001", "05/000001", "p1")]


def test_graph_rows_hold_properties_as_json(release):
    from scholarspark.operators.graph_mapping import graph_rows

    vertices, edges = patent_records.release_with_counts(*release)
    rows = graph_rows({"examiner": vertices["examiner"]}, {"nber_category_of": edges["nber_category_of"]}).collect()
    assert {(r.kind, r.label, r.id, r.target) for r in rows} == {
        ("vertex", "examiner", "e1", None), ("edge", "nber_category_of", "p1", "1"), ("edge", "nber_category_of", "p1", "11")}
    assert {json.loads(r.properties).get("level") for r in rows if r.kind == "edge"} == {"category", "sub_category"}
