"""Party vertices and edges from small hand-built release rows (all values made up)."""

from __future__ import annotations

from scholarspark.plans import patents


def test_party_tables(spark):
    t = {
        "g_application": spark.createDataFrame(
            [("15/1", "p2", "utility", "2015-02-30", True), ("15/1", "p1", "utility", "2015-03-01", None)],
            patents.PARTY_DDL["g_application"],
        ),
        "g_assignee_disambiguated": spark.createDataFrame(
            [("p1", "as1", None, None, 'Acme "Labs"', 2, "loc1"), ("p2", "as1", None, None, 'Acme "Labs"', 2, "loc1"),
             ("p3", "as2", "Ann", "Lee", None, 4, None)],
            patents.PARTY_DDL["g_assignee_disambiguated"],
        ),
        "g_attorney_disambiguated": spark.createDataFrame(
            [("p1", "at1", None, None, "Law\nFirm")], patents.PARTY_DDL["g_attorney_disambiguated"]
        ),
        "g_gov_interest_org": spark.createDataFrame(
            [("p1", 7, "Agency", "a", "b", None), ("p2", 7, "Agency", "a", "b", None)], patents.PARTY_DDL["g_gov_interest_org"]
        ),
    }
    apps = patents.application_vertices(t["g_application"]).collect()
    assert [(r.application_id, r.filing_date, r.filing_year) for r in apps] == [("15/1", "2015-03-01", 2015)]
    names = sorted((r.assignee_id, r.assignee_name) for r in patents.assignee_vertices(t["g_assignee_disambiguated"]).collect())
    assert names == [("as1", "Acme ,Labs,"), ("as2", "Ann Lee")]
    assert patents.attorney_vertices(t["g_attorney_disambiguated"]).first().attorney_name == "LawFirm"
    two_types = t["g_assignee_disambiguated"].filter("assignee_id = 'as2'").selectExpr("*", "explode(array(4, 5)) AS kind").drop("assignee_type").withColumnRenamed("kind", "assignee_type")
    assert sorted(r.assignee_type for r in patents.assignee_vertices(two_types).collect()) == [4, 5]


def test_party_graph_from_nested_records(spark):
    lists = {"g_application": "applications", "g_assignee_disambiguated": "assignees", "g_attorney_disambiguated": "attorneys", "g_gov_interest_org": "gov_orgs"}
    entries = {table: patents.PARTY_DDL[table].removeprefix("patent_id string, ").replace("patent_id string, ", "") for table in lists}
    shape = ", ".join(f"{column} array<struct<{entries[table].replace(' ', ':').replace(',:', ',')}>>" for table, column in lists.items())
    gov = (7, "Agency", "a", "b", None)
    record = ("p1", [("15/1", "utility", "2015-03-01", None)], [("as1", "Ann", "Lee", "Acme", 2, "loc1")], [("at1", "Bo", "Li", None)], [gov])
    records = spark.createDataFrame([record, record, ("p2", [], [], [], [gov])], f"patent_id string, {shape}")
    place = ("loc1", "Ghent", None, "BE", 51.0, 3.7, None, None, None)
    locations = spark.createDataFrame([place, place, ("loc1", "Gent", *place[2:])], patents.PARTY_DDL["g_location_disambiguated"])
    inventors = spark.createDataFrame([("loc1", "in1"), (None, "in2")], "location_id string, inventor_id string")
    graph = patents.party_graph(records, locations, inventors, spark.createDataFrame([("p1",)], "patent_id string")).collect()
    assert sorted((r.label, r.id) for r in graph if r.kind == "vertex") == [
        ("application", "15/1"), ("assignee", "as1"), ("attorney", "at1"), ("government_organization", "7"), ("location", "loc1"), ("location", "loc1")]
    assert sorted((r.label, r.id, r.target) for r in graph if r.kind == "edge") == [
        ("assigned_to", "p1", "as1"), ("assignee_located_in", "loc1", "as1"), ("attorney_of", "p1", "at1"), ("becomes", "15/1", "p1"),
        ("interested_in", "p1", "7"), ("inventor_located_in", "loc1", "in1")]
