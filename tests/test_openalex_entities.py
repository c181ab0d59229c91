"""Entity vertex tables from small hand-built catalogue rows (all values made up)."""

from __future__ import annotations

from scholarspark.plans import openalex


def test_author_ids_are_bare(spark):
    rows = [
        (
            "https://openalex.org/A1", " Ann\tLee ", 3, 10, "2020-01-01", "2021-01-01",
            (5, "https://orcid.org/0000-0001", "https://www.scopus.com/x?authorID=77&origin=y", "https://twitter.com/ann", "https://en.wikipedia.org/wiki/Ann%20Lee"),
            ["A. Lee", None], "https://api.openalex.org/works?a=1", [("https://openalex.org/C9",)],
        ),
        ("https://openalex.org/A2", None, 0, 0, None, None, None, [], None, None),
    ]
    df = spark.createDataFrame(rows, openalex.AUTHOR_DDL)
    got = {r.openalex_author_id: r for r in openalex.entity_vertices(df, "author").collect()}
    a1 = got["A1"]
    assert (a1.display_name, a1.author_name, a1.orc_id, a1.scopus_id, a1.twitter_id, a1.wiki_id) == (
        " Ann\tLee ", " ann\tlee ", "0000-0001", "77", "ann", "Ann%20Lee"
    )
    assert a1.alternative_names == "|A. Lee|"
    assert got["A2"].alternative_names is None and got["A2"].orc_id is None
    edges = [tuple(r) for r in openalex.entity_edges(df, "x_concepts").collect()]
    assert edges == [("A1", "C9")]


def test_venue_societies_one_row_each(spark):
    rows = [
        (
            "https://openalex.org/V1", "Journal", 1, 1, None, None, "1234-5678", "J.", [], "Pub", None, None,
            True, False, (1, ["1234-5678", "8765-4321"], None, None),
            [("https://s1.org", "Society One"), ("https://s2.org", None), (None, " ")], [],
        )
    ]
    df = spark.createDataFrame(rows, openalex.VENUE_DDL)
    v = openalex.entity_vertices(df, "venue").first()
    assert (v.openalex_venues_id, v.display_name, v.issns) == ("V1", "Journal", "|1234-5678|8765-4321|")
    socs = sorted((r.url, r.organization) for r in openalex.societies(df).collect())
    assert socs == [("https://s1.org", "Society One"), ("https://s2.org", None)]
