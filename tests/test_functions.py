"""Hand-written cases for the column functions and small operators."""

from __future__ import annotations

import pytest

from scholarspark.functions import (
    add_text_from_index,
    add_text_from_index_json,
    all_by_tag,
    clean_text,
    first_by_tag,
    flag_to_bool,
    id_from_url,
    name_list,
    page_range,
    pipe_wrap,
    position_of,
    strip_control_chars,
    year_of,
)
from scholarspark.operators import relational as rel


def one(spark, ddl, rows, *cols):
    return spark.createDataFrame(rows, ddl).select(*cols).collect()


def test_name_list_numbered_sorts_as_text_and_keeps_missing(spark):
    ddl = "names array<struct<_seq_no: bigint, full_name: string, orcid: string>>"
    rows = [([(1, "Zed", None), (2, "Abe", "X")],), ([],), (None,)]
    got = one(spark, ddl, rows, name_list("names", "full_name").alias("n"), name_list("names", "orcid").alias("o"))
    assert [tuple(r) for r in got] == [("Abe 2| Zed 1", "1| X 2"), (None, None), (None, None)]


def test_name_list_sorts_ten_before_two(spark):
    ddl = "names array<struct<_seq_no: bigint, full_name: string>>"
    got = one(spark, ddl, [([(2, None), (10, None)],)], name_list("names", "full_name").alias("n"))
    assert got[0].n == "10| 2"


def test_tag_lookups(spark):
    ddl = "ids array<struct<_type: string, _value: string>>"
    rows = [([("issn", "b"), ("issn", "a"), ("doi", None)],)]
    got = one(
        spark,
        ddl,
        rows,
        first_by_tag("ids", "issn").alias("first"),
        all_by_tag("ids", "issn").alias("all"),
        all_by_tag("ids", "doi").alias("doi"),
        first_by_tag("ids", "isbn").alias("none"),
    )
    assert tuple(got[0]) == ("b", "a| b", None, None)


@pytest.mark.parametrize(
    "index, text, n",
    [
        ({"a": [0, 3], "b": [1]}, "a b a", 3),
        ({"a": [0], "b": [0]}, "b", 1),
        ({}, "", 0),
        (None, None, 0),
        ({"a": [5, 5], "b": [2]}, "b a", 2),
    ],
)
def test_text_from_index(spark, index, text, n):
    df = spark.createDataFrame([(index,)], "m map<string, array<int>>")
    got = add_text_from_index(df, "m", "t", "n").select("t", "n").first()
    assert (got.t, got.n) == (text, n)


def test_text_from_index_json_keeps_gaps_and_collapses(spark):
    js = '{"IndexLength": 4, "InvertedIndex": {"a": [0, 3], "b": [1], " ": [2], "z": [9]}}'
    df = spark.createDataFrame([(js,), (None,)], "j string")
    raw = add_text_from_index_json(df, "j", "t").select("t").collect()
    squeezed = add_text_from_index_json(df, "j", "t", collapse=True).select("t").collect()
    assert raw[0].t == "a b  a" and raw[1].t is None
    assert squeezed[0].t == "a b a"


def test_id_from_url_and_pipe_wrap(spark):
    rows = [("https://x.org/W1", ["a", "b"]), ("W1", []), (None, None)]
    got = one(spark, "u string, l array<string>", rows, id_from_url("u").alias("id"), pipe_wrap("l").alias("p"))
    assert [tuple(r) for r in got] == [("W1", "|a|b|"), ("W1", None), (None, None)]
    scopus = one(spark, "u string", [("https://s.com/a?authorID=7&p=2",)], id_from_url("u", "scopus").alias("s"))
    assert scopus[0].s == "7"


@pytest.mark.parametrize(
    "profile, text, expected",
    [
        ("basic", 'a"b\\c\td', "abc\td"),
        ("wos", 'a"b\\c\td', "abc d"),
        ("openalex", "  a\tb\nc\r\bd  ", "a bcd"),
        ("patent_text", 'a\tb\n"c"\\', "a tbc\\"),
        ("patent_2020", 'a\tb\n"c"\\', "a tbc"),
        ("patent_name", 'O"Neil', "ONeil"),
        ("patent_org", 'A"B\nC', "A,BC"),
        ("class_title", "a\tb", "ab"),
    ],
)
def test_clean_text_profiles(spark, profile, text, expected):
    got = one(spark, "t string", [(text,)], clean_text("t", profile).alias("c"))
    assert got[0].c == expected


def test_strip_control_chars_keeps_nbsp(spark):
    got = one(spark, "t string", [("a\x00b\tc\u0085d e",)], strip_control_chars("t").alias("c"))
    assert got[0].c == "abcd e"


def test_small_helpers(spark):
    rows = [("1", "9", 1, "2019-02-30"), ("", None, None, "2019-03-01")]
    got = one(
        spark,
        "b string, e string, f int, d string",
        rows,
        page_range("b", "e").alias("p"),
        flag_to_bool("f").alias("flag"),
        year_of("d").alias("y"),
    )
    assert [tuple(r) for r in got] == [("1-9", True, None), ("", False, 2019)]
    pos = one(spark, "a array<boolean>", [([False, True, True],), (None,)], position_of("a", True).alias("p"))
    assert [r.p for r in pos] == [2, 0]


def test_citation_history_orders_with_repeats(spark):
    vertices = spark.createDataFrame([("p",), ("q",)], "id string")
    edges = spark.createDataFrame([("p", 2001), ("p", 1999), ("p", 2001), ("p", None)], "cited string, citing_year bigint")
    got = dict(rel.citation_history(vertices, edges).collect())
    assert got == {"p": "1999|2001|2001", "q": ""}


def test_dedupe_and_drop_repeated_keys(spark):
    df = spark.createDataFrame([(1,), (1,), (2,)], "k int")
    assert sorted(r.k for r in rel.dedupe(df, ["k"]).collect()) == [1, 2]
    assert [r.k for r in rel.drop_repeated_keys(df, "k").collect()] == [2]


def test_cooccurrence_is_symmetric_and_distinct(spark):
    df = spark.createDataFrame([("g1", "a"), ("g1", "b"), ("g2", "a"), ("g2", "b"), ("g3", "c")], "g string, m string")
    got = sorted(tuple(r) for r in rel.cooccurrence_edges(df, "g", "m").collect())
    assert got == [("a", "b"), ("b", "a")]


def test_top_neighbors_ranks_nulls_last(spark):
    df = spark.createDataFrame([(1, 10, 0.5), (1, 11, None), (1, 12, 0.9), (1, 13, 0.5)], "src int, dst int, w double")
    got = sorted((r.dst, r.rank) for r in rel.top_neighbors(df, 3, "w").collect())
    assert got == [(10, 2), (12, 1), (13, 3)]


def test_profile_nulls_counts_every_column(spark):
    df = spark.createDataFrame([(1, None, ""), (None, None, "x")], "a int, b string, c string")
    got = {r.column_name: (r.nulls, r.non_nulls) for r in rel.profile_nulls(df).collect()}
    assert got == {"a": (1, 1), "b": (2, 0), "c": (0, 2)}


def test_taxonomy_nodes_and_edges(spark):
    df = spark.createDataFrame([("p1", "A", "A01"), ("p1", "A", None), ("p2", "B", "B02")], "p string, s string, c string")
    nodes = sorted(tuple(r) for r in rel.taxonomy_nodes(df, {"section": "s", "class": "c"}).collect())
    assert nodes == [("A", "section", "A"), ("A01", "class", "A01"), ("B", "section", "B"), ("B02", "class", "B02")]
    edges = sorted(tuple(r) for r in rel.taxonomy_edges(df, "p", ["s", "c"]).collect())
    assert edges == [("p1", "A"), ("p1", "A01"), ("p2", "B"), ("p2", "B02")]


def test_filter_by_values_trims_literals_only(spark):
    df = spark.createDataFrame([("data processing",), (" data processing",)], "n string")
    got = [r.n for r in rel.filter_by_values(df, ["n"], ["  Data Processing "]).collect()]
    assert got == ["data processing"]


def test_year_of_rejects_bad_dates(spark):
    rows = [(x,) for x in ["", "2019-13-45", "03/07/2011", "n/a", "2010-02-30", "0000-00-00", "2011-05-06"]]
    got = [r.y for r in one(spark, "d string", rows, year_of("d").alias("y"))]
    assert got == [None] * 6 + [2011]


def test_union_and_distinct(spark):
    a = spark.createDataFrame([(1,)], "x int")
    assert rel.union_tables([a, a]).count() == 2
    assert rel.union_tables([a, a], distinct=True).count() == 1
