"""Operators on small hand-built tables (all values made up for the tests)."""

from __future__ import annotations

from pyspark.sql import functions as F

from scholarspark.functions import derived_document_key, empty_to_null, fill_null, join_values, slice_id
from scholarspark.operators import quality, search
from scholarspark.operators import relational as rel
from scholarspark.sources.schemas import MAG_PAPERS_OLD


def test_merge_facets_and_attach_lists(spark):
    a = spark.createDataFrame([(1, "x"), (2, "y")], "k int, a string")
    b = spark.createDataFrame([(2, "z"), (3, "w")], "k int, b string")
    merged = sorted(tuple(r) for r in rel.merge_facets([a, b], "k", "full").collect())
    assert merged == [(1, "x", None), (2, "y", "z"), (3, None, "w")]
    child = spark.createDataFrame([(1, 2, "b"), (1, 1, "a"), (1, 1, None)], "k int, seq int, v string")
    lists = dict(rel.attach_lists(a, child, "k", "v", "vs", order=["seq"]).select("k", "vs").collect())
    assert lists == {1: "a|b", 2: ""}


def test_tag_counts_and_sorted_list_agg(spark):
    df = spark.createDataFrame(
        [("r1", [("issn", "b"), ("issn", "a")]), ("r2", [("doi", "d")]), ("r3", None)],
        "id string, ids array<struct<_type: string, _value: string>>",
    )
    got = {r["_type"]: (r.entries, r.records) for r in rel.tag_counts(df, "ids", "_type", "id").collect()}
    assert got == {"issn": (2, 1), "doi": (1, 1)}
    rows = spark.createDataFrame([(1, "b", "2"), (1, "a", "1"), (1, "a", None)], "k int, n string, s string")
    agg = rel.sorted_list_agg(rows, "k", ["n", "s"]).first()
    assert (agg.n, agg.s) == ("a| a| b", "1| 2")


def test_edges_from_array_two_levels_and_prefixes(spark):
    df = spark.createDataFrame(
        [("w1", [(["i1", "i2"],), ([],), (None,)]), ("w2", None)], "id string, auth array<struct<inst: array<string>>>"
    )
    edges = sorted(tuple(r) for r in rel.edges_from_array(df, "id", "auth", inner_path="inst").collect())
    assert edges == [("w1", "i1"), ("w1", "i2")]
    ids = spark.createDataFrame([(7, None)], "p bigint, a bigint")
    assert tuple(rel.namespace_ids(ids, {"p": "p:", "a": "au:"}).first()) == ("p:7", None)


def test_drop_incomplete_blank_and_how(spark):
    df = spark.createDataFrame([("a", "b"), ("  ", "b"), (None, None), ("a", None)], "x string, y string")
    assert rel.drop_incomplete(df, ["x", "y"], "any", blank=True).count() == 1
    assert rel.drop_incomplete(df, ["x", "y"], "all").count() == 3


def test_older_layout_and_bad_values(spark):
    row = tuple(["1", "2", "10.1/x", "Journal", "t", 'o"t', "b", "1999", "1999-02-30", "pub", "17", "x", "y",
                 "v", "i", "1", "9", "3", "4", "5", "venue", "2020-01-01"])
    raw = spark.createDataFrame([row], ", ".join(f"c{i} string" for i in range(22)))
    r = rel.apply_layout(raw, MAG_PAPERS_OLD).first()
    assert (r.paperId, r.originalTitle, r.date, r.journalId, r.conferenceSeriesId) == (1, "ot", None, 17, None)
    assert "familyId" not in MAG_PAPERS_OLD.names


def test_join_on_derived_key(spark):
    cites = spark.createDataFrame([("p1", "2005AB0012345")], "patent_id string, citation_document_number string")
    apps = spark.createDataFrame([("05/345", "p9")], "application_id string, patent_id string")
    got = rel.join_on_derived_key(cites, apps.withColumnRenamed("patent_id", "cited"), derived_document_key("citation_document_number"), "application_id")
    assert [(r.patent_id, r.cited) for r in got.collect()] == [("p1", "p9")]


def test_list_and_id_helpers(spark):
    row = spark.createDataFrame([(["a", None, "b"], [], "MEDLINE:1234567890123456789012345")], "l array<string>, e array<string>, p string")
    r = row.select(
        join_values("l", "|").alias("j"),
        join_values(F.lit(None).cast("array<string>"), "|").alias("jn"),
        empty_to_null("e").alias("e"),
        fill_null(F.lit(None).cast("string"), "NULL").alias("f"),
        slice_id("p").alias("s"),
    ).first()
    assert (r.j, r.jn, r.e, r.f, r.s) == ("a|b", "", None, "NULL", "12345678901234567890")


def test_quality_checks(spark):
    df = spark.createDataFrame([("1",), ("12a",), (None,), ("1",)], "k string")
    assert [r.k for r in quality.check_key_format(df, "k").collect()] == ["12a"]
    assert [(r.k, r.copies) for r in quality.check_unique(df.where("k is not null"), "k").collect()] == [("1", 2)]
    actual = spark.createDataFrame([("a", 3), ("b", 4)], "table_name string, actual bigint")
    manifest = spark.createDataFrame([("a", 3), ("c", 1)], "table_name string, expected bigint")
    got = {r.table_name: (r.expected, r.actual, r.ok) for r in quality.check_manifest(actual, manifest).collect()}
    assert got == {"a": (3, 3, True), "b": (None, 4, False), "c": (1, None, False)}
    lines = spark.createDataFrame([("a\t\t", "f"), ("a\tb", "f")], "value string, file string")
    report, bad = quality.check_field_count(lines, 3)
    assert tuple(report.select("lines", "bad", "good").first()) == (2, 1, 1) and bad.count() == 1


def test_byte_length_split_at_the_limit(spark):
    df = spark.createDataFrame([("a" * 32765,), ("é" * 16383,), (None,)], "t string")
    kept, excluded = quality.split_by_byte_length(df, "t")
    assert kept.count() == 2 and excluded.count() == 1 and kept.count() + excluded.count() == df.count()


def test_json_record_shapes(spark):
    # Made-up person records: a missing key, an extra key, a mistyped key, broken text.
    lines = spark.createDataFrame(
        [('{"id": "1", "first_name": "A", "last_name": "B", "birthday": "x"}', "f"),
         ('{"id": "2", "first_name": 5, "last_name": null, "extra": 1}', "f"),
         ("not json", "f")],
        "value string, file string",
    )
    shape = {"id": "STRING", "first_name": "STRING", "last_name": "STRING", "birthday": "STRING"}
    got = sorted((r.record_id or "", r.problem, r.key or "") for r in quality.check_json_records(lines, shape, "id").collect())
    assert got == [("", "unparsable", ""), ("2", "extra", "extra"), ("2", "missing", "birthday"), ("2", "mistyped", "first_name")]


def test_token_and_trigram_search(spark):
    docs = spark.createDataFrame([("d1", "Graph-based Spark, graph!"), ("d2", "Spark only"), ("d3", None)], "id string, t string")
    postings = search.token_postings(docs, "id", {"t": "t"})
    freq = {(r.id, r.token): r.freq for r in postings.collect()}
    assert freq[("d1", "graph")] == 2 and ("d3", "spark") not in freq
    hits = {r.id: r.hits for r in search.search_tokens(postings, search.term_table(spark, ["SPARK", "graph"]), "id").collect()}
    assert hits == {"d1": 3}
    assert search.search_tokens(postings, search.term_table(spark, []), "id").count() == 0
    names = spark.createDataFrame([("r1", "Lee,  Ann"), ("r2", "Li"), ("r3", None)], "id string, name string")
    tri = search.trigram_postings(names, "id", "name")
    q = spark.createDataFrame([("lee, ann",), ("LI",)], "query string")
    got = {(r.query, r.id): round(r.score, 3) for r in search.search_similar(tri, q, 0.5, "id").collect()}
    assert got == {("lee, ann", "r1"): 1.0, ("LI", "r2"): 1.0}


def test_hot_group_is_split_without_changing_pairs(spark):
    rows = [("hot", f"m{i}") for i in range(60)] + [("g2", "m1"), ("g2", "x"), ("g3", "y")]
    df = spark.createDataFrame(rows, "g string, m string")
    split = rel.cooccurrence_edges(df, "g", "m", hot_group_rows=10)
    plain = rel.cooccurrence_edges(df, "g", "m", hot_group_rows=10**9)
    assert split.count() == plain.count() == 60 * 59 + 2
    assert split.exceptAll(plain).count() == 0


def test_similar_names_match_a_full_comparison(spark):
    """Made-up names with many common trigrams, short ones, and exact copies."""
    import random

    from scholarspark.operators.search import match_similar

    draw = random.Random(4)
    names = [" ".join("".join(draw.choices(["an", "na", "li", "ber", "o", " "], k=draw.randint(1, 9))).split()) or "x" for _ in range(160)]
    grams = lambda n: {n[i : i + 3] for i in range(max(len(n) - 2, 1))}
    alike = lambda a, b: len(grams(a) & grams(b)) / len(grams(a) | grams(b))
    left, right = names[:90], names[60:]
    table = lambda rows: spark.createDataFrame([(n,) for n in rows], "name string")
    for threshold in (0.4, 0.7, 1.0):
        got = {(r.left, r.right): round(r.score, 9) for r in match_similar(table(left), table(right), threshold).collect()}
        assert got == {(a, b): round(alike(a, b), 9) for a in left for b in right if alike(a, b) >= threshold}
