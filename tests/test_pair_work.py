"""Jobs that compare many rows with each other: results in full, and little sent between tasks."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from scholarspark.operators.search import match_similar
from scholarspark.plans import patents, wos


def shuffle_keys(df) -> list[str]:
    """The keys of all shuffles in a table's plan."""
    return re.findall(r"Exchange hashpartitioning\((.*?), \d+\)", df._jdf.queryExecution().executedPlan().toString())


def test_related_papers_compares_a_much_cited_paper_in_parts(spark, monkeypatch):
    draw = random.Random(5)
    cited = {c: {"P0"} | {f"P{draw.randrange(1, 25)}" for _ in range(6)} for c in range(60)}
    edges = spark.createDataFrame([(str(c), p) for c, ps in cited.items() for p in ps], "citing string, cited string")
    monkeypatch.setattr(wos, "citation_edges", lambda records: records)
    citers = Counter(p for ps in cited.values() for p in ps)
    both = Counter((a, b) for ps in cited.values() for a in ps for b in ps if a != b)
    near = defaultdict(list)
    for (a, b), n in both.items():
        near[a].append((-n / (citers[a] + citers[b] - n), -n, b))
    want = {(a, k, b, -n, round(-s, 9)) for a, found in near.items() for k, (s, n, b) in enumerate(sorted(found)[:10], 1)}
    for hot_citers in (7, 1000):
        got = wos.related_papers(edges, hot_citers=hot_citers).collect()
        assert len(got) == len(want)
        assert {(r.paper_id, r.rank, r.related_id, r.cocitations, round(r.similarity, 9)) for r in got} == want


def test_disruption_index_sends_no_pairs_of_patents(spark):
    draw = random.Random(6)
    day = {f"p{n}": f"2001-01-{1 + n // 4:02d}" if n % 9 else None for n in range(60)}
    cites = {(a, b) for a in day for b in draw.sample(sorted(day), 5)}
    table = spark.createDataFrame(list(day.items()), "patent_id string, patent_date string")
    found = patents.disruption_index(table, spark.createDataFrame(list(cites) * 2, "patent_id string, citation_patent_id string"))
    want = {}
    for p, date in day.items():
        sources = {b for a, b in cites if a == p and b != p}
        later = {q for q in day if date and day[q] and day[q] > date}
        direct = {q for q in later if (q, p) in cites}
        through = {q for q in later if any((q, s) in cites and q != s for s in sources)}
        want[p] = (len(direct - through), len(direct & through), len(through - direct))
    assert {r.patent_id: (r.patent_only, r.with_sources, r.sources_only) for r in found.collect()} == want
    assert not [keys for keys in shuffle_keys(found) if "later" in keys]


def test_similar_names_are_found_once_without_a_shuffle_of_pairs(spark):
    names = spark.createDataFrame([(f"{a}son, {b}ert",) for a in ("ander", "peter", "jacob", "wil") for b in ("rob", "alb", "hub", "norb")], "name string")
    pairs = match_similar(names, names, 0.5)
    grams = lambda name: {name[i : i + 3] for i in range(len(name) - 2)}
    every = [r.name for r in names.collect()]
    want = sorted((a, b) for a in every for b in every if len(grams(a) & grams(b)) / len(grams(a) | grams(b)) >= 0.5)
    assert sorted((r.left, r.right) for r in pairs.select(F.col("left"), F.col("right")).collect()) == want
    assert not [keys for keys in shuffle_keys(pairs) if "left" in keys]
