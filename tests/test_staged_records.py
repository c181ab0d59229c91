"""Records staged once, bucketed by UID: later dedupes need no shuffle."""

from __future__ import annotations

from scholarspark.jobs import wos as wos_jobs
from scholarspark.plans import wos


def test_bucketed_records_skip_the_dedupe_shuffle(spark, data_dir):
    raw = wos_jobs.records(spark, data_dir)
    staged = wos.stage_unique_records(raw, "staged_wos_records", buckets=8)
    assert staged.count() == raw.select("UID").distinct().count()
    plan = wos.year_counts(staged)._jdf.queryExecution().executedPlan().toString()
    plain = wos.year_counts(raw)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning(UID") == 0
    assert plain.count("Exchange hashpartitioning(UID") >= 1
    got = sorted(tuple(r) for r in wos.year_counts(staged).collect())
    assert got == sorted(tuple(r) for r in wos.year_counts(raw).collect())
