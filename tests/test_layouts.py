"""Positional layouts and classification schemes on small hand-built rows (made up)."""

from __future__ import annotations

import datetime

from scholarspark.plans import mag, patents


def test_author_layout_types_cleans_and_skips(spark):
    row = ("7", "12", "ann lee", 'Ann "A" Lee\\', "x9", "3", "99", "40", "2016-02-30")
    raw = spark.createDataFrame([row], ", ".join(f"c{i} string" for i in range(9)))
    out = mag.entity_table(raw, "Authors")
    assert "paperFamilyCount" not in out.columns
    r = out.first()
    assert (r.authorId, r.rank, r.displayName, r.lastKnownAffiliationId, r.citationCount, r.createdDate) == (
        7, 12, "Ann A Lee", None, 40, None
    )


def test_conference_instance_dates(spark):
    row = ["1", "conf", "Conf", "2", "Here", "u"] + ["2019-05-01"] * 6 + ["5", "5", "9", "1.5", "2.5", "2020-01-01"]
    raw = spark.createDataFrame([tuple(row)], ", ".join(f"c{i} string" for i in range(18)))
    r = mag.entity_table(raw, "ConferenceInstances").first()
    assert r.startDate == datetime.date(2019, 5, 1) and r.paperCount == 5 and r.createdDate == datetime.date(2020, 1, 1)


def test_read_entity_file_from_headerless_tsv(spark, tmp_path):
    # Made-up author rows: one clean, one with a quote in the name and a bad date.
    (tmp_path / "Authors.txt").write_text(
        "1\t5\tann lee\tAnn Lee\t\t3\t3\t10\t2016-06-24\n"
        '2\t6\tbo k\tBo "K"\t77\t1\t1\t2\tn/a\n',
        encoding="utf-8",
    )
    rows = {r.authorId: r for r in mag.read_entity_file(spark, str(tmp_path), "Authors").collect()}
    assert rows[1].displayName == "Ann Lee" and rows[1].lastKnownAffiliationId is None
    assert rows[1].createdDate == datetime.date(2016, 6, 24)
    assert rows[2].displayName == "Bo K" and rows[2].createdDate is None and rows[2].citationCount == 2
