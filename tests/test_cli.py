"""The command-line runner writes a job's result."""

from __future__ import annotations

import tempfile

from scholarspark.__main__ import main


def test_cli_writes_the_result(spark, data_dir):
    out = tempfile.mkdtemp(prefix="cli-") + "/levels"
    main(["mag.citation_bfs_levels", data_dir, out, "--param", "k=1", "--param", "direction=out"])
    written = spark.read.parquet(out)
    assert written.columns == ["seed", "paper_id", "level"]
    assert written.where("level <> 1").count() == 0
