"""The corpus pipeline on the smallest tables."""

from __future__ import annotations

import corpus_pipeline


def test_pipeline_keeps_columns_and_assigns_shards(spark, tiny_dir):
    source = spark.read.parquet(f"{tiny_dir}/documents.parquet")
    result = corpus_pipeline.run(spark, tiny_dir)
    assert result.columns == [*source.columns, "shard"]
    assert result.count() > 0
    assert result.select(*source.columns).distinct().exceptAll(source).count() == 0


def test_stages_take_any_further_columns(spark, tiny_dir):
    """Made-up columns that bear the names the stages use themselves."""
    docs = spark.read.parquet(f"{tiny_dir}/documents.parquet")
    for name in ("kept_id", "leaking_id", "size", "copies", "quality_score", "shard"):
        docs = docs.selectExpr("*", f"'mine' AS {name}")
    for name, stage in corpus_pipeline.STAGES:
        kept = stage(spark, docs, tiny_dir)
        assert kept.columns == docs.columns, name
        assert kept.count() > 0
        if name != "sharding":
            assert kept.filter("kept_id = 'mine' AND leaking_id = 'mine' AND shard = 'mine'").count() == kept.count()
