"""Incremental staging of record dumps that keep arriving in batches."""

from scholarspark.streaming.staging import stage_new_files

__all__ = ["stage_new_files"]
