"""Exact duplicates and the coded exchange behind them."""

from __future__ import annotations

import hashlib
import os
import re
import sys
from collections import Counter

import numpy as np
import pytest

sys.path.insert(0, os.path.dirname(__file__))

import corpora
from scholarspark.llm import exact_dedup, golomb


def digest(text: str | None) -> str:
    return hashlib.sha256(re.sub(r"[\x20\x09-\x0D]+", " ", text or "").encode()).hexdigest()


@pytest.mark.parametrize("block_bits, fingerprint_bits", [(18, 48), (2, 48), (2, 6)])
def test_groups_match_a_plain_version(spark, monkeypatch, block_bits, fingerprint_bits):
    """Small blocks send many letters; short fingerprints make texts suspect that differ."""
    monkeypatch.setattr(exact_dedup, "BLOCK_BITS", block_bits)
    monkeypatch.setattr(exact_dedup, "FINGERPRINT_BITS", fingerprint_bits)
    texts = corpora.texts()
    texts += [texts[3].replace(" ", "\t\n "), " " + texts[3], "A word", "a word", " "] + [texts[7]] * 40
    size, least = Counter(map(digest, texts)), {}
    for k, text in enumerate(texts):
        least.setdefault(digest(text), k)
    got = exact_dedup.exact_duplicates(corpora.documents(spark, texts)).collect()
    want = [(k, least[digest(t)], size[digest(t)], least[digest(t)] == k, digest(t)) for k, t in enumerate(texts)]
    assert sorted(map(tuple, got)) == want


def test_one_row_of_each_group_stays_whatever_its_doc_ids(spark):
    rows = [(1, "a"), (1, "a"), (1, "b"), (None, "a"), (None, "c"), (None, "c"), (2, None), (3, "")]
    got = exact_dedup.exact_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert len(got) == len(rows)
    assert Counter(r.text_sha256 for r in got if r.kept) == Counter({digest(t): 1 for t in "abc"} | {digest(None): 1})
    assert {(r.doc_id, r.keep_id, r.group_size) for r in got if r.text_sha256 == digest("a")} == {(1, 1, 3), (None, 1, 3)}


def test_empty_table(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert exact_dedup.exact_duplicates(empty).collect() == []


@pytest.mark.parametrize("count", [1, 2, 1000])
def test_codes_give_back_their_values(count):
    draw = np.random.default_rng(count)
    for low, width in ((0, 1 << 48), (12345 << 30, 1 << 30), (7, 5000)):
        values = np.unique([*draw.integers(low, low + width, count), low + width - 1])
        code = golomb.encode(values, low, width)
        assert np.array_equal(golomb.decode(len(values), low, *code), values)
        assert sum(map(len, code[1:])) <= len(values) * (np.log2(width / len(values)) + 3) / 8 + 2
