"""The conversation trie against one built from nested Python tuples."""

from __future__ import annotations

import hashlib
import random
import re
from collections import defaultdict

import numpy as np
import pytest

from scholarspark.llm import perfect_hash, prefix_trie

SCHEMA = "conv_id long, turn int, role string, text string, digest string, depth string, kind int"


def table(spark, rows):
    """Further columns bear names that the operator uses itself."""
    return spark.createDataFrame([(*r, "x", None, 3) for r in rows], SCHEMA).repartition(3)


def plain_trie(conversations: dict[int, tuple]) -> list[tuple]:
    members, children = defaultdict(list), defaultdict(set)
    for c, turns in conversations.items():
        for d in range(len(turns) + 1):
            members[turns[:d]].append(c)
            if d:
                children[turns[: d - 1]].add(turns[:d])
    leaves, saved, out = {}, {}, []
    for n in sorted(members, key=len, reverse=True):
        words = len(re.findall(r"[^\x20\x09-\x0D]+", n[-1][1])) if n else 0
        leaves[n] = sum(leaves[k] for k in children[n]) or 1
        saved[n] = (len(members[n]) - 1) * words + sum(saved[k] for k in children[n])
        ends = ",".join(str(c) for c in sorted(members[n]) if len(conversations[c]) == len(n))
        out.append((min(members[n]), len(n), min(members[n[:-1]]) if n else None, len(members[n]), len(children[n]), leaves[n], saved[n], hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(out, key=str)


@pytest.mark.parametrize("batch_rows", ["5", "10000"])
def test_trie_matches_a_plain_version(spark, batch_rows):
    """Made-up chat turns: shared beginnings, copies of one conversation, a long one, and
    roles and texts that give the same letters when joined. Small batches cut paths."""
    draw = random.Random(5)
    say = lambda: (draw.choice(["user", "assistant", "u"]), draw.choice(["hello", "ser", "yes no", "a  b\tc", ""]))
    made = {c: tuple(say() for _ in range(draw.randint(1, 5))) for c in range(150)}
    made |= {c: made[3] for c in range(200, 290)} | {300: tuple(say() for _ in range(400)), 301: (("user", "hello"),), 302: (("userhello", ""),), 99999: ()}
    rows = [(c, d, *turn) for c, turns in made.items() for d, turn in enumerate(turns)]
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", batch_rows)
    try:
        got = prefix_trie.prefix_trie(table(spark, rows), spark.createDataFrame([(99999,), (3,)], "conv_id long")).collect()
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert sorted(map(tuple, got), key=str) == plain_trie(made)


def test_odd_rows(spark):
    """Made-up turns without a number, role, text or conversation, and a repeated row."""
    rows = [(1, 2, "user", "b"), (1, None, None, "a"), (2, 1, "", "a"), (2, 2, "user", None), (2, 2, "user", None), (None, 1, "user", "x")]
    got = prefix_trie.prefix_trie(table(spark, rows)).collect()
    want = plain_trie({1: (("", "a"), ("user", "b")), 2: (("", "a"), ("user", ""), ("user", ""))})
    assert sorted(map(tuple, got), key=str) == want
    assert prefix_trie.prefix_trie(table(spark, rows).limit(0)).collect() == []


def test_slots_are_distinct_and_strangers_are_told_apart():
    draw = np.random.default_rng(1)
    digests = np.unique(np.frombuffer(draw.bytes(16 * 5000), prefix_trie.DIGEST))
    slots = perfect_hash.NodeSlots(digests[::2])
    assert sorted(slots.find(digests[::2])) == list(range(len(digests[::2])))
    assert set(slots.find(digests[1::2])) == {-1}
    assert list(perfect_hash.NodeSlots(digests[:0]).find(digests[:2])) == [-1, -1]
