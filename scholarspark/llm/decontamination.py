"""Find training documents that hold benchmark items, word for word or edited.

Seeds are pairs of neighbouring words of a benchmark item. Every seed is looked up in every
document. An edit costs an alignment a point and breaks one pair at most, so a copy that
reaches the threshold keeps a known number of its pairs, close to each other. Where a
document holds that many, the item is aligned with it by Smith-Waterman, which tolerates
changed, missing and added words. So no copy is missed. Items too short to be sure of a
pair are looked up by their single words. Seeds travel to the documents in blocks of
bounded size, so a benchmark of any size is searched in full.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scholarspark.llm.tables import document_columns, sized, text_or_empty
from scholarspark.llm.words import Words, slices, split_words, text_of_word, window_hashes, window_starts
from scholarspark.session import reliable_checkpoint

#: Words of benchmark items that are sent to the documents at once.
BLOCK_WORDS = 250_000
#: Bytes of text searched at once; common seeds have many places in a large block of items.
_SEARCH_BYTES = 512 << 10
MATCH, MISMATCH, GAP = 2, -1, -1
RESULT = "doc_id long, item_id long, score double, first_word long, last_word long"


class Seeds:
    """The items of one block that are looked up by runs of ``size`` words, and an index
    from seed hash to places in them.

    A copy that reaches ``threshold`` holds at least ``least`` seeds of its item, and
    added or missing words shift them against each other by at most ``reach`` words.
    """

    def __init__(self, item_ids: list, words: Words, size: int, threshold: float):
        self.size, self.item_ids = size, item_ids
        self.items = [words.hashes[a:b] for a, b in zip(words.first, words.first[1:])]
        self.lengths = np.diff(words.first)
        pairs = np.ceil((MATCH * threshold - 1) * self.lengths - 1 - 1e-9).astype(np.int64)
        self.least = pairs if size == 2 else np.maximum(np.ceil(threshold * self.lengths - 1e-9).astype(np.int64), 1)
        self.reach = np.ceil(MATCH * (1 - threshold) * self.lengths).astype(np.int64)
        starts = np.flatnonzero(window_starts(words, size))
        starts = starts[(pairs > 0)[text_of_word(words)[starts]] == (size == 2)]
        hashes = window_hashes(words, size)[starts]
        order = np.argsort(hashes, kind="stable")
        self.item = text_of_word(words)[starts[order]]
        self.place = starts[order] - words.first[self.item]
        self.names, first = np.unique(hashes[order], return_index=True)
        self.first = np.append(first, len(order))
        self.table = np.zeros(1 << 22, bool)
        self.table[self.names & np.uint64((1 << 22) - 1)] = True

    def hits(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Words of the documents where a seed starts, and which of ``names`` it is."""
        hashes = window_hashes(words, self.size)
        at = np.flatnonzero(self.table[hashes & np.uint64((1 << 22) - 1)])
        at = at[window_starts(words, self.size)[at]]
        name = np.minimum(np.searchsorted(self.names, hashes[at]), len(self.names) - 1)
        held = self.names[name] == hashes[at]
        return at[held], name[held]


def _padded(rows: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """The rows as one block, and where it is filled."""
    filled = np.arange(max(map(len, rows))) < np.array([len(row) for row in rows])[:, None]
    block = np.zeros(filled.shape, np.uint64)
    block[filled] = np.concatenate(rows)
    return block, filled


def align(items: list[np.ndarray], passages: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Best local alignment score of each item with the passage beside it, and the passage
    word it ends with. All pairs advance together, one item word at a time."""
    block, filled = _padded(passages)
    words, present = _padded(items)
    above = np.zeros((len(block), block.shape[1] + 1), np.int32)
    best, end = np.zeros(len(block), np.int32), np.zeros(len(block), np.int64)
    slope = -GAP * np.arange(above.shape[1], dtype=np.int32)
    match, mismatch = np.int32(MATCH), np.int32(MISMATCH)
    for k in range(words.shape[1]):
        row = np.zeros_like(above)
        same = (block == words[:, k, None]) & filled & present[:, k, None]
        row[:, 1:] = np.maximum(np.maximum(above[:, :-1] + np.where(same, match, mismatch), above[:, 1:] + np.int32(GAP)), 0)
        # Gaps along the row: the best earlier cell less one gap for each step since.
        row = np.maximum.accumulate(row + slope, axis=1) - slope
        top = row.argmax(axis=1)
        score = row[np.arange(len(row)), top]
        end = np.where(score > best, top, end)
        best = np.maximum(best, score)
        above = row
    return best, end


def find_leaks(documents: DataFrame, benchmark: DataFrame, threshold: float = 0.6) -> DataFrame:
    """(doc_id, item_id, score, first_word, last_word): benchmark items found in
    documents, where the alignment reaches ``threshold`` of the item's full score.

    ``first_word`` and ``last_word`` bound the passage, counted in words from 0. Items
    without words match nothing, and a null text holds nothing. Rows that repeat give one
    result row. Either table may be empty.
    """
    spark = documents.sparkSession
    docs = document_columns(documents, "doc_id", "text")
    items = document_columns(benchmark, "item_id", "text").filter(F.length(text_or_empty()) > 0).distinct()
    length = F.expr("octet_length(text) DIV 2 + 1")
    total = items.agg(F.sum(length)).first()[0] or 0
    blocks = total // BLOCK_WORDS + 1
    items = items.withColumn("block", F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)))
    found = [spark.createDataFrame([], RESULT)]
    for block in range(blocks):
        rows = items.filter(F.col("block") == block).orderBy("item_id", "text").collect()
        if rows:
            words = split_words(pa.array([r["text"] for r in rows], pa.string()), fold_case=True)
            seeds = [Seeds([r["item_id"] for r in rows], words, size, threshold) for size in (1, 2)]
            found.append(_search(docs, [s for s in seeds if len(s.names)], threshold))
    everything = found[0]
    for part in found[1:]:
        everything = everything.union(part)
    best = F.max(F.struct("score", "first_word", "last_word")).alias("best")
    return everything.groupBy("doc_id", "item_id").agg(best).select("doc_id", "item_id", "best.*")


def _search(docs: DataFrame, seeds: list[Seeds], threshold: float) -> DataFrame:
    sent = docs.sparkSession.sparkContext.broadcast(seeds)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, limit=_SEARCH_BYTES):
                doc_ids, words = part.column("doc_id").to_pylist(), split_words(part.column("text"), fold_case=True)
                rows = [row for seeds in sent.value for row in _aligned(doc_ids, words, seeds, threshold)]
                yield pa.RecordBatch.from_pylist(rows, pa.schema([("doc_id", pa.int64()), ("item_id", pa.int64()), ("score", pa.float64()), ("first_word", pa.int64()), ("last_word", pa.int64())]))

    return reliable_checkpoint(docs.mapInArrow(search, RESULT))


def _places(words: Words, seeds: Seeds) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(document, item, word) where enough seeds of an item lie close together; the word is
    where the item would start, and may lie before the document."""
    at, name = seeds.hits(words)
    doc = np.searchsorted(words.first, at, side="right") - 1
    low, n = seeds.first[name], seeds.first[name + 1] - seeds.first[name]
    hit = np.repeat(np.arange(len(at)), n)
    entry = np.arange(len(hit)) + np.repeat(low - np.cumsum(n) + n, n)
    # One number for document, item and start, so that one sort brings neighbours together.
    longest = int(seeds.lengths.max())
    span = len(words.hashes) + 4 * longest
    key = (doc[hit] * len(seeds.items) + seeds.item[entry]) * span + at[hit] - seeds.place[entry] + longest
    key.sort()
    item = key // span % len(seeds.items)
    last = np.arange(len(key)) + seeds.least[item] - 1
    enough = last < len(key)
    enough[enough] = key[last[enough]] - key[enough] <= seeds.reach[item[enough]]
    key, item = key[enough], item[enough]
    return key // span // len(seeds.items), item, key % span - longest


def _aligned(doc_ids: list, words: Words, seeds: Seeds, threshold: float) -> list[dict]:
    doc, item, start = _places(words, seeds)
    # Places of one item that are about the same share one alignment.
    step = np.maximum(seeds.lengths // 2, 8)
    shared = np.unique(np.stack([item, doc, start // step[item]]), axis=1, return_index=True)[1]
    doc, item, start = doc[shared], item[shared], start[shared]
    size, reach, first = seeds.lengths[item], seeds.reach[item], words.first[doc]
    lows = np.maximum(start - reach, first)
    highs = np.minimum(start + step[item] + reach + size, words.first[doc + 1])
    found = []
    for k in range(0, len(item), 256):
        some = slice(k, k + 256)
        scores, ends = align([seeds.items[i] for i in item[some]], [words.hashes[a:b] for a, b in zip(lows[some], highs[some])])
        shares = scores / (MATCH * size[some])
        good = np.flatnonzero(scores >= threshold * MATCH * size[some])
        if not len(good):
            continue
        # Read backwards from its end, the same alignment ends where the passage begins.
        lengths = align([seeds.items[i][::-1] for i in item[k + good]], [words.hashes[a : a + b][::-1] for a, b in zip(lows[k + good], ends[good])])[1]
        for n, length in zip(good, lengths):
            last = int(lows[k + n] + ends[n] - 1 - first[k + n])
            found.append({"doc_id": doc_ids[doc[k + n]], "item_id": seeds.item_ids[item[k + n]], "score": float(shares[n]), "first_word": last - int(length) + 1, "last_word": last})
    return found


def drop_leaks(documents: DataFrame, benchmark: DataFrame, **parameters) -> DataFrame:
    """``documents`` without those that hold a benchmark item. Rows without a doc_id stay
    unless another such row holds one."""
    leaks = find_leaks(documents, benchmark, **parameters).select(F.col("doc_id").alias("leaking_id")).distinct()
    rows = documents.select(F.struct("*").alias("document"))
    return rows.join(sized(leaks, 16), F.col("document.doc_id").eqNullSafe(F.col("leaking_id")), "left_anti").select("document.*")
