"""Stupid-backoff language-model scores of each document under the rest of the corpus.

An n-gram that other documents hold predicts its last word with count(n-gram) / count(words
before it). Any other backs off to the n-gram without its first word, at a fixed discount.
A document's own occurrences are taken out of all counts first: else each text would be
sure to know its own words, and nonsense would score best.

Documents lie in blocks of bounded size. A block explodes its texts into n-grams and sends
each distinct one once, with its count, to the part of the count table that owns the
n-gram's hash. Hashes travel sorted and Golomb-coded, so a row holds very many. Each part
adds up the counts and joins them back to the blocks, which sum the scores per document. An
n-gram that a third of all documents hold is one entry per block.
"""

from __future__ import annotations

import math
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scholarspark.llm import golomb
from scholarspark.llm.tables import document_columns
from scholarspark.llm.words import Words, slices, split_words, text_of_word, window_hashes, window_starts
from scholarspark.session import new_output_dir

BACKOFF = math.log(0.4)
#: What a word counts that no other document holds, so that its logarithm is finite.
UNSEEN = 0.5
BLOCK_BYTES = 4 << 20
#: Bytes of text whose n-grams one part of the count table holds, on average.
PART_BYTES = 16 << 20
HASH_BITS = 48

BLOCK = "block long, n_words long, doc_ids array<long>, first array<int>, names binary, words binary"
LETTER = "part int, block long, size int, count int, bits int, quotients binary, remainders binary, counts binary"


def score_documents(documents: DataFrame, order: int = 2) -> DataFrame:
    """(doc_id, n_words, log_score, log_score_per_word), one row per row of ``documents``.

    Scores are natural logarithms over n-grams of up to ``order`` words; higher means more
    like the rest of the corpus. Case does not count. A repeated row is a document of its
    own, so its copies vouch for it. A text without words has a log_score of 0 and null per
    word. An empty table gives an empty result.
    """
    spark = documents.sparkSession
    table = f"word_blocks_{uuid.uuid4().hex}"
    blocks = stored_blocks(documents, f"{new_output_dir(spark, 'lm_scores')}/blocks", table)
    words = blocks.agg(F.sum("n_words")).first()[0] or 0
    parts = max(words * 6 // PART_BYTES, int(spark.conf.get("spark.sql.shuffle.partitions")))
    letters = blocks.groupBy("block").applyInArrow(lambda block: write_letters(block, order, parts), LETTER)
    totals = letters.groupBy("part").applyInArrow(lambda mail: add_up(mail, parts), "part int, block long, size int, totals binary")
    return blocks.groupBy("block").cogroup(totals.groupBy("block")).applyInArrow(
        lambda block, mail: score_block(block, mail, order, words), "doc_id long, n_words long, log_score double, log_score_per_word double"
    )


def stored_blocks(documents: DataFrame, path: str, table: str) -> DataFrame:
    """Blocks of documents as word numbers, stored in buckets, so that a block is found again
    without shuffling it: doc_ids, where each text starts, the hashes of the block's distinct
    words, and the number of each word in that list."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = TaskContext.get().partitionId() << 33
        for batch in batches:
            for part in slices(batch, limit=BLOCK_BYTES):
                words = split_words(part.column("text"), fold_case=True)
                names, numbers = np.unique(words.hashes, return_inverse=True)
                numbers = numbers.astype(_number_type(len(names)))
                row = [block, len(numbers), part.column("doc_id").to_pylist(), words.first.tolist(), names.tobytes(), numbers.tobytes()]
                kinds = [pa.int64(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int32()), pa.binary(), pa.binary()]
                yield pa.RecordBatch.from_arrays([pa.array([v], k) for v, k in zip(row, kinds)], ["block", "n_words", "doc_ids", "first", "names", "words"])
                block += 1

    spark = documents.sparkSession
    rows = document_columns(documents, "doc_id", "text").withColumn("doc_id", F.col("doc_id").cast("long")).mapInArrow(pack, BLOCK)
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows.write.bucketBy(buckets, "block").option("path", path).format("parquet").saveAsTable(table)
    stored = spark.table(table)
    spark.sql(f"DROP TABLE {table}")  # forgets the name; the files stay in the work folder
    return stored


def _number_type(names: int) -> type:
    return np.uint16 if names <= 1 << 16 else np.uint32


def _unpack(block: pa.Table) -> tuple[list, Words]:
    row = block.to_pylist()[0]
    names = np.frombuffer(row["names"], np.uint64)
    hashes = names[np.frombuffer(row["words"], _number_type(len(names)))]
    none = np.zeros(0, np.int64)
    return row["doc_ids"], Words(hashes, np.array(row["first"]), none, none, none)


def _planes(counts: np.ndarray) -> bytes:
    """Counts as one run for each of their bytes; the high ones are zeros and compress away."""
    return counts.astype("<u8").view(np.uint8).reshape(-1, 8).T.tobytes()


def _from_planes(planes: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(planes, np.uint8).reshape(8, -1).T).view("<u8").ravel().astype(np.int64)


def _grams(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Where n-grams of ``size`` words start, and their hashes."""
    starts = np.flatnonzero(window_starts(words, size))
    return starts, (window_hashes(words, size)[starts] >> np.uint64(64 - HASH_BITS)).astype(np.int64)


def _range_start(part: int, parts: int) -> int:
    return -(-(part << HASH_BITS) // parts)


def write_letters(block: pa.Table, order: int, parts: int) -> pa.Table:
    """The distinct n-grams of a block with their counts, one row for each part and size."""
    words, rows = _unpack(block)[1], []
    bounds = np.array([_range_start(k, parts) for k in range(parts + 1)])
    for size in range(1, order + 1):
        grams, counts = np.unique(_grams(words, size)[1], return_counts=True)
        cuts = np.searchsorted(grams, bounds)
        for part in np.flatnonzero(np.diff(cuts)).tolist():
            a, b = cuts[part], cuts[part + 1]
            code = golomb.encode(grams[a:b], int(bounds[part]), (1 << HASH_BITS) // parts)
            rows.append((part, block["block"][0].as_py(), size, int(b - a), *code, _planes(counts[a:b])))
    kinds = [pa.int32(), pa.int64(), pa.int32(), pa.int32(), pa.int32(), pa.binary(), pa.binary(), pa.binary()]
    columns = list(zip(*rows)) or [()] * len(kinds)
    return pa.table([pa.array(c, k) for c, k in zip(columns, kinds)], names=["part", "block", "size", "count", "bits", "quotients", "remainders", "counts"])


def add_up(mail: pa.Table, parts: int) -> pa.Table:
    """For each letter, how often the whole corpus holds each of its n-grams."""
    letters, answers = mail.to_pylist(), []
    for size in sorted({x["size"] for x in letters}):
        mine = [x for x in letters if x["size"] == size]
        grams = np.concatenate([golomb.decode(x["count"], _range_start(x["part"], parts), x["bits"], x["quotients"], x["remainders"]) for x in mine])
        counts = np.concatenate([_from_planes(x["counts"]) for x in mine])
        _, place = np.unique(grams, return_inverse=True)
        totals = np.bincount(place, counts)[place]
        for x, part in zip(mine, np.split(totals, np.cumsum([x["count"] for x in mine])[:-1])):
            answers.append((x["part"], x["block"], size, _planes(part)))
    return pa.table([pa.array(c, k) for c, k in zip(zip(*answers), [pa.int32(), pa.int64(), pa.int32(), pa.binary()])], names=["part", "block", "size", "totals"])


def score_block(block: pa.Table, mail: pa.Table, order: int, corpus_words: int) -> pa.Table:
    """Scores of a block's documents, from the totals of its n-grams."""
    doc_ids, words = _unpack(block)
    text, lengths = text_of_word(words), np.diff(words.first)
    answers = sorted(mail.to_pylist(), key=lambda x: x["part"])
    value, shorter = np.zeros(len(words.hashes)), np.zeros(0)
    for size in range(1, order + 1):
        starts, grams = _grams(words, size)
        totals = np.concatenate([_from_planes(x["totals"]) for x in answers if x["size"] == size] or [np.zeros(0, np.int64)])
        place = np.unique(grams, return_inverse=True)[1]
        # Occurrences of each n-gram in its own document.
        _, pair, own = np.unique(text[starts] * max(len(totals), 1) + place, return_inverse=True, return_counts=True)
        elsewhere = np.zeros(len(words.hashes))
        elsewhere[starts] = totals[place] - own[pair]
        last = starts + size - 1
        if size == 1:
            value = np.log(np.maximum(elsewhere, UNSEEN) / np.maximum(corpus_words - lengths[text], 1))
        else:
            seen = elsewhere[starts] > 0
            value[last[~seen]] += BACKOFF
            value[last[seen]] = np.log(elsewhere[starts[seen]] / shorter[starts[seen]])
        shorter = elsewhere
    log_score = np.bincount(text, value, len(doc_ids)) if len(text) else np.zeros(len(doc_ids))
    per_word = pa.array(log_score / np.maximum(lengths, 1), mask=lengths == 0)
    return pa.table({"doc_id": pa.array(doc_ids, pa.int64()), "n_words": lengths.astype(np.int64), "log_score": log_score, "log_score_per_word": per_word})
