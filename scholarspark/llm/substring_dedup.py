"""Remove passages that an earlier document has already, by recompression.

Recompression writes a text ever shorter. In each round, runs of one symbol and pairs of
neighbours get names of their own, and the next round works on these names. Names follow
from content alone, and whether two neighbours form a pair is decided by a coin that each
name carries, so equal passages get equal symbols wherever they stand, except at their
ends. Every task names alike, without asking the others.

Each window of ``WINDOW`` words is known by the highest symbol that its own words settle,
or as a whole if there is none. Spark finds the symbols that several documents share; then
the windows around these are named, and Spark finds the first document that holds each.
Text that nothing repeats takes no part in the second step.

Before either shuffle, documents read together settle what they can among themselves: a
name that many of them hold is sent once.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from scholarspark.llm.tables import BROADCAST_BYTES, document_columns
from scholarspark.llm.words import Words, mix, range_hashes, slices, split_words, text_of_word, window_hashes, window_starts
from scholarspark.session import reliable_checkpoint

WINDOW = 13
ROUNDS = 3
#: Stands for a missing doc_id, which comes after all others.
_LAST = (1 << 63) - 1


class Symbols(NamedTuple):
    """Texts as names in order. The words from ``low`` to before ``high`` settle a name:
    wherever they stand, it is there too. Where the start or end of the text had a say,
    they reach beyond ``first`` or ``last``, the bounds of the text."""

    name: np.ndarray
    low: np.ndarray
    high: np.ndarray
    first: np.ndarray
    last: np.ndarray


def _rewrite(old: Symbols, turn: int) -> tuple[Symbols, np.ndarray]:
    """One round: the shorter texts, and which of their names are new.

    A name that shows heads pairs with a following one that shows tails. Equal names show
    the same side; a run of them becomes one symbol, but for the one at its end (heads) or
    start (tails), which may pair with its neighbour.
    """
    no = np.zeros(1, bool)
    heads = (mix(old.name + np.uint64(turn)) >> np.uint64(63)).astype(bool)
    together = old.first[1:] == old.first[:-1]
    equal = together & (old.name[1:] == old.name[:-1])
    pairs = together & heads[:-1] & ~heads[1:]
    in_run = np.where(heads, np.append(equal, no), np.append(no, equal))
    goes_on = np.append(no, pairs | (equal & in_run[1:] & in_run[:-1]))

    start = np.flatnonzero(~goes_on)
    end = np.append(start[1:], len(goes_on)) - 1
    pair, run, heads = np.append(pairs, no)[start], in_run[start], heads[start]
    name = old.name[start]
    name = np.where(pair, mix(name + mix(old.name[end])), np.where(run, mix(name ^ mix((end - start + 1).astype(np.uint64))), name))

    # A run also depends on what follows its last name, or precedes its first, left out above.
    before = np.where(np.append(no, together), np.roll(old.low, 1), old.first - 1)
    after = np.where(np.append(together, no), np.roll(old.high, -1), old.last + 1)
    low = np.where(pair | (heads & ~run), old.low[start], before[start - (run & ~heads)])
    high = np.where(pair | ~(heads | run), old.high[end], after[end + (run & heads)])
    return Symbols(name, low, high, old.first[start], old.last[start]), pair | run


def _symbols(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Names that stand for windows, with the first and last window start of each."""
    here, text = np.arange(len(words.hashes)), text_of_word(words)
    starts = np.flatnonzero(window_starts(words, WINDOW))
    if not len(starts):
        return np.zeros(0, np.uint64), starts, starts
    symbols = Symbols(words.hashes, here, here + 1, words.first[text], words.first[text + 1])
    levels = []
    for turn in range(1, ROUNDS + 1):
        symbols, new = _rewrite(symbols, turn)
        levels.append(Symbols(*[column[new] for column in symbols]))
    found = []
    for level in reversed(levels):
        if not len(level.name) or not len(starts):
            continue
        # The first symbol that begins inside a window also ends first.
        nearest = np.searchsorted(level.low, starts)
        settled = np.append(level.high, np.iinfo(np.int64).max)[nearest] <= starts + WINDOW
        chosen, at, times = np.unique(nearest[settled], return_index=True, return_counts=True)
        covered = starts[settled]
        words_of = range_hashes(words, level.low[chosen], level.high[chosen])
        found.append((mix(level.name[chosen] + words_of), covered[at], covered[at + times - 1]))
        starts = starts[~settled]
    if len(starts):
        found.append((window_hashes(words, WINDOW)[starts], starts, starts))
    return tuple(np.concatenate(column) for column in zip(*found))


def _name_symbols(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per symbol with the first window start it stands for, and how many follow."""
    for batch in batches:
        for part in slices(batch):
            words = split_words(part.column("text"))
            names, low, high = _symbols(words)
            if not len(names):
                continue
            text = text_of_word(words)[low]
            ids = part.column("doc_id").to_numpy()[text]
            least, most, first = _holders(names, ids)
            known = least < most
            # A name that is settled here is sent once; further rows keep theirs apart.
            names = np.where(known & ~first, _apart(names, ids), names)
            yield _in_order(text, low, name=names, doc_id=ids, low=(low - words.first[text]).astype(np.int32), more=(high - low).astype(np.int8), known=known)


def _holders(names: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Smallest and largest doc_id that hold each row's name here, and whether the row is
    the first with the smallest."""
    order = np.lexsort((ids, names))
    new = np.flatnonzero(np.append(True, names[order][1:] != names[order][:-1]))
    sizes = np.diff(np.append(new, len(names)))
    least, most, first = np.empty_like(ids), np.empty_like(ids), np.zeros(len(ids), bool)
    least[order] = np.repeat(ids[order][new], sizes)
    most[order] = np.repeat(ids[order][new + sizes - 1], sizes)
    first[order[new]] = True
    return least, most, first


def _apart(names: np.ndarray, ids: np.ndarray) -> np.ndarray:
    return mix(names + ids.astype(np.uint64) * np.uint64(2) + np.uint64(1))


def _in_order(text: np.ndarray, place: np.ndarray, **columns) -> pa.RecordBatch:
    """Rows by text and place: neighbours that agree take little room in a shuffle."""
    order = np.lexsort((place, text))
    signed = {k: v.view(np.int64) if v.dtype == np.uint64 else v for k, v in columns.items()}
    return pa.RecordBatch.from_pydict({k: pa.array(v[order]) for k, v in signed.items()})


def _merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Join overlapping stretches (low, high) of each row into ``bounds``: low, high, ..."""
    for batch in batches:
        lows, highs, out = batch.column("lows"), batch.column("highs"), []
        for k in range(len(batch)):
            low, high = (np.asarray(c[k].values, np.int64) for c in (lows, highs))
            order = np.argsort(low, kind="stable")
            low, reach = low[order], np.maximum.accumulate(high[order])
            cut = np.flatnonzero(np.append(True, low[1:] > reach[:-1] + 1))
            out.append(np.stack([low[cut], reach[np.append(cut[1:], len(low)) - 1]], axis=1).ravel().tolist())
        keys = [batch.column(n) for n in batch.schema.names if n not in ("lows", "highs")]
        yield pa.RecordBatch.from_arrays([*keys, pa.array(out, pa.list_(pa.int32()))], [*[n for n in batch.schema.names if n not in ("lows", "highs")], "bounds"])


def _stretches(rows: DataFrame, *keys: str) -> DataFrame:
    """Merged stretches per document, for broadcast if their measured bytes are few."""
    gathered = rows.groupBy(*keys).agg(F.collect_list("low").alias("lows"), F.collect_list("high").alias("highs"))
    schema = ", ".join(f"{k} long" for k in keys) + ", bounds array<int>"
    stored = reliable_checkpoint(gathered.mapInArrow(_merge, schema))
    size = stored.agg(F.sum(F.size("bounds") * 4 + 64)).first()[0] or 0
    return F.broadcast(stored) if size <= BROADCAST_BYTES else stored


def _inside(bounds: pa.ListArray, first: np.ndarray, n: int, reach: int = 0) -> np.ndarray:
    """Marks the words of each text that lie in its stretches, ``reach`` words beyond.
    Stretches of a longer text with the same doc_id may lie past the end."""
    steps = np.zeros(n + 1, np.int64)
    for k in range(len(bounds)):
        if bounds[k].is_valid:
            pairs = np.asarray(bounds[k].values, np.int64).reshape(-1, 2) + first[k]
            np.add.at(steps, np.minimum(pairs[:, 0], first[k + 1]), 1)
            np.add.at(steps, np.minimum(pairs[:, 1] + 1 + reach, first[k + 1]), -1)
    return np.cumsum(steps[:-1]) > 0


def _name_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per window of shared stretches."""
    for batch in batches:
        for part in slices(batch):
            words = split_words(part.column("text"))
            starts = np.flatnonzero(window_starts(words, WINDOW) & _inside(part.column("bounds"), words.first, len(words.hashes))[: max(len(words.hashes) - WINDOW + 1, 0)])
            if not len(starts):
                continue
            names = window_hashes(words, WINDOW)[starts]
            checks = window_hashes(words._replace(hashes=mix(words.hashes)), WINDOW)[starts]
            text = text_of_word(words)[starts]
            ids = part.column("doc_id").to_numpy()[text]
            known = ids > _holders(names, ids)[0]
            yield _in_order(
                text,
                starts,
                name=np.where(known, _apart(names, ids), names),
                check=(checks >> np.uint64(33)).astype(np.int32),
                doc_id=ids,
                text_id=part.column("text_id").to_numpy()[text],
                low=(starts - words.first[text]).astype(np.int32),
                known=known,
            )


def drop_repeated_passages(documents: DataFrame) -> DataFrame:
    """(doc_id, n_words, n_removed, kept_text) per row of ``documents``.

    A word goes if a window of 13 words around it also starts in a document with a smaller
    doc_id. Kept words are joined by single spaces. A null text has no words. Rows without
    a doc_id come after all others; rows with one doc_id do not remove each other's words.
    """
    rows = document_columns(documents, "doc_id", "text").select(
        F.col("doc_id").alias("own_id"), F.coalesce("doc_id", F.lit(_LAST)).alias("doc_id"), F.xxhash64("text").alias("text_id"), "text"
    )
    name = Window.partitionBy("name")
    symbols = rows.select("doc_id", "text").mapInArrow(_name_symbols, "name long, doc_id long, low int, more byte, known boolean")
    shared = symbols.withColumn("several", F.min("doc_id").over(name) < F.max("doc_id").over(name)).filter("known OR several")
    shared = shared.withColumn("high", F.col("low") + F.col("more"))
    near = _stretches(shared, "doc_id")

    window = Window.partitionBy("name", "check")
    windows = rows.select("doc_id", "text_id", "text").join(near, "doc_id").mapInArrow(
        _name_windows, "name long, check int, doc_id long, text_id long, low int, known boolean"
    )
    later = windows.withColumn("earliest", F.min("doc_id").over(window)).filter("known OR earliest < doc_id")
    gone = _stretches(later.withColumn("high", F.col("low")), "doc_id", "text_id")

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                words = split_words(part.column("text"))
                removed = _inside(part.column("bounds"), words.first, len(words.hashes), WINDOW - 1)
                raw, texts = words.data.tobytes(), []
                for low, high in zip(words.first, words.first[1:]):
                    kept = low + np.flatnonzero(~removed[low:high])
                    texts.append(b" ".join([raw[a:b] for a, b in zip(words.begin[kept].tolist(), words.end[kept].tolist())]).decode())
                total = np.diff(words.first)
                lost = np.diff(np.append(0, np.cumsum(removed))[words.first])
                yield pa.RecordBatch.from_arrays([part.column("own_id"), pa.array(total), pa.array(lost), pa.array(texts, pa.string())], ["doc_id", "n_words", "n_removed", "kept_text"])

    found = rows.join(gone, ["doc_id", "text_id"], "left").select("own_id", "text", "bounds")
    return found.mapInArrow(keep, "doc_id long, n_words long, n_removed long, kept_text string")
