"""Document quality by co-training two classifiers that see different things.

One sees the text (how often byte triples occur, and how much words repeat), the other
what describes the page (language, source, length, lines, and shares of kinds of
characters). Over a few rounds each labels the documents it is surest of for the other.
Both are then calibrated on labelled documents kept aside, and their evidence is added.

The classifiers learn from at most ``max_labelled`` labelled and ``max_unlabelled`` other
documents; every document is scored.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scholarspark.llm.tables import document_columns, sized
from scholarspark.llm.words import slices, split_words, text_bytes

TRIPLES = 512
_KINDS = np.full(256, 6)
for _kind, _bytes in enumerate([b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz", b"0123456789", b" \t", b"\r\n", bytes(range(128, 256))]):
    _KINDS[list(_bytes)] = _kind


def text_view(texts: pa.Array) -> np.ndarray:
    """Square roots of byte-triple shares, the share of distinct words, and a constant."""
    data, starts = text_bytes(texts)
    n = len(texts)
    triples = np.zeros((n, TRIPLES), np.float32)
    if len(data) > 2:
        wide = data.astype(np.uint32)
        bins = ((wide[:-2] * 40503 + wide[1:-1] * 9973 + wide[2:] * 2654435761) >> np.uint32(13)) % TRIPLES
        row = np.repeat(np.arange(n), np.diff(starts))[: len(bins)]
        inside = row == np.repeat(np.arange(n), np.diff(starts))[2:]
        triples = np.bincount(row[inside] * TRIPLES + bins[inside], minlength=n * TRIPLES).reshape(n, TRIPLES).astype(np.float32)
    triples = np.sqrt(triples / np.maximum(triples.sum(axis=1, keepdims=True), 1))
    words = split_words(texts, fold_case=True)
    distinct = [len(np.unique(words.hashes[a:b])) / max(b - a, 1) for a, b in zip(words.first, words.first[1:])]
    return np.column_stack([triples, distinct, np.ones(n)]).astype(np.float32)


def page_view(batch: pa.RecordBatch) -> np.ndarray:
    """Language, source, size and layout; missing fields count as empty."""
    data, starts = text_bytes(batch.column("text"))
    n = len(batch)
    row = np.repeat(np.arange(n), np.diff(starts))
    kinds = np.bincount(row * 7 + _KINDS[data], minlength=n * 7).reshape(n, 7)
    size = np.diff(starts)
    named = np.zeros((n, 24))
    for column, first, slots in (("lang", 0, 8), ("source", 8, 16)):
        for k, value in enumerate(batch.column(column).to_pylist()):
            named[k, first + zlib.crc32((value or "").encode()) % slots] = 1
    layout = [kinds / np.maximum(size, 1)[:, None], np.log1p(size) / 10, np.log1p(kinds[:, 4]) / 5, np.log1p(size / (1 + kinds[:, 4])) / 5]
    return np.column_stack([named, *layout, np.ones(n)]).astype(np.float32)


def fit_logistic(x: np.ndarray, y: np.ndarray, weights: np.ndarray | None = None, ridge: float = 1e-3, steps: int = 300) -> np.ndarray:
    """Logistic regression by gradient steps with momentum and step sizes of their own."""
    w, mean, square = (np.zeros(x.shape[1]) for _ in range(3))
    weights = np.ones(len(y)) if weights is None else weights
    for step in range(1, steps + 1):
        slope = x.T @ (weights * (1 / (1 + np.exp(-np.clip(x @ w, -30, 30))) - y)) / weights.sum() + ridge * w
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope**2
        w -= 0.1 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    return w


def co_train(views: list[np.ndarray], labels: np.ndarray, rounds: int = 5, share: float = 0.1) -> list[np.ndarray]:
    """Weights of both views, scaled to calibrated log-odds.

    ``labels`` is 1, 0, or -1 for unlabelled. Every fourth labelled row is kept aside for
    calibration. In each round a view passes on ``share`` of the unlabelled rows, those
    it is surest of, in the proportion of the labels.
    """
    known = np.flatnonzero(labels >= 0)
    aside, learn = known[::4], np.delete(known, np.s_[::4])
    free = labels < 0
    good = labels[learn].mean()
    lent = [labels.copy(), labels.copy()]
    fit = lambda k: fit_logistic(views[k][rows := np.concatenate([learn, np.flatnonzero(free & (lent[k] >= 0))])], lent[k][rows])
    weights = [fit(0), fit(1)]
    each = int(free.sum() * share)
    for _ in range(rounds if each else 0):
        for k in (0, 1):
            open_ = np.flatnonzero(free & (lent[1 - k] < 0))
            order = open_[np.argsort(views[k][open_] @ weights[k], kind="stable")]
            high = round(each * good)
            lent[1 - k][order[: each - high]] = 0
            lent[1 - k][order[len(order) - high :]] = 1
        weights = [fit(0), fit(1)]
    out = []
    for view, w in zip(views, weights):
        line = np.column_stack([view[aside] @ w, np.ones(len(aside))])
        slope, shift = fit_logistic(line, labels[aside])
        w = w * max(slope, 0.0)
        w[-1] += shift
        out.append(w)
    return out


def _features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch):
            views = [text_view(part.column("text")), page_view(part)]
            packed = [pa.array([row.tobytes() for row in view], pa.binary()) for view in views]
            yield pa.RecordBatch.from_arrays([part.column("quality").cast(pa.int32()), *packed], ["quality", "text_view", "page_view"])


def train(documents: DataFrame, labels: DataFrame, max_labelled: int = 3000, max_unlabelled: int = 3000) -> list[np.ndarray] | None:
    """Train on a sample drawn by a hash of doc_id; None if the labels lack a class.

    A document with several labels takes the lowest.
    """
    draw = F.xxhash64(F.lit(3), "doc_id")
    known = document_columns(labels, "doc_id", "quality").dropna().groupBy("doc_id").agg(F.min("quality").cast("int").alias("quality"))
    chosen = known.orderBy(draw, "doc_id").limit(max_labelled)
    others = document_columns(documents, "doc_id").join(known, "doc_id", "left_anti").distinct().orderBy(draw, "doc_id").limit(max_unlabelled)
    sample = sized(chosen.union(others.dropna().withColumn("quality", F.lit(-1))), 16)
    rows = document_columns(documents, "doc_id", "text", "lang", "source").join(sample, "doc_id").dropDuplicates(["doc_id"]).drop("doc_id")
    found = rows.mapInArrow(_features, "quality int, text_view binary, page_view binary").collect()
    # Sorted, so that a rerun sets aside the same rows.
    order = sorted(range(len(found)), key=lambda k: (bytes(found[k]["text_view"]), bytes(found[k]["page_view"]), found[k]["quality"]))
    y = np.array([found[k]["quality"] for k in order])
    if len(set(y[y >= 0][::4])) < 2 or len(set(np.delete(y[y >= 0], np.s_[::4]))) < 2:
        return None
    views = [np.stack([np.frombuffer(found[k][name], np.float32) for k in order]) for name in ("text_view", "page_view")]
    return co_train(views, y)


def score_quality(documents: DataFrame, labels: DataFrame, **sample) -> DataFrame:
    """All columns of ``documents`` in a struct ``document``, and ``quality_score``: the
    probability, 0 to 1, that a document is good.

    Null and empty texts are scored like any other, from what is known of them. Without
    labels of both kinds every document scores 1.
    """
    weights = train(documents, labels, **sample)
    rows = documents.select(F.struct("*").alias("document"))
    if weights is None:
        return rows.withColumn("quality_score", F.lit(1.0))
    sent = documents.sparkSession.sparkContext.broadcast(weights)

    @F.arrow_udf("double")
    def score(text: pa.Array, lang: pa.Array, source: pa.Array) -> pa.Array:
        batch = pa.RecordBatch.from_arrays([text, lang, source], ["text", "lang", "source"])
        odds = [text_view(part.column("text")) @ sent.value[0] + page_view(part) @ sent.value[1] for part in slices(batch)]
        return pa.array(1 / (1 + np.exp(-np.clip(np.concatenate(odds or [np.zeros(0)]) / 2, -30, 30))))

    return rows.withColumn("quality_score", score("document.text", "document.lang", "document.source"))


def drop_low_quality(documents: DataFrame, labels: DataFrame, least: float = 0.5, **sample) -> DataFrame:
    """``documents`` whose quality score is at least ``least``."""
    return score_quality(documents, labels, **sample).filter(F.col("quality_score") >= least).select("document.*")
