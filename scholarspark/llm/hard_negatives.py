"""Hard negatives: rows of another label that score almost as high as a true match.

The rows are dealt evenly over segments by a hash of their id, so a vector that very many
rows share fills no segment of its own. Each segment is an inverted multi-index: two
codebooks, one for each half of the vectors, split it into cells. A search visits the
cells of a segment from the highest possible score down. That bound is the sum of two
half-scores, each from a codeword and the radius of the rows around it. The search stops
once no unseen cell can change its answer, so the results are exact. Anchors are searched
in blocks against all segments; a task holds one segment and one block.
"""

from __future__ import annotations

import heapq
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scholarspark.session import counted_checkpoint, reliable_checkpoint

#: Rows whose vectors the codebooks are fitted on: those with the smallest id hashes.
SAMPLE_ROWS = 8192
CODEWORDS = 16
#: Most rows of a segment on average; at 64 components, 64 MB of a task's memory.
SEGMENT_ROWS = 250_000
#: Rows scored at a time.
STEP_ROWS = 2048

Codebooks = tuple[np.ndarray, np.ndarray]


def mine_hard_negatives(
    vectors: DataFrame, anchors: Column, positives: int = 5, negatives: int = 5, percent: int = 80, scale: int = 256
) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score).

    ``vectors`` has vec_id, label and embedding; ``anchors`` is a condition on its columns.
    Components are rounded down to steps of 1 / ``scale``, so scores are whole numbers. An
    anchor's positives are its ``positives`` best other rows of the same label. A positive's
    hard negatives are the ``negatives`` best rows of other labels that score at most as
    high as the positive, and at least ``percent`` of it. Ties go to the smaller id.

    Rows with a null id, label, vector or component, or one that is not finite, take no
    part. Of rows that share an id one counts, with the smallest label. A short vector
    counts as if zeros followed. Scores from 2**53 on lose their last digits. An empty
    table, or one without anchors, gives an empty result.
    """
    rows, found = counted_checkpoint(usable_vectors(vectors, anchors))
    partitions = int(vectors.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    segments = max(-(-found // SEGMENT_ROWS), partitions)
    books = fit_codebooks(rows, scale)
    segment = F.pmod(F.xxhash64("vec_id"), F.lit(segments)).cast("int").alias("segment")
    none = F.lit(None).cast("array<long>")
    indexed = rows.select(segment, F.lit(0).alias("turn"), "vec_id", "label", "embedding", none.alias("scores"))
    asked = rows.filter("is_anchor").groupBy("vec_id").agg(F.min(F.struct("label", "embedding")).alias("row"))
    asked = asked.select("vec_id", "row.label", "row.embedding")

    def search(questions: DataFrame, answer: Callable, schema: str) -> DataFrame:
        everywhere = questions.select(
            F.explode(F.sequence(F.lit(0), F.lit(segments - 1))).alias("segment"), F.lit(1).alias("turn"), "vec_id", "label", "embedding", "scores"
        )
        dealt = indexed.union(everywhere).repartitionById(segments, "segment").sortWithinPartitions("segment", "turn", "vec_id")
        return dealt.mapInArrow(lambda batches: _search_segments(batches, books, scale, answer), schema)

    matches = search(
        asked.withColumn("scores", none),
        lambda index, row: index.best_of_label(row, positives),
        "anchor_id long, positive_id long, positive_score long",
    )
    best = Window.partitionBy("anchor_id").orderBy(F.desc("positive_score"), "positive_id")
    matches = reliable_checkpoint(matches.withColumn("place", F.row_number().over(best)).filter(F.col("place") <= positives).drop("place"))
    wanted = matches.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.collect_set("positive_score").alias("scores"))
    close = search(
        asked.join(wanted, "vec_id"),
        lambda index, row: index.best_below(row, negatives, percent),
        "anchor_id long, negative_id long, positive_score long, negative_score long",
    )
    hardest = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("negative_score"), "negative_id")
    ranked = matches.join(close, ["anchor_id", "positive_score"]).withColumn("rank", F.row_number().over(hardest))
    return ranked.filter(F.col("rank") <= negatives).select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")


def usable_vectors(vectors: DataFrame, anchors: Column) -> DataFrame:
    """(vec_id, label, embedding, is_anchor) of the rows that can be scored."""
    sound = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    kind = "array<float>" if dict(vectors.dtypes)["embedding"] == "array<float>" else "array<double>"
    rows = vectors.select(
        F.col("vec_id").cast("long"), F.col("label").cast("long"), F.col("embedding").cast(kind),
        F.coalesce(anchors, F.lit(False)).alias("is_anchor"),
    )
    return rows.filter(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.coalesce(F.forall("embedding", sound), F.lit(False)))


def fit_codebooks(rows: DataFrame, scale: int) -> Codebooks:
    """K-means over the left and the right half of the sampled vectors."""
    sample = rows.orderBy(F.xxhash64("vec_id"), "vec_id", "label", "embedding").limit(SAMPLE_ROWS).select("embedding").toArrow()
    vectors = _steps(sample.column("embedding").combine_chunks(), scale)
    middle = vectors.shape[1] // 2
    return _centres(vectors[:, :middle]), _centres(vectors[:, middle:])


def _centres(points: np.ndarray) -> np.ndarray:
    centres = points[np.linspace(0, max(len(points) - 1, 0), CODEWORDS).astype(int)] if len(points) else np.zeros((1, points.shape[1]))
    for _ in range(10):
        nearest = _nearest(points, centres)
        centres = np.array([points[nearest == k].mean(axis=0) if (nearest == k).any() else centre for k, centre in enumerate(centres)])
    return centres


def _nearest(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return np.argmin((centres**2).sum(axis=1) - 2 * points @ centres.T, axis=1)


def _steps(vectors: pa.Array, scale: int, width: int | None = None) -> np.ndarray:
    """Vectors as a matrix of whole numbers of steps, filled up with zeros."""
    lengths = np.diff(vectors.offsets.to_numpy()) if len(vectors) else np.zeros(0, int)
    width = max(width or 0, int(lengths.max(initial=0)))
    filled = np.zeros((len(vectors), width))
    filled[np.arange(width) < lengths[:, None]] = vectors.flatten().to_numpy(zero_copy_only=False)
    return np.floor(filled * scale)


def _search_segments(batches: Iterator[pa.RecordBatch], books: Codebooks, scale: int, answer: Callable) -> Iterator[pa.RecordBatch]:
    """Answers to the questions of each segment; its rows come before its questions."""
    current, rows, index = None, [], None
    for batch in batches:
        keys = np.stack([batch.column(0).to_numpy(), batch.column(1).to_numpy()])
        cuts = np.flatnonzero((keys[:, 1:] != keys[:, :-1]).any(axis=0)) + 1
        for start, stop in zip([0, *cuts], [*cuts, batch.num_rows]):
            if start == stop:
                continue
            part, (segment, turn) = batch.slice(start, stop - start), keys[:, start]
            if segment != current:
                current, rows, index = segment, [], None
            if turn == 0:
                rows.append(part)
                continue
            if index is None:
                index, rows = Segment(rows, books, scale), []
            found = [x for x in (answer(index, row) for row in index.questions(part)) if len(x[0])]
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c).astype(np.int64)) for c in zip(*found)], names=[str(k) for k in range(len(found[0]))])


class Segment:
    """Rows of one segment, ordered by cell."""

    def __init__(self, parts: list[pa.RecordBatch], books: Codebooks, scale: int):
        self.scale, width = scale, sum(book.shape[1] for book in books)
        column = lambda k: np.concatenate([p.column(k).to_numpy() for p in parts]) if parts else np.zeros(0, np.int64)
        ids, labels = column(2), column(3)
        steps = [_steps(p.column(4), scale, width) for p in parts] or [np.zeros((0, width))]
        self.width = max(s.shape[1] for s in steps)
        vectors = np.concatenate([np.pad(s, ((0, 0), (0, self.width - s.shape[1]))) for s in steps])
        if len(np.unique(ids)) < len(ids):
            order = np.lexsort((*vectors.T[::-1], labels, ids))
            order = order[np.concatenate([[True], np.diff(ids[order]) != 0])]
            ids, labels, vectors = ids[order], labels[order], vectors[order]
        self.middle = books[0].shape[1]
        # Components beyond the codebooks' width belong to the right half.
        self.books = books[0], np.pad(books[1], ((0, 0), (0, self.width - width)))
        near, self.radii = [], []
        for half, book in zip((vectors[:, : self.middle], vectors[:, self.middle :]), self.books):
            nearest = _nearest(half, book)
            radii = np.full(len(book), -np.inf)  # a codeword without rows is never visited
            np.maximum.at(radii, nearest, np.linalg.norm(half - book[nearest], axis=1))
            near.append(nearest)
            self.radii.append(radii)
        cell = near[0] * len(self.books[1]) + near[1]
        order = np.argsort(cell, kind="stable")
        self.ids, self.labels, self.vectors = ids[order], labels[order], vectors[order].astype(np.float32 if np.abs(vectors).max(initial=0) < 2**24 else np.float64)
        self.first = np.searchsorted(cell[order], np.arange(len(self.books[0]) * len(self.books[1]) + 1))

    def questions(self, part: pa.RecordBatch) -> Iterator[tuple]:
        vectors = _steps(part.column(4), self.scale, self.width)
        for k, (vec_id, label, scores) in enumerate(zip(part.column(2).to_pylist(), part.column(3).to_pylist(), part.column(5).to_pylist())):
            yield vec_id, label, vectors[k], scores

    def cells(self, vector: np.ndarray) -> Iterator[tuple[float, int]]:
        """(bound, cell) from the highest bound down, by a heap over pairs of codewords."""
        halves = vector[: self.middle], vector[self.middle : self.width]
        order, bounds = [], []
        for half, book, radii in zip(halves, self.books, self.radii):
            bound = np.where(radii >= 0, book @ half + np.linalg.norm(half) * np.maximum(radii, 0), -np.inf)
            order.append(np.argsort(-bound)[: int((radii >= 0).sum())])
            bounds.append(bound[order[-1]].tolist())
        (left, right), (up, down) = order, bounds
        heap = [(-up[0] - down[0], 0, 0)] if up and down else []
        while heap:
            bound, i, j = heapq.heappop(heap)
            yield -bound, int(left[i]) * len(self.books[1]) + int(right[j])
            if j + 1 < len(down):
                heapq.heappush(heap, (-up[i] - down[j + 1], i, j + 1))
            if j == 0 and i + 1 < len(up):
                heapq.heappush(heap, (-up[i + 1] - down[0], i + 1, 0))

    def scored(self, vector: np.ndarray) -> Iterator[tuple[float, np.ndarray, np.ndarray]]:
        """(next_bound, rows, scores): scores of further rows, and the most that any row
        not yet seen can score."""
        ranges, size = [], 0
        for bound, cell in self.cells(vector):
            if size >= STEP_ROWS:
                # Bounds are sums of rounded numbers; the margin is far above their error.
                yield bound + 1e-9 * abs(bound) + 1e-3, *self._scores(ranges, vector)
                ranges, size = [], 0
            start, stop = self.first[cell], self.first[cell + 1]
            if start < stop:
                ranges.append(np.arange(start, stop))
                size += stop - start
        if ranges:
            yield -np.inf, *self._scores(ranges, vector)

    def _scores(self, ranges: list[np.ndarray], vector: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        rows = np.concatenate(ranges)
        return rows, (self.vectors[rows].astype(np.float64) @ vector[: self.width]).clip(-(2.0**62), 2.0**62).astype(np.int64)

    def best_of_label(self, row: tuple, count: int) -> list[np.ndarray]:
        vec_id, label, vector, _ = row
        ids, scores = np.zeros(0, np.int64), np.zeros(0, np.int64)
        for bound, rows, found in self.scored(vector):
            same = (self.labels[rows] == label) & (self.ids[rows] != vec_id)
            ids, scores = _best(np.append(ids, self.ids[rows[same]]), np.append(scores, found[same]), count)
            if len(ids) == count and scores[-1] > bound:
                break
        return [np.full(len(ids), vec_id), ids, scores]

    def best_below(self, row: tuple, count: int, percent: int) -> list[np.ndarray]:
        vec_id, label, vector, tops = row
        ids, scores = np.zeros(0, np.int64), np.zeros(0, np.int64)
        lowest = min(tops) * percent
        for bound, rows, found in self.scored(vector):
            other = (self.labels[rows] != label) & (100 * found >= lowest) & (found <= max(tops))
            ids, scores = np.append(ids, self.ids[rows[other]]), np.append(scores, found[other])
            if 100 * bound < lowest or all(((scores <= top) & (scores > bound)).sum() >= count for top in tops):
                break
        windows = [(top, *_best(ids[inside], scores[inside], count)) for top in tops for inside in [(scores <= top) & (100 * scores >= percent * top)]]
        sizes = [len(w[1]) for w in windows]
        return [np.full(sum(sizes), vec_id), np.concatenate([w[1] for w in windows]), np.repeat(tops, sizes), np.concatenate([w[2] for w in windows])]


def _best(ids: np.ndarray, scores: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    order = np.lexsort((ids, -scores))[:count]
    return ids[order], scores[order]
