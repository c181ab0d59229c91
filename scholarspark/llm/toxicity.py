"""Toxicity of documents, from the most toxic of their overlapping windows of words.

The network of ``gated_network`` scores every window. It is trained on whole-document
labels: a toxic document is one with at least one toxic window, a clean document has none,
so each pass trains on the windows that score highest in their document. Training runs in
one task on at most ``max_examples`` labelled documents; every document is scored.
"""

from __future__ import annotations

import io
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scholarspark.llm.gated_network import CHAR_ROWS, INPUT, WORD_ROWS, Network, input_rows, look_up
from scholarspark.llm.quality import fit_logistic
from scholarspark.llm.tables import document_columns, sized
from scholarspark.llm.words import slices, split_words, text_of_word

WINDOW, STRIDE = 16, 8
FOLDS = 4
BATCH = 1024  # windows that advance together


def windows(first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Word indices (time, window) of all windows, and the text of each. The last window
    of a text may be short; places beyond its end hold the number of all words."""
    sizes = np.diff(first)
    counts = np.where(sizes > 0, np.maximum(-(-(sizes - WINDOW) // STRIDE), 0) + 1, 0)
    text = np.repeat(np.arange(len(sizes)), counts)
    turn = np.arange(len(text)) - np.repeat(np.cumsum(counts) - counts, counts)
    index = first[text] + turn * STRIDE + np.arange(WINDOW)[:, None]
    return np.where(index < first[text + 1], index, first[-1]), text


def text_odds(network: Network, texts: pa.Array) -> np.ndarray:
    """Highest log-odds among the windows of each text; minus infinity without words."""
    words = split_words(texts, fold_case=True)
    index, text = windows(words.first)
    out = np.full(len(texts), -np.inf)
    if len(text):
        np.maximum.at(out, text, window_odds(network, network.inputs(input_rows(words)), index))
    return out


def window_odds(network: Network, x: np.ndarray, index: np.ndarray) -> np.ndarray:
    entries = network.entries(x)
    return np.concatenate([network.forward(entries, index[:, k : k + BATCH]) for k in range(0, index.shape[1], BATCH)])


def _evidence(rows: np.ndarray, document: np.ndarray, toxic: np.ndarray, size: int) -> np.ndarray:
    """How much more often each row of a table occurs in toxic documents than in clean
    ones: log-odds for and against, where rows seen in a few documents stay near zero."""
    pairs = np.unique(rows * len(toxic) + document)
    held, of_toxic = pairs // len(toxic), toxic[pairs % len(toxic)]
    bad, fine = np.bincount(held[of_toxic], minlength=size), np.bincount(held[~of_toxic], minlength=size)
    share = toxic.mean()
    odds = np.log((bad + 6 * share) / (fine + 6 * (1 - share)) * (1 - share) / share)
    return np.column_stack([np.maximum(odds - 1, 0), np.minimum(odds + 1, 0)]).astype(np.float32)


def _tables(rows: tuple, document: np.ndarray, toxic: np.ndarray, used: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Word and character tables from the documents marked in ``used``."""
    word, runs, first = rows
    of_run = np.repeat(document, np.diff(first))
    number = np.cumsum(used) - 1
    count = lambda at, of, size: _evidence(at[used[of]], number[of[used[of]]], toxic[used], size)
    return count(word, document, WORD_ROWS), count(runs, of_run, CHAR_ROWS)


def fit_network(texts: pa.Array, toxic: np.ndarray, weights: np.ndarray, passes: int = 8, seed: int = 1) -> tuple[Network, np.ndarray]:
    """A trained network, and slope and shift that turn its odds into probabilities.

    ``toxic`` holds truth values; ``weights`` say how many documents each stands for. In
    training, the inputs of a document come from tables made without its own fold of the
    documents, so that the network learns how far such evidence can be trusted.
    """
    network, draw = Network(seed=seed), np.random.default_rng(seed)
    words = split_words(texts, fold_case=True)
    rows = input_rows(words)
    index, text = windows(words.first)
    document = text_of_word(words)
    fold = np.empty(len(toxic), int)
    for kind in (toxic, ~toxic):
        fold[kind] = draw.permutation(kind.sum()) % FOLDS
    x = np.zeros((len(document), INPUT), np.float32)
    for k in range(FOLDS):
        if (fold != k).any() and len({*toxic[fold != k]}) == 2:
            mine = fold[document] == k
            x[mine] = look_up(*_tables(rows, document, toxic, fold != k), rows)[mine]
    # Before any training, the evidence itself points to the telling windows.
    odds = np.append(x[:, 0] + x[:, 2], 0)[index].max(axis=0)
    moments = {name: (np.zeros(value.shape), np.zeros(value.shape)) for name, value in network.p.items()}
    step = 0
    for _ in range(passes):
        order = np.lexsort((-odds, text))
        rank = np.arange(len(text)) - np.searchsorted(text[order], text[order])
        # One window of a toxic document, and three and some others of a clean one.
        chosen = order[(rank == 0) | (~toxic[text[order]] & ((rank < 3) | (draw.random(len(rank)) < 0.02)))]
        for part in np.array_split(draw.permutation(chosen), len(chosen) // 128 + 1):
            step += 1
            used, local = np.unique(np.append(index[:, part], len(x)), return_inverse=True)
            local = local[:-1].reshape(WINDOW, -1)
            got, kept = network.forward(network.entries(x[used[:-1]]), local, keep=True)
            truth = toxic[text[part]]
            balance = np.where(truth, 0.5 / max(truth.sum(), 1), 0.5 / max((~truth).sum(), 1))
            slope = (1 / (1 + np.exp(-np.clip(got, -30, 30))) - truth) * balance
            for name, value in network.gradients(x[used[:-1]], local, slope, kept).items():
                mean, square = moments[name]
                mean += 0.1 * (value - mean)
                square += 0.01 * (value**2 - square)
                network.p[name] -= (0.02 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-6)).astype(np.float32)
        odds = window_odds(network, x, index)
    best = np.full(len(texts), -np.inf)
    np.maximum.at(best, text, odds)
    full = np.isfinite(best)
    line = fit_logistic(np.column_stack([best[full], np.ones(full.sum())]), toxic[full], weights[full], steps=600)
    network.p["word"], network.p["char"] = _tables(rows, document, toxic, np.ones(len(toxic), bool))
    return network, line


def train(documents: DataFrame, labels: DataFrame, max_examples: int = 4000) -> tuple[Network, np.ndarray] | None:
    """Train on up to ``max_examples`` documents, half of them toxic if there are enough,
    drawn by a hash of doc_id; None if the labels lack a class. A document with several
    labels counts as toxic if one of them says so."""
    known = document_columns(labels, "doc_id", "toxic").dropna().groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    totals = {r["toxic"]: r["count"] for r in known.groupBy("toxic").count().collect()}
    if not totals.get(0) or not totals.get(1):
        return None
    half = lambda kind: known.filter(F.col("toxic") == kind).orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_examples // 2)
    sample = document_columns(documents, "doc_id", "text").join(sized(half(0).union(half(1)), 16), "doc_id").dropDuplicates(["doc_id"])

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(list(batches))
        if not len(table):
            return
        table = table.sort_by("doc_id")
        toxic = table["toxic"].to_numpy() == 1
        if toxic.all() or not toxic.any():
            return
        weights = np.where(toxic, totals[1] / toxic.sum(), totals[0] / (~toxic).sum())
        network, line = fit_network(table["text"].combine_chunks(), toxic, weights)
        file = io.BytesIO()
        np.savez_compressed(file, line=line, **network.p)
        yield pa.RecordBatch.from_arrays([pa.array([file.getvalue()], pa.binary())], ["model"])

    row = sample.repartition(1).mapInArrow(fit, "model binary").first()
    if row is None:
        return None
    stored = dict(np.load(io.BytesIO(row["model"])))
    return Network({k: v for k, v in stored.items() if k != "line"}), stored["line"]


def score_toxicity(documents: DataFrame, labels: DataFrame, max_examples: int = 4000) -> DataFrame:
    """(doc_id, score) per row of ``documents``: the probability, 0 to 1, that it is toxic.

    Only the text is looked at. A text without words scores 0, as does every text when the
    labels lack toxic or clean documents.
    """
    model = train(documents, labels, max_examples)
    rows = document_columns(documents, "doc_id", "text")
    if model is None:
        return rows.select("doc_id", F.lit(0.0).alias("score"))
    sent = documents.sparkSession.sparkContext.broadcast((model[0].p, model[1]))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parameters, (slope, shift) = sent.value
        network = Network(parameters)
        for batch in batches:
            for part in slices(batch):
                odds = text_odds(network, part.column("text"))
                found = np.where(np.isfinite(odds), 1 / (1 + np.exp(-np.clip(slope * np.maximum(odds, -1e9) + shift, -30, 30))), 0.0)
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(found)], ["doc_id", "score"])

    return rows.mapInArrow(score, "doc_id long, score double")
