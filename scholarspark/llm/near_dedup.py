"""Near-duplicate documents by HyperMinHash.

Each of 128 buckets has a hash function of its own and keeps the least hash of a
document's five-word shingles, compressed to 16 bits: its number of leading zeros and the
next 10 bits. Four buckets form a band. Documents that agree in a band are compared by
their compressed registers first, with chance agreements taken out of the estimate, and
then by their full shingle sets.

Not all pairs within a band are formed. Everyone is compared with the band's first
document; what is still in another component after that is compared with the rest.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scholarspark.llm.components import connected_components
from scholarspark.llm.tables import document_columns, sized
from scholarspark.llm.words import slices, split_words, window_hashes
from scholarspark.session import reliable_checkpoint

SHINGLE = 5
BUCKETS, BAND = 128, 4
_MANTISSA = 10
_FACTORS = np.random.default_rng(128).integers(1, 2**63, BUCKETS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
#: An estimate this far below the threshold rules a pair out: five standard errors.
_MARGIN = 0.2


def _shingle_sets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of all texts, one after another, and where each text's
    begin. A text of fewer words has one shingle, the whole; one without words has none."""
    words = split_words(texts, fold_case=True)
    windows = window_hashes(words, SHINGLE)
    sets, first = [], [0]
    for start, stop in zip(words.first, words.first[1:]):
        if stop - start >= SHINGLE:
            sets.append(np.unique(windows[start : stop - SHINGLE + 1]))
        elif stop > start:
            short = words._replace(hashes=words.hashes[start:stop])
            sets.append(window_hashes(short, stop - start) + np.uint64(stop - start))
        else:
            sets.append(words.hashes[:0])
        first.append(first[-1] + len(sets[-1]))
    return (np.concatenate(sets) if sets else np.zeros(0, np.uint64)), np.array(first)


def registers(shingles: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Compressed registers, one row of 16-bit values per set; no set may be empty."""
    out = np.empty((len(first) - 1, BUCKETS), np.uint16)
    for k, factor in enumerate(_FACTORS):
        least = np.minimum.reduceat(shingles * factor, first[:-1]) >> np.uint64(11)
        fraction, bits = np.frexp(least.astype(np.float64))
        mantissa = np.maximum((fraction * 2 - 1) * (1 << _MANTISSA), 0).astype(np.uint16)
        out[:, k] = ((53 - bits).astype(np.uint16) << _MANTISSA) | mantissa
    return out


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch):
            shingles, first = _shingle_sets(part.column("text"))
            sizes = np.diff(first)
            full = np.flatnonzero(sizes)
            packed = np.zeros((len(part), BUCKETS // 4), np.int64)
            sums = np.zeros((2, len(part)), np.uint64)
            if len(full):
                starts = np.append(first[full], first[-1])
                packed[full] = registers(shingles, starts).view(np.int64)
                sums[0, full] = np.add.reduceat(shingles, starts[:-1])
                sums[1, full] = np.add.reduceat(shingles * (shingles >> np.uint64(7)), starts[:-1])
            lists = pa.ListArray.from_arrays(np.arange(len(part) + 1, dtype=np.int32) * (BUCKETS // 4), packed.ravel())
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array(sizes.astype(np.int64)), pa.array(sums[0].view(np.int64)), pa.array(sums[1].view(np.int64)), lists],
                ["doc_id", "n_shingles", "sum_a", "sum_b", "registers"],
            )


def _write_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch):
            shingles, first = _shingle_sets(part.column("text"))
            lists = pa.ListArray.from_arrays(pa.array(first.astype(np.int32)), pa.array(shingles.view(np.int64)))
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), lists], ["doc_id", "shingles"])


def estimated_similarity(a: Column, b: Column, size_a: Column, size_b: Column) -> Column:
    """Jaccard estimate from packed registers.

    Registers of unlike sets also agree now and then, because 16 bits cannot tell close
    minima apart; the expected share of that follows from the set sizes and is taken out.
    """
    lane = lambda x, k: (F.shiftrightunsigned(x, 16 * k).bitwiseAND(F.lit(0xFFFF)) == 0).cast("int")
    same = F.zip_with(a, b, lambda x, y: sum(lane(x.bitwiseXOR(y), k) for k in range(4)))
    agree = F.aggregate(same, F.lit(0), lambda total, x: total + x) / F.lit(float(BUCKETS))
    chance = F.lit(0.72 / (1 << _MANTISSA)) * size_a * size_b / F.pow(size_a + size_b, F.lit(2))
    return (agree - chance) / (1 - chance)


def near_duplicates(documents: DataFrame, threshold: float = 0.75) -> DataFrame:
    """(doc_id, n_shingles, component_id, kept) per row of ``documents``.

    Documents whose shingle sets reach ``threshold`` in Jaccard similarity are linked,
    and component_id is the smallest doc_id that links lead to. Empty texts are linked
    with nothing. Rows with one doc_id are one document. A row without a doc_id belongs
    to the component of documents with the same shingles, and is kept if there are none.
    """
    source = document_columns(documents, "doc_id", "text")
    sketches = reliable_checkpoint(source.mapInArrow(_sketch, "doc_id long, n_shingles long, sum_a long, sum_b long, registers array<long>"))
    same = ["n_shingles", "sum_a", "sum_b"]
    classes = sketches.filter("n_shingles > 0").groupBy(*same).agg(F.min("doc_id").alias("class_id"))
    classes = sized(classes, 64)
    # One row for each distinct set; a doc_id with several texts links them.
    heads = reliable_checkpoint(
        sketches.join(classes, same).filter("doc_id = class_id").dropDuplicates([*same, "doc_id"]).select("doc_id", "n_shingles", "registers")
    )
    repeated_ids = sketches.filter("n_shingles > 0").join(classes, same).filter("doc_id <> class_id").select(F.col("doc_id").alias("a"), F.col("class_id").alias("b"))
    own = repeated_ids.join(heads.select(F.col("doc_id").alias("a")), "a", "left_semi")

    bands = heads.select("doc_id", F.posexplode("registers").alias("band", "values")).select("doc_id", F.xxhash64("band", "values").alias("band"))
    shared = bands.groupBy("band").agg(F.min("doc_id").alias("head"), F.max("doc_id").alias("last")).filter("head < last").select("band", "head")
    members = reliable_checkpoint(bands.join(shared, "band"))

    wanted = sized(members.select("doc_id").distinct(), 16)
    sets = reliable_checkpoint(source.join(wanted, "doc_id", "left_semi").mapInArrow(_write_sets, "doc_id long, shingles array<long>"))
    confirm = lambda pairs: _confirm(pairs, heads, sets, threshold)

    links = reliable_checkpoint(confirm(members.filter("doc_id <> head").select(F.col("doc_id").alias("a"), F.col("head").alias("b")).distinct()).union(own))
    groups = connected_components(links)
    links = links.union(confirm(_left_over(members, sets, groups, threshold)))
    groups = connected_components(links)
    named = sketches.join(classes, same, "left").join(sized(groups.withColumnRenamed("node", "class_id"), 32), "class_id", "left")
    component = F.coalesce("component", "class_id", "doc_id")
    return named.select("doc_id", "n_shingles", component.alias("component_id"), F.coalesce(F.col("doc_id") == component, component.isNull()).alias("kept"))


def _left_over(members: DataFrame, sets: DataFrame, groups: DataFrame, threshold: float) -> DataFrame:
    """Pairs still to be compared among documents of bands that hold several components.

    Shingles are ordered by how many of these documents hold them, rarest first. The
    first shingle that two near duplicates share must be followed, in both, by enough
    others to make up the overlap that their sizes call for. So a passage that very many
    documents quote brings none of them together unless it makes up most of their text,
    and copies edited too far do not meet the whole group they came from. A shingle's
    pairs leave out those within one component; those of its largest one are never tried.
    """
    groups = sized(groups, 32)
    named = members.join(groups.withColumnRenamed("node", "doc_id"), "doc_id", "left").withColumn("own", F.coalesce("component", "doc_id")).drop("component")
    named = named.join(groups.withColumnRenamed("node", "head"), "head", "left").withColumn("first", F.coalesce("component", "head")).drop("component")
    mixed = named.filter("own <> first").select("band").distinct()
    left = sized(named.join(mixed, "band", "left_semi").select("doc_id", "own").distinct(), 32)
    held = sets.join(left, "doc_id").select("doc_id", "own", F.size("shingles").alias("n"), F.explode("shingles").alias("shingle"))
    common = held.join(held.groupBy("shingle").agg(F.count(F.lit(1)).alias("holders")).filter("holders > 1"), "shingle")
    document = Window.partitionBy("doc_id", "n")
    rare = common.withColumn("place", F.row_number().over(document.orderBy("holders", "shingle"))).withColumn("shared", F.count(F.lit(1)).over(document))
    rare = rare.withColumn("rest", F.col("shared") - F.col("place") + 1).filter(F.col("rest") >= F.ceil(F.col("n") * threshold))
    rare = reliable_checkpoint(rare.select("shingle", "doc_id", "own", "n", "rest"))
    largest = rare.groupBy("shingle", "own").agg(F.count(F.lit(1)).alias("rows")).groupBy("shingle").agg(F.max_by("own", F.struct("rows", "own")).alias("largest"))
    apart = rare.join(largest, "shingle").filter("own <> largest").toDF("shingle", "a", "own_a", "n_a", "rest_a", "largest")
    overlap = (F.col("n_a") + F.col("n")) * (threshold / (1 + threshold)) - 1e-6
    pairs = apart.join(rare, "shingle").filter(
        (F.col("own_a") != F.col("own"))
        & (F.least("rest_a", "rest") >= overlap)
        & ((F.col("own") == F.col("largest")) | (F.col("a") > F.col("doc_id")))
    )
    return pairs.select("a", F.col("doc_id").alias("b")).distinct()


def _confirm(pairs: DataFrame, heads: DataFrame, sets: DataFrame, threshold: float) -> DataFrame:
    """Pairs (a, b) whose full shingle sets reach the threshold."""
    side = lambda table, name: table.select(*[F.col(c).alias(name if c == "doc_id" else f"{c}_{name}") for c in table.columns])
    near = (
        pairs.join(side(heads, "a"), "a")
        .join(side(heads, "b"), "b")
        .filter(estimated_similarity(F.col("registers_a"), F.col("registers_b"), F.col("n_shingles_a"), F.col("n_shingles_b")) >= threshold - _MARGIN)
        .select("a", "b")
    )
    common = F.size(F.array_intersect("shingles_a", "shingles_b"))
    union = F.size("shingles_a") + F.size("shingles_b") - common
    return near.join(side(sets, "a"), "a").join(side(sets, "b"), "b").filter(common >= threshold * union).select("a", "b")


def drop_near_duplicates(documents: DataFrame, threshold: float = 0.75) -> DataFrame:
    """``documents`` with one row of each near-duplicate group: that with the smallest
    doc_id. Rows that repeat it word for word go as well."""
    kept = near_duplicates(documents, threshold).filter("kept").select(F.col("doc_id").alias("kept_id")).distinct()
    rows = documents.select(F.struct("*").alias("document"))
    return rows.join(sized(kept, 16), F.col("document.doc_id").eqNullSafe(F.col("kept_id")), "left_semi").select("document.*")
