"""K-d tree partitioning: shards of near equal bytes that hold similar documents.

The corpus is split again and again at a weighted median, each part along the metadata
dimension in which it spreads widest, until a part is one shard. A median is found by
descending the bits of a 62-bit position: each pass sums bytes per bin on the executors
and returns at most ``2 ** BITS`` sums per part, however many documents there are.

A position holds the dimension's value, then a hash of the text, then one of the
document. Copies of one text therefore stay together unless their group is too large for
that, and then it is cut among its members.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scholarspark.llm.tables import sized, text_or_empty
from scholarspark.session import reliable_checkpoint

BITS = 10
_VALUE_BITS, _TEXT_BITS, _ROW_BITS = 24, 22, 16
_SLOT_ROWS = 100_000


@dataclass
class Part:
    """A node of the tree: shards ``first`` to ``first + shards - 1``."""

    first: int
    shards: int
    dimension: int = 0
    cut: int = 0
    low: "Part | None" = None
    high: "Part | None" = None


def document_size() -> Column:
    """UTF-8 bytes of the text, and 8 for the record."""
    return (F.octet_length(text_or_empty()) + 8).cast("long")


def metadata_positions() -> list[Column]:
    """Positions by size, by number of lines and by language."""
    top = (1 << _VALUE_BITS) - 1
    text_hash = F.shiftrightunsigned(F.xxhash64(text_or_empty()), 64 - _TEXT_BITS)
    row_hash = F.shiftrightunsigned(F.xxhash64(F.lit(5), "doc_id"), 64 - _ROW_BITS)
    lines = F.octet_length(text_or_empty()) - F.octet_length(F.replace(text_or_empty(), F.lit("\n"), F.lit("")))
    values = [F.octet_length(text_or_empty()), lines, F.shiftright(F.crc32(F.coalesce("lang", F.lit(""))), 8)]
    tail = F.shiftleft(text_hash, _ROW_BITS) + row_hash
    return [F.shiftleft(F.least(v.cast("long"), F.lit(top)), _TEXT_BITS + _ROW_BITS) + tail for v in values]


def _route(part: Part, positions: list[Column], leaf) -> Column:
    if part.low is None:
        return leaf(part)
    low, high = _route(part.low, positions, leaf), _route(part.high, positions, leaf)
    return F.when(positions[part.dimension] < part.cut, low).otherwise(high)


def fit_tree(documents: DataFrame, shards: int, slack: float = 0.002, group_slack: float = 0.01) -> Part:
    """Cuts of a k-d tree with ``shards`` leaves of near equal bytes.

    ``slack`` is how far a cut may lie from its median, and ``group_slack`` how far it
    may move to leave a group of equal texts whole, as shares of one shard.
    """
    axes = [f"at_{k}" for k in range(3)]
    table = reliable_checkpoint(
        documents.select(document_size().alias("size"), *[p.alias(a) for p, a in zip(metadata_positions(), axes)])
    )
    positions = [F.col(a) for a in axes]
    root = Part(0, shards)
    level, spread = [root], None
    while level := [p for p in level if p.shards > 1]:
        nodes = table.withColumn("node", _route(root, positions, lambda p: F.lit(p.first)))
        rows = nodes.groupBy("node").agg(
            F.sum("size").alias("size"), *[f(a).alias(f"{f.__name__}_{a}") for a in axes for f in (F.min, F.max)]
        )
        found = {r["node"]: r for r in rows.collect()}
        if not found:
            return Part(0, 1)
        widths = {n: [r[f"max_{a}"] - r[f"min_{a}"] for a in axes] for n, r in found.items()}
        spread = spread or [max(w, 1) for w in widths[0]]
        searches = {}
        for part in level:
            if part.first not in found:  # no documents here: any cut will do
                part.low, part.high = Part(part.first, part.shards // 2), Part(part.first + part.shards // 2, part.shards - part.shards // 2)
                continue
            shares = [w / s for w, s in zip(widths[part.first], spread)]
            part.dimension = shares.index(max(shares))
            axis, row = axes[part.dimension], found[part.first]
            bits = (row[f"min_{axis}"] ^ row[f"max_{axis}"]).bit_length()
            wanted = row["size"] * (part.shards // 2) / part.shards
            searches[part.first] = {"part": part, "bits": bits, "prefix": row[f"min_{axis}"] >> bits, "wanted": wanted, "one": row["size"] / part.shards}
        _find_cuts(nodes, positions, searches, slack, group_slack)
        level = [child for part in level for child in (part.low, part.high)]
    return root


def _find_cuts(nodes: DataFrame, positions: list[Column], searches: dict, slack: float, group_slack: float) -> None:
    """Descend to each median, ``BITS`` bits a pass, for all parts at once."""
    open_ = dict(searches)
    while open_:
        branch = F.lit(None).cast("long")
        for node, s in open_.items():
            at, step = positions[s["part"].dimension], min(BITS, s["bits"])
            # Whole texts first, then the documents of one text.
            if s["bits"] > _ROW_BITS:
                step = min(step, s["bits"] - _ROW_BITS)
            s["step"] = step
            inside = (F.col("node") == node) & (F.shiftright(at, s["bits"]) == s["prefix"])
            branch = F.when(inside, F.shiftright(at, s["bits"] - step)).otherwise(branch)
        sums: dict[int, list] = {node: [] for node in open_}
        for r in nodes.withColumn("bin", branch).filter("bin IS NOT NULL").groupBy("node", "bin").agg(F.sum("size").alias("size")).collect():
            sums[r["node"]].append((r["bin"], r["size"]))
        for node, s in list(open_.items()):
            s["bits"] -= s["step"]
            for bin_, size in sorted(sums[node]):
                if s["wanted"] <= size:
                    break
                s["wanted"] -= size
            s["prefix"] = bin_
            room = group_slack if s["bits"] == _ROW_BITS else slack
            if size <= room * s["one"] or s["bits"] == 0:
                part = s["part"]
                part.cut = (bin_ + (s["wanted"] * 2 > size)) << s["bits"]
                half = part.shards // 2
                part.low, part.high = Part(part.first, half), Part(part.first + half, part.shards - half)
                del open_[node]


def shard_documents(documents: DataFrame, shards: int = 24) -> DataFrame:
    """All columns of ``documents`` in a struct ``document``, and the shard of each row.

    A null text counts as empty and a null language as one of its own. Fewer documents
    than shards leave some shards empty.
    """
    tree = fit_tree(documents, shards)
    shard = _route(tree, metadata_positions(), lambda p: F.lit(p.first))
    return documents.select(F.struct("*").alias("document"), shard.alias("shard"))


def number_slots(rows: DataFrame, *order: str) -> DataFrame:
    """Add ``slot``, counting from 0 without gaps within each shard.

    Each shard is numbered in blocks of about ``_SLOT_ROWS`` rows, and a block starts
    where those before it end, so no task sorts a whole shard.
    """
    stored = reliable_checkpoint(rows)
    largest = stored.groupBy("shard").count().agg(F.max("count")).first()[0] or 0
    blocks = largest // _SLOT_ROWS + 1
    block = F.pmod(F.xxhash64(*order), F.lit(blocks))
    counts = stored.groupBy("shard", block.alias("block")).count()
    before = Window.partitionBy("shard").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    starts = sized(counts.select("shard", "block", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("start")), 64)
    within = F.row_number().over(Window.partitionBy("shard", "block").orderBy(*order)) - 1
    return (
        stored.withColumn("block", block)
        .withColumn("within", within)
        .join(starts, ["shard", "block"])
        .withColumn("slot", (F.col("start") + F.col("within")).cast("long"))
        .drop("block", "within", "start")
    )
