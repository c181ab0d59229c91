"""Text search over postings tables: exact token search and trigram fuzzy search.

Postings are ordinary DataFrames, so building them is a distributed explode and
aggregate, and a search is a join of the (small) query table against them. Query tables
are tiny, so Spark broadcasts them and frequent tokens or trigrams cause no skew.

Tokens are maximal runs of Unicode letters or digits, lower-cased, without stemming or
stop words. Trigrams are the distinct 3-character substrings of a lower-cased name
whose white-space runs are squeezed to one space and whose ends are trimmed; a shorter
name is its own single trigram. Similarity is the Jaccard index of trigram sets.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from scholarspark.functions.text import squeeze_space
from scholarspark.operators.relational import skew_safe_join, tasks_for
from scholarspark.session import reliable_checkpoint

#: Words of 64 bits in the signature of a name's trigrams.
SIGNATURE_WORDS = 4

TOKEN_PATTERN = r"[\p{L}\p{Nd}]+"


def tokens(text: Column) -> Column:
    """The lower-cased tokens of a text, in order, repeats kept; null text gives null."""
    return F.transform(F.regexp_extract_all(text, F.lit(TOKEN_PATTERN), 0), lambda t: F.lower(t))


def token_postings(df: DataFrame, id_col: str, fields: Mapping[str, str | Column]) -> DataFrame:
    """``(id, field, token, freq)``: how often each token occurs in each field of a row.

    When ``df`` is already partitioned by ``id`` (after a dedupe on it, say), the count
    reuses that partitioning and adds no shuffle.
    """
    per_field = F.array(
        *[
            F.struct(F.lit(name).alias("field"), (F.col(c) if isinstance(c, str) else c).alias("text"))
            for name, c in fields.items()
        ]
    )
    exploded = (
        df.select(F.col(id_col), F.inline(per_field))
        .where(F.col("text").isNotNull())
        .select(id_col, "field", F.explode(tokens(F.col("text"))).alias("token"))
    )
    return exploded.groupBy(id_col, "field", "token").agg(F.count(F.lit(1)).cast("int").alias("freq"))


def term_table(spark: SparkSession, terms: Sequence[str]) -> DataFrame:
    """Distinct tokens of the given search terms, tokenized like the postings."""
    raw = spark.createDataFrame([(t,) for t in terms], "term string")
    return raw.select(F.explode(tokens(F.col("term"))).alias("token")).distinct()


def search_tokens(postings: DataFrame, terms: DataFrame, id_col: str) -> DataFrame:
    """Rows whose pooled tokens include every term; ``hits`` counts term occurrences.

    ``terms`` has one ``token`` column (a short query, never a corpus-sized table). An
    empty term table returns no rows. The term count rides along on each term row, so
    matched rows carry it into the per-row aggregate without a separate join.
    """
    counted = terms.select("token", F.count(F.lit(1)).over(Window.partitionBy()).alias("n_terms"))
    matched = postings.join(counted, on="token", how="inner")
    per_row = matched.groupBy(id_col).agg(
        F.count_distinct("token").alias("matched"),
        F.max("n_terms").alias("n_terms"),
        F.sum("freq").cast("bigint").alias("hits"),
    )
    return per_row.where(F.col("matched") == F.col("n_terms")).select(id_col, "hits")


def normalize_name(name: Column) -> Column:
    """Lower-case, squeeze white-space runs (non-breaking included) and trim."""
    return F.lower(squeeze_space(name))


def trigrams(name: Column) -> Column:
    """Distinct 3-character substrings of the normalized name (the name itself if shorter)."""
    n = normalize_name(name)
    length = F.char_length(n)
    grams = F.transform(F.sequence(F.lit(1), F.greatest(length - 2, F.lit(1))), lambda i: F.substring(n, i, 3))
    return F.when(length < 3, F.array(n)).otherwise(F.array_distinct(grams))


def trigram_postings(df: DataFrame, id_col: str, name_col: str) -> DataFrame:
    """``(id, name, trigram, n_grams)`` for each distinct (id, name); null names skipped."""
    names = df.select(F.col(id_col), F.col(name_col).alias("name")).where(F.col("name").isNotNull()).distinct()
    with_grams = names.select(id_col, "name", trigrams(F.col("name")).alias("grams"))
    return with_grams.select(
        id_col, "name", F.size("grams").alias("n_grams"), F.explode("grams").alias("trigram")
    )


def search_similar(
    postings: DataFrame, queries: DataFrame, threshold: float, id_col: str
) -> DataFrame:
    """``(query, id, name, score)`` where the Jaccard score of trigram sets >= threshold.

    ``queries`` has one ``query`` column. Only pairs sharing a trigram are scored; a
    pair sharing none scores 0, below any positive threshold.
    """
    if not 0 < threshold <= 1:
        raise ValueError("threshold must lie in (0, 1]")
    q = queries.where(F.col("query").isNotNull()).distinct().select(
        "query", trigrams(F.col("query")).alias("qgrams")
    )
    q = q.select("query", F.size("qgrams").alias("q_n"), F.explode("qgrams").alias("trigram"))
    shared = postings.join(q, on="trigram", how="inner").groupBy("query", id_col, "name", "n_grams", "q_n").agg(
        F.count(F.lit(1)).alias("shared")
    )
    score = F.col("shared") / (F.col("n_grams") + F.col("q_n") - F.col("shared"))
    return shared.select("query", id_col, "name", score.cast("double").alias("score")).where(
        F.col("score") >= F.lit(threshold)
    )


def match_similar(left: DataFrame, right: DataFrame, threshold: float) -> DataFrame:
    """(left, right, score) of all pairs of names whose trigram similarity reaches
    ``threshold``; both tables have one ``name`` column of normalized names.

    Each name's trigrams are ordered from rare to common over both tables. Two names that
    are similar enough share one of their first few, so only those are joined, and a
    trigram that very many names hold brings hardly any pairs together. The sizes of the two
    sets and short signatures of them must allow the similarity too; they rule out nearly all
    pairs that are not similar at little cost. Every pair left is compared in full.
    """
    rows = [df.select("name").distinct().select("name", F.lit(side).alias("side"), trigrams(F.col("name")).alias("grams")) for side, df in enumerate((left, right))]
    grams = rows[0].union(rows[1]).select("side", "name", F.explode("grams").alias("gram"))
    holders = grams.groupBy("gram").agg(F.count(F.lit(1)).alias("holders"))
    # One bit for each trigram: two names differ in at least as many trigrams as bits.
    bit = F.pmod(F.xxhash64("gram"), F.lit(64 * SIGNATURE_WORDS)).cast("int")
    one = F.call_function("shiftleft", F.lit(1).cast("long"), bit % 64)
    words = [F.coalesce(F.bit_or(F.when(F.floor(bit / 64) == w, one)), F.lit(0).cast("long")).alias(f"bits{w}") for w in range(SIGNATURE_WORDS)]
    signature = [f"bits{w}" for w in range(SIGNATURE_WORDS)]
    ordered = grams.join(holders, "gram").groupBy("side", "name").agg(F.array_sort(F.collect_list(F.struct("holders", "gram"))).alias("grams"), *words)
    ordered = ordered.select("side", "name", F.col("grams.gram").alias("grams"), F.size("grams").alias("n"), *signature)
    first = F.slice("grams", F.lit(1), F.col("n") - F.ceil(F.col("n") * F.lit(threshold) - 1e-9).cast("int") + 1)
    looked_up = ordered.select("side", "name", "grams", "n", *signature, F.explode(first).alias("gram"))
    # Comparing takes far longer than reading, so even a small table is spread over all tasks.
    looked_up = reliable_checkpoint(looked_up.repartition(tasks_for(left.sparkSession, 0), "name"))
    sides = [looked_up.filter(F.col("side") == k).select("gram", *[F.col(c).alias(f"{c}_{k}") for c in ("name", "grams", "n", *signature)]) for k in (0, 1)]
    sized = F.least("n_0", "n_1") >= F.greatest("n_0", "n_1") * F.lit(threshold) - 1e-9
    differing = sum((F.bit_count(F.col(f"{w}_0").bitwiseXOR(F.col(f"{w}_1"))) for w in signature), F.lit(0))
    close = differing <= (F.col("n_0") + F.col("n_1")) * F.lit((1 - threshold) / (1 + threshold)) + 1e-9
    # Spark would test the costly comparison first if all conditions stood side by side.
    common = F.when(sized & close, F.array_intersect("grams_0", "grams_1"))
    score = F.size(common) / (F.col("n_0") + F.col("n_1") - F.size(common))
    # A pair may meet at several trigrams; it counts at the rarest one.
    counts = F.when(sized & close, (F.get(common, F.lit(0)) == F.col("gram")) & (score >= F.lit(threshold)))
    return skew_safe_join(sides[0], sides[1], "gram", hot_rows=10_000).filter(counts).select(F.col("name_0").alias("left"), F.col("name_1").alias("right"), score.alias("score"))
