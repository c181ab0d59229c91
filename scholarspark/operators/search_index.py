"""A text index kept on disk, for relevance-ranked search over records that keep arriving.

Under the index folder, ``postings`` holds how often each token occurs in each record, in
one folder per delivery and part of the tokens, and ``records`` the number of tokens of each
record. A delivery is added by writing its own folders. A search reads only the parts that
hold its tokens, and never the texts.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from scholarspark.operators.search import tokens

#: Folders that the tokens of a delivery are dealt over. A search reads those it needs.
PARTS = 64


def _part(token: str = "token"):
    return F.pmod(F.xxhash64(token), F.lit(PARTS)).cast("int")


def read_records(spark: SparkSession, path: str) -> DataFrame | None:
    """(delivery, id, length) of every indexed record; None before the first delivery."""
    try:
        return spark.read.parquet(f"{path}/records").withColumn("delivery", F.col("delivery").cast("string"))
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def add_delivery(texts: DataFrame, path: str, delivery: str) -> None:
    """Index the (id, text) rows of ``texts``, one row per id; null texts hold no tokens.

    Records that an earlier delivery brought stay as they are. Adding a delivery again
    replaces what it added before. Its records are written last, so a search never sees a
    delivery that was cut off.
    """
    held = read_records(texts.sparkSession, path)
    if held is not None:
        texts = texts.join(held.filter(F.col("delivery") != delivery), "id", "left_anti")
    told = texts.select("id", F.coalesce(tokens(F.col("text")), F.array()).alias("tokens"))
    counted = told.select("id", F.explode("tokens").alias("token")).groupBy("id", "token").agg(F.count(F.lit(1)).alias("freq"))
    parted = counted.withColumn("part", _part()).repartition("part", F.pmod(F.xxhash64("id"), F.lit(8))).sortWithinPartitions("part", "token")
    parted.write.mode("overwrite").partitionBy("part").parquet(f"{path}/postings/delivery={delivery}")
    told.select("id", F.size("tokens").cast("long").alias("length")).write.mode("overwrite").parquet(f"{path}/records/delivery={delivery}")


def search_ranked(queries: DataFrame, path: str, k: int) -> DataFrame:
    """(query_id, rank, id, score): the ``k`` best records for each (query_id, text).

    A record scores by each distinct query token it holds (BM25 with k1 = 1.2, b = 0.75):
    more if few records hold the token, if the record holds it often, and if it is short.
    Scores are rounded to 6 decimals; ties go to the smaller id.
    """
    spark = queries.sparkSession
    records = read_records(spark, path)
    asked = queries.select("query_id", F.explode(F.array_distinct(tokens(F.col("text")))).alias("token")).withColumn("part", _part())
    if records is None:
        return asked.select("query_id", F.lit(0).alias("rank"), F.lit("").alias("id"), F.lit(0.0).alias("score")).limit(0)
    n_records, mean = records.agg(F.count(F.lit(1)), F.avg("length")).first()
    postings = spark.read.parquet(f"{path}/postings").withColumn("delivery", F.col("delivery").cast("string"))
    held = postings.join(asked.select("part", "token").distinct(), ["part", "token"]).join(records, ["delivery", "id"])
    holders = held.groupBy("token").agg(F.count(F.lit(1)).alias("n"))
    rarity = F.log(1 + (F.lit(n_records) - F.col("n") + 0.5) / (F.col("n") + 0.5))
    often = F.col("freq") * 2.2 / (F.col("freq") + 1.2 * (0.25 + 0.75 * F.col("length") / F.lit(mean)))
    weights = held.join(holders, "token").select("token", "id", (rarity * often).alias("weight"))
    scores = asked.join(weights, "token").groupBy("query_id", "id").agg(F.round(F.sum("weight"), 6).alias("score"))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return scores.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k).select("query_id", "rank", "id", "score")
