"""Citation indicators of papers, journals and institutions in the academic graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scholarspark.operators.graph_iteration import pagerank
from scholarspark.operators.relational import cooccurrence_counts, skew_safe_join


def paper_pagerank(papers: DataFrame, references: DataFrame) -> DataFrame:
    """Rank of every paper by the rank of the papers that cite it."""
    edges = references.select(F.col("paper_id").alias("src"), F.col("paper_reference_id").alias("dst"))
    return pagerank(papers.select(F.col("paper_id").alias("id")), edges).withColumnRenamed("id", "paper_id")


def journal_impact(papers: DataFrame, references: DataFrame) -> DataFrame:
    """Two-year impact factor per journal and year: citations in a year of the papers of the
    two years before it, per such paper.

    A paper is handed to the two years that count it, so no range join is needed.
    """
    dated = papers.select("paper_id", "journal_id", "year").filter("year is not null")
    counted = dated.filter("journal_id is not null").select("paper_id", "journal_id", F.explode(F.array(F.col("year") + 1, F.col("year") + 2)).alias("year"))
    latest = dated.agg(F.max("year").alias("latest"))
    items = counted.groupBy("journal_id", "year").agg(F.count(F.lit(1)).alias("items"))
    pairs = references.select("paper_id", F.col("paper_reference_id").alias("item")).dropna().distinct()
    in_year = pairs.join(dated.select("paper_id", F.col("year").alias("citing_year")), "paper_id").select("item", "citing_year")
    # Counted per item and year first, so a much-cited paper is a few rows in the next join.
    per_item = in_year.groupBy(F.col("item").alias("paper_id"), F.col("citing_year").alias("year")).agg(F.count(F.lit(1)).alias("n"))
    citations = counted.join(per_item, ["paper_id", "year"]).groupBy("journal_id", "year").agg(F.sum("n").alias("citations"))
    return (
        items.join(F.broadcast(latest), F.col("year") <= F.col("latest"))
        .join(citations, ["journal_id", "year"], "left")
        .select("journal_id", "year", "items", F.coalesce("citations", F.lit(0)).cast("long").alias("citations"))
        .withColumn("impact_factor", F.col("citations") / F.col("items"))
    )


def affiliation_collaboration(authorships: DataFrame) -> DataFrame:
    """Papers that each two affiliations share, each pair once, smaller id first."""
    return cooccurrence_counts(authorships, "paper_id", "affiliation_id").toDF("affiliation_a", "affiliation_b", "papers")


def affiliation_impact(papers: DataFrame, references: DataFrame, fields: DataFrame, authorships: DataFrame) -> DataFrame:
    """Per affiliation: papers, their citations, and the mean of their field-normalised
    scores.

    A paper's citations are divided by the mean of its field and year, for each of its
    fields, and its score is the mean of these quotients (0 where nothing is cited).
    """
    citers = references.select("paper_id", "paper_reference_id").dropna().distinct()
    cited = citers.groupBy(F.col("paper_reference_id").alias("paper_id")).agg(F.count(F.lit(1)).alias("citations"))
    dated = papers.select("paper_id", "year").filter("year is not null").join(cited, "paper_id", "left").fillna(0, "citations")
    tagged = fields.select("paper_id", "field_of_study_id").dropna().distinct().join(dated, "paper_id")
    means = tagged.groupBy("field_of_study_id", "year").agg(F.avg("citations").alias("mean"))
    # Fields times years: a small table, but one field may hold a third of all papers.
    quotient = F.when(F.col("mean") > 0, F.col("citations") / F.col("mean")).otherwise(0.0)
    compared = skew_safe_join(tagged.withColumn("cell", F.struct("field_of_study_id", "year")), means.select(F.struct("field_of_study_id", "year").alias("cell"), "mean"), "cell")
    scores = compared.groupBy("paper_id", "citations").agg(F.avg(quotient).alias("score"))
    places = authorships.select("affiliation_id", "paper_id").dropna().distinct()
    return places.join(scores, "paper_id").groupBy("affiliation_id").agg(
        F.count(F.lit(1)).alias("papers"), F.sum("citations").alias("citations"), F.avg("score").alias("mean_score")
    )
