"""Publications across the three paper corpora: records that stand for the same work.

Each corpus has its own record ids. Records are matched by the identifiers they carry (DOI,
PubMed number, academic-graph id), directly or through other records.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scholarspark.functions import id_from_url
from scholarspark.operators.graph_iteration import connected_groups
from scholarspark.operators.relational import skew_safe_join, translate_edges
from scholarspark.plans import wos
from scholarspark.session import reliable_checkpoint


def _identifier(kind: str, value: Column) -> Column:
    """``kind:value``; null for an empty value and for the text ``null``."""
    return F.when((value != "") & (F.lower(value) != "null"), F.concat(F.lit(f"{kind}:"), value))


def record_identifiers(papers: DataFrame, records: DataFrame, works: DataFrame) -> DataFrame:
    """(corpus, record_id, identifier): each record with all identifiers of its copies, and
    a row without one for each record."""
    tagged = lambda tag: F.filter(F.coalesce(F.col(wos.IDENTIFIERS), F.array()), lambda i: i["_type"] == tag)
    parts = [
        papers.select(
            F.lit("mag").alias("corpus"), F.col("paper_id").cast("string").alias("record_id"),
            F.array(_identifier("doi", F.lower("doi")), _identifier("mag", F.col("paper_id").cast("string"))).alias("identifiers"),
        ),
        records.select(
            F.lit("wos"), "UID",
            F.concat(
                F.transform(tagged("doi"), lambda i: _identifier("doi", F.lower(i["_value"]))),
                F.transform(tagged("pmid"), lambda i: _identifier("pmid", F.substring_index(i["_value"], "MEDLINE:", -1))),
            ),
        ),
        works.select(
            F.lit("openalex"), id_from_url("id", "org"),
            F.array(
                _identifier("doi", F.lower(id_from_url("doi", "org"))),
                _identifier("pmid", F.substring_index("ids.pmid", "/", -1)),
                _identifier("mag", F.col("ids.mag").cast("string")),
            ),
        ),
    ]
    rows = parts[0].union(parts[1]).union(parts[2])
    with_none = F.concat("identifiers", F.array(F.lit(None).cast("string")))
    return rows.select("corpus", "record_id", F.explode(with_none).alias("identifier")).distinct()


def publication_clusters(identifiers: DataFrame) -> DataFrame:
    """(corpus, record_id, publication_id, records) for each record of ``identifiers``.

    A publication is named after its smallest ``corpus:record_id``; ``records`` is its size.
    An identifier that very many records share links them without forming pairs.
    """
    identifiers = reliable_checkpoint(identifiers)
    member = F.concat_ws(":", "corpus", "record_id").alias("member")
    groups = connected_groups(identifiers.select(member, F.col("identifier").alias("key")))
    everyone = identifiers.filter("identifier is null").select("corpus", "record_id", member).join(groups, "member", "left")
    grouped = reliable_checkpoint(everyone.withColumn("representative", F.coalesce("representative", "member")))
    named = grouped.groupBy("representative").agg(F.min("member").alias("publication_id"), F.count(F.lit(1)).alias("records"))
    return skew_safe_join(grouped, named, "representative").select("corpus", "record_id", "publication_id", "records")


def unified_citations(clusters: DataFrame, references: DataFrame, records: DataFrame, works: DataFrame) -> DataFrame:
    """(citing_publication, cited_publication, in_mag, in_wos, in_openalex): each citation
    between two different publications once, with the corpora that hold it."""
    node = lambda corpus, column: F.concat(F.lit(f"{corpus}:"), F.col(column).cast("string"))
    cited = works.select(id_from_url("id", "org").alias("citing"), F.explode("referenced_works").alias("cited"))
    edges = {
        "mag": references.select(F.col("paper_id").alias("citing"), F.col("paper_reference_id").alias("cited")),
        "wos": wos.citation_edges(records),
        "openalex": cited.select("citing", id_from_url("cited", "org").alias("cited")),
    }
    parts = [e.select(F.lit(corpus).alias("corpus"), node(corpus, "citing").alias("src"), node(corpus, "cited").alias("dst")) for corpus, e in edges.items()]
    every = parts[0].union(parts[1]).union(parts[2]).dropna().distinct()
    crosswalk = reliable_checkpoint(clusters.select(F.concat_ws(":", "corpus", "record_id").alias("from_id"), F.col("publication_id").alias("to_id")))
    moved = translate_edges(every, crosswalk, src_out="citing_publication", dst_out="cited_publication")
    held = [F.bool_or(F.col("corpus") == corpus).alias(f"in_{corpus}") for corpus in edges]
    return moved.filter("citing_publication <> cited_publication").groupBy("citing_publication", "cited_publication").agg(*held)
