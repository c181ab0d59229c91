"""Cross-corpus linkage: DOI and PubMed crosswalks and citations carried across corpora.

Corpora are matched on exact identifiers with equi-joins. No side is broadcast by
force: crosswalks grow with the corpora, so Spark's statistics and adaptive execution
decide the join strategy at run time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scholarspark.functions import first_by_tag, id_from_url, slice_id
from scholarspark.operators import relational as rel
from scholarspark.operators.search import match_similar, normalize_name
from scholarspark.plans import wos
from scholarspark.session import reliable_checkpoint


def _record_links(records: DataFrame, with_refs: bool = False) -> DataFrame:
    """Per UID (deduplicated once): first ``doi`` identifier, year, source title and,
    optionally, the reference list, so one dedupe serves both the crosswalk and the
    citation edges of a job."""
    cols = {
        "doi": first_by_tag(wos.IDENTIFIERS, "doi"),
        "year": f"{wos.PUB}._pubyear",
        "journal": first_by_tag(wos.TITLES, "source", "_type", "_VALUE"),
    }
    if with_refs:
        cols["cited"] = f"{wos.REFERENCES}.uid"
    return wos.unique_records(records, cols)


def wos_dois(records: DataFrame) -> DataFrame:
    """Per UID (deduplicated): first ``doi`` identifier, year and source title."""
    return _record_links(records)


def _mag_crosswalk(papers: DataFrame, recs: DataFrame) -> DataFrame:
    mag = papers.select("paper_id", F.col("doi").alias("mag_doi"), "journal_id")
    matched = rel.link_by_identifier(mag, recs, "mag_doi", "doi")
    return matched.select(
        F.col("paper_id").alias("MAGID"),
        F.col("doi"),
        F.col("journal_id").alias("MJid"),
        F.col("UID").alias("WoSID"),
        F.col("year").alias("Year"),
        F.col("journal").alias("WoSjournal"),
    )


def mag_wos_dois(papers: DataFrame, records: DataFrame) -> DataFrame:
    """DOI crosswalk of academic-graph papers and index records, with the index journal."""
    return _mag_crosswalk(papers, wos_dois(records))


def _resolved_edges(recs: DataFrame, *further: str) -> DataFrame:
    return recs.select(
        F.col("UID").alias("src"), F.col("year").alias("citingYear"), *further, F.explode("cited").alias("dst")
    ).where(wos.is_resolved(F.col("dst")))


def mag_wos_citations(papers: DataFrame, records: DataFrame) -> DataFrame:
    """Index citations restated in academic-graph ids; both ends must be in the crosswalk."""
    recs = reliable_checkpoint(_record_links(records, with_refs=True))  # read for both ends and the crosswalk
    crosswalk = _mag_crosswalk(papers, recs).select(F.col("WoSID").alias("UID"), F.col("MAGID").alias("citingMAG"))
    crosswalk = reliable_checkpoint(crosswalk)
    # A record holds its references, so the citing end is translated once a record. Only a
    # cited record can be on very many edges.
    edges = _resolved_edges(recs.join(crosswalk, "UID"), "citingMAG")
    moved = rel.translate_edges(edges, crosswalk.toDF("from_id", "to_id"), "dst", dst_out="citedMAG")
    return moved.select(
        F.col("src").alias("citingWoS"), "citingMAG", F.col("dst").alias("citedWoS"), "citedMAG", "citingYear"
    )


def _pubmed_matches(works: DataFrame, recs: DataFrame) -> DataFrame:
    w = works.select(
        id_from_url("doi", "org").alias("wdoi"), id_from_url("ids.pmid", "org").alias("pmid")
    ).where(F.col("wdoi").isNotNull() & F.col("pmid").isNotNull())
    r = recs.where(F.col("doi").isNotNull())
    return w.join(r, w["wdoi"] == r["doi"], "inner").select("UID", "pmid", "doi", "year")


def pubmed_matches(works: DataFrame, records: DataFrame) -> DataFrame:
    """Works with a PubMed id matched by bare DOI to index records: (UID, PMID, DOI, year)."""
    return _pubmed_matches(works, wos_dois(records))


def pubmed_wos_citations(works: DataFrame, records: DataFrame) -> DataFrame:
    """PubMed-to-PubMed citations by way of index records matched on DOI; fan-out kept."""
    recs = _record_links(records, with_refs=True)
    edges = _resolved_edges(recs).select(F.col("src").alias("citingWoS"), F.col("dst").alias("cited"))
    matches = _pubmed_matches(works, recs)
    citing = matches.select(
        F.col("UID").alias("citingWoS"),
        F.col("pmid").alias("citingPMID"),
        F.col("doi").alias("citingDOI"),
        F.col("year").alias("citingYear"),
    )
    cited = matches.select(
        F.col("UID").alias("citedWoS"),
        F.col("pmid").alias("citedPMID"),
        F.col("doi").alias("citedDOI"),
        F.col("year").alias("citedYear"),
    )
    joined = edges.join(citing, on="citingWoS", how="inner").join(
        cited, F.col("cited") == F.col("citedWoS"), "inner"
    )
    return joined.select(
        "citingWoS", "citingPMID", "citingDOI", "citingYear", "cited", "citedWoS", "citedPMID", "citedDOI", "citedYear"
    )


def cited_years(records: DataFrame) -> DataFrame:
    """For records with a PubMed id: the bare id (``MEDLINE:`` prefix dropped, at most 20
    characters), the UID and the years the record was cited in.

    One dedupe of the records feeds both the PubMed ids and the citation edges.
    """
    uniq = wos.unique_records(
        records,
        {"pmid": first_by_tag(wos.IDENTIFIERS, "pmid"), "year": f"{wos.PUB}._pubyear", "cited": f"{wos.REFERENCES}.uid"},
    )
    edges = uniq.select(F.col("year").alias("citing_year"), F.explode("cited").alias("cited")).where(
        wos.is_resolved(F.col("cited"))
    )
    with_pid = uniq.where(F.col("pmid").isNotNull()).select("UID", "pmid")
    history = rel.citation_history(with_pid, edges, vertex_id="UID", cited="cited", citing_year="citing_year")
    return history.select(slice_id("pmid").alias("PID"), "UID", F.col("cited_years").alias("citedYears"))


def author_names(authors: DataFrame, records: DataFrame, threshold: float = 0.7) -> DataFrame:
    """Authors of the open catalogue and index names spelled like one of theirs:
    (openalex_author_id, full_name, score, records), the last counting the name's records."""
    spelled = authors.select(
        id_from_url("id", "org").alias("openalex_author_id"),
        F.explode(F.concat(F.array("display_name"), F.coalesce("display_name_alternatives", F.array()))).alias("spelling"),
    )
    names = lambda df, column: df.withColumn("name", normalize_name(F.col(column))).filter("name <> ''")
    known = reliable_checkpoint(names(spelled, "spelling").select("openalex_author_id", "name").distinct())
    written = records.select("UID", F.explode(f"{wos.NAMES}.full_name").alias("full_name")).dropna().distinct()
    counted = reliable_checkpoint(names(written.groupBy("full_name").agg(F.count(F.lit(1)).alias("records")), "full_name"))
    pairs = reliable_checkpoint(match_similar(known, counted, threshold))
    by_author = rel.skew_safe_join(known, pairs.withColumnRenamed("left", "name"), "name").groupBy("openalex_author_id", F.col("right").alias("name")).agg(F.max("score").alias("score"))
    return rel.skew_safe_join(by_author, counted, "name").select("openalex_author_id", "full_name", "score", "records")


def matched_references(records: DataFrame) -> DataFrame:
    """For records with a PubMed id: the bare id, the UID, and the ids and years of the works
    they cite, as stored. Entry n of both lists is the same work."""
    cited = {"pmid": first_by_tag(wos.IDENTIFIERS, "pmid"), "ids": f"{wos.REFERENCES}.uid", "years": f"{wos.REFERENCES}.year"}
    matched = wos.unique_records(records, cited).filter("pmid is not null")
    return matched.select(slice_id("pmid").alias("PID"), "UID", F.col("ids").alias("referenceID"), F.col("years").alias("referenceYear"))


def openalex_mag_enrich(works: DataFrame, papers: DataFrame) -> DataFrame:
    """Academic-graph year, journal and citation count on each work row (left join)."""
    w = works.select(id_from_url("id", "org").alias("openalex_work_id"), F.col("ids.mag").alias("mag_id"))
    p = papers.select(
        F.col("paper_id").alias("mag_id"),
        F.col("year").alias("mag_year"),
        F.col("journal_id").alias("mag_journal_id"),
        F.col("citation_count").alias("mag_citation_count"),
    )
    return w.join(p, on="mag_id", how="left").select(
        "openalex_work_id", "mag_id", "mag_year", "mag_journal_id", "mag_citation_count"
    )


def openalex_wos_dois(works: DataFrame, records: DataFrame) -> DataFrame:
    """Per DOI present in both: catalogue work rows and distinct index records with it.

    Both sides are counted per DOI before the join, so a DOI shared by many rows is one
    row on each side.
    """
    w = (
        works.select(id_from_url("doi", "org").alias("doi"))
        .where(F.col("doi").isNotNull())
        .groupBy("doi")
        .agg(F.count(F.lit(1)).alias("works"))
    )
    r = (
        wos_dois(records)
        .where(F.col("doi").isNotNull())
        .groupBy("doi")
        .agg(F.count_distinct("UID").alias("records"))
    )
    return w.join(r, on="doi", how="inner").select("doi", "works", "records")
