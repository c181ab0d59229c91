"""Publications across the corpora against a plain version, on the odd tables."""

from __future__ import annotations

import os

import pytest

from conftest import data_root
from scholarspark.jobs import link


def tail(text: str | None, marker: str) -> str | None:
    return None if text is None else text.rsplit(marker, 1)[-1]


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request):
    return os.path.join(data_root(), request.param)


@pytest.fixture(scope="module")
def tables(spark, folder):
    return {t: spark.read.parquet(f"{folder}/{t}.parquet").collect() for t in ("mag_papers", "mag_references", "wos_records", "openalex_works")}


@pytest.fixture(scope="module")
def publications(tables):
    """record -> records of its publication"""
    links = []
    for r in tables["mag_papers"]:
        links.append((f"mag:{r.paper_id}", [("doi", (r.doi or "").lower()), ("mag", str(r.paper_id))]))
    for r in tables["wos_records"]:
        cluster = r.dynamic_data and r.dynamic_data.cluster_related
        ids = (cluster and cluster.identifiers and cluster.identifiers.identifier) or []
        found = [("doi", (i._value or "").lower()) for i in ids if i._type == "doi"]
        links.append((f"wos:{r.UID}", found + [("pmid", tail(i._value, "MEDLINE:") or "") for i in ids if i._type == "pmid"]))
    for r in tables["openalex_works"]:
        ids = [("doi", (tail(r.doi, ".org/") or "").lower())]
        if r.ids:
            ids += [("pmid", tail(r.ids.pmid, "/") or ""), ("mag", str(r.ids.mag or ""))]
        links.append((f"openalex:{tail(r.id, '.org/')}", ids))
    group, first = {}, {}
    for record, ids in links:
        group.setdefault(record, {record})
        for kind, value in ids:
            if value and value.lower() != "null":
                other = first.setdefault((kind, value), record)
                if group[other] is not group[record]:
                    group[other] |= group[record]
                    for member in group[record]:
                        group[member] = group[other]
    return group


def test_clusters(spark, folder, publications):
    got = {f"{r.corpus}:{r.record_id}": (r.publication_id, r.records) for r in link.publication_clusters(spark, folder).collect()}
    assert got == {record: (min(members), len(members)) for record, members in publications.items()}
    assert max(size for _, size in got.values()) > 2


def test_citations(spark, folder, tables, publications):
    edges = [("mag", r.paper_id, r.paper_reference_id) for r in tables["mag_references"]]
    for r in tables["wos_records"]:
        full = r.static_data and r.static_data.fullrecord_metadata
        references = (full and full.references and full.references.reference) or []
        edges += [("wos", r.UID, x.uid) for x in references if x and x.uid and "WOS:" in x.uid and "." not in x.uid]
    edges += [("openalex", tail(r.id, ".org/"), tail(x, ".org/")) for r in tables["openalex_works"] for x in r.referenced_works or []]
    want = {}
    for corpus, a, b in edges:
        ends = [publications.get(f"{corpus}:{x}") for x in (a, b)]
        if all(ends) and ends[0] is not ends[1]:
            want.setdefault((min(ends[0]), min(ends[1])), set()).add(corpus)
    got = {(r[0], r[1]): {c for c, known in zip(("mag", "wos", "openalex"), r[2:]) if known} for r in link.unified_citations(spark, folder).collect()}
    assert got == want
