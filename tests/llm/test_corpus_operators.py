"""Corpus operators against plain Python versions, on made-up documents with odd rows."""

from __future__ import annotations

import os
import sys

import pytest
from pyspark.sql import functions as F

sys.path.insert(0, os.path.dirname(__file__))

import corpora
from scholarspark.llm import decontamination, fingerprints, line_dedup, lm_scores, mixing, near_dedup, quality, sharding, substring_dedup, toxicity


@pytest.fixture(scope="module")
def docs(spark):
    return corpora.documents(spark).cache()


@pytest.fixture(scope="module")
def rows():
    return dict(enumerate(corpora.texts()))


def test_line_dedup(docs, rows):
    got = {r.doc_id: (r.n_lines, r.n_dropped, r.kept_text) for r in line_dedup.dedup_lines(docs).collect()}
    assert got == corpora.deduped_lines(rows)


def test_line_index_takes_documents_back_out(docs, rows):
    few = docs.filter("doc_id % 3 = 0")
    index = line_dedup.build_index(docs.filter("doc_id % 3 <> 0"))
    index = line_dedup.add_documents(index, few)
    everyone = {r.doc_id: r.kept_text for r in line_dedup.dedup_lines(docs, index).collect()}
    assert everyone == {k: v[2] for k, v in corpora.deduped_lines(rows).items()}
    index = line_dedup.remove_documents(index, few.select("doc_id"))
    left = {r.doc_id: r.kept_text for r in line_dedup.dedup_lines(docs.filter("doc_id % 3 <> 0"), index).collect()}
    assert left == {k: v[2] for k, v in corpora.deduped_lines({k: t for k, t in rows.items() if k % 3}).items()}


def test_index_keeps_every_key_however_many_documents_leave(spark, monkeypatch):
    """A shard that outgrew its first filter, with marks so many that keys share some."""
    from scholarspark.llm import cuckoo

    places = cuckoo.CuckooFilter._places

    def few_marks(self, keys):
        marks, first, _ = places(self, keys)
        marks = marks % 3 + 1
        return marks, first, self._other(first, marks)

    monkeypatch.setattr(cuckoo.CuckooFilter, "_places", few_marks)
    lines = spark.range(3000).selectExpr("id", "concat('a line that is long enough ', id) AS text")
    docs = lambda ids: lines.filter(ids).crossJoin(spark.range(3).withColumnRenamed("id", "copy")).selectExpr("copy * 100000 + id AS doc_id", "text")
    index = line_dedup.build_index(docs("id < 200"))
    index = line_dedup.add_documents(index, docs("id >= 200"))
    index = line_dedup.remove_documents(index, docs("id % 2 = 0"))
    assert line_dedup.repeated_lines(index, docs("id % 2 = 1")).count() == 2 * 1500


def test_near_duplicates(docs, rows):
    found = near_dedup.near_duplicates(docs).collect()
    assert {r.doc_id: r.component_id for r in found} == corpora.near_groups(rows)
    assert all(r.kept == (r.doc_id == r.component_id) for r in found)


def test_repeated_passages(docs, rows):
    got = {r.doc_id: (r.n_words, r.n_removed, r.kept_text) for r in substring_dedup.drop_repeated_passages(docs).collect()}
    assert got == corpora.without_repeats(rows)


def test_repeated_passages_with_runs_and_periods(spark):
    """Made-up texts of very few words: runs of one word, and passages that repeat within
    a text, at its ends, and next to words that would lengthen a run."""
    import random

    draw = random.Random(12)
    made = []
    for size in (1, 2, 2, 3, 4, 8) * 12:
        period = draw.choices("abcdefgh"[:size], k=draw.randint(1, 9))
        made.append(period * (draw.randint(10, 40) // len(period)) + draw.choices("abcdefgh"[:size], k=draw.randint(0, 30)))
    made += [draw.choices("abc", k=draw.randint(0, 3)) + draw.choice(made)[draw.randint(0, 9) :] for _ in range(60)]
    texts = [" ".join(words) for words in made]
    got = {r.doc_id: (r.n_words, r.n_removed, r.kept_text) for r in substring_dedup.drop_repeated_passages(corpora.documents(spark, texts)).collect()}
    assert got == corpora.without_repeats(dict(enumerate(texts)))


def test_equal_passages_get_equal_symbols():
    """Whatever stands around a window, the same symbol stands for it."""
    import random

    import pyarrow as pa

    from scholarspark.llm.words import split_words

    draw = random.Random(13)

    def symbol_of_window(text, window):
        names, low, high = substring_dedup._symbols(split_words(pa.array([text])))
        return names[(low <= window) & (window <= high)].tolist()

    for _ in range(1500):
        window = draw.choices("abcd"[: draw.randint(1, 4)], k=substring_dedup.WINDOW)
        around = lambda: draw.choices("abcd", k=draw.randint(0, 6))
        before, other = around(), around()
        one = symbol_of_window(" ".join(before + window + around()), len(before))
        two = symbol_of_window(" ".join(other + window + around()), len(other))
        assert set(one) & set(two)


def test_repeated_passages_of_texts_that_share_a_doc_id(spark):
    """Made-up rows: the long text's repeat lies past the end of the short ones."""
    passage, long = " ".join(f"p{k}" for k in range(20)), " ".join(f"w{k}" for k in range(300))
    made = [(1, passage), (2, f"{long} {passage}"), (2, "a short text"), (3, f"three {passage}"), (None, f"{long} none"), (None, "brief"), (None, f"last {passage}")]
    docs = spark.createDataFrame(made, "doc_id long, text string").coalesce(1)
    got = substring_dedup.drop_repeated_passages(docs).collect()
    assert sorted(r.kept_text for r in got) == sorted([passage, long, "a short text", "three", "none", "brief", "last"])


@pytest.mark.parametrize("order, block_bytes", [(2, 4 << 20), (3, 2000)])
def test_language_model_scores(docs, rows, monkeypatch, order, block_bytes):
    monkeypatch.setattr(lm_scores, "BLOCK_BYTES", block_bytes)
    got = {r.doc_id: r.log_score for r in lm_scores.score_documents(docs, order).collect()}
    assert got == pytest.approx(dict(enumerate(corpora.backoff_scores(list(rows.values()), order))), rel=1e-9)


def test_nonsense_scores_below_ordinary_texts(spark):
    """Made-up prose of 300 words, and one text whose words are found nowhere else."""
    import random

    draw = random.Random(6)
    texts = [" ".join(f"w{int(300 * draw.random() ** 2)}" for _ in range(100)) for _ in range(200)]
    texts[40] = " ".join(f"nonsense{k}" for k in range(100))
    scored = lm_scores.score_documents(corpora.documents(spark, texts)).collect()
    assert min(scored, key=lambda r: r.log_score_per_word).doc_id == 40


def test_fingerprints_agree_exactly_for_equal_texts(docs, rows):
    printed = {r.doc_id: r.p for r in docs.select("doc_id", fingerprints.fingerprint(F.col("text")).alias("p")).collect()}
    same = {(rows[a] or "") == (rows[b] or "") for a in rows for b in rows if printed[a] == printed[b]}
    assert same == {True}
    assert len(set(printed.values())) == len({t or "" for t in rows.values()})


def test_fingerprints_locate_an_edited_section(spark):
    text = "first part\n\nsecond part\n\nthird part"
    pair = spark.createDataFrame([(text, text.replace("second", "other"))], "a string, b string")
    a, b = (fingerprints.fingerprint(F.col(c)) for c in "ab")
    row = pair.select(a.alias("a"), b.alias("b")).select(fingerprints.changed_sections(F.col("a"), F.col("b")).alias("at")).first()
    assert row.at == [2]


def test_words_put_in_or_taken_out_leave_most_of_a_fingerprint(spark):
    """Made-up one-line texts; each edit shifts all that follows it."""
    import random

    draw = random.Random(14)
    prose = [" ".join("".join(draw.choices("aabcdeeeghilmnoprstu", k=draw.randint(2, 9))) for _ in range(200)) for _ in range(20)]
    edits = [lambda t: "X" + t, lambda t: t[7:], lambda t: f"{t[:600]} more words {t[600:]}", lambda t: t]
    pairs = [(t, edit(t), k) for t in prose for k, edit in enumerate(edits)] + [(t, other, 9) for t, other in zip(prose, prose[1:])]
    print_ = lambda c: fingerprints.fingerprint(F.col(c)).alias(c)
    printed = spark.createDataFrame(pairs, "a string, b string, edit int").select(print_("a"), print_("b"), "edit")
    for row in printed.select("edit", fingerprints.likeness(F.col("a"), F.col("b")).alias("alike")).collect():
        assert row.alike == 1 if row.edit == 3 else row.alike < 0.1 if row.edit == 9 else 0.85 < row.alike < 1


def test_sharding_balances_bytes_and_keeps_every_row(spark):
    many = corpora.documents(spark, [f"{k} " + "x" * (k % 50) for k in range(4000)])
    placed = sharding.shard_documents(many, shards=7)
    sizes = [r[1] for r in placed.groupBy("shard").agg(F.sum(F.length("document.text") + 8)).collect()]
    assert placed.count() == 4000 and len(sizes) == 7
    assert max(sizes) < 1.03 * min(sizes)


def test_mixing_meets_targets_within_the_cap(spark):
    many = corpora.documents(spark, ["word " * (1 + k % 7) for k in range(8000)])
    taken = mixing.repetitions(many)
    by_source = taken.groupBy("document.source").agg(
        F.first("source_size").alias("size"), F.first("target").alias("target"), F.sum(F.col("copies") * taken["size"]).alias("taken")
    )
    sources = by_source.collect()
    assert len(sources) == 4
    assert sum(r.target for r in sources) == pytest.approx(1.5 * sum(r.size for r in sources))
    for r in sources:
        assert r.target <= 2 * r.size and r.taken == pytest.approx(r.target, rel=0.05)
    assert taken.agg(F.max("copies")).first()[0] <= 2


def test_leaks_are_found_whole_and_edited(spark):
    item = " ".join(f"w{k}" for k in range(30))
    edited = item.replace("w7 ", "").replace("w15 ", "other ").upper()
    made = [f"before {item} after", f"some words {edited}", " ".join(f"v{k}" for k in range(50)), None, "", "w1 w2 w3"]
    bench = spark.createDataFrame([(9, item), (10, None), (11, "")], "item_id long, text string")
    found = decontamination.find_leaks(corpora.documents(spark, made), bench).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(0, 9), (1, 9)}
    whole = next(r for r in found if r.doc_id == 0)
    assert (whole.score, whole.first_word, whole.last_word) == (1.0, 1, 30)
    assert next(r for r in found if r.doc_id == 1).first_word == 2
    left = decontamination.drop_leaks(corpora.documents(spark, made), bench)
    assert {r.doc_id for r in left.collect()} == {2, 3, 4, 5} and left.columns == corpora.documents(spark, made).columns


def test_leaks_are_found_however_the_edits_lie(spark):
    """Made-up items of 1 to 40 words, each copied with edits of every kind and spacing."""
    import random

    draw = random.Random(8)
    items = [[f"i{n}w{k}" for k in range(n)] for n in (1, 2, 4, 5, 8, 12, 16, 30, 40)]
    replaced = lambda item, every: [w if (k + 1) % every else "new" for k, w in enumerate(item)]
    widened = lambda item, every: [x for k, w in enumerate(item) for x in ([w, "new"] if k % every == 0 else [w])]
    copies = [edit(item, every) for item in items for edit in (replaced, widened) for every in (1, 2, 3, 4, 5)]
    copies += [[w for w in item if draw.random() > 0.2] for item in items for _ in range(5)]
    copies += [item[: len(item) // 2] + ["new"] * (len(item) * 7 // 10) + item[len(item) // 2 :] for item in items]
    bench = spark.createDataFrame([(n, " ".join(item)) for n, item in enumerate(items)], "item_id long, text string")
    found = decontamination.find_leaks(corpora.documents(spark, [" ".join(["before", *c, "after"]) for c in copies]), bench)
    scores = {(k, n): corpora.alignment(item, copy) for k, copy in enumerate(copies) for n, item in enumerate(items)}
    assert {(r.doc_id, r.item_id): r.score for r in found.collect()} == {pair: s for pair, s in scores.items() if s >= 0.6}


@pytest.mark.parametrize("share_labelled", [2, 3])
def test_classifiers_tell_unseen_documents_apart(spark, share_labelled):
    """Made-up documents: bad ones hold words that good ones never do."""
    import random

    draw = random.Random(share_labelled)
    fine, bad = [f"calm{k}" for k in range(80)], [f"vile{k}" for k in range(6)]
    made = [" ".join(draw.choices(fine, k=60)) for _ in range(600)]
    made = [t if k % 3 else " ".join([t, *draw.choices(bad, k=12)]) for k, t in enumerate(made)]
    docs = corpora.documents(spark, [*made, None, ""])
    labels = spark.createDataFrame([(k, int(k % 3 > 0), int(k % 3 == 0)) for k in range(600) if k % 7 % share_labelled == 0], "doc_id long, quality int, toxic int")
    toxic = {r.doc_id: r.score for r in toxicity.score_toxicity(docs, labels).collect()}
    good = {r.doc_id: r.quality_score for r in quality.score_quality(docs, labels).select("document.doc_id", "quality_score").collect()}
    unseen = [k for k in range(600) if k % 7 % share_labelled]
    assert len(toxic) == len(good) == 602 and toxic[600] == toxic[601] == 0
    assert sum((toxic[k] >= 0.5) == (k % 3 == 0) for k in unseen) >= 0.95 * len(unseen)
    assert sum((good[k] >= 0.5) == (k % 3 > 0) for k in unseen) >= 0.9 * len(unseen)


OPERATORS = {
    "lines": line_dedup.dedup_lines,
    "near": near_dedup.drop_near_duplicates,
    "passages": substring_dedup.drop_repeated_passages,
    "scores": lm_scores.score_documents,
    "neighbours": fingerprints.next_texts,
    "shards": sharding.shard_documents,
    "mix": mixing.mix_sources,
    "leaks": lambda d: decontamination.drop_leaks(d, d.selectExpr("doc_id AS item_id", "'some benchmark words that nobody has' AS text")),
    "toxicity": lambda d: toxicity.score_toxicity(d, d.selectExpr("doc_id", "1 AS toxic")),
    "quality": lambda d: quality.drop_low_quality(d, d.selectExpr("doc_id", "1 AS quality")),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_empty_tables_and_rows_without_values(spark, name):
    """An empty table gives an empty result; rows of nulls and repeated rows do no harm."""
    empty = corpora.documents(spark, ["x"]).limit(0)
    assert OPERATORS[name](empty).count() == 0
    nothing = corpora.documents(spark, ["a text of some more words", None]).select(*[F.lit(None).cast(t).alias(c) for c, t in empty.dtypes])
    odd = corpora.documents(spark, ["a text of some more words", ""])
    OPERATORS[name](odd.union(odd).union(nothing)).collect()
