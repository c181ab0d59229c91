"""Small made-up documents, and plain Python versions of the corpus operators."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

SPACE = " \t\n\x0b\f\r"
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, size long, shard int, gram string, component_id string"
_FOLD = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def words(text: str | None, fold: bool = False) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(_FOLD) if fold else text or "")


def texts() -> list[str | None]:
    """Copies, near copies, shared lines and passages, and texts that are odd: null, empty,
    blank, one word, other line ends, characters beyond ASCII, and a very long one."""
    draw = random.Random(4)
    vocabulary = ["".join(draw.choices("abcdeéñ漢", k=draw.randint(2, 6))) for _ in range(400)]
    prose = lambda n: " ".join(draw.choices(vocabulary, k=n))
    passage, line = prose(60), "  A Line that MANY documents hold  "
    made = [prose(draw.randint(20, 200)) for _ in range(30)]
    made += made[:4] + [made[0].upper(), made[5] + " one more", passage + " " + prose(30), prose(40) + " " + passage, passage]
    made += [f"{prose(20)}\n{line}\n{prose(9)}" for _ in range(4)] + [line.strip().lower() + "\r\n\n" + line, "same " * 50, "same " * 70]
    return made + [None, "", " \n\t ", "word", "two words", "\n\n\n", prose(30_000), "🙂 " * 40]


def documents(spark, rows: list[str | None] | None = None):
    """A table of ``rows`` whose further columns bear names that operators use themselves."""
    rows = texts() if rows is None else rows
    source = lambda k: [None, "web", "books", "wiki"][k % 4]
    made = [(k, t, [None, "en", "de"][k % 3], source(k), len(t or ""), k, k, "x", None) for k, t in enumerate(rows)]
    return spark.createDataFrame(made, SCHEMA).repartition(5)


def deduped_lines(rows: dict[int, str | None]) -> dict[int, tuple[int, int, str]]:
    held, out = defaultdict(set), {}
    key = lambda line: line.strip(SPACE).translate(_FOLD)
    for k, text in rows.items():
        for line in (text or "").split("\n"):
            held[key(line)].add(k)
    goes = lambda k, line: len(key(line)) >= 20 and len(held[key(line)]) >= 3 and max(held[key(line)]) != k
    for k, text in rows.items():
        lines = (text or "").split("\n")
        kept = [line for line in lines if not goes(k, line)]
        out[k] = (len(lines), len(lines) - len(kept), "\n".join(kept))
    return out


def near_groups(rows: dict[int, str | None]) -> dict[int, int]:
    sets = {}
    for k, text in rows.items():
        w = words(text, fold=True)
        sets[k] = {tuple(w[i : i + 5]) for i in range(max(len(w) - 4, 1))} if w else set()
    group = {k: k for k in rows}
    for a in rows:
        for b in rows:
            common = len(sets[a] & sets[b])
            if a < b and common and 100 * common >= 75 * len(sets[a] | sets[b]) and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = {k: low if g == high else g for k, g in group.items()}
    return group


def without_repeats(rows: dict[int, str | None]) -> dict[int, tuple[int, int, str]]:
    first, out = {}, {}
    for k in sorted(rows):
        w = words(rows[k])
        for i in range(len(w) - 12):
            first.setdefault(tuple(w[i : i + 13]), k)
    for k, text in rows.items():
        w = words(text)
        gone = {i + j for i in range(len(w) - 12) if first[tuple(w[i : i + 13])] < k for j in range(13)}
        out[k] = (len(w), len(gone), " ".join(x for i, x in enumerate(w) if i not in gone))
    return out


def alignment(item: list[str], text: list[str]) -> float:
    """Share of its full score that ``item`` reaches when aligned with ``text``."""
    above, best = [0] * (len(text) + 1), 0
    for a in item:
        row = [0]
        for k, b in enumerate(text):
            row.append(max(above[k] + (2 if a == b else -1), above[k + 1] - 1, row[k] - 1, 0))
        above, best = row, max(best, *row)
    return best / (2 * len(item))


def backoff_scores(rows: list[str | None], order: int = 2) -> list[float]:
    """Stupid backoff of each text under the counts of all others."""
    from math import log

    split = [words(t, fold=True) for t in rows]
    grams = lambda ws, n: [tuple(ws[i : i + n]) for i in range(len(ws) - n + 1)]
    count = [Counter(g for n in range(1, order + 1) for g in grams(ws, n)) for ws in split]
    everything, total, out = Counter(), sum(map(len, split)), []
    for own in count:
        everything.update(own)
    for ws, own in zip(split, count):
        rest = lambda g: everything[g] - own[g]

        def value(g):
            if len(g) == 1:
                return log(max(rest(g), 0.5) / max(total - len(ws), 1))
            return log(rest(g) / rest(g[:-1])) if rest(g) else log(0.4) + value(g[1:])

        out.append(sum(value(tuple(ws[max(i - order + 1, 0) : i + 1])) for i in range(len(ws))))
    return out
