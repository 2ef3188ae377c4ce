"""Source differences against a plain count of every term, with odd rows.  All texts are made up."""

import random
import re
from collections import Counter, defaultdict

import pytest

from huescope.llm import source_divergence

SCHEMA = "doc_id long, text string, lang string, source string, term string, value int"
TERM = re.compile("[^\x00-\x40\x5B-\x60\x7B-\x7F]+")


def expected(rows):
    docs, counts = defaultdict(Counter), defaultdict(Counter)
    for _, text, lang, source, *_ in rows:
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        terms = Counter(TERM.findall(text))
        docs[lang or ""].update(terms.keys())
        counts[lang or "", source or ""].update(terms)
    kept = {lang: [t for t, n in terms.items() if n >= 10] for lang, terms in docs.items()}

    def shares(lang, count):
        total = sum(count[t] for t in kept[lang])
        return {t: 1 + 10 ** 9 * (count[t] + 2) // (total + 2 * len(kept[lang])) for t in kept[lang]}

    def f(p, q):
        return (p - q) ** 2 // (p + q)

    out = set()
    p = {group: shares(group[0], count) for group, count in counts.items()}
    for lang, source in counts:
        whole = sum((c for (other, _), c in counts.items() if other == lang), Counter())
        q = shares(lang, whole)
        mine = p[lang, source]
        pairs = [(sum(f(mine[t], p[lang, s][t]) for t in kept[lang]), s)
                 for other, s in counts if other == lang and s != source]
        terms = [(f(mine[t], q[t]), t) for t in kept[lang] if counts[lang, source][t] and mine[t] > q[t]]
        for part, items in (("pair", pairs), ("term", sorted(terms, key=lambda x: (-x[0], x[1].encode()))[:10])):
            items.sort(key=lambda x: (-x[0], x[1].encode()))
            out |= {(lang, source, part, item, value, i) for i, (value, item) in enumerate(items, 1)}
    return out


def made_rows():
    rng = random.Random(3)
    pool = ["the", "Été", "ß", "é", "z", "\U0001f600x"] + ["".join(rng.choices("abcD", k=3)) for _ in range(90)]
    rows = [(i, rng.choice([" ", "1", "\n"]).join(rng.choices(pool[:rng.randint(3, 96)], k=rng.randint(0, 40))),
             rng.choice(["en", "de", None]), rng.choice([None, "s", *map(str, range(19))]), "x", 1)
            for i in range(500)]
    return rows + rows[:9] + [(900, None, "en", "silent", None, None), (901, "", "xx", "a", None, None),
                              (902, "few words", "xx", "b", None, None), (None, "the " * 30_000, "de", "s", "t", 2)]


@pytest.mark.parametrize("cells, sources", [(source_divergence.CELLS, source_divergence.SOURCES), (200, 7)])
def test_equals_plain_count(spark, monkeypatch, cells, sources):
    for name, value in (("CELLS", cells), ("SOURCES", sources)):
        monkeypatch.setattr(source_divergence, name, value)
    rows = made_rows()
    got = source_divergence.compare_sources(spark.createDataFrame(rows, SCHEMA).repartition(3)).collect()
    assert len(got) == len(set(got)) and set(map(tuple, got)) == expected(rows)


def test_empty_table(spark):
    assert source_divergence.compare_sources(spark.createDataFrame([], SCHEMA)).count() == 0


def test_terms_across_pieces(monkeypatch):
    monkeypatch.setattr(source_divergence, "_PIECE", 4)
    text = "ab Abc é1éé abcdefghij z " * 9
    assert source_divergence.text_terms(text.encode()) == Counter(
        t.lower().encode() for t in TERM.findall(text))
