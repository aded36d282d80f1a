"""Source divergence against plain counting of whole texts."""

import random
import re
from collections import Counter, defaultdict

import pytest

from cellar.llm.source_divergence import SCALE, source_divergence
from tests.llm.rows import sentence

SCHEMA = "text string, lang string, source string, value string, number int"
TERM = re.compile("[^\x00-\x40\x5b-\x60\x7b-\x7f]+")


def plain(rows, min_docs=3, top=200):
    documents, counts = defaultdict(Counter), defaultdict(Counter)
    for text, lang, source in rows:
        terms = [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in TERM.findall(text or "")]
        documents[lang or ""].update(set(terms))
        counts[lang or "", source or ""].update(terms)
    kept = {lang: [t for t, n in c.items() if n >= min_docs] for lang, c in documents.items()}

    def smoothed(count, terms):
        total = sum(count[t] for t in terms) + len(terms)
        return {t: 1 + SCALE * (count[t] + 1) // total for t in terms}

    whole = {lang: sum((c for (of, _), c in counts.items() if of == lang), Counter()) for lang in kept}
    result = []
    for (lang, source), count in counts.items():
        terms = kept[lang]
        p, q = smoothed(count, terms), smoothed(whole[lang], terms)
        parts = {"pair": [], "term": [((p[t] - q[t]) ** 2 // q[t], t) for t in terms if count[t] and p[t] > q[t]]}
        for (of, other), c in counts.items():
            if of == lang and other != source:
                r = smoothed(c, terms)
                parts["pair"].append((sum((p[t] - r[t]) ** 2 // r[t] for t in terms), other))
        for part, values in parts.items():
            values.sort(key=lambda v: (-v[0], v[1].encode()))
            result += [(lang, source, part, item, value, i + 1) for i, (value, item) in enumerate(values) if part == "pair" or i < top]
    return sorted(result)


def corpus():
    """Documents whose words are made up for the test."""
    rng = random.Random(11)
    common = sentence(rng, 60).split() + ["Éa", "ÉA", "straße", "x1y", "日本"]
    rows = [(None, "en", "web"), ("", None, None), ("12 !? 34", "xx", "none"), ("?", "xx", "other"), ("w" * 90_000, "en", "long")]
    for i in range(150):
        own = [common[(j * 7 + i % 4) % len(common)] for j in range(rng.randint(0, 40))] + sentence(rng, 2).split()
        rng.shuffle(own)
        text = rng.choice([" ", ", ", "\n"]).join(w.upper() if rng.random() < 0.2 else w for w in own)
        # A third of all rows from one source.
        rows.append((text, ["en", "de", None][i % 7 % 3], "web" if i % 3 == 0 else ["news", "", "ünï", None][i % 4]))
    return rows + rows[10:30]


@pytest.mark.parametrize(("min_docs", "top"), [(3, 200), (1, 5)])
def test_equals_plain_counting(spark, min_docs, top):
    rows = spark.createDataFrame([(*r, "v", 1) for r in corpus()], SCHEMA).repartition(5)
    found = sorted(tuple(r) for r in source_divergence(rows, min_docs, top).collect())
    assert found == plain(corpus(), min_docs, top)


def test_vocabulary_in_several_passes(spark, monkeypatch):
    monkeypatch.setattr("cellar.llm.source_divergence.SHARD_TERMS", 16)
    rows = spark.createDataFrame([(*r, "v", 1) for r in corpus()], SCHEMA)
    assert sorted(tuple(r) for r in source_divergence(rows, pass_terms=64).collect()) == plain(corpus())


@pytest.mark.parametrize("rows", [[], [(None, None, None, None, None)]])
def test_nothing_to_compare(spark, rows):
    assert source_divergence(spark.createDataFrame(rows, SCHEMA)).collect() == []
