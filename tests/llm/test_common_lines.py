"""Common lines against a plain count over all documents."""

import random
from collections import defaultdict

import pytest

from cellar.llm.common_lines import remove_common_lines
from tests.llm.rows import documents, sentence

SPACES = " \t\n\v\f\r"


def key(line: str) -> str:
    return "".join(c.lower() if c.isascii() else c for c in line.strip(SPACES))


def plain(rows, min_docs, min_chars, keep_first=False):
    """``(n_lines, n_dropped, kept_text)`` of each ``(doc_id, text)``."""
    holders = defaultdict(list)
    for doc_id, text in rows:
        for line in {key(x) for x in (text or "").split("\n")}:
            holders[line].append(doc_id)
    common = {k: min((d for d in ids if d is not None), default=None) for k, ids in holders.items() if len(ids) >= min_docs and len(k) >= min_chars}
    result = []
    for doc_id, text in rows:
        lines, kept, seen = (text or "").split("\n"), [], set()
        for line in lines:
            k = key(line)
            first = keep_first and doc_id is not None and common.get(k, -1) == doc_id and k not in seen
            seen.add(k)
            if k not in common or first:
                kept.append(line)
        result.append((doc_id, len(lines), len(lines) - len(kept), "\n".join(kept)))
    return result


def pages():
    """Pages with menus and footers that are made up for the test."""
    rng = random.Random(3)
    menu, footer = "Home | News | Contact", "© 2024 Überall GmbH"
    texts = [None, "", "\n", "\n\n\n", menu, f"{menu}\n", f"\n{menu}", "x" * 70_000, "É\né", "  \t\n", "a\r\nb\r\n"]
    for i in range(60):
        lines = [sentence(rng, rng.randint(1, 9)) for _ in range(rng.randint(0, 6))]
        lines[len(lines) // 2 : 0] = [[menu, f"  {menu.upper()}\t", menu][i % 3]] * (i % 4)
        texts.append("\n".join([*lines, *([footer, "", footer] if i % 5 == 0 else [])]))
    return texts + ["only\n" + menu] * 4 + [" ".join(["word"] * 200_000) + "\n" + menu]


@pytest.mark.parametrize("keep_first", [False, True])
@pytest.mark.parametrize(("min_docs", "min_chars"), [(10, 1), (2, 0), (3, 5)])
def test_equals_a_plain_count(spark, min_docs, min_chars, keep_first):
    rows = documents(spark, pages()).withColumnRenamed("version", "n_lines")
    found = remove_common_lines(rows, min_docs, min_chars, keep_first)
    assert found.columns == [c for c in rows.columns if c != "n_lines"] + ["n_lines", "n_dropped", "kept_text"]
    found = [(r.doc_id, r.n_lines, r.n_dropped, r.kept_text) for r in found.collect()]
    expected = plain([(r.doc_id, r.text) for r in rows.collect()], min_docs, min_chars, keep_first)
    assert sorted(found, key=repr) == sorted(expected, key=repr)
    assert any(n for _, _, n, _ in found)


def test_full_filters_only_cost_more_counting(spark):
    """Filters far too small for the corpus suspect every line."""
    rows = documents(spark, pages())
    found = [(r.doc_id, r.n_lines, r.n_dropped, r.kept_text) for r in remove_common_lines(rows, block_bits=64).collect()]
    assert sorted(found, key=repr) == sorted(plain([(r.doc_id, r.text) for r in rows.collect()], 10, 1), key=repr)


def test_no_documents(spark):
    assert remove_common_lines(documents(spark, [])).collect() == []
