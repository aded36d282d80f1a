"""Operators that judge or cut single documents, against plain Python."""

import re

import pytest
from pyspark.sql import functions as F

from cellar.llm.license_scan import NOTICES, PHRASES, scan_licenses
from cellar.llm.near_duplicates import drop_near_duplicates, near_duplicates
from cellar.llm.quality_rules import adaptive_limits, judge_quality, keep_good_documents
from cellar.llm.repeated_passages import drop_repeated_passages, remove_repeated_passages
from tests.llm.rows import documents, texts

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def by_id(frame):
    return {r["doc_id"]: r for r in frame.collect() if r["doc_id"] is not None}


def test_repeated_passages_match_brute_force(spark):
    size, docs = 50, documents(spark)
    words = {i * 3: WORD.findall(t or "") for i, t in enumerate(texts())}
    first = {}
    for i in sorted(words):
        for k in range(len(words[i]) - size + 1):
            first.setdefault(tuple(words[i][k : k + size]), i)
    cut = remove_repeated_passages(docs, keep_spacing=False)
    assert cut.count() == docs.count()
    for i, row in by_id(cut).items():
        own = words[i]
        gone = {k + j for k in range(len(own) - size + 1) if first[tuple(own[k : k + size])] < i for j in range(size)}
        kept = " ".join(w for k, w in enumerate(own) if k not in gone)
        assert (row["n_words"], row["n_removed"], row["kept_text"]) == (len(own), len(gone), kept)
    without_id = cut.where("doc_id is null").first()
    assert without_id["n_removed"] == 0 and without_id["kept_text"] == texts()[0]


@pytest.mark.parametrize("percent", [80, 85])
def test_near_duplicates_match_brute_force(spark, percent):
    sets = {}
    for i, text in enumerate(texts()):
        words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[i * 3] = {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    root = {i: i for i in sets}
    for _ in sets:  # enough rounds for any chain
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                    root[a] = root[b] = min(root[a], root[b])
    found = near_duplicates(documents(spark), percent=percent)
    assert {i: (r["n_shingles"], r["component_id"], r["kept"]) for i, r in by_id(found).items()} == {
        i: (len(sets[i]), root[i], root[i] == i) for i in sets
    }
    assert found.where("doc_id is null").first()["component_id"] is None
    left = [r["doc_id"] for r in drop_near_duplicates(documents(spark), percent=percent).collect()]
    assert sorted(x for x in left if x is not None) == sorted({*root.values()}) and left.count(None) == 1


def test_quality_figures_and_filter(spark):
    docs = documents(spark)
    judged = judge_quality(docs)
    assert judged.count() == docs.count()
    for i, row in by_id(judged).items():
        text = texts()[i // 3] or ""
        words = WORD.findall(text)
        runs = [tuple(words[k : k + 8]) for k in range(len(words) - 7)]
        repeated = {k + j for k, run in enumerate(runs) if runs.count(run) > 1 for j in range(8)} if len(runs) < 1000 else set()
        lines = [line for line in text.split("\n") if WORD.search(line)]
        want = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated))
        assert tuple(row[c] for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")) == want
        assert row["base_failed"] == (len(words) < 20 or 100 * len(repeated) > 30 * len(words))
        assert not (row["kept"] and row["base_failed"])
    good = keep_good_documents(docs)
    assert good.columns == docs.columns and good.count() == judged.where("kept").count()


def test_limits_follow_the_group(spark):
    # Long words are normal in one source and out of the ordinary in the other.
    word = ["w{:05d}x{:06d}", "{1:04d}"]
    rows = [(i, " ".join(word[i % 2].format(i, i + k) for k in range(40)), "en", f"s{i % 2}") for i in range(600)]
    rows.append((9999, " ".join(word[0].format(1, k) for k in range(40)), "en", "s1"))
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    kept = {r["doc_id"] for r in judge_quality(docs).where("kept").collect()}
    assert kept == set(range(600))


def test_limits_equal_exact_quantiles(spark):
    # Two groups large enough for limits of their own, of different habits.
    rows = spark.range(6000).selectExpr(
        "'en' AS lang", "concat('s', id % 2) AS source", "1000L AS n_words", "4000 + hash(id) % 500 AS word_chars",
        "if(id % 3 = 0, pmod(hash(id, 1), 90) * (1 + id % 2) + 1, 0) AS n_symbols",
        "if(id % 5 = 0, pmod(hash(id, 2), 40) * (1 + id % 2) + 2, 0) AS n_dup_lines",
        "if(id % 7 < 2, pmod(hash(id, 3), 99) * (1 + id % 2) + 25, 0) AS n_repeat_words",
    )
    exact = {r["source"]: r for r in rows.groupBy("source").agg(
        F.expr("percentile(if(n_symbols > 0, n_symbols / 1000, null), 0.25)").alias("symbol_rate"),
        F.expr("percentile(if(n_dup_lines > 1, (n_dup_lines - 1) / 1000, null), 0.25)").alias("dup_line_rate"),
        F.expr("percentile(if(n_repeat_words > 24, (n_repeat_words - 24) / 1000, null), 0.25)").alias("repeat_rate"),
        F.expr("percentile(word_chars / 1000, array(0.1, 0.5, 0.9))").alias("word_length"),
    ).collect()}
    for limits in adaptive_limits(rows).collect():
        want = exact[limits["of_source"]]
        for rate in ("symbol_rate", "dup_line_rate", "repeat_rate"):
            assert limits[f"{rate}_max"] == pytest.approx(5 * want[rate], rel=0.1)
        low, middle, high = want["word_length"]
        assert limits["word_length_max"] == pytest.approx(high + 3 * (high - middle), abs=0.08)
        assert limits["word_length_min"] == pytest.approx(middle - 5 * (middle - low), abs=0.08)


def test_limits_change_gradually_with_the_size_of_a_group(spark):
    # Word lengths of a source approach its own limit as it grows past 200 rows.
    highest = []
    for n in (100, 199, 200):
        rows = spark.range(1000 + n).selectExpr(
            "'en' AS lang", "if(id < 1000, 'short', 'long') AS source", "100L AS n_words",
            "if(id < 1000, 400L, 1200L) AS word_chars", "0L AS n_symbols", "0L AS n_dup_lines", "0L AS n_repeat_words",
        )
        highest.append(adaptive_limits(rows).where("of_source = 'long'").first()["word_length_max"])
    assert highest[0] < highest[1] - 1 and highest[1] == pytest.approx(highest[2], abs=0.2)


def test_tables_and_repeated_lines_of_a_source_are_kept(spark):
    # Three of ten documents hold a table or repeated lines, of varying extent.
    def text(i, n_cells, n_lines):
        words = [f"w{i:04d}{k:02d}" for k in range(60)]
        cells = [f"| {word}" for word in words[:n_cells]]
        return " ".join([*cells, *words[n_cells:]]) + "\nsame" * n_lines

    rows = [(i, text(i, i % 50 + 10 if i % 10 < 3 else 0, 0), "en", "tables") for i in range(400)]
    rows += [(i, text(i, 0, i % 5 + 3 if i % 10 < 3 else 0), "en", "lines") for i in range(400, 800)]
    # Made up junk: symbols behind every word, and one line again and again.
    junk = [(900, text(900, 0, 0).replace(" ", "### "), "en", "tables"), (901, text(901, 0, 0)[:160] + "\nsame" * 8, "en", "lines")]
    docs = spark.createDataFrame(rows + junk, "doc_id long, text string, lang string, source string")
    assert {r["doc_id"] for r in judge_quality(docs).where("kept").collect()} == set(range(800))


def test_license_places_and_labels(spark):
    docs = documents(spark)
    found = scan_licenses(docs)
    assert found.count() == docs.count()
    for i, row in by_id(found).items():
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (texts()[i // 3] or "").lower())
        places = [(k, label) for p, label in PHRASES.items() for k in range(len(words)) if words[k : k + len(p.split())] == p.split()]
        starts = [k for k, _ in places]
        want = (len(words), len(places), min(starts, default=None), max(starts, default=None), ",".join(sorted({b for _, b in places})))
        assert tuple(row)[1:6] == want and 0 <= row["score"] <= 1
    changed = documents(spark, ["x y Permission is hereby granted, free of any charge, to any person obtaining a copy of this software and associated documentation files (the Software), to deal in the Software without restriction"])
    assert scan_licenses(changed).first()["labels"] == "mit"


def test_every_sentence_of_a_notice_is_found_alone(spark):
    values = [f"Some words first. {text.upper()}; and a few more" for text in NOTICES]
    for row in scan_licenses(documents(spark, values)).where("doc_id is not null").collect():
        text, label = list(NOTICES.items())[row["doc_id"] // 3]
        assert row["labels"] == label and row["score"] == 1
        assert (3, 3 + len(text.split()), label) in [tuple(span) for span in row["spans"]]


def test_notices_of_any_length_are_safe(spark):
    words = [f"w{i}" for i in range(65)]
    docs = documents(spark, [" ".join(words), " ".join([*words[:30], "new", *words[30:64]])])
    found = {r["doc_id"]: r for r in scan_licenses(docs, {" ".join(words[:64]): "own"}).collect()}
    assert [tuple(s) for s in found[0]["spans"]] == [(0, 64, "own")] and found[3]["labels"] == "own" and len(found[3]["spans"]) == 1
    with pytest.raises(ValueError, match="64 words"):
        scan_licenses(docs, {" ".join(words): "own"})


def test_empty_tables(spark):
    empty = documents(spark, [])
    for result in (remove_repeated_passages(empty), near_duplicates(empty), judge_quality(empty), scan_licenses(empty)):
        assert result.count() == 0
    for result in (drop_repeated_passages(empty), drop_near_duplicates(empty), keep_good_documents(empty)):
        assert result.columns == empty.columns and result.count() == 0
