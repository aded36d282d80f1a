"""Token files, packing, leaks, languages, tool calls and archives."""

import json
import os
import random
import struct
import time
from collections import defaultdict

import numpy as np
import pandas as pd
import pytest
from tokenizers import Tokenizer

from cellar.llm.archive_fixity import audit_replicas
from cellar.llm.benchmark_leaks import best_tiles, drop_leaking_documents, find_leaks
from cellar.llm.language_id import identify_languages, learn_languages
from cellar.llm.packing import TIERS, pack_documents
from cellar.llm.token_files import read_token_files, write_token_files
from cellar.llm.tokenize_words import text_encoder, tokenizer_path
from cellar.llm.tool_calls import _canonical, _levels, _serialise, link_tool_calls
from cellar.llm.word_hashes import random_words
from tests.llm.rows import documents, texts

NAMES = ["word_bpe_49k.json", "byte_bpe_50k.json"]
ODD = ["<|endoftext|> a<|startoftext|>b, x.", "<|STARTOFTEXT|>", "A<|EndOfText|>b <|endoftext|>", "a\xa0b\x85c  d", "İstanbul, K. ﬁ. Ǆ ΑΣ.", "it's. we're, 's, ,'s", "é. ́, x́, y"]


def encoded(name: str, values) -> list[list[int]]:
    tokenizer = Tokenizer.from_file(tokenizer_path(name))
    return [e.ids for e in tokenizer.encode_batch([v or "" for v in values], add_special_tokens=False)]


def unpack(ids: bytes) -> list[int]:
    return list(struct.unpack(f"<{len(ids) // 4}I", ids))


@pytest.mark.parametrize("name", NAMES)
def test_token_files_round_trip(spark, scratch, name):
    values = texts() + ODD
    write_token_files(documents(spark, values), scratch, tokenizer_path(name))
    rows = read_token_files(spark, scratch).orderBy("start").collect()
    want = encoded(name, values)
    assert [r["doc_id"] for r in rows] == [None, 0, 0, *range(3, 3 * len(values), 3)]
    at = 0
    for row in rows:
        assert row["start"] == at and unpack(row["ids"]) == want[(row["doc_id"] or 0) // 3] + [1]
        at += row["n_tokens"]


def test_only_word_tokenizers_are_split():
    assert [text_encoder(tokenizer_path(n)).by_word for n in NAMES] == [True, False]


def test_packing_holds_every_token_once(spark):
    want = [ids + [2] for ids in encoded(NAMES[0], texts())]
    rows = pack_documents(documents(spark).where("doc_id > 0"), tokenizer_path(NAMES[0])).collect()
    pieces, sequences = defaultdict(list), defaultdict(list)
    for row in rows:
        pieces[row["doc_id"]].append(row)
        sequences[row["sequence_id"]].append(row)
    assert len(pieces) == len(want) - 1
    for doc_id, own in pieces.items():
        own.sort(key=lambda r: r["start"])
        assert sum((unpack(r["ids"]) for r in own), []) == want[doc_id // 3]
    for own in sequences.values():
        own.sort(key=lambda r: r["offset"])
        ends = [r["offset"] + r["length"] for r in own]
        assert [r["offset"] for r in own] == [0, *ends[:-1]] and ends[-1] <= own[0]["window"] and own[0]["window"] in TIERS


def test_reordered_leaks_are_found(spark):
    item = "the first half of this item stands here while its second half follows right after it"
    words = item.split()
    values = [f"x {item} y", " ".join([*words[8:], "and", *words[:8]]).upper(), " ".join(words[:5]) + " else", "clean text", None, ""]
    docs = documents(spark, values)
    benchmark = spark.createDataFrame([(7, item), (7, item), (8, "ab"), (9, None), (None, item)], "item_id long, text string")
    found = {(r["doc_id"], r["item_id"]): r for r in find_leaks(docs, benchmark).collect()}
    assert set(found) == {(0, 7), (3, 7)}
    assert found[0, 7]["coverage"] == 1 and found[0, 7]["tiles"] == 1 and found[3, 7]["tiles"] == 2
    left = drop_leaking_documents(docs, benchmark)
    # The row without an id holds the item too.
    assert left.columns == docs.columns and {r["doc_id"] for r in left.collect()} == {6, 9, 12, 15}
    assert find_leaks(docs, benchmark.limit(0)).count() == 0


def test_blank_copies_of_an_item_and_clashing_columns(spark):
    item = "one two three four five six seven eight"
    docs = documents(spark, [f"x {item}", "clean text"]).withColumnsRenamed({"version": "leaking", "row": "item_id"})
    benchmark = spark.createDataFrame([(1, item), (1, None), (1, " "), (1, "one two")], "item_id long, text string")
    assert [(r["doc_id"], r["coverage"]) for r in find_leaks(docs, benchmark).collect()] == [(0, 1)]
    left = drop_leaking_documents(docs, benchmark)
    assert left.columns == docs.columns and [r["doc_id"] for r in left.collect()] == [3]


def test_scattered_stock_phrases_are_no_leak(spark):
    item = "which of the following is an example of chemical change"
    filler = " ".join(f"word{i}" for i in range(2000))
    scattered = f"which of the following {filler} is an example of {filler}"
    # The second text holds the item in two parts after the same stock phrases.
    docs = documents(spark, [scattered, f"{scattered} an example of chemical change is which of the following"])
    found = find_leaks(docs, spark.createDataFrame([(1, item)], "item_id long, text string")).collect()
    assert [(r["doc_id"], r["coverage"], r["first_word"]) for r in found] == [(3, 0.9, 4008)]


def covered_by_plain_tiling(document: list[str], item: list[str]) -> int:
    """Words covered by greedy tiling, comparing every place with every other."""
    free, open_words, covered = [True] * len(document), [True] * len(item), 0
    while True:
        best = (3, 0, 0)
        for b in range(len(item)):
            for a in range(len(document)):
                n = 0
                while a + n < len(document) and b + n < len(item) and document[a + n] == item[b + n] and free[a + n] and open_words[b + n]:
                    n += 1
                best = max(best, (n, -b, -a))
        n, b, a = best[0], -best[1], -best[2]
        if n < 4:
            return covered
        free[a : a + n], open_words[b : b + n], covered = [False] * n, [False] * n, covered + n


@pytest.mark.parametrize("common", [0, 2, 1000])
def test_leaks_equal_a_plain_tiling_of_all_pairs(spark, common):
    rng = random.Random(3)
    phrase = "which of the following is".split()
    items = [phrase + rng.choices("abcdefghijklmnop", k=rng.randint(2, 14)) for _ in range(12)]
    docs = []
    for k in range(40):  # shuffled parts of two items, short enough to be one stretch
        parts = [item[a : a + rng.randint(3, 9)] for item in rng.sample(items, 2) for a in (0, rng.randint(0, 6), rng.randint(3, 9))]
        rng.shuffle(parts)
        docs.append([w for part in parts for w in part][:28])
    want = {}
    for d, document in enumerate(docs):
        for i, item in enumerate(items):
            if 2 * (words := covered_by_plain_tiling(document, item)) >= len(item):
                want[3 * d, i] = words / len(item)
    benchmark = spark.createDataFrame([(i, " ".join(item)) for i, item in enumerate(items)], "item_id long, text string")
    found = find_leaks(documents(spark, [" ".join(d) for d in docs]), benchmark, common=common).collect()
    assert len(want) > 30 and {(r["doc_id"], r["item_id"]): r["coverage"] for r in found} == want


def test_very_long_repetitive_texts_take_linear_time():
    item = random_words(20, 1)
    text = np.tile(np.append(item[:16], random_words(1, 2)), 60_000)
    began = time.monotonic()
    assert sum(n for _, _, n in best_tiles(text, item)) == 16
    assert time.monotonic() - began < 30


def test_repetitive_items_are_found(spark):
    item = " ".join(["tick", "tock"] * 10)
    found = find_leaks(documents(spark, [f"x {item} y"]), spark.createDataFrame([(1, item)], "item_id long, text string"))
    assert [(r["doc_id"], r["coverage"]) for r in found.collect()] == [(0, 1)]


def test_languages_of_held_out_texts(spark, data_root):
    docs = spark.read.parquet(os.path.join(data_root, "sf0.01", "documents.parquet"))
    filters = learn_languages(docs.where("doc_id % 3 != 1"))
    told = identify_languages(docs.where("doc_id % 3 = 1"), filters)
    assert told.where("lang_pred = lang").count() >= 0.95 * told.count()
    odd = identify_languages(documents(spark, [None, "", "12 !?", "é"]).where("doc_id is not null"), filters)
    assert {r["doc_id"]: r["lang_pred"] == "und" for r in odd.collect()} == {0: True, 3: True, 6: True, 9: False}
    assert {r["lang_pred"] for r in identify_languages(documents(spark), learn_languages(docs.limit(0))).collect()} == {"und"}


def test_tool_calls(spark):
    # Invented calls and results.
    calls = spark.createDataFrame(
        [
            (1, 3, "b", "add", '{"y": 2, "x": 1}', ["a"]), (1, 1, "a", "add", '{"x":1}', []), (1, 1, "a", "add", '{"x":1}', []),
            (1, 5, "c", "add", '{"x":"1"}', ["b", "a", "gone"]), (1, 6, "d", "none", "{", None), (2, 1, "a", "add", '{"x":1}', ["b"]),
            (2, 2, "b", "add", '{"x":1}', ["a"]), (None, 1, "a", "add", "{}", []),
        ],
        "conv_id long, turn int, call_id string, name string, arguments string, needs array<string>",
    )
    results = spark.createDataFrame([(1, "b", "3"), (1, "c", None), (1, "z", "?"), (2, "a", "é")], "conv_id long, call_id string, result string")
    schema = json.dumps({"type": "object", "required": ["x"], "properties": {"x": {"type": "integer"}}})
    tools = spark.createDataFrame([("add", schema)], "name string, schema string")
    found = {(r["conv_id"], r["call_id"]): r for r in link_tool_calls(calls, results, tools).collect()}
    assert {k: (r["status"], r["level"]) for k, r in found.items()} == {
        (1, "a"): ("unanswered", 0), (1, "b"): ("ok", 1), (1, "c"): ("invalid", 2), (1, "d"): ("invalid", 0),
        (1, "z"): ("no_call", None), (2, "a"): ("circular", None), (2, "b"): ("circular", None), (None, "a"): ("unlinked", None),
    }
    assert found[1, "b"]["message"] == '{"arguments":{"x":1,"y":2},"id":"b","name":"add","result":"3"}'
    assert link_tool_calls(calls.limit(0), results.limit(0), tools).count() == 0


def test_levels_of_long_chains_and_random_needs(spark):
    # Invented calls: a chain, a chain that ends in a circle, and random needs.
    rng = random.Random(9)
    needs = {(1, str(i)): [str(i - 1)] if i else [] for i in range(1000)}
    needs |= {(2, str(i)): [str(max(i - 1, 0))] for i in range(50)}
    needs |= {(3, str(i)): [str(rng.randrange(i)) for _ in range(rng.choice([0, 1, 1, 1, 2, 3]))] if i else [] for i in range(60)}
    needs[3, "20"], needs[3, "58"] = ["40", "3"], ["59"]
    want = {}
    for _ in needs:
        ready = {k: [want.get((k[0], n)) for n in own] for k, own in needs.items() if k not in want}
        ready = {k: max(levels, default=-1) + 1 for k, levels in ready.items() if None not in levels}
        if not ready:
            break
        want |= ready
    calls = spark.createDataFrame([(*k, own) for k, own in needs.items()], "conv_id long, call_id string, needs array<string>")
    found = _levels(calls).collect()
    assert len(found) == len(want) and {(r["conv_id"], r["call_id"]): r["level"] for r in found} == want


def test_equal_values_have_equal_text():
    texts = ['{"b":1.0,"a":[1e2,-0.0,0.5]}', '{"a":[100,0,5e-1],"b":1}', ' {"b" : 10E-1, "a":[1.0e2,0,0.50]}']
    assert {_canonical(json.loads(t)) for t in texts} == {'{"a":[100,0,0.5],"b":1}'}
    assert _canonical({"\uffff": 1, "\U00010000": 2, "n": 2**60 + 1}) == '{"n":1152921504606846977,"\U00010000":2,"\uffff":1}'


@pytest.mark.parametrize(
    ("arguments", "schema", "problem"),
    [
        # Made up for the test.
        ('{"n":null}', '{"properties":{"n":{"type":["integer","null"]}}}', None),
        ('{"n":"1"}', '{"properties":{"n":{"type":["integer","null"]}}}', "$.n: not of type integer or null"),
        ('{"n":2.0}', '{"properties":{"n":{"type":"integer"}}}', None),
        ('{"n":true}', '{"properties":{"n":{"type":"number"}}}', "$.n: not of type number"),
        ('{"n":true}', '{"properties":{"n":{"enum":[1]}}}', "$.n: not an allowed value"),
        ('{"n":1}', '{"properties":{"n":true}}', None),
        ('{"n":"\\ud83d"}', "{}", "$: not JSON"),
        ("[1e999]", "{}", "$: not JSON"),
        ("[" * 200_000, "{}", "$: not JSON"),
        ("{}", "{", "unreadable schema"),
        ("{}", None, "unknown tool"),
        (None, "{}", "$: not JSON"),
    ],
)
def test_odd_arguments_and_schemas(arguments, schema, problem):
    rows = pd.DataFrame(
        [[1, 1, "a", 0, True, "t", arguments, schema, None]],
        columns=["conv_id", "turn", "call_id", "level", "answered", "name", "arguments", "schema", "result"],
        dtype=object,
    )
    (out,) = _serialise(iter([rows]))
    assert out["problem"][0] == problem
    out["message"][0].encode()
    assert json.loads(out["message"][0])["id"] == "a"


def test_audit_finds_exactly_the_damage(spark):
    # Deliberately corrupted copies of invented records.
    rows = [("w", i * 40_000, f"record {i}".encode()) for i in range(3000)] + [("v", 0, None), (None, 5, b"x"), ("v", None, b"y")]
    damaged = {("w", 80_000): b"changed", ("w", 40_000 * 2999): None}
    second = [(a, o, damaged.get((a, o), c)) for a, o, c in rows if damaged.get((a, o), c) is not None or a == "v"] + [("new", 1, b"z")]
    schema = "archive string, offset long, content binary"
    a, b = spark.createDataFrame(rows + rows[:1], schema), spark.createDataFrame(second, schema)
    assert {(r["archive"], r["offset"], r["status"]) for r in audit_replicas(a, b).collect()} == {
        ("w", 80_000, "changed"), ("w", 40_000 * 2999, "missing from second"), ("new", 1, "missing from first"),
    }
    assert audit_replicas(a, a).count() == 0 and audit_replicas(a.limit(0), a.limit(0)).count() == 0
