"""All stages in a row on a small corpus that is made up for the test."""

import random

import corpus_pipeline
from tests.llm.rows import SCHEMA, sentence


def test_copies_leaks_and_junk_go_and_clean_documents_stay(spark, tmp_path):
    rng = random.Random(9)
    clean = [". ".join(sentence(rng, 12) for _ in range(rng.randint(4, 9))) for _ in range(60)]
    item, passage = sentence(rng, 25), sentence(rng, 60)
    near = clean[3].replace(clean[3].split()[20], "changed", 1)
    texts = [*clean, clean[3], near, f"{sentence(rng, 40)} {item} {sentence(rng, 30)}", "too short", None, ""]
    texts += [f"{passage} {sentence(rng, 80)}", f"{sentence(rng, 80)} {passage}"]
    rows = [(i, t, "en", "web", len(t or ""), "v", i) for i, t in enumerate(texts)]
    spark.createDataFrame(rows, SCHEMA).repartition(3).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, item), (1, None), (2, " ")], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    pieces = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {r["doc_id"] for r in pieces} == {*range(60), 66, 67}
    for doc_id in range(60):
        own = sorted((r["start"], r["length"], r["doc_tokens"]) for r in pieces if r["doc_id"] == doc_id)
        assert own[0][0] == 0 and sum(length for _, length, _ in own) == own[0][2]
    tokens = {r["doc_id"]: r["doc_tokens"] for r in pieces}
    assert tokens[67] < 0.8 * tokens[66]  # the passage is left in the first document only
