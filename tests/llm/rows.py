"""Small document tables.  All texts are made up for the tests."""

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, version string, row int"


def sentence(rng: random.Random, n: int) -> str:
    return " ".join("".join(rng.choices("abcdefghij", k=rng.randint(2, 6))) for _ in range(n))


def texts() -> list[str | None]:
    """Copies, near copies, shared passages and odd texts."""
    rng = random.Random(5)
    base, passage = sentence(rng, 200), sentence(rng, 70)
    near = [base.replace(base.split()[i], "changed", 1) for i in (3, 60, 150)]
    words = base.split()
    chain = [" ".join([*words[:k], *sentence(rng, 8).split(), *words[k + 8 :]]) for k in (20, 80, 140)]
    return [
        base, base, base.upper(), *near, *chain, None, "", "  \n\t ", "one", "two words", "two words", "a b c d e",
        f"{sentence(rng, 30)} {passage} {sentence(rng, 20)}", f"{passage}\n{sentence(rng, 90)}", passage, passage,
        sentence(rng, 6000), f"{sentence(rng, 49)} É x ß", "same line\nsame line\nsame line " * 12, "### $$$ %%% &&& " * 10,
        "12 34 !?", "Licensed under the Apache License, Version 2.0.", "mit license MIT License",
    ]


def documents(spark, values=None):
    """One row per text, with columns whose names the operators use inside, a
    repeated row and a row without an id."""
    values = texts() if values is None else values
    rows = [(i * 3, t, ["en", "fr", None][i % 3], ["a", None][i % 2], len(t or ""), "v", i) for i, t in enumerate(values)]
    return spark.createDataFrame([*rows, *rows[:1], (None, *rows[0][1:])] if rows else [], SCHEMA).repartition(3)
