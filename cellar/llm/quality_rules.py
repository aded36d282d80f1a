"""Quality rules whose limits adapt to each language and source.

Every document gets a few figures (word length, symbols, repeated lines and
words).  Fixed limits on them would reject ordinary documents of an unusual
source, so the limits come from the corpus: quantile sketches of each figure per
language and source, which Spark builds per task and merges.  A document is
rejected when a figure lies far outside what its own group holds.

Only DataFrame functions are used, so all work stays in the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cellar.llm.stored import stored
from cellar.operators.persist import checkpointed

GRAM = 8
MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30

WHITE_SPACE = r"[\x20\x09-\x0D]+"


def split_text(text: Column) -> Column:
    """Words of a text: runs of characters other than ASCII white space.  A
    null or blank text has none."""
    bare = F.btrim(F.coalesce(text, F.lit("")), F.lit(" \t\n\x0b\f\r"))
    return F.when(bare == "", F.array().cast("array<string>")).otherwise(F.split(bare, WHITE_SPACE))


def _bound(value: Column, then) -> Column:
    """``then(value)`` with ``value`` computed once, however often it is used."""
    return F.transform(F.array(value), then)[0]


def repeated_words(words: Column, size: int = GRAM) -> Column:
    """Number of words that lie in a run of ``size`` words found twice or more
    in the same text."""

    def covered(runs: Column) -> Column:
        # Equal runs are neighbours after sorting by (hash, position).
        ordered = F.array_sort(F.transform(runs, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

        def repeated(pairs: Column) -> Column:
            same = F.filter(
                pairs,
                lambda p, j: (F.get(pairs, j - 1)["h"] == p["h"]) | (F.get(pairs, j + 1)["h"] == p["h"]),
            )
            return F.array_sort(F.transform(same, lambda p: p["i"]))

        def length(starts: Column) -> Column:
            # Each run adds its words up to the start of the next one.
            steps = F.transform(
                starts, lambda s, j: F.least(F.lit(size), F.coalesce(F.get(starts, j + 1) - s, F.lit(size)))
            )
            return F.aggregate(steps, F.lit(0).cast("long"), lambda total, step: total + step)

        some = F.size(F.array_distinct(runs)) < F.size(runs)
        return F.when(some, _bound(_bound(ordered, repeated), length)).otherwise(F.lit(0).cast("long"))

    def hashed(h: Column) -> Column:
        runs = F.transform(h, lambda x, i: F.xxhash64(x, *[F.get(h, i + k) for k in range(1, size)]))
        return _bound(F.slice(runs, 1, F.size(h) - size + 1), covered)

    hashes = F.transform(words, lambda w: F.xxhash64(w))
    return F.when(F.size(words) <= size, F.lit(0).cast("long")).otherwise(_bound(hashes, hashed))


def quality_figures(text: Column, words: Column) -> list[Column]:
    """The counts that the rules are made of."""
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    return [
        F.size(words).cast("long").alias("n_words"),
        F.char_length(F.array_join(words, "")).cast("long").alias("word_chars"),
        F.coalesce(F.regexp_count(text, F.lit(r"[#*$%&|<>]")), F.lit(0)).cast("long").alias("n_symbols"),
        F.coalesce(
            _bound(lines, lambda x: F.when(F.size(x) > 0, F.size(x) - F.size(F.array_distinct(x)))), F.lit(0)
        ).cast("long").alias("n_dup_lines"),
        repeated_words(words).alias("n_repeat_words"),
    ]


# Groups in which at least this many documents have a figure (any symbols, say)
# have a limit of their own for it.  That of a smaller group is mixed with the
# limit of its language in proportion to its size, so that no verdict turns on a
# single further document.  Small languages are mixed with the whole corpus in
# the same way.
GROUP_MIN = 200

# Accuracy parameter of the sketches: rank errors stay below about 0.4%.
SKETCH_K = 800

# Word length is limited on both sides, by its distance from the median in units
# of the distance between the median and the tenth or ninetieth percentile.
WORD_LENGTH = "word_chars / n_words"
SPREADS_BELOW, SPREADS_ABOVE = 5, 3

# Keeps a group whose documents all have the same word length from rejecting
# the next one for a rounding difference.
LEAST_REACH = 0.1

# What most documents have none of.  One repeated line, or one run of up to
# twelve words found twice, says nothing about a document and is not counted.
RATES = {
    "symbol_rate": "n_symbols / n_words",
    "dup_line_rate": "greatest(n_dup_lines - 1, 0) / n_words",
    "repeat_rate": f"greatest(n_repeat_words - {3 * GRAM}, 0) / n_words",
}

# These rates are limited to a multiple of what is usual among those documents
# of the group that have any: their lower quartile, which stays put even where
# more than half of them are junk.
USUAL, MULTIPLE = 0.25, 5

SKETCHED = {"word_length": WORD_LENGTH, **RATES}


def base_failed() -> Column:
    """Too short, or mostly made of repeated runs of words."""
    return (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))


def _sketch_limits(name: str, sketch: Column) -> tuple[Column, Column]:
    """Lowest and highest ordinary value of the figure that was sketched."""

    def at(quantile: float) -> Column:
        return F.kll_sketch_get_quantile_double(sketch, F.lit(quantile))

    if name in RATES:
        return F.lit(0.0), MULTIPLE * at(USUAL)
    low, middle, high = at(0.1), at(0.5), at(0.9)
    reach = F.lit(LEAST_REACH)
    return (
        middle - F.greatest(SPREADS_BELOW * (middle - low), reach),
        high + F.greatest(SPREADS_ABOVE * (high - middle), reach),
    )


def adaptive_limits(figures: DataFrame) -> DataFrame:
    """Limits per ``lang`` and ``source`` from quantile sketches.

    ``figures`` has ``lang``, ``source`` and the counts of
    :func:`quality_figures`.  Documents that fail the fixed rules take no part.
    Sketches are built per task and merged, so one source may hold any share of
    the rows; small groups lean on the merged sketches of their language.
    """
    # A condition inside the aggregates instead of a filter: Spark would
    # evaluate a filter on the computed counts a second time.
    sound = ~base_failed()
    parts = []
    for name, figure in SKETCHED.items():
        value = F.expr(figure).cast("double")
        counted = F.when(sound & (value > 0), value)
        parts += [F.count(counted).alias(f"{name}_n"), F.kll_sketch_agg_double(counted, F.lit(SKETCH_K)).alias(name)]
    groups = checkpointed(figures.groupBy("lang", "source").agg(*parts))

    def merged(prefix: str) -> list[Column]:
        sizes = [F.sum(f"{name}_n").alias(f"{prefix}{name}_n") for name in SKETCHED]
        return [*sizes, *[F.kll_merge_agg_double(name).alias(f"{prefix}{name}") for name in SKETCHED]]

    by_lang = groups.groupBy(F.col("lang").alias("of_lang")).agg(*merged("lang_"))
    joined = groups.join(by_lang, F.col("lang").eqNullSafe(F.col("of_lang"))).crossJoin(groups.agg(*merged("all_")))
    limits = []
    for name in SKETCHED:
        lowest = highest = F.lit(None).cast("double")
        for prefix in ("all_", "lang_", ""):  # from the corpus down to the group
            n, sketch = F.col(f"{prefix}{name}_n"), F.col(f"{prefix}{name}")
            share = F.least(n / GROUP_MIN, F.lit(1.0))
            own = [F.when(n > 0, limit) for limit in _sketch_limits(name, sketch)]
            lowest, highest = (
                F.coalesce(share * limit + (1 - share) * wider, limit, wider)
                for limit, wider in zip(own, (lowest, highest), strict=True)
            )
        limits += [lowest.alias(f"{name}_min"), highest.alias(f"{name}_max")]
    return checkpointed(joined.select(F.col("lang").alias("of_lang"), F.col("source").alias("of_source"), *limits))


def within_limits() -> Column:
    """Whether all rates of a document lie within its group's limits."""
    verdict = F.lit(True)
    for name, figure in SKETCHED.items():
        verdict = verdict & F.coalesce(F.expr(figure) <= F.col(f"{name}_max"), F.lit(True))
    return verdict & F.coalesce(F.expr(WORD_LENGTH) >= F.col("word_length_min"), F.lit(True))


def _judged(figures: DataFrame, limits: DataFrame) -> DataFrame:
    own_group = F.col("lang").eqNullSafe(F.col("of_lang")) & F.col("source").eqNullSafe(F.col("of_source"))
    return figures.join(limits, own_group, "left").withColumn("base_failed", base_failed()).withColumn(
        # One expression, so that no part of it is evaluated before the join too.
        "kept", F.when(F.col("base_failed"), F.lit(False)).otherwise(within_limits())
    )


def judge_quality(docs: DataFrame) -> DataFrame:
    """One row per document: ``doc_id``, ``lang``, ``source``, the counts,
    ``base_failed`` and ``kept``.

    A null or blank text has no words and fails.  Null languages and sources
    form groups of their own.  Repeated rows are judged alike; further columns
    are ignored.  An empty table gives no rows.
    """
    text = F.col("text")
    figures = docs.select("doc_id", "lang", "source", "text", split_text(text).alias("words")).select(
        "doc_id", "lang", "source", *quality_figures(text, F.col("words"))
    )
    figures = checkpointed(figures)  # small rows, read for the sketches and for the verdicts
    return _judged(figures, adaptive_limits(figures)).select(
        "doc_id", "lang", "source", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"
    )


def keep_good_documents(docs: DataFrame) -> DataFrame:
    """The documents that pass, with the same columns.  They are written once
    with their figures, which take far longer to compute than to read.  An empty
    table gives no rows."""
    text = F.col("text")
    rows = docs.select("lang", "source", "text", split_text(text).alias("words"), F.struct(*docs.columns).alias("row"))
    figures = stored(rows.select("lang", "source", *quality_figures(text, F.col("words")), "row"))
    return _judged(figures, adaptive_limits(figures)).where("kept").select("row.*")


def quality_verdicts(spark: SparkSession, tables: str) -> DataFrame:
    """Judge every document."""
    verdicts = judge_quality(spark.read.parquet(f"{tables}/documents.parquet"))
    return verdicts.drop("lang", "source")
