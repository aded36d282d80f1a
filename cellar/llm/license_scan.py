"""Finding license notices by diagonal voting.

All runs of two words of every document are joined with the word pairs of a few
notice texts.  A pair at word p of the document and word q of a notice votes for
the diagonal p - q: the place where the notice would start.  A notice that was
copied whole puts all its votes on one diagonal; one with a few words changed,
added or left out spreads them over neighbouring diagonals, which are merged.
A span is accepted when enough of the notice is there, within little more than
the notice's own length.

Short phrases that must stand word for word are scanned in the same pass: all
pairs of the phrase on one diagonal.

Only DataFrame functions are used, so all work stays in the JVM.  The notice
table has a fixed size: word pairs that no notice holds are dropped before they
become rows, and the table is broadcast.  Documents are never moved, only votes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

# Phrases that name a license by themselves, with their labels.
PHRASES = {
    "mit license": "mit",
    "apache license": "apache",
    "general public license": "gpl",
}

# Sentences of well-known license notices, in lower case without punctuation,
# with their labels.  Each is found by itself; at most MOST_WORDS words.
NOTICES = {
    "released under the mit license": "mit",
    "permission is hereby granted free of charge to any person obtaining a copy of this software "
    "and associated documentation files the software to deal in the software without restriction": "mit",
    "including without limitation the rights to use copy modify merge publish distribute sublicense and or sell "
    "copies of the software and to permit persons to whom the software is furnished to do so": "mit",
    "the above copyright notice and this permission notice shall be included in all copies "
    "or substantial portions of the software": "mit",
    "the software is provided as is without warranty of any kind express or implied including but not limited to "
    "the warranties of merchantability fitness for a particular purpose and noninfringement": "mit",
    "in no event shall the authors or copyright holders be liable for any claim damages or other liability "
    "whether in an action of contract tort or otherwise arising from out of or in connection with the software": "mit",
    "licensed under the apache license version 2 0": "apache",
    "you may not use this file except in compliance with the license "
    "you may obtain a copy of the license at": "apache",
    "unless required by applicable law or agreed to in writing software distributed under the license is distributed "
    "on an as is basis without warranties or conditions of any kind either express or implied": "apache",
    "see the license for the specific language governing permissions and limitations under the license": "apache",
    "licensed under the gnu general public license version 3": "gpl",
    "this program is free software you can redistribute it and or modify it under the terms of the "
    "gnu general public license as published by the free software foundation": "gpl",
    "this program is distributed in the hope that it will be useful but without any warranty without even "
    "the implied warranty of merchantability or fitness for a particular purpose": "gpl",
    "you should have received a copy of the gnu general public license along with this program": "gpl",
    "redistribution and use in source and binary forms with or without modification are permitted "
    "provided that the following conditions are met": "bsd",
    "redistributions of source code must retain the above copyright notice "
    "this list of conditions and the following disclaimer": "bsd",
    "redistributions in binary form must reproduce the above copyright notice this list of conditions and the "
    "following disclaimer in the documentation and or other materials provided with the distribution": "bsd",
    "neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote "
    "products derived from this software without specific prior written permission": "bsd",
    "this software is provided by the copyright holders and contributors as is and any express or implied warranties "
    "including but not limited to the implied warranties of merchantability and fitness for a particular purpose "
    "are disclaimed": "bsd",
    "in no event shall the copyright holder or contributors be liable for any direct indirect incidental special "
    "exemplary or consequential damages": "bsd",
    "this source code form is subject to the terms of the mozilla public license": "mpl",
    "licensed under cc by nc 4 0": "cc",
    "this work is licensed under a creative commons attribution": "cc",
}

MOST_WORDS = 64  # the places of a notice are the bits of one long

# Share of a notice's word pairs that a span must hold.
ACCEPTED = 0.7

# How many words a copy may have gained or lost before a later part of it.
DRIFT = 3

# Words are runs of ASCII letters, digits and characters outside ASCII.
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"

# Stands for the document itself in its list of pairs, so that documents
# without any vote keep a row.
_DOCUMENT = 0


def _pairs(words: Column) -> Column:
    """Hash of every word with the next one; the last word stands alone."""
    return F.transform(words, lambda word, i: F.xxhash64(word, F.get(words, i + 1)))


def notice_pairs(spark: SparkSession, notices: dict[str, str]) -> DataFrame:
    """Word pairs of all notices and phrases: ``pair``, ``notice``, ``label``,
    ``exact``, ``pairs`` (of the whole notice) and ``place``."""
    if long := [text for text in notices if len(text.split()) > MOST_WORDS]:
        raise ValueError(f"a notice may have {MOST_WORDS} words at most: {long[0]}")
    texts = [(text, label, True) for text, label in PHRASES.items()]
    texts += [(text, label, False) for text, label in notices.items()]
    rows = F.array(
        *[
            F.struct(F.lit(n).alias("notice"), F.lit(text).alias("text"), F.lit(label).alias("label"), F.lit(exact).alias("exact"))
            for n, (text, label, exact) in enumerate(texts)
        ]
    )
    split = spark.range(1).select(F.inline(rows)).withColumn("words", F.split("text", " "))
    pairs = split.select(
        "notice", "label", "exact", (F.size("words") - 1).alias("pairs"), F.posexplode(_pairs(F.col("words"))).alias("place", "pair")
    ).where("place < pairs")
    document = spark.range(1).select(
        F.lit(None).cast("int"), F.lit(None).cast("string"), F.lit(None).cast("boolean"),
        F.lit(None).cast("int"), F.lit(0), F.lit(_DOCUMENT).cast("long"),
    )
    return pairs.union(document)


def scan_licenses(docs: DataFrame, notices: dict[str, str] = NOTICES) -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, ``n_words``, ``n_base`` (places
    of the phrases), ``first_word`` and ``last_word`` (their smallest and
    largest start, counted in words from 0, else null), ``base_labels`` and
    ``labels`` (of the phrases, and of phrases and notices; distinct, sorted,
    comma-joined), ``score``, the largest share of a phrase or notice found,
    and ``spans``: label, first word and word after the last of every phrase
    and notice found, in order.

    A null text counts as empty: no words, no labels, score 0, no spans.  Null
    and repeated ids are kept as they are.  Other columns are ignored.  An empty
    table gives an empty result.
    """
    known = notice_pairs(docs.sparkSession, notices)
    hashes = [row["pair"] for row in known.select("pair").distinct().collect()]
    # Lower-casing other letters than A-Z never changes where a word ends.
    words = F.array_remove(F.split(F.lower(F.coalesce("text", F.lit(""))), SEPARATORS), "")
    documents = docs.select("doc_id", F.monotonically_increasing_id().alias("row"), words.alias("words"))
    pairs = F.transform(_pairs(F.col("words")), lambda pair, i: F.struct(i.alias("word"), pair.alias("pair")))
    document = F.struct(F.lit(-1).alias("word"), F.lit(_DOCUMENT).cast("long").alias("pair"))
    pairs = F.concat(F.array(document), F.filter(pairs, lambda at: at["pair"].isin(hashes)))
    rolling = documents.select("doc_id", "row", F.size("words").alias("n_words"), F.inline(pairs))
    votes = rolling.join(F.broadcast(known), "pair")

    diagonals = votes.groupBy("doc_id", "row", "n_words", "notice", "label", "exact", "pairs", (F.col("word") - F.col("place")).alias("start")).agg(
        F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), F.col("place"))).alias("found"),
        F.max("word").alias("last"),
    )
    near = Window.partitionBy("row", "notice").orderBy("start").rangeBetween(0, DRIFT)
    merged = diagonals.withColumns(
        {
            "joined": F.bit_count(F.bit_or("found").over(near)),
            "end": F.max("last").over(near),
        }
    )
    whole = F.col("exact") & (F.bit_count("found") == F.col("pairs"))
    span = F.col("end") - F.col("start") + 1
    accepted = whole | (
        ~F.col("exact") & (F.col("joined") >= ACCEPTED * F.col("pairs")) & (span <= F.col("pairs") + 2 * DRIFT)
    )
    share = F.when(F.col("exact"), F.bit_count("found")).otherwise(F.col("joined")) / F.col("pairs")
    labels = lambda condition: F.array_join(F.array_sort(F.collect_set(F.when(condition, F.col("label")))), ",")
    # Of neighbouring diagonals that are all accepted, the first gives the span.
    before = Window.partitionBy("row", "notice").orderBy("start").rangeBetween(-DRIFT, -1)
    merged = merged.withColumn("accepted", accepted)
    again = ~F.col("exact") & F.coalesce(F.bool_or("accepted").over(before), F.lit(False))
    merged = merged.withColumn("opens", F.col("accepted") & ~again)
    end = F.when(F.col("exact"), F.col("last")).otherwise(F.col("end")) + 2
    place = F.struct(F.greatest("start", F.lit(0)).alias("first_word"), end.alias("end_word"), "label")
    return (
        merged.groupBy("doc_id", "row", "n_words")
        .agg(
            F.count_if(whole).alias("n_base"),
            F.min(F.when(whole, F.col("start"))).cast("long").alias("first_word"),
            F.max(F.when(whole, F.col("start"))).cast("long").alias("last_word"),
            labels(whole).alias("base_labels"),
            labels(F.col("accepted")).alias("labels"),
            F.coalesce(F.max(share), F.lit(0.0)).alias("score"),
            F.array_sort(F.collect_list(F.when(F.col("opens"), place))).alias("spans"),
        )
        .select("doc_id", F.col("n_words").cast("long"), "n_base", "first_word", "last_word", "base_labels", "labels", "score", "spans")
    )


def license_report(spark: SparkSession, tables: str) -> DataFrame:
    """Scan every document for license notices."""
    return scan_licenses(spark.read.parquet(f"{tables}/documents.parquet"))
