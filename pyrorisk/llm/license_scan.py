"""Licence notices in documents, found by voting along text/template diagonals.

Every pair of neighbouring words is hashed and joined with the pairs of a small set
of templates. A hit at word ``i`` of a text and word ``j`` of a template votes for the
diagonal ``i - j``: a verbatim copy puts all its votes on one diagonal, and a copy
with words added or left out puts them on diagonals close together. Only hits are
shuffled, never the words, and everything runs as DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

#: Phrases that count wherever their words stand consecutively: (label, words).
PHRASES = [
    ("cc-by", "cc by"),
    ("gpl", "general public license"),
    ("reserved", "all rights reserved"),
]

#: Notices that may be copied with small changes: (label, words).
NOTICES = [
    ("apache-2.0", "licensed under the apache license version 2 0"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted"),
    ("cc-by-nc", "licensed under cc by nc 4 0"),
    ("cc-by-sa", "licensed under cc by sa 4 0"),
    ("gpl-3.0", "licensed under the gnu general public license version 3"),
    ("lgpl", "gnu lesser general public license"),
    ("mit", "released under the mit license"),
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software"),
    ("mpl-2.0", "subject to the terms of the mozilla public license v 2 0"),
    ("unlicense", "this is free and unencumbered software released into the public domain"),
]

#: A template has at most this many word pairs, as its hits are the bits of one long.
MAX_PAIRS = 63
#: Words that may be added or left out between two matching parts of a notice.
DRIFT = 2
#: Share of a notice's word pairs that must be found.
MIN_COVERAGE = 0.75

NO_WORD = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
KELVIN_SIGN = "K"


def word_array(text: str = "text") -> Column:
    """Words of a text in lower case: runs of ASCII letters, digits and non-ASCII characters; none for null.

    The Kelvin sign is the one other character whose lower case is an ASCII letter, so it is replaced first.
    """
    plain = F.lower(F.translate(F.coalesce(F.col(text), F.lit("")), KELVIN_SIGN, "ĸ"))
    return F.filter(F.split(plain, NO_WORD), lambda w: w != "")


def _pairs(df: DataFrame, at: str) -> DataFrame:
    """One row per two neighbouring words of ``_words``: their place ``at`` and their hash."""
    return (df.select("*", F.posexplode("_words").alias(at, "_word"))
            .withColumn("_next", F.get("_words", F.col(at) + 1))
            .filter(F.col("_next").isNotNull())
            .withColumn("_pair", F.xxhash64("_word", "_next")).drop("_words", "_word", "_next"))


def template_pairs(spark: SparkSession, phrases: list[tuple[str, str]], notices: list[tuple[str, str]]) -> DataFrame:
    """The word pairs of all templates; a few hundred rows, bounded by the templates given."""
    rows = []
    for exact, templates in ((True, phrases), (False, notices)):
        for label, words in templates:
            n_pairs = len(words.split()) - 1
            if not 1 <= n_pairs <= MAX_PAIRS:
                raise ValueError(f"a template needs 2 to {MAX_PAIRS + 1} words: {words!r}")
            rows.append(F.struct(F.lit(len(rows)).alias("template"), F.lit(label).alias("label"), F.lit(exact).alias("exact"),
                                 F.lit(n_pairs).alias("n_pairs"), F.split(F.lit(words), " ").alias("_words")))
    return _pairs(spark.range(1).select(F.inline(F.array(*rows))), "_template_at")


def find_notices(docs: DataFrame, phrases: list[tuple[str, str]] = PHRASES,
                 notices: list[tuple[str, str]] = NOTICES) -> DataFrame:
    """Verified places of templates: one row per (doc_id, text_hash, template, first_word).

    Columns: label, exact, last_word (start of the last matching pair) and coverage,
    the share of the template's word pairs found. Rows repeated exactly give their
    places once. Phrases must match in full; notices from MIN_COVERAGE up.
    """
    words = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), word_array().alias("_words"))
    hits = _pairs(words, "_at").join(template_pairs(docs.sparkSession, phrases, notices), "_pair")
    key = ["doc_id", "text_hash", "template"]
    diagonals = (hits.withColumn("diagonal", F.col("_at") - F.col("_template_at"))
                 .groupBy(*key, "label", "exact", "n_pairs", "diagonal")
                 .agg(F.bit_or(F.expr("shiftleft(1L, _template_at)")).alias("found"),
                      F.min("_at").alias("first_word"), F.max("_at").alias("last_word")))
    in_order = Window.partitionBy(*key).orderBy("diagonal")
    far = F.col("exact") | (F.col("diagonal") - F.lag("diagonal").over(in_order) > DRIFT)
    merged = (diagonals.withColumn("_far", F.coalesce(far, F.lit(True)).cast("int"))
              .withColumn("_band", F.sum("_far").over(in_order))
              .groupBy(*key, "label", "exact", "n_pairs", "_band")
              .agg(F.bit_or("found").alias("found"), F.min("first_word").alias("first_word"),
                   F.max("last_word").alias("last_word")))
    coverage = F.bit_count("found") / F.col("n_pairs")
    span = F.col("last_word") - F.col("first_word") + 1
    return (merged.withColumn("coverage", coverage)
            .filter(F.when(F.col("exact"), F.col("coverage") == 1.0)
                    .otherwise((F.col("coverage") >= MIN_COVERAGE) & (span <= F.col("n_pairs") + 2 * DRIFT)))
            .select(*key, "label", "exact", "first_word", "last_word", "coverage"))


def scan_licenses(docs: DataFrame) -> DataFrame:
    """One row per document with its phrase places and the labels of all notices found.

    n_base counts all phrase places, first_word and last_word are their smallest and
    largest start (null without any), ``labels`` adds the notices' labels and ``score``
    is the best coverage of any template, 0 without one. Null text has no words;
    repeated rows give repeated results; other columns of ``docs`` are left out.
    """
    base = F.col("exact")
    found = (find_notices(docs).groupBy(F.col("doc_id").alias("_doc_id"), F.col("text_hash").alias("_text_hash"))
             .agg(F.count_if(base).alias("n_base"),
                  F.min(F.when(base, F.col("first_word"))).cast("long").alias("first_word"),
                  F.max(F.when(base, F.col("first_word"))).cast("long").alias("last_word"),
                  F.array_join(F.sort_array(F.collect_set(F.when(base, F.col("label")))), ",").alias("base_labels"),
                  F.array_join(F.sort_array(F.collect_set("label")), ",").alias("labels"),
                  F.max("coverage").alias("score")))
    counted = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), F.size(word_array()).cast("long").alias("n_words"))
    joined = counted.join(found, F.col("doc_id").eqNullSafe(F.col("_doc_id")) & (F.col("text_hash") == F.col("_text_hash")), "left")
    return joined.select("doc_id", "n_words", F.coalesce("n_base", F.lit(0)).alias("n_base"), "first_word", "last_word",
                         F.coalesce("base_labels", F.lit("")).alias("base_labels"),
                         F.coalesce("labels", F.lit("")).alias("labels"), F.coalesce("score", F.lit(0.0)).alias("score"))
