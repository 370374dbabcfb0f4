"""Document quality rules whose cutoffs adapt to each language and source.

Fixed cutoffs punish languages with long words and sources that legitimately hold
tables or code. Here every (language, source) pair gets its own fences, read from
KLL quantile sketches: a bounded, mergeable summary, so one source holding most of
the rows costs no more than any other. Sources with few documents use the merged
sketch of their language. Everything runs as DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACE = r"[\x20\x09-\x0D]"
SYMBOL = "[#*$%&|<>]"
WINDOW = 5
MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20

#: Measure -> smallest quartile range a group is taken to have, so that a very even group does not reject mild outliers.
#: For symbols that allows for no more than a single one in the shortest texts.
MEASURES = {"symbol_share": 0.01, "duplicate_line_share": 0.15, "mean_word_chars": 1.0}
FENCE = 3.0
#: Where most documents are equal, quartiles hide the spread of the rest; octiles show it. A normal distribution has
#: a quartile range of this share of its range between the first and the last octile.
OCTILE_SHARE = 0.586
MIN_GROUP = 200
SKETCH_K = 400


def word_array(text: str = "text") -> Column:
    """The words of a text: maximal runs of anything but ASCII white space; none for null."""
    return F.filter(F.split(F.coalesce(F.col(text), F.lit("")), SPACE + "+"), lambda w: w != "")


def _repeated_windows(windows: Column) -> Column:
    """Sorted places of the windows whose hash occurs twice or more, given the hash of the window at each word."""
    placed = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("hash"), i.alias("at"))))
    n = F.size(windows)
    equal_pairs = F.filter(
        F.zip_with(F.slice(placed, F.lit(1), n - 1), F.slice(placed, F.lit(2), n - 1),
                   lambda a, b: F.when(a["hash"] == b["hash"], F.array(a["at"], b["at"]))),
        lambda pair: pair.isNotNull())
    return F.sort_array(F.array_distinct(F.flatten(equal_pairs)))


def measure_documents(docs: DataFrame) -> DataFrame:
    """``docs`` with its counts and measures, one row out per row in.

    Adds n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words and base_failed,
    then the measures that have adaptive fences; input columns of those names are
    replaced. A null text has no words. Measures of a text without words are null.
    """
    arrays = docs.withColumns({
        "_words": word_array(),
        "_lines": F.filter(F.split(F.coalesce("text", F.lit("")), "\n"), lambda s: s.rlike(f"[^{SPACE[1:]}")),
    })
    n = F.size("_words")
    hashed = arrays.withColumns({
        "n_words": n.cast("long"),
        "_windows": F.when(n >= WINDOW, F.transform(F.sequence(F.lit(1), n - (WINDOW - 1)),
                                                    lambda i: F.xxhash64(F.slice("_words", i, F.lit(WINDOW)))))
                     .otherwise(F.array().cast("array<bigint>")),
        "word_chars": F.length(F.array_join("_words", "")).cast("long"),
        "n_symbols": F.regexp_count(F.coalesce("text", F.lit("")), F.lit(SYMBOL)).cast("long"),
        "_n_lines": F.size("_lines"),
        "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
    }).drop("_words", "_lines")
    repeats = hashed.withColumn(
        "_starts", F.when(F.size(F.array_distinct("_windows")) < F.size("_windows"), _repeated_windows(F.col("_windows"))))
    m = F.size("_starts")
    gaps = F.zip_with(F.slice("_starts", F.lit(1), m - 1), F.slice("_starts", F.lit(2), m - 1),
                      lambda a, b: F.least(b - a, F.lit(WINDOW)))
    covered = F.when(F.col("_starts").isNull(), F.lit(0)).otherwise(
        F.aggregate(gaps, F.lit(WINDOW), lambda total, gap: total + gap))
    counted = repeats.withColumn("n_repeat_words", covered.cast("long")).drop("_windows", "_starts")
    return counted.withColumns({
        "base_failed": (F.col("n_words") < MIN_WORDS)
                       | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words")),
        "symbol_share": F.try_divide("n_symbols", "word_chars"),
        "duplicate_line_share": F.try_divide("n_dup_lines", "_n_lines"),
        "mean_word_chars": F.try_divide("word_chars", "n_words"),
    }).drop("_n_lines")


def adaptive_fences(measured: DataFrame) -> DataFrame:
    """One row per (lang, source) with ``<measure>_low`` and ``<measure>_high``.

    A fence lies FENCE quartile ranges outside the quartiles of the documents that
    pass the base rules; OCTILE_SHARE of the octile range counts instead where it is wider. Sources with fewer than MIN_GROUP such documents take the
    sketch merged over their language. Null is a language and a source of its own.
    """
    usable = [F.when(~F.col("base_failed"), F.col(m)) for m in MEASURES]
    by_source = measured.groupBy("lang", "source").agg(
        F.count_if(~F.col("base_failed")).alias("_n"),
        *[F.kll_sketch_agg_double(c, SKETCH_K).alias(m) for c, m in zip(usable, MEASURES)])
    by_lang = by_source.groupBy(F.col("lang").alias("_lang")).agg(
        F.sum("_n").alias("_lang_n"), *[F.kll_merge_agg_double(m, SKETCH_K).alias(f"_lang_{m}") for m in MEASURES])
    both = by_source.join(by_lang, F.col("lang").eqNullSafe(F.col("_lang")))
    chosen = both.select("lang", "source", "_lang_n", *[
        F.when(F.col("_n") >= MIN_GROUP, F.col(m)).otherwise(F.col(f"_lang_{m}")).alias(m) for m in MEASURES])

    def quantile(m: str, rank: float) -> Column:
        return F.when(F.col("_lang_n") > 0, F.kll_sketch_get_quantile_double(m, F.lit(rank)))

    quartiles = chosen.select("lang", "source", *[
        quantile(m, rank).alias(f"_{m}_{name}") for m in MEASURES for name, rank in (("o1", 0.125), ("q1", 0.25), ("q3", 0.75), ("o7", 0.875))])
    fences = []
    for m, least in MEASURES.items():
        q1, q3 = F.col(f"_{m}_q1"), F.col(f"_{m}_q3")
        octiles = F.col(f"_{m}_o7") - F.col(f"_{m}_o1")
        reach = FENCE * F.greatest(q3 - q1, OCTILE_SHARE * octiles, F.lit(least))
        fences += [(q1 - reach).alias(f"{m}_low"), (q3 + reach).alias(f"{m}_high")]
    return quartiles.select("lang", "source", *fences)


def judge_documents(measured: DataFrame) -> DataFrame:
    """``measured`` (see :func:`measure_documents`) with ``kept``: base rules passed and every measure inside its fences."""
    fences = adaptive_fences(measured).withColumnsRenamed({"lang": "_fence_lang", "source": "_fence_source"})
    joined = measured.join(fences, F.col("lang").eqNullSafe(F.col("_fence_lang"))
                           & F.col("source").eqNullSafe(F.col("_fence_source")), "left")
    inside = F.lit(True)
    for m in MEASURES:
        inside &= F.coalesce(F.col(m).between(F.col(f"{m}_low"), F.col(f"{m}_high")), F.lit(True))
    return joined.withColumn("kept", ~F.col("base_failed") & inside).select(*measured.columns, "kept")
