"""From raw documents to packed training sequences, in stages that each write a table.

Each stage takes the documents that the one before it kept. A stage that is rerun, for
example after a lost executor, starts from that table.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pyrorisk.llm import near_duplicates, packing, quality_rules, repeated_text
from pyrorisk.operators.components import staged
from pyrorisk.llm.encoding import token_file
from pyrorisk.sources import read_table

#: Passages of more than 50 words count as repeated text.
REPEATED_WORDS = 51
#: Columns of documents that stages read; all others pass through them untouched.
COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def keeping_columns(stage: Stage) -> Stage:
    """The stage with other columns carried in one struct, so that their names can't clash with its own."""
    @wraps(stage)
    def run_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
        others = [f"`{c}`" for c in docs.columns if c not in COLUMNS]
        if not others:
            return stage(spark, docs, sf_dir)
        carried = docs.select(*[c for c in docs.columns if c in COLUMNS], F.struct(*others).alias("others"))
        kept = stage(spark, carried, sf_dir)
        return kept.select(*[F.col(c) if c in COLUMNS else F.col(f"others.`{c}`") for c in docs.columns])

    return run_stage


@keeping_columns
def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules of their language and source."""
    measured = staged(quality_rules.measure_documents(docs), "measured")
    return quality_rules.judge_documents(measured).filter("kept").select(*docs.columns)


@keeping_columns
def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return near_duplicates.one_of_each_group(docs)


@keeping_columns
def cut_repeated_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the passages of REPEATED_WORDS or more words that they share with each other; n_chars is counted anew.

    Such passages are mostly boilerplate, so all their copies go. Documents of which too
    few words stay for the quality rules go, too.
    """
    cleaned = repeated_text.remove_repeats(docs, REPEATED_WORDS)
    enough = F.regexp_count("kept_text", F.lit(r"[^\x20\x09-\x0D]+")) >= quality_rules.MIN_WORDS
    return cleaned.filter((F.col("n_removed") == 0) | enough).select(*[F.col("kept_text").alias("text") if c == "text"
                            else F.length("kept_text").cast(docs.schema[c].dataType).alias(c) if c == "n_chars"
                            else c for c in docs.columns])


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pieces of the documents' token ids with their places in training sequences."""
    return packing.pack_documents(docs, token_file("byte_bpe_50k.tiktoken"), end_id=1)


STAGES = [
    ("quality rules", keep_good_documents),
    ("near duplicates", drop_near_duplicates),
    ("repeated text", cut_repeated_text),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The packed sequences of the table ``documents`` in ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
