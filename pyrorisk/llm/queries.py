"""Corpus jobs over the tables ``documents``, ``embeddings`` and ``labels`` of one folder.

Each takes ``(spark, folder)`` and works on every row of its tables. Jobs that write
intermediate tables or files put them in a new folder under ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pyrorisk.llm import (byte_bpe, language_model, license_scan, near_duplicates, packing, quality_rules, repeated_text,
                          sentence_pieces, token_files, token_rollup, vector_search, whitening)
from pyrorisk.operators.components import staged
from pyrorisk.llm.encoding import token_file
from pyrorisk.session import checkpoint_dir
from pyrorisk.sources import read_table


def _new_folder(spark: SparkSession, name: str) -> str:
    return f"{checkpoint_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document lies in training sequences of 2048 tokens, with the crc32 of its ids."""
    pieces = packing.pack_documents(read_table(spark, folder, "documents"), token_file("byte_bpe_50k.tiktoken"), end_id=1)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each text repeats 400 bytes or more of another place, and a digest of what is left."""
    cleaned = repeated_text.remove_repeats(read_table(spark, folder, "documents").select("doc_id", "text"))
    return cleaned.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept_bytes", 256).alias("kept_sha256"))


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log probability of each text under a hierarchical Pitman-Yor model and under a unigram model."""
    return language_model.score_documents(read_table(spark, folder, "documents"))


def near_duplicates_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate group of each document, and whether it is the one that stays."""
    groups = near_duplicates.near_duplicate_groups(read_table(spark, folder, "documents"))
    return groups.select("doc_id", "n_shingles", "component_id", "kept")


def byte_bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of each text's byte-level BPE ids and of the bytes that they decode to."""
    ranks = token_file("byte_bpe_50k.tiktoken")
    decoded = byte_bpe.decode_documents(byte_bpe.encode_documents(read_table(spark, folder, "documents"), ranks), ranks)
    return decoded.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
                          F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


#: An e-mail address, as it is masked before training.
EMAIL = r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+"


def token_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Documents and tokens by source, language and tokenizer, kept current through three batches.

    The first inserts all documents, the second revises the counts of those in which
    e-mail addresses were masked, the third deletes those labelled toxic.
    """
    ledger = token_rollup.TokenLedger(spark, _new_folder(spark, "token-ledger"))
    version = "byte_bpe_50k"
    docs = read_table(spark, folder, "documents")
    ledger.commit(0, token_rollup.count_tokens(docs, token_file(f"{version}.tiktoken"), version))
    masked = docs.filter(F.col("doc_id").isNotNull() & F.col("text").rlike(EMAIL)).withColumn("text", F.regexp_replace("text", EMAIL, "[email]"))
    ledger.commit(1, token_rollup.count_tokens(masked, token_file(f"{version}.tiktoken"), version))
    toxic = read_table(spark, folder, "labels").filter("toxic = 1").select(F.col("doc_id").cast("long"))
    nothing = F.lit(None)
    ledger.commit(2, toxic.select("doc_id", F.lit(version).alias("tokenizer"), nothing.cast("string").alias("source"),
                                  nothing.cast("string").alias("lang"), nothing.cast("long").alias("n_tokens")))
    return ledger.totals()


def token_file_index(spark: SparkSession, folder: str) -> DataFrame:
    """Place, length and crc32 of each document in the flat token files written from the corpus."""
    target = _new_folder(spark, "token-files")
    token_files.write_token_files(read_table(spark, folder, "documents"), target, token_file("word_bpe_49k.json"),
                                  end_id=2, id_type="<u2")
    return token_files.read_token_files(spark, target).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Licence phrases and notices found in each document."""
    return license_scan.scan_licenses(read_table(spark, folder, "documents"))


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Counts behind the quality rules, and whether each document is kept."""
    documents = read_table(spark, folder, "documents").select("doc_id", "text", "lang", "source")
    measured = staged(quality_rules.measure_documents(documents).drop("text"), "measured")
    return quality_rules.judge_documents(measured).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 5 greatest inner products of every fiftieth embedding with all others, in whole 1/256 steps."""
    vectors = read_table(spark, folder, "embeddings").select(
        "vec_id", vector_search.integer_vector("embedding", 256).alias("vector"))
    return vector_search.top_inner_products(vectors, vectors.filter("vec_id % 50 = 0"), k=5)


def whitened_vectors(spark: SparkSession, folder: str, components: int = 32) -> DataFrame:
    """The first whitened coordinates of each embedding, one row per component, fitted on all embeddings in 1/64 steps.

    Every row also has the share of the variance that its component explains, and how far
    the covariance of all whitened coordinates is from the identity.
    """
    entries = F.transform(vector_search.integer_vector("embedding", 64), lambda x: x + 1_000_000)
    vectors = read_table(spark, folder, "embeddings").select("vec_id", entries.alias("vector"))
    fitted = whitening.fit_whitening(vectors)
    if fitted is None:
        return spark.createDataFrame([], "vec_id bigint, component int, n bigint, deviation bigint, whitened double, "
                                         "explained double, identity_error double")
    white = whitening.whiten(vectors, fitted, components)
    error = whitening.identity_error(white, fitted, components)
    explained = F.array(*[F.lit(float(v / fitted.total_variance)) for v in fitted.variances[:components]]).cast("array<double>")
    return white.select("vec_id", "deviation", F.posexplode("vector").alias("at", "whitened")).select(
        "vec_id", (F.col("at") + 1).alias("component"), F.lit(fitted.n).cast("long").alias("n"), "deviation", "whitened",
        explained[F.col("at")].alias("explained"), F.lit(error).alias("identity_error"))


def piece_bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of each text's SentencePiece ids, written as decimal numbers, and of the text that they decode to."""
    model = token_file("piece_bpe_32k.model")
    decoded = sentence_pieces.decode_documents(sentence_pieces.encode_documents(read_table(spark, folder, "documents"), model), model)
    return decoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                          F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
                          F.sha2("decoded", 256).alias("decoded_sha256"))
