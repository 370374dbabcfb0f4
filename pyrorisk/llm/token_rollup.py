"""Token totals by source, language and tokenizer, kept current from batches of changes.

A batch inserts documents, revises their counts or deletes them. It is compared with
the newest earlier entry of each document, and only the signed difference is added up,
so totals never need a recount. Each batch writes folders named by its id: committing
it again replaces them with the same rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pyrorisk.llm.byte_bpe import text_encoder
from pyrorisk.streaming.log import BatchLog, latest_per_key

KEY = ["doc_id", "tokenizer"]
GROUP = ["source", "lang", "tokenizer"]
ENTRY_SCHEMA = "doc_id bigint, tokenizer string, source string, lang string, n_tokens bigint"
TOTAL_SCHEMA = "source string, lang string, tokenizer string, n_docs bigint, n_tokens bigint"


def count_tokens(docs: DataFrame, tokenizer_path: str, tokenizer: str) -> DataFrame:
    """``docs`` as inserts for the ledger: its ids, groups and token counts under the version ``tokenizer``.

    Null and empty texts have no tokens; no rows are shuffled.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = text_encoder(tokenizer_path)
        for batch in batches:
            counts = [len(ids) // 4 for _, ids in encoder.encode_column(batch.column("text"))]
            kept = batch.select(["doc_id", "source", "lang"])
            yield pa.RecordBatch.from_arrays([*kept.columns, pa.array(counts, pa.int64())], ["doc_id", "source", "lang", "n_tokens"])

    picked = docs.select(F.col("doc_id").cast("long"), "source", "lang", "text")
    counted = picked.mapInArrow(count, "doc_id bigint, source string, lang string, n_tokens bigint")
    return counted.withColumn("tokenizer", F.lit(tokenizer))


class TokenLedger:
    """Entries per document and additive totals in ``folder`` on shared storage."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.entries = BatchLog(spark, f"{folder}/entries")
        self.deltas = BatchLog(spark, f"{folder}/deltas")

    def commit(self, batch_id: int, changes: DataFrame) -> None:
        """Apply ``changes`` (columns of ENTRY_SCHEMA) as batch ``batch_id``; ids must rise from batch to batch.

        A null n_tokens deletes the document's count. Rows of one batch that repeat a
        document and tokenizer count once, by the greatest count. Rows without a doc_id
        each count as a document of their own, which can't be revised later.
        """
        named = (changes.filter(F.col("doc_id").isNotNull()).groupBy(*KEY)
                 .agg(F.max(F.struct("n_tokens", "source", "lang")).alias("_new")).select(*KEY, "_new.*"))
        new = named.unionByName(changes.filter(F.col("doc_id").isNull()).select(*named.columns))
        self.entries.write(new.select("doc_id", "tokenizer", "source", "lang", "n_tokens"), batch_id)
        logged = self.entries.read(ENTRY_SCHEMA)
        added = logged.filter(F.col("batch_id") == batch_id).drop("batch_id")
        earlier = logged.filter(F.col("batch_id") < batch_id)
        touched = earlier.join(added.select(*KEY), KEY, "left_semi")
        removed = latest_per_key(touched, KEY, ["batch_id"])
        signed = (added.withColumn("_sign", F.lit(1)).unionByName(removed.withColumn("_sign", F.lit(-1)))
                  .filter(F.col("n_tokens").isNotNull()))
        self.deltas.write(signed.groupBy(*GROUP).agg(F.sum("_sign").alias("n_docs"),
                                                     F.sum(F.col("_sign") * F.col("n_tokens")).alias("n_tokens")), batch_id)

    def totals(self) -> DataFrame:
        """Documents and tokens now counted, one row per source, language and tokenizer that has any document."""
        return (self.deltas.read(TOTAL_SCHEMA).groupBy(*GROUP)
                .agg(F.sum("n_docs").alias("n_docs"), F.sum("n_tokens").alias("n_tokens")).filter(F.col("n_docs") > 0))
