"""Token ids of a corpus as flat binary files that can be memory-mapped.

A dataset folder holds, for each part, ``part-N.ids`` (unsigned integers), ``part-N.offsets``
(64-bit: where each document starts in the part, then the part's end) and ``part-N.docs``
(64-bit document ids), and a Parquet ``manifest`` with one row per part. Parts follow
each other in ascending order of document id; prefix sums over the manifest give the
number of ids before each part, so any id of the corpus has a fixed place.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pyrorisk.llm.encoding import library_encoder

NULL_ID = np.iinfo(np.int64).min
SEED = 13
READ_IDS = 2_000_000


def _part_path(folder: str, part: int, suffix: str) -> tuple[fs.FileSystem, str]:
    store, root = fs.FileSystem.from_uri(folder)
    return store, f"{root}/part-{part:08d}.{suffix}"


def write_token_files(docs: DataFrame, folder: str, tokenizer_path: str, end_id: int, id_type: str = "<u4") -> None:
    """Encode ``docs`` (integer doc_id, text) and write them to the new dataset ``folder`` on shared storage.

    Each text is followed by ``end_id``; null counts as empty. Documents without an id
    come first; rows that share an id are all kept, next to each other. A part is
    written under a name of its attempt and renamed when complete, so a task that runs
    again after a lost executor leaves one whole part.
    """
    if np.dtype(id_type).kind != "u":
        raise ValueError(f"ids need an unsigned type, not {id_type}")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        context = TaskContext.get()
        part, attempt = context.partitionId(), context.taskAttemptId()
        encoder, offsets, doc_ids = library_encoder(tokenizer_path), [0], []
        store, path = _part_path(folder, part, f"ids.attempt-{attempt}")
        first = next(batches, None)
        if first is None:
            return
        with store.open_output_stream(path) as out:
            while first is not None:
                doc_ids += first.column("doc_id").fill_null(NULL_ID).to_pylist()
                for _, ids in encoder.encode_column(first.column("text")):
                    values = np.append(np.frombuffer(ids, "<u4"), np.uint32(end_id)).astype(id_type)
                    out.write(values.tobytes())
                    offsets.append(offsets[-1] + len(values))
                first = next(batches, None)
        files = {"ids": path}
        for name, values in (("offsets", np.array(offsets, "<u8")), ("docs", np.array(doc_ids, "<i8"))):
            files[name] = _part_path(folder, part, f"{name}.attempt-{attempt}")[1]
            with store.open_output_stream(files[name]) as out:
                out.write(values.tobytes())
        for name, written in files.items():
            store.move(written, _part_path(folder, part, name)[1])
        yield pa.RecordBatch.from_pydict({"part": [part], "n_docs": [len(doc_ids)], "n_ids": [offsets[-1]], "id_type": [id_type]})

    store, root = fs.FileSystem.from_uri(folder)
    store.create_dir(root, recursive=True)
    ordered = (docs.select(F.col("doc_id").cast("long"), "text", F.rand(SEED).alias("_draw"))
               .repartitionByRange("doc_id", "_draw").sortWithinPartitions("doc_id", "_draw").select("doc_id", "text"))
    ordered.mapInArrow(write, "part bigint, n_docs bigint, n_ids bigint, id_type string").write.parquet(f"{folder}/manifest")


def _values(folder: str, part: int, name: str, dtype: str) -> np.ndarray:
    """One file of a part, mapped into memory; a store without files to map is read."""
    store, path = _part_path(folder, part, name)
    if store.get_file_info(path).size == 0:
        return np.zeros(0, dtype)
    if isinstance(store, fs.LocalFileSystem):
        return np.memmap(path, dtype=dtype, mode="r")
    with store.open_input_file(path) as file:
        return np.frombuffer(file.read_buffer(), dtype)


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Every document of a dataset: doc_id, start (ids of all documents before it), n_tokens and ids (unsigned 32-bit)."""
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = (spark.read.parquet(f"{folder}/manifest")
             .withColumn("base", F.coalesce(F.sum("n_ids").over(before), F.lit(0))))
    n_parts = max(1, parts.count())

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (row for batch in batches for row in batch.to_pylist()):
            part, base = row["part"], row["base"]
            offsets = _values(folder, part, "offsets", "<u8").astype(np.int64)
            doc_ids = _values(folder, part, "docs", "<i8")
            ids = _values(folder, part, "ids", row["id_type"])
            start = 0
            while start < len(doc_ids):
                end = max(start + 1, int(np.searchsorted(offsets, offsets[start] + READ_IDS, "right")) - 1)
                texts = [ids[a:b].astype("<u4").tobytes() for a, b in zip(offsets[start:end], offsets[start + 1:end + 1])]
                some = doc_ids[start:end]
                yield pa.RecordBatch.from_pydict({
                    "doc_id": pa.array(some, pa.int64(), mask=some == NULL_ID), "start": base + offsets[start:end],
                    "n_tokens": np.diff(offsets[start:end + 1]), "ids": pa.array(texts, pa.binary())})
                start = end

    return parts.repartition(n_parts).mapInArrow(read, "doc_id bigint, start bigint, n_tokens bigint, ids binary")
