"""Corpora as flat binary token files that training jobs memory-map.

A corpus is a folder of shards.  Shard ``s`` has three files:

* ``s.tokens``: the token ids of its documents one after another, unsigned
  little-endian integers of 2 bytes (4 if the vocabulary needs them);
* ``s.offsets``: unsigned 64-bit positions in ``s.tokens``, one per document
  and one for the end;
* ``s.doc_ids``: the documents' ids, signed 64-bit.

Shards follow each other in ascending ``doc_id`` order.  ``manifest`` (Parquet)
names each shard's files and sizes; the position of a shard in the whole corpus
is the sum of the sizes before it.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aircast.llm.corpus import documents, text_slices
from aircast.llm.tokens import encoder, tokenizer_path
from aircast.session import ensure_package_on_executors, work_path

MANIFEST = "shard int, name string, width int, n_docs long, n_tokens long, n_null_ids long"
TOKENS = "doc_id long, start long, ids binary"

# Token ids returned in one Arrow batch.
BATCH_TOKENS = 1 << 20


def write_token_files(docs: DataFrame, folder: str, tokenizer: str, end_id: int) -> None:
    """Encode every document of ``docs(doc_id, text)`` into token files under ``folder``.

    Each text is encoded whole and closed by ``end_id``; a null or empty text is
    that id alone.  Documents are ordered by ``doc_id`` (null ids first), equal
    ids by text.  ``folder`` is a path or URI that executors and readers share.
    A task attempt writes files of its own and the manifest names those of the
    attempts that succeeded, so lost executors and repeated attempts do no harm.
    """
    ensure_package_on_executors(docs.sparkSession)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = encoder(tokenizer)
        width = 2 if max(words.vocabulary_size, end_id + 1) <= 1 << 16 else 4
        shard = TaskContext.get().partitionId()
        name = f"{shard:06d}-{uuid.uuid4().hex[:8]}"
        store, root = fs.FileSystem.from_uri(folder)
        files, sizes = None, [0, 0, 0]
        for batch in text_slices(batches):
            if files is None:
                files = [store.open_output_stream(f"{root}/{name}.{part}") for part in ("tokens", "offsets", "doc_ids")]
            ids, lengths = words.encode(batch.column("text"), end_id)
            offsets = sizes[1] + np.cumsum(lengths) - lengths
            doc_ids = batch.column("doc_id")
            files[0].write(ids.astype(f"<u{width}").tobytes())
            files[1].write(offsets.astype("<u8").tobytes())
            files[2].write(doc_ids.fill_null(0).to_numpy().astype("<i8").tobytes())
            sizes = [sizes[0] + len(lengths), sizes[1] + len(ids), sizes[2] + doc_ids.null_count]
        if files is not None:
            files[1].write(np.array([sizes[1]], "<u8").tobytes())
            for file in files:
                file.close()
            yield pa.RecordBatch.from_arrays(
                [pa.array([shard], pa.int32()), pa.array([name]), pa.array([width], pa.int32()), *(pa.array([s]) for s in sizes)],
                names=["shard", "name", "width", "n_docs", "n_tokens", "n_null_ids"])

    store, root = fs.FileSystem.from_uri(folder)
    store.create_dir(root, recursive=True)
    ordered = docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    ordered.mapInArrow(write, MANIFEST).write.parquet(f"{folder}/manifest")


def _open(store: fs.FileSystem, path: str, kind: str) -> np.ndarray:
    """A file of numbers, memory-mapped where the file system is mounted."""
    if isinstance(store, fs.LocalFileSystem):
        return np.memmap(path, kind, "r")
    with store.open_input_file(path) as file:
        return np.frombuffer(file.read(), kind)


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Documents of a token corpus: ``doc_id``, ``start`` (ids of all documents before it) and
    ``ids`` (its ids as little-endian unsigned 32-bit integers).

    The driver handles one small row per shard.  An empty corpus has no rows.
    """
    ensure_package_on_executors(spark)
    shards = spark.read.schema(MANIFEST).parquet(f"{folder}/manifest").orderBy("shard").collect()
    bases = accumulate((s.n_tokens for s in shards), initial=0)
    placed = [(s.name, s.width, s.n_null_ids, base) for s, base in zip(shards, bases)]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        for shard in (row for batch in batches for row in batch.to_pylist()):
            path = f"{root}/{shard['name']}"
            tokens = _open(store, f"{path}.tokens", f"<u{shard['width']}")
            offsets = _open(store, f"{path}.offsets", "<u8").astype(np.int64)
            doc_ids = _open(store, f"{path}.doc_ids", "<i8")
            first = 0
            while first < len(doc_ids):
                last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + BATCH_TOKENS, "right")) - 1)
                cuts = offsets[first:last + 1]
                ids = tokens[cuts[0]:cuts[-1]].astype("<u4")
                rows = np.arange(first, last)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(doc_ids[first:last], mask=rows < shard["n_null_ids"]),
                     pa.array(cuts[:-1] + shard["base"]),
                     pa.Array.from_buffers(pa.binary(), last - first,
                                           [None, pa.py_buffer(((cuts - cuts[0]) * 4).astype("<i4")), pa.py_buffer(ids)])],
                    names=["doc_id", "start", "ids"])
                first = last

    table = spark.createDataFrame(placed, "name string, width int, n_null_ids long, base long")
    return table.mapInArrow(read, TOKENS)


def token_file_digest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token files, read them back and return each document's position,
    length and checksum, so that a copy of the files can be verified."""
    folder = work_path(spark, "token-files")
    write_token_files(documents(spark, data_dir), folder, tokenizer_path(), end_id=1)
    return read_token_files(spark, folder).select(
        "doc_id", "start", (F.length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))
