"""Packing of tokenised documents into training sequences of several lengths."""

from __future__ import annotations

from bisect import bisect_right, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aircast.llm.corpus import documents, text_slices
from aircast.llm.tokens import encoder, tokenizer_path
from aircast.session import ensure_package_on_executors

# Context sizes, longest first; each is a power of two.
TIERS = (4096, 2048, 1024, 512)

# Tokens in one training step.
STEP_TOKENS = 1 << 16

PIECES = ("doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long, "
          "sequence_length int, step_group long")


class SequencePacker:
    """Packs documents, given by their numbers of tokens, into sequences without padding.

    A document of more than the longest context size first fills whole
    sequences of that size.  What remains is routed to the smallest tier that
    holds it.  Tiers are packed from long to short: each remainder opens a
    sequence of its tier's size, and the gap is filled with the longest shorter
    remainders that fit; the last one is cut to fill the gap exactly and its
    rest goes back to the shorter tiers.  Only the sequence still open when
    documents run out is incomplete; ``close`` splits it into powers of two.

    ``pieces`` collects (document, start, length, sequence, offset), and
    ``sizes`` the length of each sequence.
    """

    def __init__(self, tiers: tuple[int, ...] = TIERS):
        self.tiers = tiers
        self.pieces: list[tuple[int, int, int, int, int]] = []
        self.sizes: list[int] = []
        self._waiting: list[tuple[int, int, int]] = []  # (length, document, start), shortest first

    def _add(self, size: int, parts: list[tuple[int, int, int]]) -> None:
        offset = 0
        for length, document, start in parts:
            self.pieces.append((document, start, length, len(self.sizes), offset))
            offset += length
        self.sizes.append(size)

    def pack(self, lengths: list[int], first: int = 0) -> None:
        """Add documents numbered from ``first``; remainders that fill no sequence keep waiting."""
        longest = self.tiers[0]
        for document, length in enumerate(lengths, first):
            whole = length - length % longest
            for start in range(0, whole, longest):
                self._add(longest, [(longest, document, start)])
            if length > whole:
                self._waiting.append((length - whole, document, whole))
        waiting = self._waiting
        waiting.sort()
        total = sum(w[0] for w in waiting)
        while waiting:
            size = next(t for t in reversed(self.tiers) if t >= waiting[-1][0])
            if total < size:
                break
            parts, gap = [], size
            while gap:
                fits = bisect_right(waiting, (gap, float("inf"), 0)) - 1
                if fits >= 0:
                    parts.append(waiting.pop(fits))
                else:
                    length, document, start = waiting.pop(0)
                    parts.append((gap, document, start))
                    insort(waiting, (length - gap, document, start + gap))
                gap -= parts[-1][0]
            total -= size
            self._add(size, parts)

    def close(self) -> None:
        """Place what still waits, in sequences whose sizes are powers of two."""
        left = sum(w[0] for w in self._waiting)
        while left:
            size = gap = min(self.tiers[0], 1 << (left.bit_length() - 1))
            parts = []
            while gap:
                length, document, start = self._waiting.pop()
                taken = min(gap, length)
                parts.append((taken, document, start))
                if taken < length:
                    self._waiting.append((length - taken, document, start + taken))
                gap -= taken
            left -= size
            self._add(size, parts)


def pack_documents(docs: DataFrame, tokenizer: str, end_id: int, tiers: tuple[int, ...] = TIERS) -> DataFrame:
    """Tokenise ``docs(doc_id, text)`` and pack all ids into sequences of the tiers' sizes.

    Returns one row per piece of a document: where it starts in the document,
    its ids (little-endian unsigned 32-bit integers), its sequence and its
    offset there.  Every id, the closing ``end_id`` included, is in exactly one
    piece; a null or empty text is that id alone.  Sequences of one
    ``step_group`` have equal sizes and hold ``STEP_TOKENS`` together (fewer in
    a task's last groups), so training steps cost the same.

    Each task packs the documents it reads, about 4 MB of text at a time, and
    carries what fills no sequence on to the next; nothing is shuffled.  Without
    documents there are no rows.  Rows with equal ids are packed separately.
    """
    ensure_package_on_executors(docs.sparkSession)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = encoder(tokenizer)
        task = TaskContext.get().partitionId() << 36
        packer = SequencePacker(tiers)
        held: dict[int, tuple[int | None, np.ndarray]] = {}  # documents with ids still to place
        n_docs = n_sequences = 0
        in_tier = dict.fromkeys(range(64), 0)

        def placed() -> pa.RecordBatch:
            nonlocal n_sequences
            rows = packer.pieces
            groups = []
            for size in packer.sizes:
                level = size.bit_length()
                groups.append(task + (level << 30) + in_tier[level] * size // STEP_TOKENS)
                in_tier[level] += 1
            columns = [
                pa.array([held[d][0] for d, *_ in rows], pa.int64()),
                pa.array([r[1] for r in rows], pa.int64()),
                pa.array([r[2] for r in rows], pa.int64()),
                pa.array([held[d][1][s:s + n].tobytes() for d, s, n, *_ in rows], pa.binary()),
                pa.array([len(held[d][1]) for d, *_ in rows], pa.int64()),
                pa.array([task + n_sequences + r[3] for r in rows], pa.int64()),
                pa.array([r[4] for r in rows], pa.int64()),
                pa.array([packer.sizes[r[3]] for r in rows], pa.int32()),
                pa.array([groups[r[3]] for r in rows], pa.int64()),
            ]
            n_sequences += len(packer.sizes)
            packer.pieces, packer.sizes = [], []
            return pa.RecordBatch.from_arrays(columns, names=[c.split()[0] for c in PIECES.split(", ")])

        for batch in text_slices(batches):
            ids, lengths = words.encode(batch.column("text"), end_id)
            ends = np.cumsum(lengths)
            for i, (doc_id, end, length) in enumerate(zip(batch.column("doc_id").to_pylist(), ends.tolist(), lengths.tolist())):
                held[n_docs + i] = (doc_id, ids[end - length:end])
            packer.pack(lengths.tolist(), n_docs)
            n_docs += len(lengths)
            yield placed()
            waiting = {document for _, document, _ in packer._waiting}
            held = {d: (doc_id, own.copy()) for d, (doc_id, own) in held.items() if d in waiting}
        packer.close()
        if packer.pieces:
            yield placed()

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(pack, PIECES)


def packed_piece_digest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents and return each piece's place and checksum instead of its ids."""
    packed = pack_documents(documents(spark, data_dir), tokenizer_path(), end_id=2)
    return packed.withColumn("ids_crc32", F.crc32("ids")).select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset", "sequence_length", "step_group")
