"""SimHash fingerprints of documents, and search among them within a Hamming radius.

Everything here is DataFrame expressions, so it runs in generated code without
Python workers.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aircast.llm.corpus import documents, words_or_blank

# Words in a term.
TERM_WORDS = 5

BITS = 64

# The votes of bits i and i + 32 are counted in the two halves of one number.
_HALVES = 0x100000001


def fingerprints(texts: DataFrame, *keys: str) -> DataFrame:
    """``keys`` and ``fingerprint`` (a 64-bit number) of each text of ``texts(text, *keys)``.

    A term is a word with up to four words before it, weighted by how often it
    occurs.  Each term's hash votes for or against every bit; the majority
    decides.  Near copies so differ in few bits, and equal texts in none.  Texts
    without words share one fingerprint.

    Terms are voted on where a text is read; only one row of vote counts per
    text is shuffled.  Rows with equal keys count as one text.
    """
    listed = texts.select(*keys, words_or_blank(F.col("text")).alias("_w0"))
    shifted = [F.concat(F.array_repeat(F.lit(None).cast("string"), i), "_w0").alias(f"_w{i}") for i in range(1, TERM_WORDS)]
    term = [f"_w{i}" for i in range(TERM_WORDS)]
    terms = (listed.select(*keys, F.inline(F.arrays_zip("_w0", *shifted)).alias(*term)).where("_w0 is not null")
             .select(*keys, F.xxhash64(*term).alias("_hash")))
    votes = terms.groupBy(*keys).agg(F.count("*").alias("_all"), *[
        F.expr(f"sum(shiftrightunsigned(_hash, {i}) & {_HALVES}) as _v{i}") for i in range(BITS // 2)])

    # One text of SQL is parsed into a flat expression; the same built call by call takes long to plan.
    bits = [f"shiftleft(cast(2 * (_v{i} & 4294967295) > _all as long), {i})" for i in range(BITS // 2)]
    bits += [f"shiftleft(cast(2 * shiftrightunsigned(_v{i}, 32) > _all as long), {i + 32})" for i in range(BITS // 2)]
    while len(bits) > 1:
        bits = [f"({' | '.join(bits[i:i + 2])})" for i in range(0, len(bits), 2)]
    return votes.select(*keys, F.expr(bits[0]).alias("fingerprint"))


def distance(a: Column, b: Column) -> Column:
    """Number of bits in which two fingerprints differ."""
    return F.bit_count(a.bitwiseXOR(b))


def likeness(a: Column, b: Column) -> Column:
    """Share of bits that two fingerprints have in common."""
    return 1 - distance(a, b) / BITS


def near_fingerprints(queries: DataFrame, table: DataFrame, radius: int = 3) -> DataFrame:
    """All pairs of a ``fingerprint`` in ``queries`` and one in ``table`` within ``radius`` bits.

    Returns ``fingerprint``, ``near`` and ``distance``, each pair of values once,
    so copies cost nothing; join the values back to their documents.  Null
    fingerprints match nothing.

    The bits are cut into ``radius + 2`` blocks.  Two fingerprints within the
    radius agree on two whole blocks at least, so there is one table for each
    pair of blocks, keyed by their bits: no pair is missed, and the keys are
    long enough to keep lists short.
    """
    ends = [BITS * i // (radius + 2) for i in range(radius + 3)]
    blocks = [((1 << b) - 1) ^ ((1 << a) - 1) for a, b in zip(ends, ends[1:])]
    masks = [a | b for a, b in combinations(blocks, 2)]
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]

    def keyed(df: DataFrame, name: str) -> DataFrame:
        own = df.where("fingerprint is not null").select(F.col("fingerprint").alias(name)).distinct()
        tables = F.array(*[F.struct(F.lit(i).alias("block_pair"), F.col(name).bitwiseAND(F.lit(m)).alias("bits")) for i, m in enumerate(signed)])
        return own.select(name, F.inline(tables))

    apart = distance(F.col("fingerprint"), F.col("near"))
    return (keyed(queries, "fingerprint").join(keyed(table, "near"), ["block_pair", "bits"])
            .where(apart <= radius).select("fingerprint", "near", apart.alias("distance")).distinct())


def to_hex(fingerprint: Column) -> Column:
    return F.lower(F.lpad(F.hex(fingerprint), 16, "0"))


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint of every document."""
    docs = documents(spark, data_dir, "doc_id", "text").withColumn("text_hash", F.xxhash64("text"))
    return fingerprints(docs, "doc_id", "text_hash").select("doc_id", to_hex(F.col("fingerprint")).alias("fingerprint"))
