"""Grouping of spelling variants: words of a corpus that are one edit apart.

Candidates come from asymmetric chunks.  A word is cut into two disjoint chunks;
a single edit falls into one of them and leaves the other as it is.  The chunk
with the edit is cut in two again, and again one piece stays.  So each word is
listed under four keys, each of which leaves out one piece of about a quarter of
the word.  The other, equally long or longer word is listed under its grams at
the same places, where whatever follows the left-out piece may be shifted by one.
Words that meet under a key are candidates, and their edit distance decides.
Leaving out no more than a quarter keeps the lists short, also for words that
share a frequent ending.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aircast.llm.corpus import stage, text_slices
from aircast.session import ensure_package_on_executors

# A run of Latin letters, with the marks that stand between them in Latin-1.
WORD = re.compile("[A-Za-zÀ-ÿ]+")

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")

# Distinct words that a Python task counts before it hands them on.
MOST_HELD = 200_000

PIECES = 4


def count_words(docs: DataFrame, shortest: int = 5) -> DataFrame:
    """Words of all texts with at least ``shortest`` letters: ``word`` and ``n``, its occurrences.

    Only A-Z are lower-cased.  Null and empty texts have no words; repeated rows
    count each time.
    """
    ensure_package_on_executors(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: Counter[str] = Counter()
        for batch in text_slices(batches):
            for text in batch.column("text").to_pylist():
                held.update(WORD.findall(text))
            if len(held) > MOST_HELD:
                yield _counted(held, shortest)
                held.clear()
        yield _counted(held, shortest)

    return docs.select("text").mapInArrow(run, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _counted(held: Counter[str], shortest: int) -> pa.RecordBatch:
    words = [(w.translate(LOWER), n) for w, n in held.items() if len(w) >= shortest]
    return pa.RecordBatch.from_arrays([pa.array([w for w, _ in words], pa.string()), pa.array([n for _, n in words], pa.int64())],
                                      names=["word", "n"])


def _keys(word: Column, shift: int) -> list[Column]:
    """Keys under which ``word`` meets words that are ``shift`` letters shorter: all but one piece, as a hash."""
    n = F.char_length(word) - shift
    half = F.floor((n + 1) / 2)
    bounds = [F.lit(0), F.floor((half + 1) / 2), half, half + F.floor((n - half + 1) / 2), n]
    return [F.xxhash64(n, F.lit(i), F.substr(word, F.lit(1), bounds[i].cast("int")),
                       F.substr(word, (bounds[i + 1] + shift + 1).cast("int"))) for i in range(PIECES)]


def near_words(words: DataFrame) -> DataFrame:
    """Pairs of ``words(word, n)`` that differ by exactly one inserted, deleted or replaced letter.

    Each pair comes once, as ``a``, ``n_a``, ``b`` and ``n_b``.  Words must be
    distinct.  The empty word and null have no pairs.
    """
    own = words.where("word <> ''").select("word", "n", F.explode(F.array(*_keys(F.col("word"), 0))).alias("key"))
    longer = words.where("char_length(word) > 1").select("word", "n", F.explode(F.array(*_keys(F.col("word"), 1))).alias("key"))
    met = own.withColumn("longer", F.lit(False)).unionByName(longer.withColumn("longer", F.lit(True)))
    pairs = own.select("key", F.col("word").alias("a"), F.col("n").alias("n_a")).join(
        met.select("key", F.col("word").alias("b"), F.col("n").alias("n_b"), "longer"), "key")
    return (pairs.where((F.col("longer") | (F.col("a") < F.col("b"))) & (F.levenshtein("a", "b", 1) == 1))
            .select("a", "n_a", "b", "n_b").distinct())


def follow_forms(forms: DataFrame) -> DataFrame:
    """The last word of every chain in ``forms(word, form)``: ``word`` and ``root``.

    Every step replaces each word's target by the target's own, so a chain of
    length n takes log2(n) steps.  Chains must not return to a word.
    """
    roots = stage(forms.select("word", F.col("form").alias("root")), "roots")
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = stage(roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"),
                                                                 F.col("next").isNotNull().alias("moved")), "roots")
        roots = moved.select("word", "root")
        if moved.where("moved").isEmpty():
            return roots


def spelling_variants(words: DataFrame, times: int = 2) -> DataFrame:
    """The more frequent form of each of ``words(word, n)``.

    Two words are near if they are one edit apart.  A word's ``form`` is its near
    word with the largest ``n`` (ties: the smallest in code-point order) if that
    is at least ``times`` its own, else null.  Returns ``word``, ``form``,
    ``root`` (the end of the chain of forms; the word itself without a form),
    ``n``, ``n_near`` (number of near words) and ``form_n``.  Rows of one word
    are added up; a null word is left out; an empty table gives no rows.
    """
    if times < 2:
        raise ValueError("times must be at least 2, so that chains of forms end")
    words = stage(words.where("word is not null").groupBy("word").agg(F.sum("n").cast("long").alias("n")), "words")
    pairs = stage(near_words(words), "near-words")
    both = pairs.select(F.col("a").alias("word"), F.col("b").alias("near"), F.col("n_b").alias("near_n")).unionByName(
        pairs.select(F.col("b").alias("word"), F.col("a").alias("near"), F.col("n_a").alias("near_n")))
    best = both.groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best"))
    fits = -F.col("best.less") >= times * F.col("n")
    formed = stage(words.join(best, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(fits, F.col("best.near")).alias("form"), F.when(fits, -F.col("best.less")).alias("form_n")), "forms")
    roots = follow_forms(formed.where("form is not null"))
    return formed.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
