"""Document quality by votes of rules: beliefs about the rules, adjusted a little to the table, give the odds.

Document statistics and votes are DataFrame expressions; no Python runs beside
the executors.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aircast.llm.corpus import WHITE_SPACE, documents, stage, words

# Words in the windows whose repetition is counted.
WINDOW = 8

# Rules: name, when it votes for a good document, when for a bad one (else it abstains).
RULES = (
    ("length", "n_words >= 50", "n_words < 5"),
    ("symbols", "n_symbols <= 0.01 * word_chars", "n_symbols > 0.08 * word_chars"),
    ("repeated_lines", "n_dup_lines = 0 and n_lines > 1", "n_dup_lines > 0.3 * n_lines and n_dup_lines > 2"),
    ("repeated_words", "n_repeat_words <= 0.05 * n_words and n_words >= 20", "n_repeat_words > 0.2 * n_words"),
    ("word_length", "word_chars between 3 * n_words and 10 * n_words", "word_chars < 2 * n_words or word_chars > 15 * n_words"),
    ("capitals", "n_capitals <= 0.1 * word_chars", "n_capitals > 0.5 * word_chars"),
    ("exclamations", "n_exclamations <= 0.02 * n_words", "n_exclamations > 0.3 * n_words"),
)

# What votes are worth before anything is estimated: chances of a good, a bad and
# no vote for good and for bad documents, and the share of good documents.  A bad
# document fails one or two rules and passes the others, so a bad vote says much
# and a good one little.  These beliefs weigh four times as much as the documents
# do, so that faults which occur alone aren't taken for a kind of good document.
GOOD_VOTES, BAD_VOTES, GOOD_SHARE, BELIEF = (0.85, 0.004, 0.146), (0.75, 0.15, 0.1), 0.8, 4.0

# Positions, in order, of the windows that occur twice or more, then the words they cover.
_REPEATED = """
transform(array(array_sort(transform(_windows, (h, i) -> struct(h as h, i as at)))), s ->
  aggregate(
    array_sort(transform(filter(s, (x, i) -> get(s, i - 1).h = x.h or get(s, i + 1).h = x.h), x -> x.at)),
    struct(0 as words, -{window} as last),
    (seen, at) -> struct(seen.words + least({window}, at - seen.last) as words, at as last),
    seen -> seen.words))[0]
""".format(window=WINDOW)


def with_statistics(docs: DataFrame) -> DataFrame:
    """Statistics of each text in place of ``text``, beside the other columns of ``docs``.

    ``n_words``; ``word_chars`` (code points in words); ``n_symbols``
    (``#*$%&|<>``); ``n_lines`` (with a word) and ``n_dup_lines`` (equal to an
    earlier one); ``n_repeat_words`` (words in eight-word windows found twice or
    more, the first included); ``n_capitals``; ``n_exclamations``.  All are 0 for a
    null or blank text.
    """
    others = [c for c in docs.columns if c != "text"]
    read = docs.select(*others, F.coalesce("text", F.lit("")).alias("_text"), words(F.col("text")).alias("_words"),
                       F.filter(F.split(F.coalesce("text", F.lit("")), "\n"), lambda line: F.btrim(line, F.lit(WHITE_SPACE)) != "").alias("_lines"))
    hashed = read.selectExpr(
        *[f"`{c}`" for c in others], "size(_words) as n_words", "transform(_words, w -> xxhash64(w)) as _span1",
        "length(array_join(_words, '')) as word_chars", "size(split(_text, '[#*$%&|<>]')) - 1 as n_symbols",
        "size(_lines) as n_lines", "size(_lines) - size(array_distinct(_lines)) as n_dup_lines",
        "size(split(_text, '[A-ZÀ-ÖØ-Þ]')) - 1 as n_capitals", "size(split(_text, '!')) - 1 as n_exclamations")
    # Hashes of 2, 4 and 8 words, each from two neighbours half as long.
    size = 1
    while size < WINDOW:
        left = f"greatest(size(_span{size}) - {size}, 0)"
        hashed = hashed.withColumn(f"_span{2 * size}", F.expr(
            f"zip_with(slice(_span{size}, 1, {left}), slice(_span{size}, {size + 1}, {left}), (a, b) -> xxhash64(a, b))")).drop(f"_span{size}")
        size *= 2
    windows = hashed.withColumnRenamed(f"_span{WINDOW}", "_windows")
    return windows.withColumn("n_repeat_words", F.expr(
        f"case when size(array_distinct(_windows)) < size(_windows) then {_REPEATED} else 0 end")).drop("_windows")


def estimate_accuracies(patterns: Sequence[tuple[Sequence[int], int]], rounds: int = 50) -> tuple[float, list[list[float]]]:
    """How much each rule's votes say, by expectation-maximisation over counted vote patterns.

    A pattern is one vote per rule (1 good, -1 bad, 0 none) and the number of
    documents with it.  Returns the log-odds of a good document before any vote,
    and for each rule those that its good vote, its bad vote and its abstention add.
    """
    n_rules = len(patterns[0][0]) if patterns else len(RULES)
    good, bad, share = [list(GOOD_VOTES)] * n_rules, [list(BAD_VOTES)] * n_rules, GOOD_SHARE
    slot = {1: 0, -1: 1, 0: 2}
    total = sum(n for _, n in patterns)
    belief = BELIEF * total or 1.0

    def odds() -> tuple[float, list[list[float]]]:
        return math.log(share / (1 - share)), [[math.log(g / b) for g, b in zip(*rule)] for rule in zip(good, bad)]

    for _ in range(rounds):
        base, adds = odds()
        counts = [[[belief * p for p in prior] for _ in range(n_rules)] for prior in (GOOD_VOTES, BAD_VOTES)]
        n_good = belief * GOOD_SHARE
        for votes, n in patterns:
            chance = 1 / (1 + math.exp(-max(-500, min(500, base + sum(a[slot[v]] for a, v in zip(adds, votes))))))
            n_good += n * chance
            for rule, vote in enumerate(votes):
                counts[0][rule][slot[vote]] += n * chance
                counts[1][rule][slot[vote]] += n * (1 - chance)
        good, bad = ([[c / sum(rule) for c in rule] for rule in side] for side in counts)
        share = n_good / (total + belief)
    return odds()


def judge_quality(docs: DataFrame, rules: Sequence[tuple[str, str, str]] = RULES) -> DataFrame:
    """``quality``, the chance that a document is good, beside the statistics and other columns of ``docs``.

    Rules vote on every document.  What a vote is worth is mostly a fixed belief,
    so one bad vote can outweigh good ones from all other rules.  How the rules
    agree over the whole table counts for a fifth, without labels: the table is
    reduced to counts of vote patterns (at most 3 to the number of rules).  A
    text without words gets the quality that its votes give, like any other.
    """
    votes = F.array(*[F.expr(f"case when {bad} then -1 when {good} then 1 else 0 end") for _, good, bad in rules])
    voted = stage(with_statistics(docs).withColumn("votes", votes), "quality-votes")
    patterns = [(r.votes, r["count"]) for r in voted.groupBy("votes").count().collect()]
    base, adds = estimate_accuracies(patterns)
    odds = " + ".join([repr(base)] + [f"case votes[{i}] when 1 then {a[0]!r} when -1 then {a[1]!r} else {a[2]!r} end" for i, a in enumerate(adds)])
    return voted.withColumn("quality", F.expr(f"1 / (1 + exp(-({odds})))"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Statistics of all documents, whether they fail the base limits, and whether they are kept."""
    judged = judge_quality(documents(spark, data_dir, "doc_id", "text"))
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    counts = [F.col(c).cast("long").alias(c) for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")]
    return judged.select("doc_id", *counts, failed.alias("base_failed"), (~failed & (F.col("quality") >= 0.5)).alias("kept"), "quality")
