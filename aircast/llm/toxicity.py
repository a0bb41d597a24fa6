"""Toxicity scores from gradient-boosted trees over dense text features."""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StructField, StructType

from aircast.llm.corpus import documents, stage, text_slices
from aircast.session import ensure_package_on_executors
from aircast.sources.tables import read_table

# Words of direct address in English, German, French and Spanish.
SECOND_PERSON = frozenset("you your yours yourself u ur du dich dir dein deine ihr euch tu toi te ton ta tes vous votre vos "
                          "tú ti tus usted ustedes vosotros".split())

# Labelled documents that the lexicon and the trees are fitted on, at most.
MOST_LABELLED = 20_000

# Lengths of word beginnings that can enter the lexicon besides whole words.
STEMS = (3, 4, 5)

_WORD = re.compile(r"[^\W\d_]+")
_CAPITALS = re.compile(r"[A-ZÀ-ÖØ-Þ]")
# Digits or marks inside a word.
_OBFUSCATED = re.compile(r"(?<=[^\W\d_])[0-9@$*!]+(?=[^\W\d_])")

# A name that the columns of documents don't have.
SCORE = "_toxicity_score"

FEATURES = ("lexicon_density", "lexicon_distinct", "lexicon_strongest", "lexicon_weight", "near_second_person",
            "second_person", "capitals", "strong_marks", "symbols", "obfuscated", "single_letters", "length")


def _terms(word: str) -> list[str]:
    return [word] + [word[:n] + "*" for n in STEMS if len(word) >= n]


class Lexicon:
    """Weights of words, and of word beginnings marked with ``*``."""

    def __init__(self, weights: dict[str, float]):
        self.weights = weights
        self._words = frozenset(t for t in weights if t[-1] != "*")
        self._stems = {n: frozenset(t[:-1] for t in weights if t[-1] == "*" and len(t) == n + 1) for n in STEMS}

    def hits(self, words: set[str]) -> dict[str, float]:
        """The words with an entry and their largest weight."""
        found = words & self._words
        for n, stems in self._stems.items():
            if stems and not stems.isdisjoint({w[:n] for w in words}):
                found |= {w for w in words if w[:n] in stems}
        return {w: max(self.weights.get(t, 0.0) for t in _terms(w)) for w in found}


def text_features(text: str, lexicon: Lexicon) -> list[float]:
    """Dense features of one whole text, in the order of ``FEATURES``; all 0 for a text without words."""
    words = _WORD.findall(text.lower())
    if not words:
        return [0.0] * len(FEATURES)
    hits = lexicon.hits(set(words))
    near = found = 0
    weight = 0.0
    if hits:
        last_address = last_hit = -10
        for i, word in enumerate(words):
            if word in hits:
                found += 1
                weight += hits[word]
                near += i - last_address <= 5
                last_hit = i
            elif word in SECOND_PERSON:
                near += i - last_hit <= 5
                last_address = i
    n, chars = len(words), len(text)
    return [100 * found / n, float(len(hits)), max(hits.values(), default=0.0), 100 * weight / n, 100 * near / n,
            100 * sum(map(SECOND_PERSON.__contains__, words)) / n, len(_CAPITALS.findall(text)) / chars,
            sum(map(text.count, "!?")) / chars, sum(map(text.count, "#*$%&@|<>")) / chars,
            100 * len(_OBFUSCATED.findall(text)) / n, 100 * list(map(len, words)).count(1) / n, math.log(n)]


def with_features(docs: DataFrame, lexicon: dict[str, float], keep_text: bool = False, name: str = "features") -> DataFrame:
    """The columns of ``docs``, without the text unless asked for, and its features as an array of doubles."""
    ensure_package_on_executors(docs.sparkSession)
    others = [f for f in docs.schema.fields if f.name != "text" or keep_text]
    schema = StructType([*others, StructField(name, ArrayType(DoubleType()))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        terms = Lexicon(lexicon)
        for batch in text_slices(batches, keep_null=True):
            values = np.array([text_features(t or "", terms) for t in batch.column("text").to_pylist()])
            ends = pa.array(np.arange(len(values) + 1, dtype=np.int32) * len(FEATURES))
            yield pa.RecordBatch.from_arrays(
                [batch.column(f.name) for f in others] + [pa.ListArray.from_arrays(ends, pa.array(values.ravel()))],
                names=[*(f.name for f in others), name])

    return docs.mapInArrow(run, schema)


def mine_lexicons(labelled: DataFrame, fewest: int = 3) -> list[dict[str, float]]:
    """Terms of ``labelled(text, toxic, half)`` that mark toxic texts, with their log-odds.

    Three lexicons: of the texts with ``half`` 0, of those with ``half`` 1, and
    of all.  A term is a word or a word's beginning.  It must occur in
    ``fewest`` toxic texts and be ten times as frequent there.
    """
    ensure_package_on_executors(labelled.sparkSession)
    kinds = [f"{kind}_{half}" for half in (0, 1) for kind in ("clean", "toxic")]

    def terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            counts: dict[str, list[int]] = {}
            for row in batch.to_pylist():
                kind = 2 * row["half"] + row["toxic"]
                for term in {t for w in set(_WORD.findall(row["text"].lower())) for t in _terms(w)}:
                    counts.setdefault(term, [0] * 4)[kind] += 1
            yield pa.RecordBatch.from_arrays(
                [pa.array(counts, pa.string())] + [pa.array([c[i] for c in counts.values()], pa.int64()) for i in range(4)],
                names=["term", *kinds])

    totals = {(r.half, r.toxic): r["count"] for r in labelled.groupBy("half", "toxic").count().collect()}
    counted = stage(labelled.select("text", F.col("toxic").cast("int"), F.col("half").cast("int"))
                    .mapInArrow(terms, ", ".join(["term string", *(f"{k} long" for k in kinds)]))
                    .groupBy("term").agg(*[F.sum(k).alias(k) for k in kinds])
                    .where(F.col("toxic_0") + F.col("toxic_1") >= fewest), "term-counts")
    lexicons = []
    for halves in ((0,), (1,), (0, 1)):
        clean, toxic = (sum(F.col(f"{kind}_{h}") for h in halves) for kind in ("clean", "toxic"))
        n_clean, n_toxic = (sum(totals.get((h, y), 0) for h in halves) for y in (0, 1))
        odds = F.log(((toxic + 0.5) / (n_toxic + 1)) / ((clean + 0.5) / (n_clean + 1)))
        strong = counted.select("term", odds.alias("odds"), toxic.alias("n")).where((F.col("n") >= fewest) & (F.col("odds") >= math.log(10)))
        lexicons.append({r.term: r.odds for r in strong.collect()})
    return lexicons


@dataclass
class ToxicityModel:
    """A fitted scorer: lexicon, trees, and the calibration curve from raw to calibrated scores."""

    lexicon: dict[str, float]
    trees: GBTClassificationModel | None
    raw: list[float]
    calibrated: list[float]

    def score(self, docs: DataFrame, keep_text: bool = False, name: str = "score") -> DataFrame:
        """Add ``name``, the score (0 to 1), in place of ``text`` or beside it; a null text counts as empty."""
        scored = with_features(docs, self.lexicon, keep_text, name)
        if self.trees is None:
            return scored.withColumn(name, F.lit(self.calibrated[0]))
        return _raw_score(self.trees, scored, name).withColumn(name, _interpolate(F.col(name), self.raw, self.calibrated))


def _raw_score(trees: GBTClassificationModel, scored: DataFrame, name: str) -> DataFrame:
    """``scored`` with the trees' probability in ``name``, where the features were.

    The other columns travel in one struct, so that none can clash with those of
    the trees.
    """
    others = [c for c in scored.columns if c != name]
    packed = scored.select(F.struct(*[F.col(f"`{c}`") for c in others]).alias("row"), array_to_vector(F.col(name)).alias("features"))
    return trees.transform(packed).select(*[F.col("row").getField(c).alias(c) for c in others], vector_to_array("probability")[1].alias(name))


def _interpolate(x: Column, at: list[float], values: list[float]) -> Column:
    """Piecewise linear curve through the points, flat beyond its ends."""
    curve = F.lit(values[-1])
    for i in range(len(at) - 1, 0, -1):
        slope = (values[i] - values[i - 1]) / (at[i] - at[i - 1])
        curve = F.when(x < at[i], F.lit(values[i - 1]) + (x - at[i - 1]) * slope).otherwise(curve)
    return F.when(x <= at[0], F.lit(values[0])).otherwise(curve)


def fit_toxicity(docs: DataFrame, labels: DataFrame, most: int = MOST_LABELLED) -> ToxicityModel:
    """Fit a scorer on the documents that ``labels(doc_id, toxic)`` covers.

    Uses at most ``most`` labelled documents, chosen by a hash of their id, so
    that their ids fit in memory anywhere.  The lexicon comes from all of them,
    but the trees see each half of the texts through the other half's lexicon.
    A fifth calibrates the scores by isotonic regression.  With labels of one
    kind only, or none, every text gets the share of toxic labels (0 without
    labels).
    """
    chosen = (labels.where("doc_id is not null and toxic is not null")
              .groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
              .withColumn("turn", F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30))).orderBy("turn", "doc_id").limit(most))
    known = stage(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id"), "labelled-texts")
    known = known.withColumns({"half": F.pmod("turn", F.lit(2)), "part": F.pmod(F.floor(F.col("turn") / 2), F.lit(5))})
    totals = {r.toxic: r["count"] for r in known.groupBy("toxic").count().collect()}
    base = totals.get(1, 0) / max(1, sum(totals.values()))
    if len(totals) < 2:
        return ToxicityModel({}, None, [0.0], [base])
    *halves, lexicon = mine_lexicons(known)
    seen = [with_features(known.where(F.col("half") == h).select("part", "toxic", "text"), halves[1 - h]) for h in (0, 1)]
    rows = stage(seen[0].unionByName(seen[1]), "labelled-features")
    rows = rows.withColumn("features", array_to_vector("features")).withColumn("weight", F.when(F.col("toxic") == 1, 3.0).otherwise(1.0))
    trees = GBTClassifier(labelCol="toxic", weightCol="weight", maxDepth=3, maxIter=20, stepSize=0.3, subsamplingRate=0.8, seed=7)
    model = trees.fit(rows.where("part <> 4").coalesce(4))
    held = _raw_score(model, rows.where("part = 4").select("toxic", vector_to_array("features").alias("raw")), "raw")
    curve = IsotonicRegression(labelCol="toxic", featuresCol="raw").fit(held.withColumn("toxic", F.col("toxic").cast("double")))
    at, values = list(curve.boundaries), list(curve.predictions)
    # Equal neighbouring points leave no slope to compute.
    points = sorted({round(a, 9): v for a, v in zip(at, values)}.items()) or [(0.0, base)]
    return ToxicityModel(lexicon, model, [a for a, _ in points], [v for _, v in points])


def _held_out(doc_id: Column) -> Column:
    """The fifth of all ids whose labels are never learned from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learned from four fifths of the labels."""
    docs = documents(spark, data_dir, "doc_id", "text")
    labels = read_table(spark, data_dir, "labels").where(~_held_out(F.col("doc_id")))
    scores = fit_toxicity(docs, labels).score(docs)
    return scores.select("doc_id", _held_out(F.col("doc_id")).alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))


def drop_toxic(docs: DataFrame, labels: DataFrame, limit: float = 0.5) -> DataFrame:
    """The rows of ``docs`` whose score is below ``limit``, with all their columns as they are."""
    scored = fit_toxicity(docs, labels).score(docs, keep_text=True, name=SCORE)
    return scored.where(F.col(SCORE) < limit).select(*[F.col(f"`{c}`") for c in docs.columns])
