"""Secrets in texts: candidate strings, sorted out by a random forest trained on labelled findings."""

from __future__ import annotations

import hashlib
import math
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aircast.llm.corpus import text_slices
from aircast.session import ensure_package_on_executors

# Strings that may be secrets: long runs of the characters keys are written in.
_CANDIDATE = re.compile(r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_-]{12,}={0,2}(?![A-Za-z0-9+/_=-])|(?<==)[A-Za-z0-9+/_-]{8,}={0,2}")

# After a word for a secret and "=" or ":", any value of so many characters may be one.
LEAST_VALUE = 8
_ASSIGNS = re.compile(r"[=:]")
_LEAD = re.compile(r"[=:>]+\s*[\"'`]?")
_UNBROKEN = re.compile(r"\S*")

# Where an unquoted value ends before the next blank: at the next setting, or at the quote around both.
_VALUE_END = re.compile(r"[&;,][\w.-]+[=:]|[\"'`][,;:)\]}>]")

# Words that tend to stand before secrets, and before lookalikes.
SECRET_WORDS = frozenset("api apikey auth bearer credential credentials key passwd password private pwd secret token".split())
_CUES = tuple(SECRET_WORDS)
HARMLESS_WORDS = frozenset("build checksum commit digest example hash id invoice md5 number order revision sha sha1 sha256 uuid version".split())

# Ordinary words that identifiers are made of.
DICTIONARY = frozenset("""account address admin article author backup banner build button category change check class client code config
content count country create data date default delete demo design detail document domain download edit email error event example
export file filter folder form format found function group handler header help here history home image import index info input item
language letter level link list local login manager map master media member menu message method model module month name network news
node number object option order output page panel parent parser password path photo plugin point policy post preview price print
process product profile project public query question read record release remote report request result review role root sample
schedule schema script search section select server service session setting sign site size sort source state static status store
string style summary support system table target task team template test text theme time title tool topic total type update upload
user utils value version video view web widget window word work world write your""".split())

# Pairs of letters that are frequent in European languages; random strings have few of them.
FREQUENT_PAIRS = frozenset("""ab ac ad ag ai al am an ar as at au av ba be bl br ca ce ch ci ck cl co ct da de di do du ea ec ed ee ei el em en
er es et eu fe fi fo ga ge gr ha he ho ht ia ic id ie if ig il im in io ir is it iv ke la le li ll lo ly ma me mi mo mp na nc nd ne ng ni no ns
nt ob oc of ol om on oo op or os ot ou ov ow pa pe pl po pr qu ra rd re ri rm ro rs rt ru sa sc se sh si so sp ss st su ta te th ti to tr ts tt
tu ty ue ul um un up ur us ut va ve vi wa we wh wi wo ye""".split())

_WORDS_INSIDE = re.compile(r"[A-Z]?[a-z]{3,}")
_WORD = re.compile(r"[A-Za-z][A-Za-z0-9]*")

# Characters of the text before a candidate in which neighbouring words are sought.
BEFORE = 60

FEATURES = ("length", "digits", "capitals", "transitions", "entropy", "dictionary", "path", "assigned", "quoted",
            "secret_word", "harmless_word", "hexadecimal", "marks", "word_like")


def _kind(c: str) -> int:
    return 0 if c.isdigit() else 1 if c.islower() else 2 if c.isupper() else 3


def candidate_features(text: str, start: int, end: int) -> list[float]:
    """What the forest sees of a candidate: its characters, dictionary coverage, path and neighbouring words."""
    own, before = text[start:end], text[max(0, start - BEFORE):start]
    n = len(own)
    kinds = [_kind(c) for c in own]
    counts = Counter(own)
    covered = sum(len(w) for w in _WORDS_INSIDE.findall(own) if w.lower() in DICTIONARY)
    pairs = [a + b for a, b in zip(own.lower(), own[1:].lower()) if a.isalpha() and b.isalpha()]
    near = [w for word in _WORD.findall(before)[-3:] for w in re.split(r"_|(?<=[a-z])(?=[A-Z])", word.lower())]
    return [math.log(n), kinds.count(0) / n, kinds.count(2) / n, sum(a != b for a, b in zip(kinds, kinds[1:])) / n,
            -sum(c / n * math.log2(c / n) for c in counts.values()), covered / n,
            float(own.count("/") + before.endswith(("/", ".")) + (text[end:end + 1] in ("/", "."))),
            float(before.rstrip(" \"'").endswith(("=", ":"))), float(before.endswith(("\"", "'"))),
            float(not SECRET_WORDS.isdisjoint(near)), float(not HARMLESS_WORDS.isdisjoint(near)),
            float(all(c in "0123456789abcdefABCDEF" for c in own)), kinds.count(3) / n,
            sum(pair in FREQUENT_PAIRS for pair in pairs) / max(1, len(pairs))]


def _assigned_values(text: str) -> Iterator[tuple[int, int]]:
    """Where values stand that a word for a secret announces, whatever characters they have."""
    starts = [_LEAD.match(text, m.start()).end() for m in _ASSIGNS.finditer(text)
              if text[max(0, m.start() - 20):m.start()].rstrip(" \t\"'`])").lower().endswith(_CUES)]
    for i, start in enumerate(starts):
        # A value ends before the next one in the same unbroken run, so long runs are read once.
        following = next((s for s in starts[i + 1:i + 1 + LEAST_VALUE] if s >= start + 2 * LEAST_VALUE), len(text))
        end = _UNBROKEN.match(text, start, following).end()
        if (quote := text[start - 1]) in "\"'`":
            closing = text.find(quote, start, end)
            end = end if closing < 0 else closing
        else:
            cut = _VALUE_END.search(text, start + LEAST_VALUE, end)
            end = cut.start() if cut else end
            while end > start + LEAST_VALUE and text[end - 1] in ".,;:)]}>\"'`":
                end -= 1
        if end >= start + LEAST_VALUE:
            yield start, end


def find_candidates(text: str) -> list[tuple[int, int]]:
    """Where a text has strings that may be secrets: long ones that aren't plain numbers, and values after a word for a secret.

    A value can hold a shorter candidate, which is then listed too.
    """
    long = {m.span() for m in _CANDIDATE.finditer(text) if not m[0].replace("-", "").replace("_", "").isdigit()}
    return sorted(long.union(_assigned_values(text)))


FINDINGS = "start int, end int, sha256 string, features array<double>"


def with_candidates(docs: DataFrame) -> DataFrame:
    """One row per candidate of each text: ``start``, ``end`` (code points), ``sha256`` and ``features``, beside the
    other columns of ``docs``.  The candidate itself isn't copied.  A null text has none."""
    ensure_package_on_executors(docs.sparkSession)
    added = ("start", "end", "sha256", "features")
    others = [f for f in docs.schema.fields if f.name not in ("text", *added)]
    schema = ", ".join([f"`{f.name}` {f.dataType.simpleString()}" for f in others] + [FINDINGS])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            texts = batch.column("text").to_pylist()
            found = [(row, a, b) for row, text in enumerate(texts) for a, b in find_candidates(text)]
            rows = pa.array([row for row, *_ in found], pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch.column(f.name).take(rows) for f in others]
                + [pa.array([a for _, a, _ in found], pa.int32()), pa.array([b for *_, b in found], pa.int32()),
                   pa.array([hashlib.sha256(texts[r][a:b].encode()).hexdigest() for r, a, b in found], pa.string()),
                   pa.array([candidate_features(texts[r], a, b) for r, a, b in found], pa.list_(pa.float64()))],
                names=[*(f.name for f in others), *added])

    return docs.select(*[f.name for f in others], "text").mapInArrow(run, schema)


def fit_secret_forest(labelled: DataFrame, trees: int = 40, depth: int = 7) -> RandomForestClassificationModel | None:
    """Train on ``labelled(text, start, end, is_secret)``: findings that someone has judged, in their texts.

    ``start`` and ``end`` are code points; ``is_secret`` is 1 or 0.  Both labels must occur.
    Without any finding there is no forest.
    """
    if labelled.isEmpty():
        return None
    spans = with_candidates(labelled.select("text", F.col("start").alias("from"), F.col("end").alias("to"), F.col("is_secret").cast("double")))
    rows = spans.where("start < to and end > from").select("is_secret", array_to_vector("features").alias("features"))
    return RandomForestClassifier(labelCol="is_secret", numTrees=trees, maxDepth=depth, seed=7).fit(rows.coalesce(4))


def scan_secrets(docs: DataFrame, forest: RandomForestClassificationModel | None) -> DataFrame:
    """All candidates of ``docs(doc_id, text)`` with their ``score`` (0 to 1) and whether they are secrets (0.5 or more).

    Null and empty texts and empty tables have none; repeated rows are scanned
    each; other columns aren't read.  Without a forest every candidate counts as
    a secret, with score 1.
    """
    found = with_candidates(docs.select("doc_id", "text")).withColumn("features", array_to_vector("features"))
    if forest is None:
        return found.select("doc_id", "start", "end", "sha256", F.lit(1.0).alias("score"), F.lit(True).alias("is_secret"))
    scored = forest.transform(found).withColumn("score", vector_to_array("probability")[1])
    return scored.select("doc_id", "start", "end", "sha256", "score", (F.col("score") >= 0.5).alias("is_secret"))
