"""Documents linked by the Jaccard similarity of their word n-grams.

All n-grams have one global order, that of their 64-bit hashes.  The order is
cut into fragments, and documents are compared fragment by fragment:

1. **Sets.**  Each text becomes its sorted set of n-gram hashes.  Texts with
   equal sets are one node.
2. **Candidates.**  Two sets above the threshold differ in at most d n-grams,
   d depending on the smaller one's size.  These fall on fragments at random, so
   among enough fragments one holds none of them and agrees completely: among
   d + 1 for certain, among fewer with a chance of missing below ``MISS``, which
   is less than that of two equal hashes.  Each node is listed under the
   fingerprints of so many fragments (a few more, so that empty ones need no
   listing), and nodes listed together are candidates.
3. **Overlaps.**  For candidates, the overlap is counted in each fragment
   separately and summed per pair.

Nodes listed together are compared in rounds, so that a large group of near
copies is one component before all its pairs would be compared.  In a round, each
node is compared with one node, the hub, of its list's largest component: at first
with the node that has most in common with others, as an original has among its
edited copies, then with one drawn by lot.  A hub has then met all others of its
list and leaves it.  Two more rounds do the rest: each node is compared with one
node of every other component in the list, and then with the other nodes of other
components in the list.  No round repeats a comparison.
Pairs whose sizes, or whose 512-bit parity sketches (each differing n-gram
changes one bit), rule the threshold out are dropped before counting.  The sketch
of a large set holds the first part of the order only, and its limit leaves room
for chance, again up to ``MISS``.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from aircast.llm.components import connected_components
from aircast.llm.corpus import WHITE_SPACE, documents, sized_ids, stage, text_slices
from aircast.session import ensure_package_on_executors

U = np.uint64
_STEP, _MIX_A, _MIX_B = U(0x9E3779B97F4A7C15), U(0xBF58476D1CE4E5B9), U(0x94D049BB133111EB)

# Fragments in which overlaps are counted.
COUNT_BITS = 2

# Rounds that compare each node with one other of its list.
HUB_ROUNDS = 2

# 64-bit columns of a set's parity sketch.
PARITY = [f"parity_{i}" for i in range(8)]

# Sets above the first size are sketched by about the second number of n-grams.
SKETCHED_WHOLE, SKETCHED_PART = 700, 256

# Chance to overlook a pair at the threshold, for each of the two filters.
MISS = 1e-12

# Sizes of sets that are listed together: each band's upper end over its lower end.
BAND_GROWTH = 1.5


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> U(30))) * _MIX_A
    x = (x ^ (x >> U(27))) * _MIX_B
    return x ^ (x >> U(31))


def _byte_values() -> np.ndarray:
    """A fixed random number per byte, the same for A-Z and a-z, 0 for white space."""
    values = _mix(np.arange(1, 257, dtype=U) * _STEP)
    values[65:91] = values[97:123]
    values[[ord(c) for c in WHITE_SPACE]] = 0
    return values


_BYTES = _byte_values()


@lru_cache(maxsize=4)
def _powers(length: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd number modulo 2^64 and their inverses."""
    up, down = np.full(length, _STEP), np.full(length, U(pow(int(_STEP), -1, 1 << 64)))
    up[0] = down[0] = 1
    return np.cumprod(up), np.cumprod(down)


def word_hashes(text: np.ndarray) -> np.ndarray:
    """64-bit hashes of the words in UTF-8 bytes, in order; A-Z count as a-z.

    A word's polynomial is the difference of two running sums, shifted back to
    the start of the text.
    """
    values = _BYTES[text]
    inside = np.concatenate(([False], values != 0, [False]))
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, ends = edges[::2], edges[1::2]
    up, down = _powers(max(1 << 16, 1 << int(len(text)).bit_length()))
    sums = np.concatenate((np.zeros(1, U), np.cumsum(values * up[:len(text)])))
    return _mix((sums[ends] - sums[starts]) * down[starts] + (ends - starts).astype(U))


def shingle_set(text: np.ndarray, width: int) -> np.ndarray:
    """Sorted distinct hashes of ``width`` consecutive words; of all words if there are fewer."""
    hashes = word_hashes(text)
    if not len(hashes):
        return hashes
    grams = hashes[:max(1, len(hashes) - width + 1)].copy()
    for i in range(1, min(width, len(hashes))):
        grams = _mix(grams * _STEP + hashes[i:i + len(grams)])
    return np.unique(grams + U(min(width, len(hashes))))


@dataclass(frozen=True)
class Listing:
    """Which fragments a set of a given size is listed under, for a threshold in percent."""

    percent: int

    def differences(self, size: int) -> int:
        """The most n-grams in which a set can differ from one at least as large above the threshold."""
        return size * (100 - self.percent) // self.percent

    def band(self, size: int) -> int:
        return int(np.log(size) / np.log(BAND_GROWTH) + 1e-9)

    def bands(self, size: int) -> list[int]:
        """The set's own band, and the next one if a larger set there can link with it."""
        band = self.band(size)
        return [band] + [band + 1] * (self.band(-(-100 * size // self.percent)) > band)

    def keys(self, grams: np.ndarray, band: int) -> np.ndarray:
        """Fingerprints of the fragments that the set is listed under in a band."""
        differences = self.differences(len(grams))
        if not differences:  # only equal sets link
            return np.zeros(0, U)
        count = _fragment_count(self.differences(int(BAND_GROWTH ** (band + 1)) + 1))
        spare = 1 + min(count, 256) // 64
        cuts = np.searchsorted(grams, _fragment_starts(count + spare)[:_enough(count + spare, differences) + spare + 1])
        mixed = np.concatenate((np.zeros(1, U), np.cumsum(_mix(grams[:cuts[-1]]))))
        sums = mixed[cuts[1:]] - mixed[cuts[:-1]]
        full = cuts[1:] > cuts[:-1]
        listed = full if np.count_nonzero(~full) <= spare else slice(None)
        return _mix(sums + (np.arange(len(sums), dtype=U) + U(band << 32)) * _STEP)[listed]

    def sketch(self, grams: np.ndarray, band: int) -> tuple[np.ndarray, int]:
        """Parity sketch for comparing within a band, and the most bits in which a linked larger set's differs."""
        top, differences = BAND_GROWTH ** (band + 1), self.differences(len(grams))
        if top <= SKETCHED_WHOLE:
            return _parity(grams), differences
        share = SKETCHED_PART / top
        mean, room = differences * share, -math.log(MISS)  # Bernstein's bound for the sum of independent draws
        return (_parity(grams[:np.searchsorted(grams, U(int(share * 2.0 ** 64)))]),
                int(mean + room / 3 + math.sqrt(room * room / 9 + 2 * room * mean)) + 1)


@lru_cache(maxsize=1 << 16)
def _enough(count: int, differences: int) -> int:
    """How many of ``count`` equal fragments to list so that one holds none of ``differences`` n-grams.

    Whether fragments are hit is negatively associated, so the chance that all
    listed ones are hit is at most the product of their chances.
    """
    hit = 1 - (1 - 1 / count) ** differences
    return differences + 1 if hit in (0, 1) else min(differences + 1, math.ceil(math.log(MISS) / math.log(hit)))


@lru_cache(maxsize=4096)
def _fragment_count(differences: int) -> int:
    """The fewest fragments, of two differing n-grams on average at most, of which one surely agrees."""
    return next(n for n in itertools.count(differences // 2 + 1) if _enough(n, differences) <= n)


@lru_cache(maxsize=4096)
def _fragment_starts(count: int) -> np.ndarray:
    """Ends of ``count`` equal fragments of the order of hashes, the first start included."""
    return np.array([(i << 64) // count for i in range(count)] + [(1 << 64) - 1], dtype=U)


def _parity(grams: np.ndarray) -> np.ndarray:
    """Bits that are each the parity of the n-grams that fall on it, as 64-bit numbers."""
    size = 64 * len(PARITY)
    odd = np.bincount((grams & U(size - 1)).astype(np.int64), minlength=size) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


SKETCH = ["band", "most_bits", *PARITY]
NODES = f"doc_id long, n_shingles int, node long, own boolean, band int, most_bits int, {' long, '.join(PARITY)} long, keys array<long>"
FRAGMENTS = "node long, fragment int, grams array<long>"


def _node_id(grams: np.ndarray) -> int:
    return int(np.bitwise_xor.reduce(_mix(grams ^ _STEP) + U(len(grams))).view(np.int64)) if len(grams) else 0


def _bytes_of(texts: pa.Array) -> Iterator[np.ndarray]:
    """The UTF-8 bytes of each text."""
    texts = texts.cast(pa.large_string())
    _, offsets, data = texts.buffers()
    ends = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    raw = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    return (raw[a:b] for a, b in zip(ends[:-1], ends[1:]))


def _lists(parts: list[np.ndarray]) -> pa.Array:
    ends = np.cumsum([0] + [len(p) for p in parts]).astype(np.int32)
    values = np.concatenate(parts).view(np.int64) if parts else np.zeros(0, np.int64)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(values))


def _nodes(docs: DataFrame, width: int, percent: int) -> DataFrame:
    """Each document's set: size, node id, and per band (``own`` marks the set's own) its sketch and keys."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        listing = Listing(percent)
        for batch in text_slices(batches):
            rows, sketches, keys = [], [], []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), _bytes_of(batch.column("text"))):
                grams = shingle_set(text, width)
                node = _node_id(grams)
                for i, band in enumerate(listing.bands(len(grams)) if len(grams) else [0]):
                    sketch, most = listing.sketch(grams, band)
                    rows.append((doc_id, len(grams), node, i == 0, band, most))
                    sketches.append(sketch)
                    keys.append(listing.keys(grams, band))
            kinds = [pa.int64(), pa.int32(), pa.int64(), pa.bool_(), pa.int32(), pa.int32()]
            yield pa.RecordBatch.from_arrays(
                [*(pa.array(c, t) for c, t in zip(zip(*rows), kinds)), *(pa.array(c) for c in np.array(sketches).T), _lists(keys)],
                names=["doc_id", "n_shingles", "node", "own", *SKETCH, "keys"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, NODES)


def _fragments(docs: DataFrame, width: int) -> DataFrame:
    """The n-grams of each text of ``docs``, one row per fragment of the global order."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            nodes, numbers, parts = [], [], []
            for text in _bytes_of(batch.column("text")):
                grams = shingle_set(text, width)
                cuts = np.searchsorted(grams, _fragment_starts(1 << COUNT_BITS))
                cuts[-1] = len(grams)
                for i, (a, b) in enumerate(zip(cuts[:-1], cuts[1:])):
                    if b > a:
                        nodes.append(_node_id(grams))
                        numbers.append(i)
                        parts.append(grams[a:b])
            yield pa.RecordBatch.from_arrays([pa.array(nodes, pa.int64()), pa.array(numbers, pa.int32()), _lists(parts)],
                                             names=["node", "fragment", "grams"])

    return docs.select("text").mapInArrow(run, FRAGMENTS)


def _possible(percent: int):
    """Whether sizes and parity sketches of nodes ``a`` and ``b`` allow a link."""
    small, large = F.least("a.n_shingles", "b.n_shingles"), F.greatest("a.n_shingles", "b.n_shingles")
    bits = sum(F.bit_count(F.col(f"a.{p}").bitwiseXOR(F.col(f"b.{p}"))) for p in PARITY)
    return (100 * small >= percent * large) & (bits <= F.least("a.most_bits", "b.most_bits"))


def _ordered_pairs(joined: DataFrame) -> DataFrame:
    """Each pair of nodes ``a`` and ``b`` once, the smaller node first, with their sizes."""
    low, high = F.struct("a.node", "a.n_shingles"), F.struct("b.node", "b.n_shingles")
    return joined.select(F.least(low, high).alias("low"), F.greatest(low, high).alias("high")).select(
        F.col("low.node").alias("a"), F.col("high.node").alias("b"), F.col("low.n_shingles").alias("n_a"), F.col("high.n_shingles").alias("n_b")).distinct()


def _with_roots(lists: DataFrame, parts: DataFrame | None) -> DataFrame:
    if parts is None:
        return lists.withColumn("root", F.col("node"))
    return lists.join(parts, "node", "left").withColumn("root", F.coalesce("root", "node"))


def _with_hubs(lists: DataFrame, parts: DataFrame | None, by_lot: bool) -> DataFrame:
    """The rows of lists with several components, with their ``root`` and their list's ``hub`` and its ``hub_root``."""
    labelled = _with_roots(lists, parts)
    rank = F.xxhash64("key", "node") if by_lot else F.col("shared")
    groups = labelled.groupBy("key", "root").agg(F.count("*").alias("n"), F.max(F.struct(rank.alias("rank"), "node")).alias("top"))
    hubs = groups.groupBy("key").agg(F.max(F.struct("n", "top", "root")).alias("first"), F.count("*").alias("roots")).where("roots > 1")
    return labelled.join(hubs.select("key", F.col("first.top.node").alias("hub"), F.col("first.root").alias("hub_root")), "key")


def _overlapping(pairs: DataFrame, fragments: DataFrame, percent: int) -> DataFrame:
    """The pairs ``(a, b, n_a, n_b)`` above the threshold, by overlaps counted per fragment."""
    left = fragments.select(F.col("node").alias("a"), "fragment", F.col("grams").alias("grams_a"))
    right = fragments.select(F.col("node").alias("b"), "fragment", F.col("grams").alias("grams_b"))
    shared = (pairs.join(left, "a").join(right, ["b", "fragment"])
              .groupBy("a", "b", "n_a", "n_b").agg(F.sum(F.size(F.array_intersect("grams_a", "grams_b"))).alias("both")))
    return shared.where(100 * F.col("both") >= percent * (F.col("n_a") + F.col("n_b") - F.col("both"))).select("a", "b")


def _with_nodes(docs: DataFrame, width: int) -> DataFrame:
    """``docs`` with the id of each text's n-gram set in ``_node``."""
    ensure_package_on_executors(docs.sparkSession)
    others = docs.columns

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "_read"):
            nodes = pa.array([_node_id(shingle_set(text, width)) for text in _bytes_of(batch.column("_read"))], pa.int64())
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in others), nodes], names=[*others, "_node"])

    return docs.withColumn("_read", F.col("text")).mapInArrow(run, StructType([*docs.schema.fields, StructField("_node", LongType())]))


def link_documents(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Groups of documents linked by n-gram similarity.

    Two documents link when their sets of ``width``-word n-grams (A-Z read as
    a-z) have a Jaccard similarity of at least ``percent`` / 100.  Returns, per row of
    ``docs(doc_id, text)``: ``doc_id``, ``n_shingles`` and ``component_id``, the
    smallest ``doc_id`` reachable by links.  A text of fewer words is one
    n-gram; a null, empty or blank text has none and links with nothing.  Rows
    with equal ids are separate documents.  A component of null ids only has a
    null ``component_id``.
    """
    return _linked(docs, width, percent).drop("node")


def _linked(docs: DataFrame, width: int, percent: int) -> DataFrame:
    """What ``link_documents`` returns, and the ``node`` of each row."""
    ensure_package_on_executors(docs.sparkSession)
    rows = stage(_nodes(docs, width, percent), "shingle-nodes")
    sets = rows.where("own")
    classes = stage(sets.where("n_shingles > 0").groupBy("node").agg(F.min("doc_id").alias("first_id")), "shingle-classes")

    listed = rows.where(F.size("keys") > 0).drop("doc_id", "own").dropDuplicates(["node", "band"])
    lists = stage(listed.select("node", "band", F.explode("keys").alias("key"))
                  .withColumn("shared", F.count("*").over(Window.partitionBy("key"))).where("shared > 1"), "shingle-lists")
    shared = lists.groupBy("node", "band").agg(F.sum("shared").alias("shared"))
    sketches = stage(listed.drop("keys").join(shared, ["node", "band"]), "shingle-sketches")
    lists = lists.drop("shared").join(shared, ["node", "band"])

    own = docs.select(F.col("doc_id").cast("long"), "text").alias("d")

    def compared(pairs: DataFrame) -> DataFrame:
        nodes = pairs.select(F.col("a").alias("node")).union(pairs.select("b")).distinct()
        ids = sized_ids(classes.join(nodes, "node", "left_semi").select(F.col("first_id").alias("doc_id")).distinct())
        texts = own.join(ids.alias("i"), F.col("d.doc_id").eqNullSafe(F.col("i.doc_id")), "left_semi")
        fragments = stage(_fragments(texts, width).dropDuplicates(["node", "fragment"]), "shingle-fragments")
        return _overlapping(pairs, fragments, percent)

    def joined(parts: DataFrame | None, pairs: DataFrame) -> DataFrame:
        links = compared(pairs)
        return connected_components(links if parts is None else parts.select(F.col("node").alias("a"), F.col("root").alias("b")).unionByName(links))

    parts = seen = None
    for number in range(HUB_ROUNDS):
        lists = stage(_with_hubs(lists, parts, by_lot=number > 0), "shingle-hubs")
        met = lists.where("root <> hub_root").select("node", "hub", "band").distinct()
        pairs = _ordered_pairs(
            met.join(sketches, ["node", "band"]).alias("a").join(
                sketches.alias("b"), (F.col("a.hub") == F.col("b.node")) & (F.col("a.band") == F.col("b.band")) & _possible(percent)))
        pairs = stage(pairs if seen is None else pairs.join(seen, ["a", "b"], "left_anti"), "shingle-pairs")
        lists = lists.where("node <> hub").select("node", "band", "key", "shared")
        seen = pairs if seen is None else seen.unionByName(pairs)
        if parts is None or not pairs.isEmpty():
            parts = joined(parts, pairs)

    first = Window.partitionBy("key", "root").orderBy("node")
    before = F.lag("key").over(Window.partitionBy("node", "band").orderBy("key"))
    for every_node in (False, True):
        labelled = _with_roots(lists.select("node", "band", "key"), parts)
        mixed = labelled.groupBy("key").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low < high").select("key")
        labelled = stage(labelled.join(mixed, "key", "left_semi").withColumns({"turn": F.row_number().over(first), "before": before})
                         .join(sketches.drop("shared"), ["node", "band"]), "shingle-mixed")
        # Nodes that also share the list before this one, in the order of keys, meet there.
        apart = (F.col("a.key") == F.col("b.key")) & (F.col("a.root") != F.col("b.root")) & F.coalesce(F.col("a.before") != F.col("b.before"), F.lit(True))
        if every_node:
            pairs = labelled.alias("a").join(labelled.alias("b"), apart & (F.col("a.node") < F.col("b.node")) & _possible(percent))
        else:
            pairs = labelled.alias("a").join(labelled.where("turn = 1").alias("b"), apart & _possible(percent))
        pairs = stage(_ordered_pairs(pairs).join(seen, ["a", "b"], "left_anti"), "shingle-pairs")
        # The first nodes of all components have now met every node of the others in their list.
        lists = labelled.where("turn > 1")
        if pairs.isEmpty():
            continue
        seen = seen.unionByName(pairs)
        parts = joined(parts, pairs)

    roots = classes.join(parts, "node", "left").withColumn("root", F.coalesce("root", "node"))
    lowest = roots.groupBy("root").agg(F.min("first_id").alias("component_id"))
    found = roots.join(lowest, "root").select("node", "component_id")
    return sets.select("doc_id", "n_shingles", "node").join(found, "node", "left").select(
        "doc_id", "node", F.col("n_shingles").cast("long"),
        F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id"))


def one_per_group(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Keep one document of each group of near copies, the one with the smallest ``doc_id``.

    Keeps all columns.  Documents without words stay, and so do rows without an
    id.  Rows that share an id are judged one by one, each in the group of its
    own text; of those that also share the text, one stays.
    """
    groups = stage(_linked(docs, width, percent), "shingle-groups")
    gone = groups.where("doc_id <> component_id")
    repeated = sized_ids(groups.where("doc_id is not null").groupBy("doc_id").count().where("count > 1").select("doc_id"))
    once = docs.join(sized_ids(gone.select("doc_id").unionByName(repeated).distinct()), "doc_id", "left_anti")
    gone_again = sized_ids(gone.join(repeated, "doc_id", "left_semi").select("doc_id", F.col("node").alias("_node")).distinct())
    again = _with_nodes(docs.join(repeated, "doc_id", "left_semi").select(docs.columns), width).join(gone_again, ["doc_id", "_node"], "left_anti")
    return once.unionByName(again.select(docs.columns).dropDuplicates(["doc_id", "text"]))


def shingle_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of all documents whose three-word n-grams agree to 90 %."""
    return link_documents(documents(spark, data_dir), width=3, percent=90)
