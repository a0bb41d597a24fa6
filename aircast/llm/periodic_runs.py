"""Stretches of a text whose words repeat with a fixed period, and texts without the repeats.

A run is a longest possible stretch of words in which words ``period`` apart are
equal, at least two periods long.  Periods are searched octave by octave
(1, 2-3, 4-7, ...).  Each octave lays overlapping tiles over the document, whose
size grows with the period, so a long document falls into many tiles for short
periods and few for long ones.

In a tile, boundaries stand one octave's shortest period apart, so that every run
holds one.  Z-values at a boundary tell how far the words around it agree with
those one period further on, to the right and to the left.  Where they agree over
a whole period, they are a fragment of a run.  Fragments are then brought together
by document and period, and those that touch are stitched.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aircast.llm.corpus import stage, text_slices
from aircast.session import ensure_package_on_executors

# Words of a document that make one tile for all octaves; tiles of longer
# documents hold this many, or eight periods if that is more.
TILE_WORDS = 1 << 15

FRAGMENTS = "doc_id long, text_hash long, period long, start long, stop long"
RUN = "struct<start:bigint,length:bigint,period:bigint>"


def tiles(n_words: int, tile_words: int = TILE_WORDS) -> Iterator[tuple[int, int, int, int]]:
    """Tiles of a document: first and last octave (the last excluded), first word and end.

    For periods below 2P, tiles overlap by 6P words, so that the surroundings of
    every boundary (2P before, 4P after) lie in a tile as a whole.
    """
    octaves = max(0, (n_words // 2).bit_length())
    if n_words <= tile_words:
        if octaves:
            yield 0, octaves, 0, n_words
        return
    shared = max(1, (tile_words // 8).bit_length())
    for low, high in [(0, min(shared, octaves)), *((k, k + 1) for k in range(shared, octaves))]:
        longest = 1 << (high - 1)
        core = max(tile_words, 8 * longest)
        for at in range(0, n_words, core):
            yield low, high, max(0, at - 2 * longest), min(n_words, at + core + 4 * longest)


def _block_names(codes: np.ndarray, levels: int) -> list[np.ndarray]:
    """For each level l, a number for every block of 2**l words, equal for equal blocks only."""
    names = [codes.astype(np.int64)]
    while len(names) < levels:
        last, step = names[-1], 1 << (len(names) - 1)
        if len(last) <= step:
            break
        _, both = np.unique(last[:-step] * (int(last.max()) + 1) + last[step:], return_inverse=True)
        names.append(both)
    return names


def _z_values(names: list[np.ndarray], at: np.ndarray, period: np.ndarray, back: bool) -> np.ndarray:
    """How many words from ``at`` on (or before it) equal those one period further on, below the largest block's double."""
    reach = np.zeros(len(at), np.int64)
    for level in range(len(names) - 1, -1, -1):
        size = 1 << level
        one = at - reach - size if back else at + reach
        other = one + period
        inside = np.flatnonzero((one >= 0) & (other < len(names[level])))
        same = inside[names[level][one[inside]] == names[level][other[inside]]]
        reach[same] += size
    return reach


def fragments(codes: np.ndarray, first: int, last: int) -> np.ndarray:
    """Rows (period, start, stop): words start..stop-1 equal those one period on, over a period at least.

    ``codes`` numbers the words of one or several tiles; a number that occurs
    once between two tiles keeps them apart.  Finds the periods of the octaves
    ``first`` to ``last - 1``.
    """
    names = _block_names(codes, last)
    found = [np.empty((0, 3), np.int64)]
    for octave in range(first, min(last, len(names))):
        shortest, half = 1 << octave, max(0, octave - 1)
        boundaries = np.arange(0, len(codes), shortest)
        blocks, size = names[half], 1 << half
        for period in _period_groups(shortest, len(boundaries)):
            at = np.repeat(boundaries, len(period))
            periods = np.tile(period, len(boundaries))
            # Agreement over a whole period covers half an octave's shortest period on one side.
            right = at + periods < len(blocks)
            right[right] = blocks[at[right]] == blocks[(at + periods)[right]]
            left = (at >= size) & (at - size + periods < len(blocks))
            left[left] = blocks[(at - size)[left]] == blocks[(at - size + periods)[left]]
            seen = right | left
            at, periods = at[seen], periods[seen]
            before, after = (_z_values(names[:octave + 1], at, periods, back) for back in (True, False))
            whole = before + after >= periods
            found.append(np.stack([periods, at - before, at + after], axis=1)[whole])
    return np.concatenate(found)


def _period_groups(shortest: int, boundaries: int) -> Iterator[np.ndarray]:
    """The periods of an octave in groups, so that few million pairs with boundaries are held at a time."""
    step = max(1, (1 << 21) // max(1, boundaries))
    for low in range(shortest, 2 * shortest, step):
        yield np.arange(low, min(low + step, 2 * shortest))


def _merged(owner: np.ndarray, found: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Stitch the fragments of one tile, and leave out those that a smaller period explains."""
    order = np.lexsort((found[:, 1], found[:, 0], owner))
    owner, (period, start, stop) = owner[order], found[order].T
    # Fragments of a period come by start and have ends in the same order, as all reach equally far.
    new = np.ones(len(owner), bool)
    new[1:] = (owner[1:] != owner[:-1]) | (period[1:] != period[:-1]) | (start[1:] > stop[:-1])
    first = np.flatnonzero(new)
    last = np.append(first[1:], len(owner)) - 1
    owner, period, start, stop = owner[first], period[first], start[first], stop[last]
    order = np.lexsort((period, stop + period, start, owner))
    owner, period, start, stop = owner[order], period[order], start[order], stop[order]
    least = np.ones(len(owner), bool)
    least[1:] = (owner[1:] != owner[:-1]) | (start[1:] != start[:-1]) | ((stop + period)[1:] != (stop + period)[:-1])
    return owner[least], np.stack([period, start, stop], axis=1)[least]


def _solve(texts: list[str], tile_words: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Fragments of all tiles of ``texts``: the text's place in the list, and rows (period, start, stop)."""
    words = [t.encode().split() for t in texts]
    flat = pa.array([w for ws in words for w in ws], pa.binary()).dictionary_encode()
    codes = flat.indices.to_numpy(zero_copy_only=False).astype(np.int64)
    first_word = np.concatenate([[0], np.cumsum([len(ws) for ws in words])])
    together = []
    for text, ws in enumerate(words):
        for low, high, start, stop in tiles(len(ws), tile_words):
            if len(ws) <= tile_words:
                together.append((high, text, start, stop))
            else:
                yield from _solve_tiles(codes, first_word, [(text, start, stop)], low, high)
    for high in sorted({t[0] for t in together}):
        yield from _solve_tiles(codes, first_word, [t[1:] for t in together if t[0] == high], 0, high)


def _solve_tiles(codes, first_word, parts, low, high) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Solve tiles of the same octaves in one go, kept apart by numbers that no word has."""
    top = int(codes.max()) + 1
    pieces, begins, at = [], [], 0
    for place, (text, start, stop) in enumerate(parts):
        begins.append(at)
        pieces += [codes[first_word[text] + start:first_word[text] + stop], np.array([top + place])]
        at += stop - start + 1
    found = fragments(np.concatenate(pieces), low, high)
    if len(found):
        tile = np.searchsorted(begins, found[:, 1], side="right") - 1
        tile, found = _merged(tile, found)
        shift = np.array([start for _, start, _ in parts]) - np.array(begins)
        found[:, 1:] += shift[tile][:, None]
        yield np.array([text for text, _, _ in parts])[tile], found


def tile_fragments(docs: DataFrame, tile_words: int = TILE_WORDS) -> DataFrame:
    """Fragments of runs in every tile of every text, by document and a hash of its text."""
    ensure_package_on_executors(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            for text, found in _solve(batch.column("text").to_pylist(), tile_words):
                places = pa.array(text)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").take(places), batch.column("text_hash").take(places), *(pa.array(c) for c in found.T)],
                    names=["doc_id", "text_hash", "period", "start", "stop"])

    return docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), _text_hash().alias("text_hash")).mapInArrow(run, FRAGMENTS)


def _text_hash():
    return F.xxhash64(F.coalesce("text", F.lit("")))


def find_runs(docs: DataFrame, fewest_words: int = 12, tile_words: int = TILE_WORDS) -> DataFrame:
    """All runs of at least ``fewest_words`` words in ``docs(doc_id, text)``.

    Returns ``doc_id``, ``text_hash`` and ``runs``: an array of (start, length,
    period) in words, by start and period, with the smallest period of each run.
    Documents without runs have no row.  Rows with the same id and text have one
    row; rows with the same id and different texts are told apart by the hash.
    """
    found = tile_fragments(docs, tile_words).distinct()
    order = Window.partitionBy("doc_id", "text_hash", "period").orderBy("start", "stop")
    new = F.col("start") > F.coalesce(F.max("stop").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(-1))
    stitched = (found.withColumn("new", new).withColumn("run", F.sum(F.col("new").cast("int")).over(order))
                .groupBy("doc_id", "text_hash", "period", "run").agg(F.min("start").alias("start"), F.max("stop").alias("stop")))
    runs = (stitched.withColumn("length", F.col("stop") - F.col("start") + F.col("period")).where(F.col("length") >= fewest_words)
            .groupBy("doc_id", "text_hash", "start", "length").agg(F.min("period").alias("period")))
    return runs.groupBy("doc_id", "text_hash").agg(F.array_sort(F.collect_list(F.struct("start", "length", "period"))).alias("runs"))


def without_repeats(text: str, runs: list[dict]) -> str:
    """The text's words joined by one space, each run cut down to its first period."""
    words = text.encode().split()
    if runs:
        kept = np.ones(len(words), bool)
        for run in runs:
            kept[run["start"] + run["period"]:run["start"] + run["length"]] = False
        words = [words[i] for i in np.flatnonzero(kept)]
    return b" ".join(words).decode()


def collapse_runs(docs: DataFrame, fewest_words: int = 12, tile_words: int = TILE_WORDS) -> DataFrame:
    """``docs(doc_id, text)`` with every run cut down to its first period.

    Returns ``doc_id``, ``text`` (the kept words, joined by one space) and
    ``runs`` as in ``find_runs`` (empty without runs).  A word that any run
    repeats is dropped.  Null and empty texts become the empty text; repeated
    rows stay; an empty table gives no rows; other columns aren't read.
    """
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    found = stage(find_runs(docs, fewest_words, tile_words), "runs")
    # One plan for every number of runs: each text is shuffled once.
    known = found.select(F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash"), "runs").hint("shuffle_merge")
    joined = docs.join(known, F.col("doc_id").eqNullSafe(F.col("_id")) & (_text_hash() == F.col("_hash")), "left").select("doc_id", "text", "runs")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            runs = [r or [] for r in batch.column("runs").to_pylist()]
            texts = [without_repeats(t, r) for t, r in zip(batch.column("text").to_pylist(), runs)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(texts, pa.string()), pa.array(runs, batch.schema.field("runs").type)],
                                             names=["doc_id", "text", "runs"])

    return joined.mapInArrow(run, f"doc_id long, text string, runs array<{RUN}>")
