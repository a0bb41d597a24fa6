"""Mixing document sources to target weights by balanced sampling (the cube method)."""

from __future__ import annotations

import random
from collections.abc import Sequence

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aircast.llm.corpus import documents, stage, words
from aircast.session import ensure_package_on_executors

# Relative weights of the sources in name order, repeated as needed.
WEIGHTS = (3, 1, 2)

# Size of the mix relative to the input, and how often a source may be repeated.
SHARE, MOST_REPEATS = 1.5, 2.0

# Units that one sampling task balances together.
BLOCK = 4096


def target_sizes(sizes: dict[str | None, int], weights: Sequence[float] = WEIGHTS, share: float = SHARE,
                 most: float = MOST_REPEATS) -> dict[str | None, float]:
    """Target size of each source: ``share`` of all sizes dealt by weight, none above ``most`` times its size.

    Sources take the weights in name order (by code point, null last).  What a
    source at its limit can't take is dealt to the others by weight again.
    """
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    left, target, free = share * sum(sizes.values()), dict.fromkeys(names, 0.0), names
    while free:
        per_weight = left / sum(weight[s] for s in free)
        full = [s for s in free if weight[s] * per_weight > most * sizes[s]]
        if not full:
            return target | {s: weight[s] * per_weight for s in free}
        target |= {s: most * sizes[s] for s in full}
        left -= sum(target[s] for s in full)
        free = [s for s in free if s not in full]
    return target


def common_flight(sizes: list[int], chance: float, rng: random.Random) -> list[float]:
    """Decide units that all have the same chance, given by size in descending order.

    Keeps the expected total number and the expected total size of the units
    taken.  The largest undecided unit moves towards 0 or 1 while all smaller
    ones together make up for it, each by an amount linear in its size, the
    direction that leaves both totals as they are.  So large units are decided
    first and only two or three small ones can stay undecided.
    """
    result = [chance] * len(sizes)
    first, last, level, slope = 0, len(sizes) - 1, chance, 0.0  # undecided besides the pivot: level + slope * size
    count, total, squares = len(sizes), sum(sizes), sum(s * s for s in sizes)

    def remove(unit: int) -> None:
        nonlocal count, total, squares
        count, total, squares = count - 1, total - sizes[unit], squares - sizes[unit] ** 2

    def decided(p: float) -> bool:
        return p < 1e-9 or p > 1 - 1e-9

    pivot, own = None, 0.0
    while True:
        while first <= last and decided(level + slope * sizes[first]):
            result[first] = float(round(level + slope * sizes[first]))
            remove(first)
            first += 1
        while first <= last and decided(level + slope * sizes[last]):
            result[last] = float(round(level + slope * sizes[last]))
            remove(last)
            last -= 1
        if pivot is None and first <= last:
            pivot, own = first, level + slope * sizes[first]
            remove(first)
            first += 1
            continue
        if last - first < 1:
            break
        spread = count * squares - total * total
        if spread:
            tilt = (total - count * sizes[pivot]) / spread
            shift = (-1 - tilt * total) / count
        else:  # equal sizes: their total size makes up for the pivot's
            tilt, shift = 0.0, -sizes[pivot] / total if total else -1 / count
        up, down = 1 - own, own
        for end in (first, last):
            p, v = level + slope * sizes[end], shift + tilt * sizes[end]
            if v:
                up = min(up, (1 - p) / v if v > 0 else p / -v)
                down = min(down, p / v if v > 0 else (1 - p) / -v)
        step = up if rng.random() * (up + down) < down else -down
        level, slope, own = level + step * shift, slope + step * tilt, own + step
        if decided(own):
            result[pivot] = float(round(own))
            pivot = None
    for unit in range(first, last + 1):
        result[unit] = level + slope * sizes[unit]
    if pivot is not None:
        result[pivot] = own
    return result


def cube_flight(sizes: list[int], chances: list[float], rng: random.Random, land: bool = False) -> list[float]:
    """Decide units with chances of their own; at most two stay undecided.

    Three undecided units at a time move along the one direction that changes
    neither the total of chances nor the size-weighted total, until one of them
    is decided.  With ``land`` the last two are decided too: first the number
    of units is given up, then the size, an error of at most one unit's size.
    """
    chances = list(chances)
    queue = iter([i for i, p in enumerate(chances) if 0 < p < 1])
    window: list[int] = []

    def move(direction: list[float]) -> None:
        up = min((1 - chances[i]) / d if d > 0 else chances[i] / -d for i, d in zip(window, direction) if d)
        down = min(chances[i] / d if d > 0 else (1 - chances[i]) / -d for i, d in zip(window, direction) if d)
        step = up if rng.random() * (up + down) < down else -down
        for i, d in zip(window, direction):
            moved = chances[i] + step * d
            chances[i] = 0.0 if moved < 1e-9 else 1.0 if moved > 1 - 1e-9 else moved
        window[:] = [i for i in window if 0 < chances[i] < 1]

    while True:
        while len(window) < 3 and (unit := next(queue, None)) is not None:
            window.append(unit)
        if len(window) < 3:
            break
        a, b, c = (sizes[i] for i in window)
        move([b - c, c - a, a - b] if a != b or b != c else [1, -1, 0])
    while land and window:
        if len(window) == 2 and any(sizes[i] for i in window):
            move([sizes[window[1]], -sizes[window[0]]])
        else:
            move([1] + [0] * (len(window) - 1))
    return chances


def _decide(units: DataFrame, blocks: dict[int, int], seed: int, land: bool) -> DataFrame:
    """One flight per (source, block) of ``units(source_no, unit, size, whole, chance)``."""
    count = F.create_map(*[F.lit(x) for pair in blocks.items() for x in pair])[F.col("source_no")]

    def fly(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["size", "unit"], ascending=[False, True], ignore_index=True)
        rng = random.Random(f"{seed} {group.source_no[0]} {group.block[0]}")
        sizes, chances = group["size"].tolist(), group["chance"].tolist()
        if min(chances) == max(chances) and 0 < chances[0] < 1:
            chances = common_flight(sizes, chances[0], rng)
        group["chance"] = cube_flight(sizes, chances, rng, land)
        return group.drop(columns="block")

    block = F.pmod(F.xxhash64("unit", F.lit(seed)), count).cast("int")
    return units.withColumn("block", block).groupBy("source_no", "block").applyInPandas(fly, units.schema)


def mix_documents(docs: DataFrame, weights: Sequence[float] = WEIGHTS, share: float = SHARE,
                  most: float = MOST_REPEATS, seed: int = 7) -> DataFrame:
    """Decide how often each row of ``docs(doc_id, text, source)`` enters a mix of its sources.

    Adds ``size`` (words of the text), ``source_size``, ``target`` (see
    ``target_sizes``) and ``copies`` to the other columns.  A source that should
    hold r times its size takes every document floor(r) times, and once more
    with chance r - floor(r); the cube method draws these so that each source's
    words and documents both come out near their target.  Sampling runs on
    blocks of about ``BLOCK`` units; what a block leaves undecided (two units at
    most) meets in a next, far smaller level, and the last level decides all.

    Rows equal in id, source and text are one unit and share its number of
    copies.  Documents without words have size 0 and follow the same chances.
    Null is a source of its own.  The same rows and seed give the same mix.  The
    driver holds a few numbers per source.
    """
    spark = docs.sparkSession
    ensure_package_on_executors(spark)
    own = [c for c in docs.columns if c not in ("size", "source_size", "target", "copies")]
    unit = F.xxhash64("doc_id", "source", "text")
    sized = docs.select("source", unit.alias("unit"), F.size(words(F.col("text"))).cast("long").alias("size"))
    rows = stage(sized, "mix-sizes")
    sources = {r.source: r for r in rows.groupBy("source").agg(F.sum("size").alias("size"), F.count("*").alias("n")).collect()}
    targets = target_sizes({s: r["size"] for s, r in sources.items()}, weights, share, most)
    named = [(i, s, r["size"], targets[s], targets[s] / max(r["size"], 1)) for i, (s, r) in enumerate(sources.items())]
    numbers = spark.createDataFrame(named, "source_no int, source string, source_size long, target double, ratio double")

    units = (rows.groupBy("source", "unit").agg(F.sum("size").alias("size")).alias("u")
             .join(numbers.alias("n"), F.col("u.source").eqNullSafe(F.col("n.source")))
             .select("source_no", "unit", "size", F.floor("ratio").cast("int").alias("whole"),
                     (F.col("ratio") - F.floor("ratio")).alias("chance")))
    open_units, decided = units, []
    blocks = {i: -(-sources[s]["n"] // BLOCK) for i, s, *_ in named}
    while blocks:
        last = max(blocks.values()) == 1
        flown = stage(_decide(open_units, blocks, seed + len(decided), land=last), "mix-level")
        undecided = (F.col("chance") > 0) & (F.col("chance") < 1)
        decided.append(flown.where(~undecided))
        open_units = flown.where(undecided)
        blocks = {} if last else {i: -(-2 * n // BLOCK) for i, n in blocks.items()}

    joined = docs.select(*own, unit.alias("_unit"), F.size(words(F.col("text"))).cast("long").alias("size"))
    if not decided:
        return joined.drop("_unit").withColumns({"source_size": F.lit(0).cast("long"), "target": F.lit(0.0), "copies": F.lit(0)})
    taken = decided[0]
    for level in decided[1:]:
        taken = taken.unionByName(level)
    taken = taken.join(numbers, "source_no").select(
        F.col("unit").alias("_unit"), "source_size", "target", (F.col("whole") + F.col("chance").cast("int")).alias("copies"))
    return joined.join(taken, "_unit").drop("_unit")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document the mix of all documents takes."""
    mixed = mix_documents(documents(spark, data_dir, "doc_id", "text", "source"))
    return mixed.select("doc_id", "source", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))
