"""Aggregate expressions that stay exact and never raise under ANSI mode."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Sums of readings are taken in decimal so that a mean does not depend on the
# order in which a partition adds its values; readings carry few decimals.
EXACT = "decimal(38,12)"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def exact_sum(c) -> Column:
    return F.sum(_col(c).cast(EXACT)).cast("double")


def exact_mean(c) -> Column:
    """Mean that skips nulls, null when nothing is left, summed exactly."""
    c = _col(c)
    return F.try_divide(exact_sum(c), F.count(c).cast("double"))


def mean_of_sums(total: str, n: str) -> Column:
    """Mean over groups that are already added up, from their exact totals and counts."""
    return F.try_divide(F.sum(total).cast("double"), F.sum(n).cast("double"))


def pairwise_moments(df, keys: list[str], variables: list[str], pairs: list[tuple[str, str]], prefix: str = "p"):
    """Per group, the moments of every pair over its pairwise-complete rows.

    One pass over the rows aggregates by group and null pattern (which of the
    variables are present): count, sums, all cross products, minima and maxima
    of the present variables.  A pair's moments are then sums over the patterns
    in which both variables are present, an aggregate over a table of at most
    ``2**len(variables)`` rows per group.  Each pair ``k`` gets the columns
    ``{prefix}{k}_n``, ``_sx``, ``_sy``, ``_sxx``, ``_syy``, ``_sxy``, ``_xlo``,
    ``_xhi``, ``_ylo`` and ``_yhi`` (count, sums, cross product, ranges).

    All values are taken relative to the group's mean of their variable, so a
    large offset with small changes loses no digits.
    """
    means = df.groupBy(*keys).agg(*[F.avg(v).alias(f"_mean{i}") for i, v in enumerate(variables)])
    means = means.withColumnsRenamed({k: f"_of_{k}" for k in keys})
    same = [F.col(k).eqNullSafe(F.col(f"_of_{k}")) for k in keys]
    df = df.join(means, same).withColumns({v: F.col(v) - F.col(f"_mean{i}") for i, v in enumerate(variables)})
    idx = {v: i for i, v in enumerate(variables)}
    mask = None
    for i, v in enumerate(variables):
        bit = F.when(F.col(v).isNotNull(), F.lit(1 << i)).otherwise(F.lit(0))
        mask = bit if mask is None else mask + bit
    aggs = [F.count(F.lit(1)).alias("_n")]
    aggs += [F.sum(v).alias(f"_s{idx[v]}") for v in variables]
    for a in range(len(variables)):
        for b in range(a, len(variables)):
            aggs.append(F.sum(F.col(variables[a]) * F.col(variables[b])).alias(f"_p{a}_{b}"))
    aggs += [F.min(v).alias(f"_lo{idx[v]}") for v in variables] + [F.max(v).alias(f"_hi{idx[v]}") for v in variables]
    patterns = df.withColumn("_mask", mask).groupBy(*keys, "_mask").agg(*aggs)
    out = []
    for k, (x, y) in enumerate(pairs):
        i, j = idx[x], idx[y]
        need = (1 << i) | (1 << j)
        both = (F.col("_mask").bitwiseAND(F.lit(need))) == need
        a, b = min(i, j), max(i, j)
        tag = f"{prefix}{k}"

        def over(c):
            return F.when(both, F.col(c))

        out += [
            F.coalesce(F.sum(over("_n")), F.lit(0)).alias(f"{tag}_n"),
            F.sum(over(f"_s{i}")).alias(f"{tag}_sx"), F.sum(over(f"_s{j}")).alias(f"{tag}_sy"),
            F.sum(over(f"_p{i}_{i}")).alias(f"{tag}_sxx"), F.sum(over(f"_p{j}_{j}")).alias(f"{tag}_syy"),
            F.sum(over(f"_p{a}_{b}")).alias(f"{tag}_sxy"),
            F.min(over(f"_lo{i}")).alias(f"{tag}_xlo"), F.max(over(f"_hi{i}")).alias(f"{tag}_xhi"),
            F.min(over(f"_lo{j}")).alias(f"{tag}_ylo"), F.max(over(f"_hi{j}")).alias(f"{tag}_yhi"),
        ]
    return patterns.groupBy(*keys).agg(*out)


def pair_correlation(tag: str) -> Column:
    """Pearson correlation from the ``pairwise_moments`` columns of one pair.

    Null with fewer than two complete pairs or when either side is constant
    (detected exactly with min and max, not from a rounded variance).
    """
    n = F.col(f"{tag}_n").cast("double")
    sxx = F.col(f"{tag}_sxx") - F.col(f"{tag}_sx") * F.col(f"{tag}_sx") / n
    syy = F.col(f"{tag}_syy") - F.col(f"{tag}_sy") * F.col(f"{tag}_sy") / n
    sxy = F.col(f"{tag}_sxy") - F.col(f"{tag}_sx") * F.col(f"{tag}_sy") / n
    varying = (F.col(f"{tag}_xlo") < F.col(f"{tag}_xhi")) & (F.col(f"{tag}_ylo") < F.col(f"{tag}_yhi"))
    r = F.try_divide(sxy, F.sqrt(sxx) * F.sqrt(syy))
    return F.when((F.col(f"{tag}_n") >= 2) & varying & (sxx > 0) & (syy > 0), F.least(F.greatest(r, F.lit(-1.0)), F.lit(1.0)))
