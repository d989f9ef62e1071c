"""Statistical operators: exact quartiles and box statistics, Pearson correlation,
correlation matrices, kernel densities, seeded exact-size samples and ranked top-k.

All of them aggregate with map-side combining. Quantiles are exact and found by
rank, so no task ever holds a group's values.
"""

from __future__ import annotations

import math
from functools import reduce
from operator import add, or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def pearson(x: Column, y: Column) -> Column:
    """Pearson correlation over rows where both are present; NULL when undefined (n < 2, constant side)."""
    return F.try_divide(F.regr_sxy(y, x), F.sqrt(F.regr_sxx(y, x) * F.regr_syy(y, x)))


#: Share of a group's rows on each side of a quantile among which its exact value is looked up.
MARGIN = 0.001


def exact_quantiles(df: DataFrame, by: list[str], value: str, shares: list[float]) -> DataFrame:
    """Exact quantiles per group by linear interpolation, as an array in the order of ``shares``, with the row count ``n``.

    A sketch gives bounds just below and above each quantile. Counting the rows
    between the bounds tells where each wanted rank lies, so only the few values
    there are sorted. No task holds a group's values, however many differ, and bounds
    that are off cost time but never change the result. Groups with a NULL
    key or without values have no row.
    """
    rows = df.select(*by, F.col(value).cast("double").alias("_v")).where("_v IS NOT NULL")
    near = [min(max(s + m, 0.0), 1.0) for s in shares for m in (-MARGIN, MARGIN)]
    bounds = rows.groupBy(*by).agg(F.percentile_approx("_v", near, 10_000).alias("_bounds"))
    cell = reduce(add, [(F.col("_v") > F.col("_bounds")[i]).cast("int") for i in range(len(near))])
    placed = rows.join(bounds, by).select(*by, "_v", cell.alias("_cell"))

    group, start, end = Window.partitionBy(*by), F.col("_start"), F.col("_end")
    sizes = placed.groupBy(*by, "_cell").agg(F.count(F.lit(1)).alias("_size"))
    so_far = F.sum("_size").over(group.orderBy("_cell"))
    cells = sizes.select(*by, "_cell", (so_far - F.col("_size")).alias("_start"), so_far.alias("_end"), F.sum("_size").over(group).alias("n"))
    places = [(F.col("n") - 1) * F.lit(float(s)) for s in shares]
    ranks = [(F.floor(p), F.ceil(p)) for p in places]
    wanted = cells.where(reduce(or_, [(r >= start) & (r < end) for pair in ranks for r in pair])).drop("_end")

    values = placed.join(wanted, [*by, "_cell"]).groupBy(*by, "n", "_cell", "_start", "_v").agg(F.count(F.lit(1)).alias("_w"))
    last = start + F.sum("_w").over(Window.partitionBy(*by, "_cell").orderBy("_v"))
    ranked = values.select(*by, "n", "_v", (last - F.col("_w")).alias("_start"), last.alias("_end"))
    found = [F.max(F.when((r >= start) & (r < end), F.col("_v"))).alias(f"_{i}_{j}") for i, pair in enumerate(ranks) for j, r in enumerate(pair)]
    quantiles = []
    for i, (place, (lower, upper)) in enumerate(zip(places, ranks)):
        low, high = F.col(f"_{i}_0"), F.col(f"_{i}_1")
        quantiles.append(F.when(low == high, low).otherwise((upper - place) * low + (place - lower) * high))
    return ranked.groupBy(*by, "n").agg(*found).select(*by, "n", F.array(*quantiles).alias("quantiles"))


def exact_median(df: DataFrame, by: list[str], value: str, alias: str = "median") -> DataFrame:
    """Exact median per group (mean of the two middle values when even)."""
    return exact_quantiles(df, by, value, [0.5]).select(*by, F.col("quantiles")[0].alias(alias))


def box_stats(df: DataFrame, by: list[str], value: str) -> DataFrame:
    """Per group: n, q1, median, q3 (linear interpolation), whiskers at the furthest values
    within 1.5 IQR of the quartiles, and the outliers beyond them in ascending order, repeats kept.
    """
    names = ["q1", "median", "q3"]
    quartiles = exact_quantiles(df, by, value, [0.25, 0.5, 0.75]).select(*by, "n", *[F.col("quantiles")[i].alias(c) for i, c in enumerate(names)])
    reach = 1.5 * (F.col("q3") - F.col("q1"))
    v = F.col("_v")
    inside = v.between(F.col("q1") - reach, F.col("q3") + reach)
    rows = df.select(*by, F.col(value).cast("double").alias("_v")).where("_v IS NOT NULL").join(quartiles, by)
    return rows.groupBy(*by, "n", *names).agg(
        F.min(F.when(inside, v)).alias("whisker_low"),
        F.max(F.when(inside, v)).alias("whisker_high"),
        F.sort_array(F.collect_list(F.when(~inside, v))).alias("outliers"),
    )


def corr_matrix(df: DataFrame, columns: list[str]) -> DataFrame:
    """Pairwise-complete Pearson matrix in long form ``(x, y, r, n)``, every ordered pair.

    Each row is exploded into its unordered variable pairs and the co-moments
    are aggregated per pair (map-side combined, one small group per pair); the
    diagonal is exactly 1 wherever it is defined, and the matrix is symmetric.
    """
    pairs = [(a, b) for i, a in enumerate(columns) for b in columns[i:]]
    cells = F.array(*(
        F.struct(F.lit(a).alias("x"), F.lit(b).alias("y"), F.col(a).cast("double").alias("vx"),
                 F.col(b).cast("double").alias("vy"))
        for a, b in pairs
    ))
    long = df.select(F.explode(cells).alias("_p")).select("_p.*")
    named = df.sparkSession.createDataFrame(pairs, "x string, y string")
    stats = long.groupBy("x", "y").agg(
        F.regr_count(F.col("vy"), F.col("vx")).alias("n"), pearson(F.col("vx"), F.col("vy")).alias("r")
    )
    stats = stats.withColumn("r", F.when(F.col("x") == F.col("y"), F.when(F.col("r").isNotNull(), F.lit(1.0))).otherwise(F.col("r")))
    stats = named.join(stats, ["x", "y"], "left").withColumn("n", F.coalesce("n", F.lit(0)).cast("long"))
    mirror = stats.filter(F.col("x") != F.col("y")).select(F.col("y").alias("x"), F.col("x").alias("y"), "r", "n")
    return stats.select("x", "y", "r", "n").unionByName(mirror)


def seeded_sample(df: DataFrame, n: int, seed: int, keys: list[str]) -> DataFrame:
    """Exactly ``min(n, count)`` distinct rows, the same on every run and under any partitioning.

    Rows are ranked by the MD5 digest of the seed and their key joined with
    '|' (ties by the key itself) and the first ``n`` kept: a distributed top-k,
    not a random draw, and reproducible by any engine with MD5.
    """
    rank = F.md5(F.concat_ws("|", F.lit(str(seed)), *(F.col(k).cast("string") for k in keys)))
    return df.orderBy(rank, *keys).limit(n)


def ranked_top(df: DataFrame, order: list[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows under ``order`` with a 1-based rank (a distributed top-k)."""
    top = df.orderBy(*order).limit(k)
    return top.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("int"))


def kde_density(samples: DataFrame, variables: list[str], grid_points: int = 200) -> DataFrame:
    """Gaussian kernel density per variable with Scott's bandwidth ``std * n^(-1/5)``.

    The grid runs from ``min - 3 bw`` to ``max + 3 bw`` inclusive. Each grid
    point is joined to the sample values of its variable (an equi-join on the
    variable name), so the work is ``grid_points x sample size`` per variable.
    """
    long = samples.select(
        F.explode(
            F.array(*(F.struct(F.lit(v).alias("variable"), F.col(v).cast("double").alias("v")) for v in variables))
        ).alias("_p")
    ).select("_p.variable", "_p.v").filter(F.col("v").isNotNull())
    stats = long.groupBy("variable").agg(
        F.count(F.lit(1)).alias("n"), F.stddev_samp("v").alias("sd"), F.min("v").alias("lo"), F.max("v").alias("hi")
    )
    stats = stats.withColumn("bw", F.col("sd") * F.pow(F.col("n").cast("double"), F.lit(-0.2)))
    stats = stats.filter((F.col("n") >= 2) & (F.col("bw") > 0))
    start = F.col("lo") - 3 * F.col("bw")
    step = (F.col("hi") - F.col("lo") + 6 * F.col("bw")) / F.lit(grid_points - 1)
    grid = stats.select(
        "variable", "bw", F.explode(F.sequence(F.lit(0), F.lit(grid_points - 1))).alias("grid_index"), start.alias("_s"),
        step.alias("_d"),
    ).withColumn("x", F.col("_s") + F.col("grid_index") * F.col("_d"))
    z = (F.col("x") - F.col("v")) / F.col("bw")
    kernel = F.exp(-0.5 * z * z) / F.lit(math.sqrt(2 * math.pi))
    dens = grid.join(long, "variable").groupBy("variable", "grid_index", "x", "bw").agg(F.avg(kernel).alias("_k"))
    return dens.select(
        "variable", F.col("grid_index").cast("int").alias("grid_index"), "x", (F.col("_k") / F.col("bw")).alias("density")
    )
