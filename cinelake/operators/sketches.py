"""Approximate aggregates with stated error bounds, built from ordinary aggregations."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Relative standard deviation for HyperLogLog++ distinct counts: 0.5% keeps the
# estimate within 2% of the exact count with a wide margin.
DISTINCT_RSD = 0.005


def approx_distinct(c: Column, rsd: float = DISTINCT_RSD) -> Column:
    return F.approx_count_distinct(c, rsd).cast("double")


def relative_quantiles(df: DataFrame, value: str, quantiles: list[float], alpha: float = 0.005) -> DataFrame:
    """Quantiles with a relative value error of at most ``alpha`` (a log-bucket sketch).

    Every value falls in a logarithmic bucket ``(g^(i-1), g^i]`` with
    ``g = (1 + alpha) / (1 - alpha)``; zero and negative values have buckets of
    their own. Bucket counts are an ordinary aggregation (partial per map
    task), and the number of buckets depends only on the spread of the values,
    not on their number, so the cumulative step runs on a small table. The
    q-quantile is the smallest value r with at least a q share of the values
    at most r; its bucket's midpoint estimate is within ``alpha`` of it.
    Returns (quantile, ratio) rows.
    """
    gamma = (1 + alpha) / (1 - alpha)
    log_gamma = math.log(gamma)
    v = F.col(value).cast("double")
    sign = F.signum(v).cast("int")
    index = F.when(v == 0, F.lit(0)).otherwise(F.ceil(F.log(F.abs(v)) / F.lit(log_gamma))).cast("int")
    buckets = (
        df.where(F.col(value).isNotNull())
        .groupBy(sign.alias("sign"), index.alias("idx"))
        .agg(F.count("*").alias("n"))
    )
    # Order: negatives from the most negative, zero, then positives ascending.
    order_key = F.when(F.col("sign") < 0, -F.col("idx")).otherwise(F.col("idx"))
    w = Window.orderBy(F.col("sign"), order_key)
    every = Window.partitionBy()
    estimate = F.col("sign") * F.lit(2.0) * F.pow(F.lit(gamma), F.col("idx")) / F.lit(gamma + 1)
    ranked = buckets.select(
        F.sum("n").over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("cum"),
        F.sum("n").over(every).alias("total"),
        F.when(F.col("sign") == 0, F.lit(0.0)).otherwise(estimate).alias("estimate"),
    )
    picks = []
    for i, q in enumerate(quantiles):
        target = F.ceil(F.col("total").cast("decimal(38,0)") * F.lit(q).cast("decimal(12,10)"))
        hit = F.col("cum") >= F.greatest(target, F.lit(1))
        picks.append(
            F.struct(
                F.lit(float(q)).alias("quantile"),
                F.min_by(F.when(hit, F.col("estimate")), F.when(hit, F.col("cum"))).alias("ratio"),
            ).alias(f"q{i}")
        )
    row = ranked.agg(*picks)
    return row.select(F.inline(F.array(*[F.col(f"q{i}") for i in range(len(quantiles))])))
