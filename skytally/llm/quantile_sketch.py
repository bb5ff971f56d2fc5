"""A mergeable quantile sketch stored as rows of counts per logarithmic bucket.

Based on Masson, Rim and Lee, "DDSketch" (2019). Merging sums the counts, so quantiles are
independent of partitioning, and the size of a group's sketch depends only on its value range.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, log, rint, when

RELATIVE_ERROR = 0.005


def sketch(df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Bucket each group's `value`s, which must be non-negative, into (`value`, `weight`) rows."""
    gamma = (1 + RELATIVE_ERROR) ** 2
    bucket = when(col("value") > 0, F.pow(gamma, rint(log(gamma, "value")))).otherwise(
        0.0
    )
    return df.groupBy(*group_cols, bucket.alias("value")).agg(
        count("*").alias("weight")
    )


def merge(sketches: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Roll sketches up to the coarser grouping given by `group_cols`."""
    return sketches.groupBy(*group_cols, "value").agg(F.sum("weight").alias("weight"))


def estimate_quantiles(
    sketches: DataFrame, group_cols: Sequence[str], quantiles: Mapping[str, float]
) -> DataFrame:
    """Return each group's total `weight` and, per named quantile, the smallest value reaching it."""
    window = Window.partitionBy(*group_cols)
    cdf = F.sum("weight").over(window.orderBy("value")) / F.sum("weight").over(window)
    quantile_cols = [
        F.min(when(col("reached") >= quantile, col("value"))).alias(name)
        for name, quantile in quantiles.items()
    ]
    with_cdf = sketches.withColumn("reached", cdf)
    return with_cdf.groupBy(*group_cols).agg(
        F.sum("weight").alias("weight"), *quantile_cols
    )
