"""Average speed computed from mergeable partial aggregates."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import count, try_divide

from skytally.functions.numbers import finite_or_null
from skytally.schemas import SPEED_TOTALS_SCHEMA


def speed_total_aggs() -> list[Column]:
    """Return aggregates for the observation count and the count and sum of finite speeds."""
    speed = finite_or_null("velocity")
    return [
        count("*").alias("observations"),
        count(speed).alias("speed_rows"),
        F.sum(speed).alias("speed_sum"),
    ]


def merge_speed_total_aggs() -> list[Column]:
    """Return aggregates that merge the partial totals produced by `speed_total_aggs`."""
    return [F.sum(name).alias(name) for name in SPEED_TOTALS_SCHEMA.names]


def avg_speed() -> Column:
    """Compute the average speed from a row of totals, or null if it has no finite speeds."""
    return try_divide("speed_sum", "speed_rows").alias("avg_speed")
