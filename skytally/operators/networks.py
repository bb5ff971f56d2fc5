"""Measure the additional coverage provided by a second receiver network."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit

from skytally.functions.clock import HOUR
from skytally.functions.geo import cell_index, has_valid_coordinates
from skytally.functions.numbers import floor_to_multiple
from skytally.operators.cleaning import filter_has_timestamp


def coverage_gain(
    own_flights: DataFrame, relay_flights: DataFrame, cell_degrees: float = 2
) -> DataFrame:
    """Count the hours in which either network observed traffic in each grid cell.

    `gain` is the fraction of those hours covered only by the relay: 1 where our own receivers have
    no coverage, and 0 where the relay is redundant. Comparing hours instead of rows means that
    duplicates and faster polling add no coverage, and the networks do not need matching ids or
    addresses. Rows without a timestamp or a valid position are excluded.
    """

    def assign_cell_and_hour(flights: DataFrame, is_relayed: bool) -> DataFrame:
        return filter_has_timestamp(flights.filter(has_valid_coordinates())).select(
            cell_index(col("longitude"), cell_degrees).alias("cell_x"),
            cell_index(col("latitude"), cell_degrees).alias("cell_y"),
            floor_to_multiple(col("timestamp"), HOUR).alias("hour"),
            lit(is_relayed).alias("is_relayed"),
        )

    has_own_coverage = col("own") > 0
    has_relay_coverage = col("relayed") > 0
    return (
        assign_cell_and_hour(own_flights, False)
        .union(assign_cell_and_hour(relay_flights, True))
        .groupBy("cell_x", "cell_y", "hour")
        .agg(
            count_if(~col("is_relayed")).alias("own"),
            count_if("is_relayed").alias("relayed"),
        )
        .groupBy("cell_x", "cell_y")
        .agg(
            F.sum("own").alias("own_observations"),
            F.sum("relayed").alias("relay_observations"),
            count_if(~has_relay_coverage).alias("own_only_hours"),
            count_if(has_own_coverage & has_relay_coverage).alias("shared_hours"),
            count_if(~has_own_coverage).alias("relay_only_hours"),
            (count_if(~has_own_coverage) / count("*")).alias("gain"),
        )
    )
