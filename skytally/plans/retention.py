"""Enforce retention on the observations table by rolling up expired days into totals.

Each rollup has a unique label. Its totals are written first and are committed only once the table
has dropped the expired days under the same label. A failure between the two steps therefore never
loses or double counts a row, whichever job runs next. Files of retained days are neither read nor
written.
"""

import uuid

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, unix_date

from skytally.functions.speeds import merge_speed_total_aggs
from skytally.operators.retention import aggregate_hourly_totals
from skytally.sources.store import Store

# Number of UTC days, including the latest, for which row-level observations are retained.
DETAIL_RETENTION_DAYS = 7


def roll_up_expired(store: Store, detail_days: int = DETAIL_RETENTION_DAYS) -> None:
    """Roll up observations before the last `detail_days`. Rows without a timestamp never expire."""
    flights = store.flights.read_partitioned()
    date = col("day").try_cast("date")
    days = flights.select("day", unix_date(date)).distinct().dropna().collect()
    cutoff_day = max((epoch_day for _, epoch_day in days), default=0) - (
        detail_days - 1
    )
    if expired_days := [day for day, epoch_day in days if epoch_day < cutoff_day]:
        label = f"fold-{uuid.uuid4().hex}"
        store.expired_totals.append(
            aggregate_hourly_totals(flights.filter(unix_date(date) < cutoff_day)), label
        )
        store.flights.rewrite(label, expired_days)


def expired_totals(store: Store) -> DataFrame:
    """Return the counts and speed sums of all rolled-up observations, by hour and country."""
    rollups = store.flights.committed(store.expired_totals)
    return rollups.groupBy("hour_slot", "origin_country").agg(*merge_speed_total_aggs())
