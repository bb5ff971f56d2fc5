"""The published summary, trend and forecast, updated incrementally as observations arrive.

The state store holds one row per country or hour, so stored observations are never reaggregated.
"""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from skytally import schemas
from skytally.models.linear import forecast_linear
from skytally.operators.countries import (
    get_top_countries,
    country_summary,
    with_country_rank,
)
from skytally.operators.trend import hourly_trend, index_hours
from skytally.plans.analysis import export_trend, publish_summary
from skytally.streaming.running import (
    REFRESH_INTERVAL,
    SMALL_STATE_PARTITIONS,
    start_foreach_batch,
)
from skytally.streaming.views import StreamingView, OverwriteView


class HourlyTrend(StreamingView):
    """The trend table and its CSV export. A late row updates the hour of its event time."""

    name = "trend"

    def start(
        self, stream_df: DataFrame, every: str | None = REFRESH_INTERVAL
    ) -> StreamingQuery:
        def write_batch(updated_hours_df: DataFrame, _batch_id: int) -> None:
            self.store.trend.upsert(updated_hours_df, ["hour_slot"])
            export_trend(self.store)

        return start_foreach_batch(
            hourly_trend(stream_df),
            write_batch,
            self.checkpoint,
            every,
            "update",
            SMALL_STATE_PARTITIONS,
        )

    def read(self) -> DataFrame:
        return self.store.trend.read()


class TopCountries(StreamingView):
    """The summary table and its CSV export. Countries outside the top N are still counted."""

    name = "summary"

    def start(
        self, stream_df: DataFrame, every: str | None = REFRESH_INTERVAL
    ) -> StreamingQuery:
        def write_batch(all_countries_df: DataFrame, _batch_id: int) -> None:
            publish_summary(self.store, get_top_countries(all_countries_df))

        summary_df = country_summary(stream_df)
        return start_foreach_batch(
            summary_df,
            write_batch,
            self.checkpoint,
            every,
            "complete",
            SMALL_STATE_PARTITIONS,
        )

    def read(self) -> DataFrame:
        ranked_df = with_country_rank(self.store.summary.read(), "total_flights")
        return ranked_df.select("place", *schemas.SUMMARY_SCHEMA.names)


class NextHourForecast(OverwriteView):
    """The linear forecast, refitted on all hours because a late row can shift the hour indexes."""

    name = "next_hour_forecast"
    schema = schemas.LIVE_FORECAST_SCHEMA

    def start(
        self, stream_df: DataFrame, every: str | None = REFRESH_INTERVAL
    ) -> StreamingQuery:
        def write_batch(all_hours_df: DataFrame, _batch_id: int) -> None:
            self.table.replace(forecast_linear(index_hours(all_hours_df)))

        trend_df = hourly_trend(stream_df)
        return start_foreach_batch(
            trend_df,
            write_batch,
            self.checkpoint,
            every,
            "complete",
            SMALL_STATE_PARTITIONS,
        )
