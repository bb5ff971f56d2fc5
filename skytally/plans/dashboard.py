"""Load and publish the datasets for the dashboard's charts and maps."""

import logging
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import reduce
from typing import Literal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit

from skytally import schemas
from skytally.functions.clock import parse_hour_slot
from skytally.operators.maps import density_grid
from skytally.operators.sketches import daily_aircraft_sketches
from skytally.plans.forecasts import forecast_with_line
from skytally.sources.exports import read_csv
from skytally.sources.store import Store

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Panel:
    """A dashboard panel, with its data in `rows` or the error from loading it in `problem`."""

    status: Literal["ok", "missing_file", "missing_column"]
    rows: DataFrame | None = None
    problem: Exception | None = None


def load_countries_chart(spark: SparkSession, summary_csv: str) -> DataFrame:
    """Read the published summary into the shared chart schema."""
    summary = read_csv(spark, summary_csv, schemas.SUMMARY_SCHEMA)
    schemas.require_columns(summary, *schemas.SUMMARY_SCHEMA.names, source=summary_csv)
    return summary.select(
        lit("countries").alias("chart"),
        "origin_country",
        lit(None).cast("timestamp_ntz").alias("hour_start"),
        col("total_flights").alias("observations"),
        "avg_speed",
    )


def load_hours_chart(spark: SparkSession, trend_csv: str) -> DataFrame:
    """Read the published trend into the shared chart schema, parsing hour slots as timestamps."""
    trend = read_csv(spark, trend_csv, schemas.TREND_SCHEMA)
    schemas.require_columns(trend, *schemas.TREND_SCHEMA.names, source=trend_csv)
    return trend.select(
        lit("hours").alias("chart"),
        lit(None).cast("string").alias("origin_country"),
        parse_hour_slot().alias("hour_start"),
        col("flights_per_hour").alias("observations"),
        lit(None).cast("double").alias("avg_speed"),
    )


def load_panels(
    spark: SparkSession, summary_csv: str, trend_csv: str
) -> dict[str, Panel]:
    """Load both charts and the forecast. A missing file or column only fails panels that need it."""
    return {
        "countries": _load_panel(load_countries_chart, spark, summary_csv),
        "hours": _load_panel(load_hours_chart, spark, trend_csv),
        "forecast": _load_panel(forecast_with_line, spark, trend_csv),
    }


def describe_panels(spark: SparkSession, panels: Mapping[str, Panel]) -> DataFrame:
    """Return each panel's status, number of data `points`, and total or prediction as `value`."""

    def describe_panel(name: str, panel: Panel) -> DataFrame:
        if panel.rows is None:
            metrics = spark.range(1, numPartitions=1).select(lit(None), lit(None))
        elif name == "forecast":
            metrics = panel.rows.agg(
                coalesce(F.max("hour_index"), lit(0)), F.max("prediction")
            )
        else:
            metrics = panel.rows.agg(count("*"), F.sum("observations"))
        return metrics.toDF("points", "value").select(
            lit(name).alias("panel"),
            lit(panel.status).alias("status"),
            col("points").cast("long"),
            col("value").cast("double"),
        )

    return reduce(
        DataFrame.union, (describe_panel(name, panel) for name, panel in panels.items())
    )


def load_chart_data(spark: SparkSession, summary_csv: str, trend_csv: str) -> DataFrame:
    """Union the rows of the available charts. Raises only if both charts fail to load."""
    countries = _load_panel(load_countries_chart, spark, summary_csv)
    hours = _load_panel(load_hours_chart, spark, trend_csv)
    if countries.problem and hours.problem:
        raise countries.problem from hours.problem
    chart_dfs = [chart.rows for chart in (countries, hours) if not chart.problem]
    return reduce(DataFrame.union, chart_dfs)


def _load_panel(
    loader: Callable[[SparkSession, str], DataFrame], spark: SparkSession, path: str
) -> Panel:
    try:
        return Panel("ok", loader(spark, path))
    except (FileNotFoundError, schemas.MissingColumnError) as error:
        log.warning("A panel is left out: %s", error)
        is_missing_file = isinstance(error, FileNotFoundError)
        return Panel(
            "missing_file" if is_missing_file else "missing_column", problem=error
        )


def publish_density_grid(flights: DataFrame, path: str) -> DataFrame:
    """Overwrite the density grid at `path`, partitioned by zoom level, and read it back."""
    cells = density_grid(flights)
    writer = cells.write.partitionBy("zoom").option("partitionOverwriteMode", "dynamic")
    writer.mode("overwrite").parquet(path)
    return (
        flights.sparkSession.read.schema(cells.schema)
        .parquet(path)
        .select(*cells.columns)
    )


def publish_aircraft_sketches(store: Store, flights: DataFrame) -> DataFrame:
    """Overwrite and return the daily sketches used to estimate distinct aircraft counts."""
    return store.save("aircraft_sketches", daily_aircraft_sketches(flights))
