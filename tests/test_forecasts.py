import datetime
import math
import statistics

import numpy as np
import pytest
from pyspark.sql.functions import lit

from skytally.models import forest
from skytally.models.missing_speeds import estimate_speeds
from skytally.models.seasonal import forecast_final_week
from skytally.operators.trend import hourly_trend, index_hours, sort_trend
from skytally.plans import forecasts
from skytally.queries import forecasts as queries
from skytally.schemas import TREND_SCHEMA, MissingColumnError
from tests.building import MIDNIGHT_EPOCH, make_flight, make_df
from tests.comparing import assert_matches_sql, assert_same_rows
from tests.messy_data import messy_flights

SECONDS_PER_WEEK = 604_800


def make_trend_rows(counts):
    """Build trend rows with gaps between hours, which must still be indexed consecutively."""
    hours = (
        datetime.datetime(2024, 1, 1) + datetime.timedelta(hours=n * n)
        for n in range(999)
    )
    return [
        {"hour_slot": str(hour), "flights_per_hour": n}
        for hour, n in zip(hours, counts)
    ]


def trend_csv(tmp_path, counts):
    lines = [
        f"{row['hour_slot']},{row['flights_per_hour']}\n"
        for row in make_trend_rows(counts)
    ]
    path = tmp_path / "trend.csv"
    path.write_text("hour_slot,flights_per_hour\n" + "".join(lines))
    return str(path)


def read_model_errors(store, name):
    errors_df = store.spark.table(f"{store.database}.{name}_errors")
    return {row.model: row for row in errors_df.collect()}


@pytest.fixture(scope="module")
def sample_flights(spark, medium_dir):
    return spark.read.parquet(f"{medium_dir}/flights.parquet")


@pytest.fixture(scope="module")
def sample_counts(sample_flights):
    return [
        row.flights_per_hour
        for row in sort_trend(hourly_trend(sample_flights)).collect()
    ]


@pytest.mark.parametrize(
    ("counts", "expected"),
    [
        ([10, 20, 30], [(3, 10.0, 10.0, 40.0, 40)]),
        ([30, 15, 0], [(3, -15.0, 30.0, -15.0, -15)]),
        ([2, 2, 3], [(3, 0.5, 11 / 6, 10 / 3, 3)]),
        ([1, 1, 4, 1], [(4, 0.3, 1.3, 2.5, 2)]),
        ([2, 2, 5, 2], [(4, 0.3, 2.3, 3.5, 4)]),
        ([7], [(1, 0.0, 7.0, 7.0, 7)]),
        ([], []),
    ],
)
def test_linear_forecast(spark, tmp_path, counts, expected):
    assert_same_rows(
        forecasts.forecast_with_line(spark, trend_csv(tmp_path, counts)), expected
    )


def test_linear_forecast_is_numerically_stable_for_large_counts(spark, tmp_path):
    counts = [10**10 + 3 * n for n in range(900)]
    forecast = forecasts.forecast_with_line(spark, trend_csv(tmp_path, counts)).first()
    assert forecast.slope == pytest.approx(3, abs=1e-6)
    assert forecast.rounded_prediction == 10**10 + 2_700


@pytest.mark.parametrize(
    "forecast", [forecasts.forecast_with_line, forecasts.forecast_with_forest]
)
def test_forecast_raises_on_missing_file_or_column(spark, tmp_path, forecast):
    path = tmp_path / "trend.csv"
    with pytest.raises(FileNotFoundError, match="run the analysis first"):
        forecast(spark, str(path))
    path.write_text("hour_slot,count\n2024-01-01 00:00:00,3\n")
    with pytest.raises(
        MissingColumnError, match="trend.csv has no column flights_per_hour"
    ):
        forecast(spark, str(path))


def test_forest_has_expected_size_and_is_independent_of_partitioning(spark):
    indexed_df = index_hours(
        make_df(spark, make_trend_rows(range(10, 250, 2)), TREND_SCHEMA)
    )
    model_a, model_b = (
        forest.fit_forest(indexed_df.repartition(num_partitions))
        for num_partitions in (1, 3)
    )
    assert model_a.getNumTrees == 100 and max(tree.depth for tree in model_a.trees) == 6
    scores = [
        sorted(forest.score_hours(model, indexed_df).collect())
        for model in (model_a, model_b)
    ]
    assert scores[0] == scores[1]


def test_forest_forecast_is_within_range_of_trailing_means(
    spark, medium_dir, sample_counts
):
    ((hour_index, prediction),) = queries.forecast_next_hour_forest(
        spark, medium_dir
    ).collect()
    trailing_means = [
        statistics.mean(sample_counts[start:]) for start in range(len(sample_counts))
    ]
    tolerance = statistics.mean(sample_counts) / 10
    assert hour_index == len(sample_counts) and prediction == round(prediction, 2)
    assert (
        min(trailing_means) - tolerance <= prediction <= max(trailing_means) + tolerance
    )
    assert queries.forecast_forest(spark, medium_dir).collect() == [
        (hour_index, prediction)
    ]


def test_saved_forest_fits_better_than_mean_baseline(
    sample_flights, sample_counts, tmp_path
):
    fitted_df = forecasts.train_and_save_forest(
        hourly_trend(sample_flights), str(tmp_path / "model")
    )
    *training_rows, forecast_row = fitted_df.orderBy("hour_index").collect()
    assert (tmp_path / "model/metadata").is_dir()
    assert [row.label for row in training_rows] == sample_counts
    assert forecast_row == (len(training_rows), None, None, training_rows[-1].fitted)
    mse = statistics.mean((row.fitted - row.label) ** 2 for row in training_rows)
    assert mse < statistics.pvariance(sample_counts)


def test_models_are_compared_on_holdout_set(spark, store):
    training = [3, 9, 4, 8, 12, 7, 15, 11, 10]
    holdout = [500, 600, 700]
    trend_df = make_df(spark, make_trend_rows(training + holdout), TREND_SCHEMA)
    rows = forecasts.compare_models(store, trend_df).orderBy("hour_index").collect()

    expected_linear = np.polyval(np.polyfit(range(9), training, 1), [9, 10, 11])
    (forest_prediction,) = {row.forest_prediction for row in rows}
    assert [(row.hour_index, row.actual) for row in rows] == list(
        zip([9, 10, 11], holdout)
    )
    assert [row.linear_prediction for row in rows] == pytest.approx(expected_linear)
    assert 0 <= forest_prediction <= max(training)
    for model, errors in (
        ("linear", expected_linear - holdout),
        ("forest", np.subtract(forest_prediction, holdout)),
    ):
        expected = (np.abs(errors).mean(), math.sqrt((errors**2).mean()))
        assert read_model_errors(store, "model_comparison")[model][1:] == pytest.approx(
            expected
        )


def test_model_comparison_is_empty_for_single_hour(spark, store):
    assert (
        forecasts.compare_models(
            store, make_df(spark, make_trend_rows([5]), TREND_SCHEMA)
        ).collect()
        == []
    )


def test_seasonal_model_beats_baseline_on_final_week(store, sample_flights, medium_dir):
    forecast_df = forecasts.forecast_country_week(store, sample_flights)
    assert_matches_sql(
        forecast_df.drop("prediction"), queries.COUNTRY_WEEK_BASELINE_SQL, medium_dir
    )
    assert all(0 <= row.prediction < math.inf for row in forecast_df.collect())
    errors = read_model_errors(store, "country_week")
    assert (
        errors["seasonal"].root_mean_squared_error
        < errors["baseline"].root_mean_squared_error
    )


def test_seasonal_model_has_no_leakage_from_final_week(spark):
    history = [
        make_flight(timestamp=MIDNIGHT_EPOCH - 3_600 * hour) for hour in (0, 0, 1, 30)
    ]
    quiet_week = [
        make_flight(timestamp=MIDNIGHT_EPOCH + 3_600),
        make_flight(timestamp=MIDNIGHT_EPOCH + SECONDS_PER_WEEK),
    ]
    busy_week = quiet_week * 9 + [
        make_flight(
            timestamp=MIDNIGHT_EPOCH + SECONDS_PER_WEEK, origin_country="Newland"
        )
    ]
    quiet_df, busy_df = (
        forecast_final_week(make_df(spark, history + week))
        for week in (quiet_week, busy_week)
    )
    assert [row.actual for row in busy_df.collect()] == [9, 9]
    assert_same_rows(quiet_df.drop("actual"), busy_df.drop("actual"))


@pytest.mark.parametrize("folder", ["small_dir", "medium_dir"])
def test_speed_estimates_beat_baseline_on_final_week(spark, store, request, folder):
    data_dir = request.getfixturevalue(folder)
    flights_df = spark.read.parquet(f"{data_dir}/flights.parquet")
    estimates_df = forecasts.estimate_missing_speeds(store, flights_df)
    assert_matches_sql(
        estimates_df.select("id", "role", "actual"), queries.SPEED_ROLES_SQL, data_dir
    )
    errors = read_model_errors(store, "speed_estimates")
    assert (
        errors["track_median"].mean_absolute_error
        < errors["baseline"].mean_absolute_error
    )


def test_speed_estimates_are_finite_deterministic_and_free_of_label_leakage(spark):
    null_row = dict.fromkeys(make_flight()) | {"id": "blank"}
    outliers = [make_flight(velocity=1e308), make_flight(velocity=1e308)]
    flights_df = make_df(spark, [*messy_flights(), null_row, *outliers])
    holdout_rows = [
        make_flight(
            timestamp=MIDNIGHT_EPOCH + 9 * SECONDS_PER_WEEK, icao24=f"abc{n:03d}"
        )
        for n in range(20)
    ]
    original_df = flights_df.union(make_df(spark, holdout_rows))
    perturbed_df = flights_df.union(
        make_df(spark, holdout_rows).withColumn("velocity", lit(1.0))
    ).repartition(7)

    original_estimates, perturbed_estimates = (
        dict(estimate_speeds(df).select("id", "estimate").collect())
        for df in (original_df, perturbed_df)
    )
    assert original_estimates == perturbed_estimates and "blank" in original_estimates
    assert all(map(math.isfinite, original_estimates.values()))


def test_speed_estimates_are_empty_without_training_data(spark):
    assert (
        estimate_speeds(
            make_df(spark, [make_flight(), make_flight(velocity=None)])
        ).collect()
        == []
    )
