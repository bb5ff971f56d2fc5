import pytest

from skytally.plans.dashboard import describe_panels, load_chart_data, load_panels
from skytally.plans.forecasts import forecast_with_forest
from tests.comparing import assert_same_rows


@pytest.fixture
def files(tmp_path):
    return tmp_path / "summary.csv", tmp_path / "trend.csv"


def test_each_panel_requires_only_its_own_file_and_columns(spark, files):
    files[1].write_text("flights_per_hour\n9\n5\n1\n")
    panels = load_panels(spark, *map(str, files))

    assert "summary.csv does not exist" in str(panels["countries"].problem)
    assert "trend.csv has no column hour_slot" in str(panels["hours"].problem)
    assert_same_rows(
        describe_panels(spark, panels),
        [
            ("countries", "missing_file", None, None),
            ("hours", "missing_column", None, None),
            ("forecast", "ok", 3, -3.0),
        ],
    )
    assert forecast_with_forest(spark, str(files[1])).first().hour_index == 3


def test_chart_data_loads_when_only_one_file_exists(spark, files):
    with pytest.raises(FileNotFoundError, match="summary.csv"):
        load_chart_data(spark, *map(str, files))
    files[1].write_text("hour_slot,flights_per_hour\n2024-01-01 07:00:00,3\n")
    (row,) = load_chart_data(spark, *map(str, files)).collect()
    assert (row.chart, row.observations) == ("hours", 3)
