"""Measure a job's shuffles, broadcasts and sorts from the metrics of its executed plans."""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field
from typing import NamedTuple
from unittest import mock

from pyspark.sql import DataFrame, DataFrameWriter

_DATA_MOVEMENT_OPERATORS = {
    "Exchange": "shuffle",
    "BroadcastExchange": "broadcast",
    "Sort": "sort",
}


class DataMovement(NamedTuple):
    kind: str
    columns: set[str]
    rows: int


@dataclass
class DataMovementMetrics:
    moves: list[DataMovement] = field(default_factory=list)

    def rows(self, kind: str, *columns: str) -> list[int]:
        """Return the row count of each operator of `kind` whose schema has all of `columns`."""
        return [
            m.rows for m in self.moves if m.kind == kind and m.columns >= set(columns)
        ]

    def run(self, df: DataFrame) -> None:
        execution = df._jdf.queryExecution()
        execution.toRdd().count()
        self._rows_out(execution.executedPlan())

    def _rows_out(self, node) -> int:
        name = node.nodeName()
        if name == "AdaptiveSparkPlan":
            return self._rows_out(node.executedPlan())
        if name.endswith("QueryStage"):
            return self._rows_out(node.plan())
        children = node.children()
        output_metric = node.metrics().get("numOutputRows")
        input_rows = sum(
            self._rows_out(children.apply(i)) for i in range(children.size())
        )
        if name in _DATA_MOVEMENT_OPERATORS:
            self.moves.append(
                DataMovement(
                    _DATA_MOVEMENT_OPERATORS[name],
                    set(node.schema().fieldNames()),
                    input_rows,
                )
            )
        return output_metric.get().value() if output_metric.isDefined() else input_rows


@contextmanager
def movements() -> Iterator[DataMovementMetrics]:
    """Collect metrics for each Parquet write in the block by running its plan one extra time."""
    metrics = DataMovementMetrics()
    original_write = DataFrameWriter.parquet

    def measure_and_write(writer, *args, **kwargs):
        metrics.run(writer._df)
        original_write(writer, *args, **kwargs)

    with mock.patch.object(DataFrameWriter, "parquet", measure_and_write):
        yield metrics
