"""Aggregates that are taken on the side while rows are written, and so cost no job of their own."""

from functools import cached_property
from typing import Any

from pyspark.sql import Column, DataFrame, Observation


class Figures:
    """Named ``aggregates`` of one frame. They can be looked up once what ``watch`` returned has been written."""

    def __init__(self, **aggregates: Column):
        self._aggregates = aggregates
        self._observation = Observation()

    def watch(self, rows: DataFrame) -> DataFrame:
        """``rows`` unchanged. No shuffle may follow, or a task repeated after an executor loss would count twice."""
        return rows.observe(
            self._observation,
            *(value.alias(name) for name, value in self._aggregates.items())
        )

    def __getitem__(self, name: str) -> Any:
        return self._values[name]

    @cached_property
    def _values(self) -> dict[str, Any]:
        return self._observation.get
