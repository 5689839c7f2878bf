"""Plain Python representation of a decision tree that converts to a table, a string or a single column expression."""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from textwrap import indent

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crosscut.sources.tables import from_records

RULES_SCHEMA = """node_path string, slot int, threshold double, left_values string,
                  row_count bigint, prediction double, impurity double"""


@dataclass(frozen=True)
class Node:
    """A leaf or split node. A row goes left if feature ``slot`` is at most ``threshold`` or is in ``left_values``."""

    prediction: float | None = None
    slot: int | None = None
    threshold: float | None = None
    left_values: tuple[float, ...] = ()
    left: "Node | None" = None
    right: "Node | None" = None
    label_counts: tuple[float, ...] = ()

    def walk(self, path: str = "T") -> Iterator[tuple[str, "Node"]]:
        """Yield ``(path, node)`` in preorder. Paths start with ``T`` for the root and add ``L`` or ``R`` per level."""
        yield path, self
        if self.slot is not None:
            yield from self.left.walk(f"{path}L")
            yield from self.right.walk(f"{path}R")

    def predict(self, max_depth: int | None = None) -> Column:
        """Build a prediction expression over the ``features`` array column, truncating the tree at ``max_depth``."""
        return F.expr(self._as_sql(math.inf if max_depth is None else max_depth))

    def _as_sql(self, depth: float) -> str:
        if self.slot is None or not depth:
            return "double(NULL)" if self.prediction is None else f"{self.prediction}D"
        return f"IF({self._condition('D')}, {self.left._as_sql(depth - 1)}, {self.right._as_sql(depth - 1)})"

    def _condition(self, literal_suffix: str = "") -> str:
        if self.threshold is not None:
            return f"features[{self.slot}] <= {self.threshold}{literal_suffix}"
        return f"features[{self.slot}] in ({', '.join(f'{value}{literal_suffix}' for value in self.left_values)})"

    def __str__(self) -> str:
        if self.slot is None:
            return f"predict {self.prediction}"
        return f"if {self._condition()}:\n{indent(str(self.left), '  ')}\nelse:\n{indent(str(self.right), '  ')}"

    def as_table(self, spark: SparkSession) -> DataFrame:
        """Return a DataFrame with one ``RULES_SCHEMA`` row per node of a trained tree."""

        def to_row(path: str, node: Node) -> tuple:
            row_count = sum(node.label_counts)
            impurity = 1 - sum((count / row_count) ** 2 for count in node.label_counts)
            left_values = ",".join(map(str, node.left_values)) or None
            return (
                path,
                node.slot,
                node.threshold,
                left_values,
                int(row_count),
                node.prediction,
                impurity,
            )

        return from_records(
            spark, (to_row(path, node) for path, node in self.walk()), RULES_SCHEMA
        )
