"""Classification metrics comparing ``prediction`` with the label ``is_anomaly``. Anomalies are the positive class."""

from collections import Counter
from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

# The (prediction, label) pair for each cell of the confusion matrix.
_CONFUSION_CELLS = {"tp": (1, 1), "fp": (1, 0), "fn": (0, 1), "tn": (0, 0)}


class Confusion(NamedTuple):
    """Counts of true and false positives and negatives."""

    tp: int
    fp: int
    fn: int
    tn: int

    @classmethod
    def of(cls, scored_df: DataFrame) -> "Confusion":
        return cls(*scored_df.agg(*confusion_counts()).first())

    @classmethod
    def of_cells(cls, counts: Counter) -> "Confusion":
        """Build a confusion matrix from counts keyed by ``(prediction, label)``."""
        return cls(*(counts[cell] for cell in _CONFUSION_CELLS.values()))

    @classmethod
    def pooled(cls, matrices: Iterable["Confusion"]) -> "Confusion":
        return cls(*map(sum, zip(*matrices)))

    @property
    def rows(self) -> int:
        return sum(self)

    @property
    def correct(self) -> int:
        return self.tp + self.tn

    @property
    def accuracy(self) -> float | None:
        return self.correct / self.rows if self.rows else None


def confusion_counts(weight: str = "1") -> list[Column]:
    """Return aggregate expressions for ``tp``, ``fp``, ``fn`` and ``tn``, weighting each row by ``weight``."""
    return [
        expr(
            f"coalesce(sum(if(prediction = {prediction} AND is_anomaly = {label}, {weight}, 0)), 0) AS {name}"
        )
        for name, (prediction, label) in _CONFUSION_CELLS.items()
    ]
