"""Prevent an expensive expression from being evaluated more than once per row."""

from pyspark.sql import Column
from pyspark.sql.functions import array, explode


def evaluate_once(column: Column) -> Column:
    """Wrap ``column`` so the optimizer does not inline it into every filter and expression that references it.

    The result is a single-row generator, so it must be selected as a top-level column.
    """
    return explode(array(column))
