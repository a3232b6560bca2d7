"""Column expressions shared by the operators: JSON typing, text splitting, sentiment."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def evaluate_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add columns whose expressions are evaluated exactly once per row.

    Catalyst inlines a projected expression into every later filter or
    projection that reads it, so an expensive expression (a JSON parse, a
    sentiment fold) read by several columns or a filter would run several
    times per row.  Producing the values through a generator (``inline`` of
    a one-element array) makes them plain attributes that later operators
    read without re-evaluation.  Filters on other columns still move below it.
    """
    packed = F.array(F.struct(*[expr.alias(name) for name, expr in columns.items()]))
    return df.select("*", F.inline(packed))
