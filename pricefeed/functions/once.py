"""Columns that are dear to compute."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def computed_once(df: DataFrame, columns: dict[str, Column]) -> DataFrame:
    """``df`` with further columns, each computed once for a row even if later steps filter by them.

    Spark moves a filter below the columns that it tests and computes them there again.
    It leaves filters above a generator, so the columns come out of one that gives
    exactly one row for each row.
    """
    made = F.array(F.struct(*[column.alias(name) for name, column in columns.items()]))
    return df.withColumn("_once", made).select(*df.columns, F.inline_outer("_once"))


def bound(column: Column, use: Callable[[Column], Column]) -> Column:
    """``use(column)``, with ``column`` computed once; inside lambdas Spark computes it at each mention."""
    return F.get(F.transform(F.array(column), use), F.lit(0))
