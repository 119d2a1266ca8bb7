"""Costly expressions that several filters and columns of a plan use."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def worked_out_once(value: Column) -> Column:
    """The value as a column that is computed once a row.

    Spark copies a plain expression into every later filter that uses it, where it is computed again for each mention. It
    does not copy what explode returns.
    """
    return F.explode(F.array(value))
