"""Fixed code lookups used identically in training and serving."""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F

from riskdesk import schema as S


def _literal_map(mapping: dict) -> Column:
    return F.create_map(*[F.lit(x) for x in chain.from_iterable(mapping.items())])


def priority_code(col: str = "priority") -> Column:
    """Ordinal priority code; unknown values, variants and null take the middle code."""
    code = _literal_map(S.PRIORITY_CODES)[F.col(col)]
    return F.coalesce(code, F.lit(S.UNKNOWN_PRIORITY_CODE)).cast("int")


def serving_code(col: str, values: list[str] | None = None) -> Column:
    """Position of the value in the column's sorted serving list; anything else is 0."""
    values = values if values is not None else S.SERVING_CATEGORIES[col]
    code = _literal_map({v: i for i, v in enumerate(values)})[F.col(col)]
    return F.coalesce(code, F.lit(0)).cast("int")
