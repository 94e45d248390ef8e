"""Helpers for building SQL expressions and using them with the DataFrame API."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

MAX_BIGINT = 2**63 - 1


def named_columns(**expressions: str) -> list[Column]:
    """Build one aliased column per keyword for ``select`` or ``agg``, e.g. ``named_columns(records="count(*)")``."""
    return [
        F.expr(f"{expression} AS `{name}`") for name, expression in expressions.items()
    ]


def string_literal(text: str) -> str:
    """Quote and escape ``text`` as a SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def listed(values: Iterable[str | int | float]) -> str:
    """Format values as comma-separated SQL literals for ``IN (...)`` or ``array(...)``."""
    return ", ".join(
        string_literal(value) if isinstance(value, str) else str(value)
        for value in values
    )


def total(value: str, where: str = "true") -> str:
    """Sum ``value`` over the rows matching ``where``, returning 0 if there are none."""
    return f"coalesce(sum(if({where}, {value}, NULL)), 0)"


def array_sum(values: str) -> str:
    """Sum an array's elements, treating null elements and a null array as 0."""
    return f"coalesce(aggregate({values}, 0L, (so_far, item) -> so_far + coalesce(item, 0)), 0)"


def array_length(values: str) -> str:
    """Return the number of elements in an array, or 0 for null."""
    return f"coalesce(array_size({values}), 0)"


def divide_half_even(dividend: str, divisor: str, decimals: int) -> str:
    """Divide two integers and round half to even, using exact arithmetic instead of floating point to round.

    The divisor must be positive; a divisor of 0 returns null.
    """
    scale = 10**decimals
    numerator = f"(CAST({dividend} AS DECIMAL(24, 0)) * {scale})"
    denominator = f"CAST(nullif({divisor}, 0) AS DECIMAL(20, 0))"
    remainder = f"pmod({numerator}, {denominator})"
    quotient = f"(({numerator} - {remainder}) div {denominator})"
    return f"(({quotient} + int(2 * {remainder} + pmod({quotient}, 2) > {denominator})) / {scale}D)"
