"""Parse and validate string quantities, and compute count discrepancies."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    concat,
    greatest,
    lit,
    pmod,
    raise_error,
    struct,
    substring_index,
    to_json,
    when,
)

AMOUNT_TYPE = "decimal(28,3)"


def is_unit_count(qty_col: str) -> Column:
    """Check whether the string represents a positive integer, such as ``3`` or ``2.000``."""
    return col(qty_col).rlike(r"^0*[1-9][0-9]*(\.0+)?\z")


def parse_unit_count(qty_col: str, line: Sequence[str] = ()) -> Column:
    """Parse the string as a unit count, or return null if it is not a positive integer.

    A value that overflows ``bigint`` fails the job. The error includes the ``line`` columns to identify the row.
    """
    overflow_error = raise_error(
        concat(lit("too many units to count: "), to_json(struct(*line, qty_col)))
    )
    return when(
        is_unit_count(qty_col),
        coalesce(substring_index(qty_col, ".", 1).try_cast("bigint"), overflow_error),
    )


def unit_count_error(qty_col: str) -> Column:
    """Return the reason the string is not a valid unit count, or null if it is valid."""
    raw_qty = col(qty_col)
    return (
        when(is_unit_count(qty_col), None)
        .when(raw_qty.isNull() | (raw_qty == ""), "missing")
        .when(~raw_qty.rlike(r"^-?[0-9]+(\.[0-9]+)?\z"), "not_a_number")
        .when(raw_qty.startswith("-") | ~raw_qty.rlike("[1-9]"), "not_positive")
        .otherwise("fractional")
    )


def parse_amount(qty_col: str) -> Column:
    """Parse a quantity that may be fractional, such as metres of cable, or return null if it is invalid."""
    return when(
        col(qty_col).rlike(r"^[0-9]{1,12}(\.[0-9]{1,3})?\z"),
        col(qty_col).cast("decimal(18,3)"),
    )


def surplus(discrepancy_col: str = "discrepancy") -> Column:
    """Return the number of units that are installed but not booked."""
    return greatest(col(discrepancy_col), lit(0))


def shortage(discrepancy_col: str = "discrepancy") -> Column:
    """Return the number of units that are booked but not installed."""
    return greatest(-col(discrepancy_col), lit(0))


def floor_div(value: Column, divisor: int) -> Column:
    """Perform exact integer division, rounding towards negative infinity."""
    return call_function("div", value - pmod(value, lit(divisor)), lit(divisor))
