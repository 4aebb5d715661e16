"""Numeric column expressions: finiteness checks, decade bucketing and popularity tolerance."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def quoted(name: str) -> str:
    """Quote a column name as a Spark SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def _is_finite_sql(name: str) -> str:
    # Spark orders NaN above infinity, so one comparison rules out both.
    return f"abs(double({quoted(name)})) < double('Infinity')"


def finite(name: str) -> Column:
    """Cast a column to double, replacing NaN and infinite values with null."""
    return F.expr(f"CASE WHEN {_is_finite_sql(name)} THEN double({quoted(name)}) END")


def all_finite(columns: Iterable[str]) -> Column:
    """Check whether all the given columns are finite. Never returns null."""
    return F.expr(f"coalesce({' AND '.join(map(_is_finite_sql, columns))}, false)")


def decade_start(year: Column) -> Column:
    """Return the first year of the decade, e.g. 1990 for 1994."""
    return year - F.pmod(year, F.lit(10))


def decade_label(year: Column) -> Column:
    """Return the decade label, e.g. ``1990s`` for 1994, or null if the year is null."""
    return F.concat(decade_start(year).cast("string"), F.lit("s"))


def scaled_tolerance_bounds(
    target: Column, percent: Column | float
) -> tuple[Column, Column]:
    """Return the lower and upper bounds of ``target`` plus or minus ``percent``, scaled by 100.

    Scaling keeps integers exact, so rounding error in 0.9 or 1.1 cannot exclude boundary values.
    """
    target = target.cast("double")
    return target * (100 - percent), target * (100 + percent)


def is_within_tolerance(
    value: Column, target: Column, percent: Column | float
) -> Column:
    """Check whether ``value`` is within ``percent`` of ``target``, bounds inclusive."""
    return (value.cast("double") * 100).between(
        *scaled_tolerance_bounds(target, percent)
    )
