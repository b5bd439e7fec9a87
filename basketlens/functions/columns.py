"""Column expressions: dates from yyyymmdd codes, guarded ratios, labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def date_from_code(code: Column) -> Column:
    """A yyyymmdd integer as a date; null when it is not a calendar date."""
    text = F.lpad(code.cast("string"), 8, "0")
    return F.when(code.between(1, 99991231), F.try_to_date(text, "yyyyMMdd"))


def day_number(date: Column) -> Column:
    """Days since 1970-01-01."""
    return F.unix_date(date)


def ratio_or_zero(num: Column, den: Column) -> Column:
    """num / den, 0 when both are 0 (a cell without purchases)."""
    return F.when((num == 0) & (den == 0), F.lit(0.0)).otherwise(F.try_divide(num, den))


def indicator(cond: Column) -> Column:
    """A 0/1 integer flag; null conditions give 0."""
    return F.coalesce(cond.cast("int"), F.lit(0))


def status_label(status: Column) -> Column:
    """Chart label of a loyalty status: -1 total, 0 non-redeemer, 1 redeemer."""
    return (
        F.when(status == -1, F.lit("Total"))
        .when(status == 0, F.lit("Non-redeemer"))
        .when(status == 1, F.lit("Redeemer"))
    )


def trimmed(column: str) -> Column:
    """Text without white space of any kind at its ends."""
    return F.regexp_replace(column, r"^\s+|\s+$", "")
