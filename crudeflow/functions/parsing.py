"""Typing of exported text: dates and numbers, bad input becoming null.

Exports are read as text and typed here.  Every parser is lenient (null on bad
input) unless wrapped in :func:`strict`, which fails the job instead.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

ColumnOrName = Column | str

# A date written exactly as four-digit year, two-digit month and day.
ISO_DATE_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
# A plain signed decimal number: no exponent, no thousands separators.
PLAIN_NUMBER_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"
# A plain signed whole number.
PLAIN_WHOLE_TEXT = r"^[+-]?[0-9]+\z"


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def iso_date(c: ColumnOrName) -> Column:
    """``yyyy-MM-dd`` text to a date; null unless written exactly so and real."""
    c = _col(c)
    return F.when(c.rlike(ISO_DATE_TEXT), F.try_to_date(c, "yyyy-MM-dd"))


def us_date(c: ColumnOrName) -> Column:
    """``M/d/yyyy`` text (leading zeros optional) to a date, else null."""
    return F.try_to_date(_col(c), "M/d/yyyy")


def any_date(c: ColumnOrName, forms: Sequence[str]) -> Column:
    """Text in the first of ``forms`` that reads it, as a date; else null.

    A failed try is slow, so a form is tried only on text that holds its separators.
    """
    c = _col(c)

    def tried(form: str) -> Column:
        separators = sorted({mark for mark in form if not mark.isalnum() and not mark.isspace()})
        parsed = F.try_to_date(c, form)
        if not separators or set(separators) & set("[]'"):  # optional or quoted parts
            return parsed
        return F.when(reduce(and_, [c.contains(mark) for mark in separators]), parsed)

    return F.coalesce(*[tried(form) for form in forms])


def any_timestamp(c: ColumnOrName, forms: Sequence[str]) -> Column:
    """A date in one of ``forms``, a space and a time of day, as a timestamp
    without time zone; else null."""
    c = _col(c)
    day = any_date(F.substring_index(c, " ", 1), forms)
    return F.concat_ws(" ", day, F.substring_index(c, " ", -1)).try_cast("timestamp_ntz")


def plain_decimal(c: ColumnOrName, precision: int = 18, scale: int = 6) -> Column:
    """Plain signed decimal text to an exact decimal, else null."""
    c = _col(c)
    return F.when(c.rlike(PLAIN_NUMBER_TEXT), c.try_cast(DecimalType(precision, scale)))


def plain_double(c: ColumnOrName) -> Column:
    """Plain signed decimal text to a double, else null."""
    c = _col(c)
    return F.when(c.rlike(PLAIN_NUMBER_TEXT), c.try_cast("double"))


def plain_whole_number(c: ColumnOrName) -> Column:
    """Plain signed decimal text to a whole number (bigint), else null.

    Integral text casts directly; text with a fraction is truncated toward
    zero, as a count exported with a trailing ``.0`` should be.
    """
    c = _col(c)
    return (
        F.when(c.rlike(PLAIN_WHOLE_TEXT), c.try_cast("bigint"))
        .when(c.rlike(PLAIN_NUMBER_TEXT), c.try_cast("decimal(38,10)").try_cast("bigint"))
    )


def strict(parsed: Column, raw: ColumnOrName, what: str) -> Column:
    """Fail the job on the first non-null ``raw`` value that did not parse."""
    raw = _col(raw)
    return F.when(
        parsed.isNull() & raw.isNotNull(),
        F.raise_error(F.concat(F.lit(f"unparsable {what}: '"), raw, F.lit("'"))),
    ).otherwise(parsed)


def cast_date_columns(df, containing: str | None = None, exclude=(), fmt: str = "yyyy-MM-dd"):
    """Cast columns chosen by name to dates, failing on text that does not parse.

    With ``containing``, the columns whose name contains it; otherwise every
    column not in ``exclude``.  Columns already typed as dates are kept.
    """
    chosen = [
        f.name for f in df.schema.fields
        if f.name not in exclude and (containing is None or containing in f.name)
        and f.dataType.simpleString() != "date"
    ]
    return df.withColumns(
        {c: strict(F.try_to_date(F.col(c).cast("string"), fmt), F.col(c), c) for c in chosen}
    )
