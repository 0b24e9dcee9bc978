"""Lenient typing of export text: anything unparsable becomes null, never an error.

ANSI mode is on in Spark 4, so every parse goes through ``try_*`` functions.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number: optional sign, digits, optional fraction and exponent.
PLAIN_NUMBER = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"

# Accepted wall-clock layouts; month, day and hour may have one or two digits.
# 'yyyy-MM-dd HH:mm', 'yyyy-MM-dd HH:mm:ss', 'yyyy-MM-ddTHH:mm:ss' and 'M/d/yyyy H:mm'.
_ISO = r"^\d{4}-\d{1,2}-\d{1,2}( \d{1,2}:\d{2}(:[0-5]\d)?|T\d{1,2}:\d{2}:[0-5]\d)$"
_US = r"^\d{1,2}/\d{1,2}/\d{4} \d{1,2}:\d{2}$"


def timestamp_layout(c: Column) -> Column:
    """1 for the ISO layouts, 2 for 'M/d/yyyy H:mm', null for anything else."""
    return F.when(c.rlike(_ISO), F.lit(1)).when(c.rlike(_US), F.lit(2))


def timestamp_digits(c: Column) -> Column:
    """The digit groups of a timestamp text, in written order."""
    return F.regexp_extract_all(c, F.lit(r"\d+"), 0)


def timestamp_from_parts(layout: Column, digits: Column) -> Column:
    """Wall-clock timestamp from a layout code and digit groups; impossible dates give null.
    No time zone is involved."""
    def part(i):
        return F.get(digits, i).cast("int")

    iso = F.try_make_timestamp_ntz(part(0), part(1), part(2), part(3), part(4), F.coalesce(part(5), F.lit(0)))
    us = F.try_make_timestamp_ntz(part(2), part(0), part(1), part(3), part(4), F.lit(0))
    return F.when(layout == 1, iso).when(layout == 2, us)


def parse_timestamp(c: Column) -> Column:
    """Wall-clock timestamp from 'yyyy-MM-dd HH:mm[:ss]', 'yyyy-MM-ddTHH:mm:ss' or
    'M/d/yyyy H:mm'; impossible dates and other text give null. For many rows, compute
    ``timestamp_layout`` and ``timestamp_digits`` in one projection and
    ``timestamp_from_parts`` in the next, so each text is scanned once."""
    return timestamp_from_parts(timestamp_layout(c), timestamp_digits(c))


def parse_whole_number(c: Column) -> Column:
    """A number with a whole value as bigint ('12', '12.0', '1.2e1'); fractions, however
    small, and text give null."""
    dec = F.when(c.rlike(PLAIN_NUMBER), c.try_cast("decimal(38,10)"))
    # The decimal rounds to ten places, so a tiny fraction is told by its digits or as a double.
    written_fraction = c.rlike(r"^[^eE]*\.[0-9]*[1-9][0-9]*$")
    double = c.try_cast("double")
    vanished = (dec == 0) & c.rlike(r"^[^eE]*[1-9]")
    whole = (dec == F.floor(dec)) & (double == F.floor(double)) & ~written_fraction & ~vanished
    return F.when(c.rlike("^[0-9]{1,18}$"), c.try_cast("bigint")).when(whole, dec.try_cast("bigint"))


def parse_flag(c: Column) -> Column:
    """'true'/'yes' -> true, 'false'/'no' -> false, numbers: non-zero is true;
    null and anything else -> false."""
    low = F.lower(c)
    num = F.when(c.rlike(PLAIN_NUMBER), c.try_cast("double"))
    return (
        F.when(low.isin("true", "yes"), F.lit(True))
        .when(low.isin("false", "no"), F.lit(False))
        .when(num.isNotNull(), num != 0)
        .otherwise(F.lit(False))
    )


def parse_float(c: Column) -> Column:
    """Nearest 32-bit float of a plain decimal number; '812d' and other text give null."""
    return F.when(c.rlike(PLAIN_NUMBER), c.try_cast("float"))


def nan_to_null(c: Column) -> Column:
    """SQL null instead of NaN, so means and database loads see a missing value."""
    return F.when(~F.isnan(c), c)
