"""Text cleaning expressions for trip and station fields."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from spokeflow.schemas import MISSING_TOKENS

# Leading and trailing white space in the Unicode sense (tabs, NBSP, ideographic space...).
_EDGE_SPACE = r"(?U)^\s+|\s+$"
# A station code: exactly four ASCII digits and one white-space character
# (space, tab, LF, CR, FF or VT), removed once from the front.
_STATION_CODE = r"^[0-9]{4}[ \t\n\r\f\x0B]"


def strip_unicode(c: Column) -> Column:
    """Remove leading and trailing Unicode white space (``trim`` keeps tabs and NBSP). Texts
    that begin and end with a visible ASCII character, nearly all, need no search for it."""
    visible = F.ascii(c).between(33, 126) & F.ascii(F.substring(c, -1, 1)).between(33, 126)
    return F.when(visible, c).otherwise(F.regexp_replace(c, _EDGE_SPACE, ""))


def strip_station_code(c: Column) -> Column:
    """``'0417 Cedar Ave'`` -> ``'Cedar Ave'``; ``'00012 X'`` stays; only one code goes."""
    return F.regexp_replace(c, _STATION_CODE, "")


def station_code(c: Column) -> Column:
    """The four digits that ``strip_station_code`` removes, or null."""
    return F.when(c.rlike(_STATION_CODE), F.substring(c, 1, 4))


def missing_to_null(c: Column) -> Column:
    """Null when the text equals a missing-value token exactly."""
    return F.when(~c.isin(*MISSING_TOKENS), c)


def base_name(path: Column) -> Column:
    """The part of a path after its last '/'."""
    return F.regexp_extract(path, r"([^/]*)$", 1)


def drop_last_extension(name: Column) -> Column:
    return F.regexp_replace(name, r"\.[^.]*$", "")


def file_period(name: Column) -> Column:
    """Text after the last '_' of the file stem (the whole stem if there is none)."""
    return F.substring_index(drop_last_extension(name), "_", -1)


def period_start(period: Column) -> Column:
    """Midnight starting a 'YYYY' or 'YYYY-MM' period; null for any other text."""
    year = F.regexp_extract(period, r"^(\d{4})(?:-(\d{2}))?$", 1)
    month = F.regexp_extract(period, r"^(\d{4})-(\d{2})$", 2)
    return F.when(
        period.rlike(r"^\d{4}$"),
        F.try_make_timestamp_ntz(year.cast("int"), F.lit(1), F.lit(1), F.lit(0), F.lit(0), F.lit(0)),
    ).when(
        period.rlike(r"^\d{4}-\d{2}$"),
        F.try_make_timestamp_ntz(year.cast("int"), month.cast("int"), F.lit(1), F.lit(0), F.lit(0), F.lit(0)),
    )


def bad_station_text(c: Column) -> Column:
    """Station text an earlier loader used for 'missing'."""
    return c.isNull() | c.isin("", "nan", "None")
