"""Scalar column expressions.

All of these are built-in Spark expressions, so they stay inside whole-stage code
generation. Timestamps are ``TIMESTAMP_NTZ`` throughout: no session time zone is
ever applied to a click time.
"""

from __future__ import annotations

import datetime as _dt
import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

# The four category dimensions, in the order every output lists them.
DIMENSIONS = ("browser", "os", "country", "referrer")

# Stored widths: browser, os and country names hold 50 characters, referrer
# origins 100.
CATEGORY_WIDTH = 50
ORIGIN_WIDTH = 100

# Accents are the combining marks of these code points. A letter has accents if
# it decomposes into one base letter and such marks.
_ACCENTS = [chr(c) for c in range(0x300, 0x370)]


def _unaccented() -> dict[str, str]:
    letters = {}
    for code in range(0xC0, 0x2200):
        base, *marks = unicodedata.normalize("NFD", chr(code))
        if base != chr(code) and all(m in _ACCENTS for m in marks):
            letters[chr(code)] = base
    return letters


def ntz(value) -> Column:
    """A ``TIMESTAMP_NTZ`` literal from a string, date or datetime."""
    if isinstance(value, _dt.datetime):
        value = value.strftime("%Y-%m-%d %H:%M:%S.%f")
    elif isinstance(value, _dt.date):
        value = value.strftime("%Y-%m-%d 00:00:00")
    return F.lit(str(value)).cast("timestamp_ntz")


def run_date(as_of) -> Column:
    """The calendar date of the run clock (``today``)."""
    return F.to_date(ntz(as_of))


def day_start(ts: Column) -> Column:
    return F.to_date(ts)


def month_start(ts: Column) -> Column:
    return F.trunc(F.to_date(ts), "month")


def year_start(ts: Column) -> Column:
    return F.trunc(F.to_date(ts), "year")


def bounded(value: Column, width: int = CATEGORY_WIDTH) -> Column:
    """The first ``width`` characters (code points); NULL stays NULL."""
    return F.left(value, F.lit(width))


def referrer_origin(referer: Column) -> Column:
    """Text before the third '/', or all of it with fewer, cut to 100 characters.

    Purely textual: scheme, user info, port, case and a query without a path all
    stay, so ``'https://a.example/x/y'`` gives ``'https://a.example'``.
    """
    return F.left(F.substring_index(referer, "/", 3), F.lit(ORIGIN_WIDTH))


def folded(value: Column) -> Column:
    """A key that is equal for values that match ignoring case, accents and trailing spaces.

    Leading spaces still count, and so do other likenesses: ``²`` is not ``2``.
    A plain string, so grouping by it hashes. Used on distinct spellings.
    """
    letters = _unaccented()
    # Marks on their own have no counterpart, which deletes them.
    return F.translate(F.lower(F.rtrim(value)), "".join(letters) + "".join(_ACCENTS), "".join(letters.values()))


def epoch_week(day: Column) -> Column:
    """Weeks since 1970-01-01 (epoch weeks start on Thursday)."""
    return F.floor(F.unix_date(F.to_date(day)) / F.lit(7)).cast("long")
