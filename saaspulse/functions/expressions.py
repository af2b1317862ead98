"""Scalar column expressions.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation. The session must be in UTC (see ``saaspulse.session.use_utc``).
"""

from __future__ import annotations

import sys
import unicodedata
from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

# Every Unicode space separator (category Zs: ordinary, no-break, em, ideographic, ...).
# Tabs and line breaks are not in the category, so trimming keeps them.
SPACE_SEPARATORS = "".join(chr(c) for c in range(sys.maxunicode + 1) if unicodedata.category(chr(c)) == "Zs")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean_id(c: Column | str) -> Column:
    """Trim Unicode space separators at both ends; an id of spaces only becomes ''.

    A character-set trim, which Spark evaluates without a regular expression.
    """
    return F.trim(_col(c), F.lit(SPACE_SEPARATORS))


def clean_text(c: Column | str) -> Column:
    """Trim like ``clean_id``, then turn the empty string into NULL."""
    return F.nullif(clean_id(c), F.lit(""))


def week_start(c: Column | str) -> Column:
    """Monday 00:00 of the week holding the instant."""
    return F.date_trunc("week", _col(c))


def day_start(c: Column | str) -> Column:
    """Midnight of the day holding the instant."""
    return F.date_trunc("day", _col(c))


def days_between(start: Column | str, end: Column | str) -> Column:
    """Signed number of midnights from ``start`` to ``end``; NULL if either is NULL."""
    return F.datediff(_col(end), _col(start)).cast("long")


def full_name(first: Column | str, last: Column | str) -> Column:
    """First and last name joined by a space; NULL if either is NULL."""
    return F.concat(_col(first), F.lit(" "), _col(last))


def round2(x: Column | str) -> Column:
    """Round a double to two places, halves away from zero.

    Scaling by 100 and rounding to a whole number rounds the binary value as
    it is: 174 / 80 is stored just below 2.175 and gives 2.17, as most SQL
    engines do, where rounding the shortest decimal text of the double would give 2.18.
    """
    return F.round(_col(x).cast("double") * 100.0, 0) / 100.0


def ratio(n: Column | str, d: Column | str) -> Column:
    """n / d in doubles, rounded to two places; NULL when d is 0 or NULL."""
    d = _col(d)
    return round2(F.when(d != 0, _col(n).cast("double") / d.cast("double")))


def pct(n: Column | str, d: Column | str) -> Column:
    """100 * n / d in doubles, rounded to two places; NULL when d is 0 or NULL."""
    d = _col(d)
    return round2(F.when(d != 0, _col(n).cast("double") * 100.0 / d.cast("double")))


def instant(ts: datetime) -> Column:
    """A timestamp literal for one instant."""
    return F.lit(ts).cast("timestamp")
