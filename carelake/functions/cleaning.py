"""Column expressions used to clean raw feed values.

Every function here returns a Spark ``Column`` built from built-in functions, so the
work stays inside whole-stage code generation and never calls into Python per row.
All parsers are NULL-safe under both ANSI and non-ANSI sessions: they guard the input
with a regular expression before casting and use ``try_*`` functions.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted date layouts, in the order they are tried. Each has a guard that demands
# two-digit month and day and a four-digit year, so '7/1/2019' never parses.
DATE_FORMATS: tuple[tuple[str, str], ...] = (
    ("MM/dd/yyyy", r"^[0-9]{2}/[0-9]{2}/[0-9]{4}$"),
    ("yyyy/MM/dd", r"^[0-9]{4}/[0-9]{2}/[0-9]{2}$"),
    ("yyyyMMdd", r"^[0-9]{8}$"),
)

INTEGER_PATTERN = r"^[+-]?[0-9]+$"
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
SPECIAL_FLOAT_PATTERN = r"^[+-]?(NaN|Infinity|inf)$"


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nullify(c: str | Column, tokens: Sequence[str]) -> Column:
    """NULL when the value equals one of ``tokens`` exactly (case and spaces count)."""
    c = col_of(c)
    return F.when(~c.isin(list(tokens)) | c.isNull(), c)


def parse_int(c: str | Column, type_name: str = "int") -> Column:
    """Optional sign and digits, outer spaces ignored; anything else (or overflow) is NULL.

    ``try_cast`` to an integral type already accepts exactly that (it rejects '12.0'
    and '1,234' and returns NULL on overflow), so no pattern check is needed.
    """
    return F.trim(col_of(c)).try_cast(type_name)


def parse_float(c: str | Column, type_name: str = "float") -> Column:
    """Plain decimal or scientific notation, or NaN/Infinity; anything else is NULL."""
    t = F.trim(col_of(c))
    ok = t.rlike(DECIMAL_PATTERN) | t.rlike(SPECIAL_FLOAT_PATTERN)
    return F.when(ok, t.try_cast(type_name))


def parse_date_at(c: str | Column, fmt: str, guard: str) -> Column:
    c = col_of(c)
    return F.when(c.rlike(guard), F.try_to_date(c, fmt))


def parse_date(c: str | Column, formats: Sequence[tuple[str, str]] = DATE_FORMATS) -> Column:
    """The first accepted layout that reads the whole value as a valid calendar date."""
    return F.coalesce(*[parse_date_at(c, fmt, guard) for fmt, guard in formats])


def date_format_matched(c: str | Column, formats: Sequence[tuple[str, str]] = DATE_FORMATS) -> Column:
    """Name of the layout ``parse_date`` used, NULL when none matched."""
    expr = None
    for fmt, guard in formats:
        hit = parse_date_at(c, fmt, guard).isNotNull()
        expr = F.when(hit, F.lit(fmt)) if expr is None else expr.when(hit, F.lit(fmt))
    return expr


def parse_date_strict(c: str | Column, fmt: str = "MM/dd/yyyy") -> Column:
    """Parse with one layout only, as the performance-year rule does."""
    guard = dict(DATE_FORMATS).get(fmt)
    c = col_of(c)
    return F.try_to_date(c, fmt) if guard is None else parse_date_at(c, fmt, guard)


def cast_value(c: str | Column, type_name: str) -> Column:
    """Cast a raw string to a silver type with the parsers above."""
    t = type_name.lower()
    if t in ("int", "integer", "bigint", "long", "smallint"):
        return parse_int(c, "bigint" if t in ("bigint", "long") else "int")
    if t in ("float", "double"):
        return parse_float(c, t)
    if t == "date":
        return parse_date(c)
    if t == "string":
        return col_of(c).cast("string")
    return col_of(c).try_cast(t)


def business_key_hash(parts: Iterable[str | Column], sep: str = "|") -> Column:
    """Lower-case hex MD5 of the parts joined by ``sep``; NULL parts are skipped.

    Dates enter as yyyy-MM-dd. An all-NULL key hashes the empty string, so the hash
    itself is never NULL.
    """
    return F.md5(F.concat_ws(sep, *[col_of(p).cast("string") for p in parts]))


def proper_case(c: str | Column) -> Column:
    """Lower-case the value, then upper-case its first character and each one after a space.

    Hyphens and apostrophes do not start words: "WINSTON-SALEM" gives "Winston-salem".
    Spark's ``initcap`` follows exactly this rule.
    """
    return F.initcap(col_of(c))


_NON_ALNUM = re.compile(r"[^a-z0-9]+")


def normalize_name(name: str) -> str:
    """Bronze column name of a raw header name (used for schemas held on the driver)."""
    return _NON_ALNUM.sub("_", name.strip().lower()).strip("_")


def normalize_name_col(c: str | Column) -> Column:
    """Column version of :func:`normalize_name`, applied to header fields in Spark."""
    lowered = F.lower(F.trim(col_of(c), F.lit(" \t\r\n")))
    return F.regexp_replace(F.regexp_replace(lowered, "[^a-z0-9]+", "_"), "^_+|_+$", "")


def utc_date(ts: str | Column) -> Column:
    """Calendar date of a timestamp in UTC, independent of the session time zone."""
    days = F.floor(F.unix_micros(col_of(ts)) / F.lit(86_400_000_000))
    return F.date_from_unix_date(days.cast("int"))


def known_ratio(c: str | Column) -> Column:
    """Ratio widened to DOUBLE, NULL when unknown (NULL or NaN)."""
    c = col_of(c)
    return F.when(c.isNotNull() & ~F.isnan(c), c.cast("double"))
