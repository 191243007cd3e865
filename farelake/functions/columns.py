"""Scalar column expressions shared by every layer.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation; none needs Python on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text forms accepted when typing raw fields.
DATE_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
TIMESTAMP_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?$"
OFFSET_TIMESTAMP_TEXT = (
    r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?(\+[0-9]{2}:[0-9]{2})?$"
)


def _c(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _q(name: str) -> str:
    if not isinstance(name, str):
        raise TypeError("typing helpers take a column name")
    return "`" + name.replace("`", "``") + "`"


_DIGITS = ", ".join(f"'{d}'" for d in range(10))


def _shape_sql(c: str, checks: dict[int, str], digits: tuple[int, ...]) -> str:
    parts = [f"substr({c}, {pos}, 1) = '{ch}'" for pos, ch in checks.items()]
    parts += [f"substr({c}, {pos}, 1) IN ({_DIGITS})" for pos in digits]
    return " AND ".join(parts)


def date_sql(name: str) -> str:
    """SQL text typing a ``YYYY-MM-DD`` column as a date, NULL when not a real day.

    A fixed-position test for ``DDDD-DD-DD`` plus Spark's strict text-to-date
    cast (digits only in each field, real calendar day) accepts exactly the
    ``DATE_TEXT`` form without a regular expression per row; the first- and
    last-character tests rule out the whitespace the cast would trim.
    """
    c = _q(name)
    shape = _shape_sql(c, {5: "-", 8: "-"}, (1, 10))
    return f"CASE WHEN length({c}) = 10 AND {shape} THEN try_cast({c} AS DATE) END"


def timestamp_sql(name: str, allow_offset: bool = False) -> str:
    """SQL text typing ``YYYY-MM-DDTHH:MM:SS[.fff]`` as a zone-less timestamp.

    With ``allow_offset`` a trailing ``+HH:MM`` is accepted and dropped: the
    wall-clock time is kept and no zone shift is applied. The common
    whole-second forms are recognised by fixed positions; only other texts
    (fractions) go through the regular expression.
    """
    c = _q(name)
    # The last character is tested too: "$" in a pattern would let a final line break pass.
    shape = _shape_sql(c, {5: "-", 8: "-", 11: "T", 14: ":", 17: ":"}, (1, 19, -1))
    if allow_offset:
        offset = _shape_sql(c, {20: "+", 23: ":"}, (21, 22, 24, 25))
        plain = f"(length({c}) = 19 OR (length({c}) = 25 AND {offset}))"
        pattern = OFFSET_TIMESTAMP_TEXT.replace("\\.", "[.]").replace("\\+", "[+]")
        clock = f"CASE WHEN length({c}) = 25 AND {offset} THEN substr({c}, 1, 19) ELSE regexp_replace({c}, '[+][0-9]{{2}}:[0-9]{{2}}$', '') END"
    else:
        plain = f"length({c}) = 19"
        pattern = TIMESTAMP_TEXT.replace("\\.", "[.]")
        clock = c
    ok = f"{shape} AND ({plain} OR (length({c}) > 19 AND {c} RLIKE '{pattern}'))"
    return f"CASE WHEN {ok} THEN try_cast({clock} AS TIMESTAMP_NTZ) END"


def parse_date(name: str) -> Column:
    """``YYYY-MM-DD`` naming a real calendar day as a date, else NULL."""
    return F.expr(date_sql(name))


def parse_timestamp(name: str, allow_offset: bool = False) -> Column:
    """``YYYY-MM-DDTHH:MM:SS[.fff]`` (optionally ``+HH:MM``) as a zone-less timestamp, else NULL."""
    return F.expr(timestamp_sql(name, allow_offset))


def invalid_text(text, parsed: Column) -> Column:
    """True when the text is present but could not be typed."""
    return _c(text).isNotNull() & parsed.isNull()


def route_key(origin, destination) -> Column:
    """``ORIGIN-DESTINATION``; NULL when either side is NULL."""
    return F.concat(_c(origin), F.lit("-"), _c(destination))


def weekday_name(day) -> Column:
    """Full English weekday name, independent of the session time zone."""
    return F.date_format(_c(day), "EEEE")


def days_between(later, earlier) -> Column:
    """Whole calendar days from ``earlier`` to ``later`` as a bigint."""
    return F.datediff(_c(later), _c(earlier)).cast("long")


def shift_days(day, n) -> Column:
    return F.date_add(_c(day), n)


def round_half_away(x, places: int) -> Column:
    """Round a double half away from zero at a number of decimal places.

    Scaling first rounds the value as stored in binary rather than its
    shortest decimal text, so ``1.005`` rounds to ``1.0`` exactly as an
    IEEE-754 reading of it demands.
    """
    scale = 10.0**places
    return F.round(_c(x) * F.lit(scale), 0) / F.lit(scale)


def exact_rounded_mean(x, places: int) -> Column:
    """Mean of a double column rounded half away from zero, computed exactly.

    Values are summed as decimals with six places, so the result does not
    depend on summation order (and hence not on partitioning), and a mean
    that is exactly on a half step always rounds away from zero. A value too
    large for such a decimal takes no part in the mean.
    """
    return F.round(F.avg(_c(x).try_cast("decimal(38,6)")), places).cast("double")


def is_midnight(ts) -> Column:
    """Hour, minute and whole second all zero; a fraction is ignored."""
    t = _c(ts)
    return (F.hour(t) == 0) & (F.minute(t) == 0) & (F.second(t) == 0)
