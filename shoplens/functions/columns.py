"""Scalar column expressions.

Everything here composes Spark's built-in functions, so it stays inside
whole-stage code generation. Days, weeks and months are UTC calendar periods;
the jobs run with the session time zone set to UTC.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from shoplens.schemas import EXPORT_EVENT_TYPES, OTHER_EVENT_TYPE

ColumnOrName = Column | str

# Accepted event-time texts: 'yyyy-MM-dd HH:mm:ss' with or without ' UTC', and ISO 'yyyy-MM-ddTHH:mm:ssZ'.
_SPACE_TIME = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}( UTC)?$"
_ISO_TIME = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}Z$"
# A plain decimal number: optional sign, digits with an optional fraction, no exponent or separators.
_PLAIN_NUMBER = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"
_WHOLE_NUMBER = r"^[+-]?[0-9]+$"
# A double-quoted CSV field, with doubled quotes inside.
_QUOTED_FIELD = r'"([^"]|"")*"'


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_day(ts: ColumnOrName) -> Column:
    """Calendar day of a timestamp."""
    return F.to_date(_col(ts))


def month_start(ts: ColumnOrName) -> Column:
    """First day of the month, as a date."""
    return F.trunc(F.to_date(_col(ts)), "month")


def week_start(ts: ColumnOrName) -> Column:
    """Monday of the week, as a date."""
    return F.date_trunc("week", _col(ts)).cast("date")


def period_start(ts: ColumnOrName, grain: str) -> Column:
    """Start of the day, Monday-start week or month that holds ``ts``."""
    if grain == "day":
        return utc_day(ts)
    if grain == "week":
        return week_start(ts)
    if grain == "month":
        return month_start(ts)
    raise ValueError(f"grain must be 'day', 'week' or 'month', not {grain!r}")


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Whole seconds from ``start`` to ``end`` as a bigint."""
    return F.unix_seconds(_col(end)) - F.unix_seconds(_col(start))


def money_sum(amount: ColumnOrName) -> Column:
    """Sum of money amounts, rounded to whole cents.

    Prices are quoted in cents; rounding the total removes the floating-point
    noise that summing in arbitrary order leaves, so reruns give equal values.
    NaN amounts keep the total NaN.
    """
    return F.round(F.sum(_col(amount)), 2)


def category_level(path: ColumnOrName, level: int) -> Column:
    """Part ``level`` (1-based) of a dotted category path; NULL past its end.

    The path is split on every literal '.', keeping empty parts, so 'a..c'
    has the parts 'a', '' and 'c', and 'a/b' is one part.
    """
    return F.try_element_at(F.split(_col(path), r"[.]", -1), F.lit(level))


def category_depth(path: ColumnOrName) -> Column:
    """Number of parts of a dotted category path."""
    return F.size(F.split(_col(path), r"[.]", -1)).cast("int")


def parse_event_time(text: ColumnOrName) -> Column:
    """Event time from CSV text, read as UTC; any unaccepted format gives NULL."""
    t = _col(text)
    return (
        F.when(t.rlike(_SPACE_TIME), F.try_to_timestamp(F.concat(F.substring(t, 1, 19), F.lit("Z")), F.lit("yyyy-MM-dd HH:mm:ssX")))
        .when(t.rlike(_ISO_TIME), F.try_to_timestamp(t, F.lit("yyyy-MM-dd'T'HH:mm:ssX")))
    )


def is_plain_number(text: ColumnOrName) -> Column:
    """True when the text is a plain decimal number."""
    return _col(text).rlike(_PLAIN_NUMBER)


def plain_number(text: ColumnOrName) -> Column:
    """The text as a double when it is a plain decimal number, else NULL."""
    t = _col(text)
    return F.when(is_plain_number(t), t.cast("double"))


def strict_bigint(text: ColumnOrName) -> Column:
    """The text as a bigint when it is a whole number in range, else NULL."""
    t = _col(text)
    return F.when(t.rlike(_WHOLE_NUMBER), t.try_cast("bigint"))


def csv_field_count(line: ColumnOrName) -> Column:
    """Number of comma-separated fields of a CSV line, commas inside quotes excluded."""
    unquoted = F.regexp_replace(_col(line), _QUOTED_FIELD, "")
    return F.size(F.split(unquoted, ",", -1))


def export_user_id(pseudo_id: ColumnOrName) -> Column:
    """Shop user id from an export device id.

    The text before the first '.' when it is a whole number in the 32-bit
    signed range, rendered as text; otherwise NULL. Devices that share that
    leading number share the user id.
    """
    head = F.substring_index(_col(pseudo_id), ".", 1)
    return F.when(head.rlike(_WHOLE_NUMBER), head.try_cast("int").cast("string"))


def export_event_type(
    name: ColumnOrName,
    mapping: Mapping[str, Sequence[str]] | None = None,
    default: str = OTHER_EVENT_TYPE,
) -> Column:
    """Shop event type of an export event name.

    ``mapping`` gives each shop type the export names that become it (exact
    match; the default is the shop's standard mapping); every other name,
    NULL included, becomes ``default``.
    """
    n = _col(name)
    expr = None
    for label, names in (mapping or EXPORT_EVENT_TYPES).items():
        cond = n.isin(*names)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return F.lit(default) if expr is None else expr.otherwise(F.lit(default))
