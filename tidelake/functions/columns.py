"""JVM-side column expressions: dates, stamps, paths, paging and JSON checks.

Dates and hours assume a UTC session (see ``tidelake.session.ensure_utc``).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Run stamps are stored as text to the second, e.g. '2024-06-30 12:00:00'.
STAMP_FORMAT = "yyyy-MM-dd HH:mm:ss"

# JSON's four white-space characters.
_JSON_SPACE = "[ \\t\\n\\r]*"


def utc_timestamp(value: str | dt.datetime | dt.date) -> dt.datetime:
    """Read '2024-06-30', '2024-06-30 12:00:00[.ffffff]' or a datetime as a UTC instant."""
    if isinstance(value, dt.datetime):
        return value if value.tzinfo else value.replace(tzinfo=dt.timezone.utc)
    if isinstance(value, dt.date):
        return dt.datetime(value.year, value.month, value.day, tzinfo=dt.timezone.utc)
    parsed = dt.datetime.fromisoformat(value.strip())
    return parsed if parsed.tzinfo else parsed.replace(tzinfo=dt.timezone.utc)


def sync_stamp(as_of: str | dt.datetime | None = None) -> Column:
    """The run stamp: ``as_of`` (or the query's start time) as text, fraction dropped."""
    ts = F.current_timestamp() if as_of is None else F.lit(utc_timestamp(as_of))
    return F.date_format(ts, STAMP_FORMAT)


def event_date(ts: str | Column) -> Column:
    """Calendar date of a timestamp in the session time zone (UTC for jobs)."""
    return F.to_date(ts)


def hour_start(ts: str | Column) -> Column:
    return F.date_trunc("hour", ts)


def file_basename(path: str | Column) -> Column:
    """Text after the last '/', the whole path if it has none, '' for a trailing '/'."""
    return F.substring_index(path, "/", -1)


def is_top_level_csv(name: str | Column) -> Column:
    """A top-level, lower-case ``.csv`` name that is not a dot file.

    'a.csv', '_u.csv' and 'with space.csv' pass; 'B.CSV', 'sub/x.csv', '../x.csv',
    '.h.csv' and 'notes.txt' do not.
    """
    c = F.col(name) if isinstance(name, str) else name
    return (~c.contains("/")) & (~c.startswith(".")) & c.endswith(".csv")


def page_numbers(n: str | Column, page_size: int = 20) -> Column:
    """Pages 1..ceil(n / page_size); [] for n <= 0 and null for null n."""
    c = F.col(n) if isinstance(n, str) else n
    last = F.ceil(c / F.lit(page_size)).cast("int")
    return (
        F.when(c.isNull(), F.lit(None).cast("array<int>"))
        .when(c > 0, F.sequence(F.lit(1), last))
        .otherwise(F.array().cast("array<int>"))
    )


def lower_by_character(text: str | Column) -> Column:
    """Each character in lower case by itself: capital sigma doesn't depend on its neighbours."""
    return F.lower(F.translate(text, "\u03a3\u0130", "\u03c3i"))


def is_json(text: str | Column) -> Column:
    """True when the text is exactly one JSON value, white space around allowed.

    ``try_parse_json`` stops after the first value, so the text is parsed as the only item
    of a list and as the only field of an object: nothing that follows a value passes both.
    """
    c = F.col(text) if isinstance(text, str) else text
    as_list = F.try_variant_get(F.try_parse_json(F.concat(F.lit("["), c, F.lit("]"))), "$", "array<variant>")
    as_field = F.try_parse_json(F.concat(F.lit('{"v":'), c, F.lit("}")))
    return F.coalesce((F.size(as_list) == 1) & as_field.isNotNull(), F.lit(False))


def is_json_object(text: str | Column) -> Column:
    """True when the text is one complete JSON object, white space around allowed."""
    c = F.col(text) if isinstance(text, str) else text
    return F.coalesce(
        c.rlike("^" + _JSON_SPACE + "\\{") & is_json(c), F.lit(False)
    )


def numbers_as_text(text: str | Column) -> Column:
    """JSON text with each number in quotes, so that it is decoded as it was written."""
    passed = r'''(?:[^"0-9\-]++|"[^"\\]*+(?:\\.[^"\\]*+)*+")*+'''
    return F.regexp_replace(text, rf"(?s)\G({passed})(-?[0-9][0-9.eE+\-]*+)", '$1"$2"')


def is_json_number_equal(text: str | Column, value: int) -> Column:
    """True when the text is one JSON number numerically equal to ``value``.

    '42', '42.0', '4.2e1' and '42 ' are equal to 42; the string '"42"', '[42]', true,
    null, SQL null and text that is not JSON are not.
    """
    c = F.col(text) if isinstance(text, str) else text
    number_start = c.rlike("^" + _JSON_SPACE + "-?[0-9]")
    exact = F.try_variant_get(F.try_parse_json(c), "$", "decimal(38,30)")
    return F.coalesce(number_start & is_json(c) & (exact == F.lit(value)), F.lit(False))
