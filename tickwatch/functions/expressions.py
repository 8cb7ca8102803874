"""Column expressions shared by the operators: validity, keys, times, deviation."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

from tickwatch.schemas import MAX_QUOTE_TIME, MIN_QUOTE_TIME

# Characters with a short escape in JSON strings.
_JSON_ESCAPES = {'"': r'\"', "\\": r"\\", "\b": r"\b", "\f": r"\f", "\n": r"\n", "\r": r"\r", "\t": r"\t"}


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def tick_invalid_reason(entity: Column | str = "entityname", price: Column | str = "currentstockprice",
                        time: Column | str = "lastupdatedate") -> Column:
    """Why a typed tick cannot be monitored, or null for a valid tick.

    The first failing check wins: null_entity, null_time, bad_time (not
    strictly between 0 and 10^10 epoch seconds), null_price, nan_price.
    Zero and negative prices are valid.
    """
    entity, price, time = _col(entity), _col(price), _col(time)
    return (
        F.when(entity.isNull(), F.lit("null_entity"))
        .when(time.isNull(), F.lit("null_time"))
        .when((time <= MIN_QUOTE_TIME) | (time >= MAX_QUOTE_TIME), F.lit("bad_time"))
        .when(price.isNull(), F.lit("null_price"))
        .when(F.isnan(price), F.lit("nan_price"))
    )


def is_valid_tick(entity: Column | str = "entityname", price: Column | str = "currentstockprice",
                  time: Column | str = "lastupdatedate") -> Column:
    """True for a tick the monitor uses; written so Parquet can push the null checks down."""
    entity, price, time = _col(entity), _col(price), _col(time)
    return (
        entity.isNotNull()
        & price.isNotNull()
        & time.isNotNull()
        & ~F.isnan(price)
        & (time > MIN_QUOTE_TIME)
        & (time < MAX_QUOTE_TIME)
    )


def json_string(c: Column | str) -> Column:
    """A string as a JSON string literal, quotes included; non-ASCII is kept.

    Quote, backslash and control characters are escaped by Spark's JSON
    writer; wrapping the value in a one-element array and stripping the
    brackets leaves just the literal.
    """
    arr = F.to_json(F.array(_col(c)))
    return F.substring(arr, F.lit(2), F.length(arr) - 2)


def json_string_ascii(c: Column | str) -> Column:
    """A string as a JSON string literal with non-ASCII escaped as \\uXXXX.

    This is the key format of the quote poller and of the last-tick store.
    """
    text = _col(c)

    def escaped(char: Column) -> Column:
        units = F.lower(F.hex(F.encode(char, "UTF-16BE")))
        named = F.create_map(*[F.lit(x) for pair in _JSON_ESCAPES.items() for x in pair])
        return (F.when(char.isin(*_JSON_ESCAPES), named[char])
                .when(char.rlike(r"^[\x20-\x7e]$"), char)
                .otherwise(F.regexp_replace(units, "(.{4})", r"\\u$1")))

    body = F.when(text.rlike(r'^[\x20\x21\x23-\x5b\x5d-\x7e]*$'), text).otherwise(
        F.array_join(F.transform(F.split(text, ""), escaped), ""))
    return F.concat(F.lit('"'), body, F.lit('"'))


def series_key(entity: Column | str, windowtime: Column | str) -> Column:
    """Key of an average or alarm message: the JSON-quoted entity then the size.

    The quotes keep ``"a1"5`` apart from ``"a"15``.
    """
    return F.concat(json_string(entity), _col(windowtime).cast("string"))


def window_start(time: Column | str, size: Column | int) -> Column:
    """Start of the epoch-aligned tumbling window of ``size`` units holding ``time``."""
    t = _col(time)
    size_col = size if isinstance(size, Column) else F.lit(size)
    return t - F.pmod(t, size_col)


def relative_deviation(previous: Column | str, current: Column | str) -> Column:
    """|previous - current| / previous, as a fraction.

    +Infinity when the previous average is 0 and the current one is not, and
    null when both are 0 or there is no previous average, so no division by
    zero is evaluated. A negative previous average gives a negative deviation.
    """
    prev, cur = _col(previous), _col(current)
    return (
        F.when(prev.isNull() | cur.isNull(), F.lit(None).cast("double"))
        .when(prev != 0, F.abs(prev - cur) / prev)
        .when(cur != 0, F.lit(float("inf")))
    )


def alarm_condition(deviation: Column | str, tolerance: Column | str | float) -> Column:
    """deviation >= tolerance, with null and NaN deviations never alarming."""
    dev = _col(deviation)
    tol = tolerance if isinstance(tolerance, Column) else (F.lit(tolerance) if isinstance(tolerance, float) else F.col(tolerance))
    return dev.isNotNull() & ~F.isnan(dev) & (dev >= tol)


def epoch_seconds(ts: Column | str) -> Column:
    """Whole epoch seconds of a timestamp, fractions dropped."""
    return F.floor(F.unix_micros(_col(ts)) / F.lit(1_000_000)).cast("long")


def utc_day(epoch: Column | str) -> Column:
    """UTC calendar date of an epoch-seconds value, independent of the session zone."""
    return F.date_add(F.lit("1970-01-01").cast("date"), F.floor(_col(epoch) / F.lit(86400)).cast("int"))


def event_time(epoch: Column | str, time_unit: str = "seconds") -> Column:
    """The quote time as a timestamp, reading the stored number in ``time_unit``."""
    c = _col(epoch)
    return F.timestamp_millis(c) if time_unit == "millis" else F.timestamp_seconds(c)
