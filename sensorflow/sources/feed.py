"""Parsing raw sensor messages (``id, time, temperature`` text) into typed readings.

A message is split at every comma; each field is stripped of code points up to U+0020
at both ends. Fields after the third are ignored. Messages that fail the rules are not
dropped silently: :func:`split_feed` returns them as a quarantine DataFrame with their
``msg_id`` and unchanged ``value``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorflow.functions.text import jvm_trim

# A base-10 integer with optional sign, as accepted by a JVM long parse.
INTEGER_PATTERN = r"\A[+-]?[0-9]+\z"
# A decimal number with optional sign, fraction and exponent, or one of the three
# special spellings a JVM double parse accepts (case-sensitive).
NUMBER_PATTERN = r"\A([+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?|NaN|Infinity|-Infinity)\z"


def _fields(value: Column) -> tuple[Column, Column, Column, Column]:
    parts = F.split(value, ",", -1)
    return (F.size(parts), jvm_trim(F.get(parts, 0)), jvm_trim(F.get(parts, 1)),
            jvm_trim(F.get(parts, 2)))


def parse_columns(value: Column | str = "value", time_as_text: bool = False) -> dict[str, Column]:
    """Column expressions for ``ok``, ``id``, ``time`` and ``temperature`` of a message.

    With ``time_as_text`` the time field is kept as stripped text and never makes a
    message bad; otherwise it must be a base-10 integer within bigint range.
    """
    value = F.col(value) if isinstance(value, str) else value
    n, f_id, f_time, f_temp = _fields(value)
    temp_ok = f_temp.rlike(NUMBER_PATTERN)
    if time_as_text:
        time = f_time
        time_ok = F.lit(True)
    else:
        time = F.when(f_time.rlike(INTEGER_PATTERN), f_time.try_cast("bigint"))
        time_ok = time.isNotNull()
    ok = value.isNotNull() & (n >= 3) & F.coalesce(temp_ok & time_ok, F.lit(False))
    temperature = F.when(temp_ok, f_temp.try_cast("double"))
    return {"ok": ok, "id": f_id, "time": time, "temperature": temperature}


def flag_feed(feed: DataFrame, time_as_text: bool = False, order_col: str = "msg_id",
              value_col: str = "value", keep: tuple[str, ...] = ()) -> DataFrame:
    """Every message with its parse: ``seq, _value, <keep>, _ok, id, time, temperature``."""
    cols = parse_columns(value_col, time_as_text)
    return feed.select(F.col(order_col).alias("seq"), F.col(value_col).alias("_value"),
                       *keep, cols["ok"].alias("_ok"), cols["id"].alias("id"),
                       cols["time"].alias("time"), cols["temperature"].alias("temperature"))


def split_flagged(flagged: DataFrame, keep: tuple[str, ...] = ()) -> tuple[DataFrame, DataFrame]:
    """``(readings, quarantine)`` from the output of :func:`flag_feed`."""
    parsed = flagged.where("_ok").select("seq", "id", "time", "temperature", *keep)
    bad = flagged.where(~F.col("_ok")).select(F.col("seq").alias("msg_id"),
                                               F.col("_value").alias("value"))
    return parsed, bad


def split_feed(feed: DataFrame, time_as_text: bool = False, order_col: str = "msg_id",
               value_col: str = "value", keep: tuple[str, ...] = ()) -> tuple[DataFrame, DataFrame]:
    """Parse a feed into ``(readings, quarantine)``.

    ``readings`` has ``seq`` (the message's ``order_col``), ``id``, ``time``,
    ``temperature`` plus any ``keep`` columns; ``quarantine`` has ``msg_id`` and the
    unchanged ``value`` of every rejected message. Each message lands in exactly one.
    """
    return split_flagged(flag_feed(feed, time_as_text, order_col, value_col, keep), keep)


def parse_feed(feed: DataFrame, time_as_text: bool = False, **kwargs) -> DataFrame:
    """The valid readings of a feed; see :func:`split_feed`."""
    return split_feed(feed, time_as_text, **kwargs)[0]


def quarantine(feed: DataFrame, time_as_text: bool = False, **kwargs) -> DataFrame:
    """The rejected messages of a feed (``msg_id``, ``value``); see :func:`split_feed`."""
    return split_feed(feed, time_as_text, **kwargs)[1]
