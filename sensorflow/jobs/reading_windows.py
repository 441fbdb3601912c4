"""Event-time window jobs over landed readings (epoch-second ``time``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sensorflow.operators.windows import window_count, window_min, window_min_jumps
from sensorflow.sources.tables import readings


def tumbling_min(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Minimum temperature per sensor per 5 s window, every row counted."""
    return window_min(readings(spark, tables_dir), size=5)


def tumbling_min_drop_late(spark: SparkSession, tables_dir: str) -> DataFrame:
    """5 s window minimum; a watermark 1 s behind the newest earlier event drops late rows."""
    return window_min(readings(spark, tables_dir), size=5, late="drop", delay=1)


def tumbling_min_ascending(spark: SparkSession, tables_dir: str) -> DataFrame:
    """5 s window minimum assuming ordered input: watermark = newest event seen, no delay."""
    return window_min(readings(spark, tables_dir), size=5, late="drop", delay=0)


def tumbling_min_punctuated(spark: SparkSession, tables_dir: str) -> DataFrame:
    """5 s window minimum with a watermark at every row's own event time, never moving back."""
    return window_min(readings(spark, tables_dir), size=5, late="drop", delay=0)


def tumbling_min_periodic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """5 s window minimum with a periodic watermark 6 s behind the newest event time."""
    return window_min(readings(spark, tables_dir), size=5, late="drop", delay=6)


def sliding_min(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Minimum over 8 s windows sliding every 4 s, every row counted."""
    return window_min(readings(spark, tables_dir), size=8, slide=4)


def sliding_min_drop_late(spark: SparkSession, tables_dir: str) -> DataFrame:
    """8 s / 4 s sliding minimum; rows of windows already closed (1 s delay) are dropped."""
    return window_min(readings(spark, tables_dir), size=8, slide=4, late="drop", delay=1)


def sliding_min_offset(spark: SparkSession, tables_dir: str) -> DataFrame:
    """10 s windows sliding every 5 s, offset by eight hours."""
    return window_min(readings(spark, tables_dir), size=10, slide=5, offset=8 * 3600)


def tumbling_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings per sensor per 10 s window, every row counted, as add-only changes."""
    return window_count(readings(spark, tables_dir), size=10)


def tumbling_count_drop_late(spark: SparkSession, tables_dir: str) -> DataFrame:
    """10 s window counts; a watermark 2 s behind the newest earlier event drops late rows."""
    return window_count(readings(spark, tables_dir), size=10, late="drop", delay=2)


def window_min_jump_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sensors whose 5 s window minimum moves by more than 5 degrees from their previous window."""
    return window_min_jumps(window_min(readings(spark, tables_dir), size=5), threshold=5.0)


def _window_min_sql(size: int, slide: int, offset: int = 0, delay: int | None = None) -> str:
    """DuckDB statement of a window minimum (NaN wins) with an optional drop policy."""
    n = -(-size // slide)
    starts = " UNION ALL ".join(f"SELECT {k} AS k" for k in range(n))
    wm = ("max(time) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
          if delay is not None else "NULL")
    keep = f"(wm IS NULL OR s + {size} > wm - {delay})" if delay is not None else "TRUE"
    return f"""
WITH r AS (SELECT *, {wm} AS wm FROM readings),
w AS (
  SELECT r.*, time - ((time - {offset % slide}) % {slide} + {slide}) % {slide} - k * {slide} AS s
  FROM r, ({starts}) ks
)
SELECT id, s AS window_start, s + {size} AS window_end,
       CASE WHEN max(CASE WHEN (CAST(temperature AS VARCHAR) = 'nan') THEN 1 ELSE 0 END) = 1 THEN 'NaN'::DOUBLE
            ELSE min(CASE WHEN (CAST(temperature AS VARCHAR) = 'nan') THEN NULL ELSE temperature END) END
         AS min_temperature
FROM w
WHERE s + {size} > time AND temperature IS NOT NULL AND {keep}
GROUP BY id, s
"""


def _window_count_sql(size: int, delay: int | None = None) -> str:
    wm = ("max(time) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
          if delay is not None else "NULL")
    keep = f"(wm IS NULL OR s + {size} > wm - {delay})" if delay is not None else "TRUE"
    return f"""
WITH r AS (SELECT *, {wm} AS wm, time - ((time % {size}) + {size}) % {size} AS s FROM readings)
SELECT TRUE AS is_add, id, s AS window_start, s + {size} AS window_end, count(*) AS cnt
FROM r WHERE {keep}
GROUP BY id, s
"""


TUMBLING_MIN_SQL = _window_min_sql(5, 5)
TUMBLING_MIN_DROP_LATE_SQL = _window_min_sql(5, 5, delay=1)
TUMBLING_MIN_NO_DELAY_SQL = _window_min_sql(5, 5, delay=0)
TUMBLING_MIN_SIX_SECOND_DELAY_SQL = _window_min_sql(5, 5, delay=6)
SLIDING_MIN_SQL = _window_min_sql(8, 4)
SLIDING_MIN_DROP_LATE_SQL = _window_min_sql(8, 4, delay=1)
SLIDING_MIN_OFFSET_SQL = _window_min_sql(10, 5, offset=8 * 3600)
TUMBLING_COUNT_SQL = _window_count_sql(10)
TUMBLING_COUNT_DROP_LATE_SQL = _window_count_sql(10, delay=2)
WINDOW_MIN_JUMPS_SQL = f"""
WITH m AS (SELECT *, CAST(min_temperature AS VARCHAR) = 'nan' AS m_nan FROM ({TUMBLING_MIN_SQL})),
l AS (SELECT *, lag(min_temperature) OVER (PARTITION BY id ORDER BY window_start) AS last_min,
             lag(m_nan) OVER (PARTITION BY id ORDER BY window_start) AS last_nan FROM m)
SELECT id, window_start, last_min, min_temperature FROM l
WHERE last_min IS NOT NULL AND NOT last_nan AND NOT m_nan
  AND abs(last_min - min_temperature) > 5.0
"""
