"""Watermark helpers that support timestamps before the Unix epoch.

Spark's watermark starts at 1970, so earlier events, such as those from a reset clock, are treated as
late. To avoid this, timestamps are shifted forward before watermarking and restored afterwards.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstream.functions.times import DAY, MICROS_PER_SECOND

# 720,720 days shifts year 0 past 1970. Window boundaries are preserved when the window duration
# divides the shift, which holds for any divisor of a day and for 1 to 16 days, hours, minutes or seconds.
_TIME_SHIFT_MICROS = 720_720 * DAY * MICROS_PER_SECOND


def with_shifted_watermark(df: DataFrame, time_col: str, lateness: str) -> DataFrame:
    """Shift ``time_col`` forward and set a watermark on the shifted column."""
    return df.withColumn(
        time_col, _shift_timestamp(time_col, _TIME_SHIFT_MICROS)
    ).withWatermark(time_col, lateness)


def restore_timestamps(df: DataFrame, *time_cols: str) -> DataFrame:
    """Undo the :func:`with_shifted_watermark` shift on columns derived from the shifted timestamp."""
    return df.withColumns(
        {
            time_col: _shift_timestamp(time_col, -_TIME_SHIFT_MICROS)
            for time_col in time_cols
        }
    )


def _shift_timestamp(time_col: str, shift_micros: int) -> Column:
    return F.timestamp_micros(F.unix_micros(time_col) + shift_micros)
