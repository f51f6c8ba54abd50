"""A simplified PM2.5 air-quality index.

Two linear segments, truncated to an integer and capped at 100: it is not the
full regulatory index, but it is the one the Gold fact and its audit use.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Segment bounds of the simplified index: PM2.5 up to 12 maps to 0-50,
# up to 35.4 to 50-100, and everything above is 100.
GOOD_PM25 = 12.0
MODERATE_PM25 = 35.4
SEGMENT_SPAN = MODERATE_PM25 - GOOD_PM25


def aqi_from_pm25(col: Column | str) -> Column:
    """Null for null; floor(p/12*50) to 12; floor(50 + (p-12)/23.4*50) to 35.4; else 100."""
    p = (F.col(col) if isinstance(col, str) else col).cast("double")
    return (
        F.when(p.isNull(), F.lit(None).cast("int"))
        .when(p <= GOOD_PM25, F.floor(p / GOOD_PM25 * 50).cast("int"))
        .when(p <= MODERATE_PM25, F.floor(50 + (p - GOOD_PM25) / SEGMENT_SPAN * 50).cast("int"))
        .otherwise(F.lit(100))
    )
