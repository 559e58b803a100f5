"""Data tests: each returns the violating rows and passes when it returns none."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pedalflow.operators.metrics import HOURLY_SHARE_CTES
from pedalflow.operators.sql_rules import with_ctes
from pedalflow.operators.trips import TRIP_CTES


def check_duration(trips: DataFrame) -> DataFrame:
    """Durations that are zero or negative; a null duration is no violation."""
    return trips.where(F.col("duration") <= 0).select("duration")


def check_year(trips: DataFrame, min_year: int = 2019) -> DataFrame:
    """Years before ``min_year``; it only reports, the trips stay in the table."""
    return trips.where(F.col("year") < min_year).select("year")


# Largest distance from 1 that a date's summed shares may show.
SHARE_SUM_TOLERANCE = 1e-9


def hourly_share_validation(shares: DataFrame) -> DataFrame:
    """Dates whose hourly shares are inconsistent.

    A date is reported when its shares do not sum to 1, when a share is not
    in (0, 1], when an hour lies outside 0 to 23, or when an hour appears twice.
    """
    p, h = F.col("prop_duration"), F.col("start_hour")
    per_date = shares.groupBy("date").agg(
        F.sum(p).alias("share_sum"),
        F.count(F.lit(1)).alias("hours"),
        F.count_if((p <= 0) | (p > 1) | p.isNull()).alias("bad_shares"),
        F.count_if(~h.between(0, 23) | h.isNull()).alias("bad_hours"),
        F.countDistinct(h).alias("distinct_hours"),
    )
    broken = (
        (F.abs(F.col("share_sum") - 1) > SHARE_SUM_TOLERANCE)
        | (F.col("bad_shares") > 0)
        | (F.col("bad_hours") > 0)
        | (F.col("distinct_hours") < F.col("hours"))
    )
    return per_date.where(broken).select("date", "share_sum", "hours")


CHECK_DURATION_SQL = with_ctes(*TRIP_CTES) + """SELECT duration FROM clean_old WHERE duration <= 0
UNION ALL SELECT duration FROM clean_new WHERE duration <= 0"""

CHECK_YEAR_SQL = with_ctes(*TRIP_CTES) + "SELECT year FROM unified WHERE year < 2019"

HOURLY_SHARE_VALIDATION_SQL = with_ctes(*HOURLY_SHARE_CTES) + f"""SELECT date, sum(prop_duration) AS share_sum, count(*) AS hours
FROM shares GROUP BY date
HAVING abs(sum(prop_duration) - 1) > {SHARE_SUM_TOLERANCE}
  OR count(*) FILTER (WHERE prop_duration <= 0 OR prop_duration > 1 OR prop_duration IS NULL) > 0
  OR count(*) FILTER (WHERE start_hour NOT BETWEEN 0 AND 23 OR start_hour IS NULL) > 0
  OR count(DISTINCT start_hour) < count(*)"""
