"""Taxi dashboard queries: rides per pickup hour, trips with their weekday, and demand per zone and day.

The first two take an optional list of pickup zip codes.  The list becomes an ``isin``
predicate, which Spark pushes into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidepool.functions.timeparts import epoch_of, two_digits, utc_date, utc_hour, weekday_name
from tidepool.workspace import read_table


def trips(spark: SparkSession, data_dir: str, zips: list[int] | None = None) -> DataFrame:
    df = read_table(spark, data_dir, "trips")
    return df if zips is None else df.where(F.col("pickup_zip").isin(list(zips)))


def pickup_hours(trip_rows: DataFrame) -> DataFrame:
    """Rides per UTC pickup hour as two-digit text."""
    hour = two_digits(utc_hour(epoch_of("tpep_pickup_datetime"))).alias("Pickup Hour")
    return trip_rows.groupBy(hour).agg(F.count(F.lit(1)).alias("Number of Rides"))


def pickups_by_hour(spark: SparkSession, data_dir: str, zips: list[int] | None = None) -> DataFrame:
    return pickup_hours(trips(spark, data_dir, zips))


def trips_with_weekday(trip_rows: DataFrame) -> DataFrame:
    """Each trip with its UTC pickup weekday (1 = Sunday) and the weekday's name."""
    weekday = F.dayofweek(utc_date(epoch_of("tpep_pickup_datetime")))
    return trip_rows.select(
        weekday.alias("weekday"),
        weekday_name(weekday).alias("day_of_week"),
        "fare_amount",
        "trip_distance",
    )


def fares_by_weekday(spark: SparkSession, data_dir: str, zips: list[int] | None = None) -> DataFrame:
    return trips_with_weekday(trips(spark, data_dir, zips))


def zone_demand(trip_rows: DataFrame) -> DataFrame:
    """Rides per pickup zone and UTC day without gaps, beside last week's and the recent average.

    Every zone has one row for each date from the first to the last pickup of the whole
    table, days without rides included.  ``avg_28_days`` covers the 28 days before, or as
    many as there are.  Trips are counted first, so what is windowed has one row per day.
    """
    date = utc_date(epoch_of("tpep_pickup_datetime"))
    first, last = trip_rows.agg(F.min(date), F.max(date)).first()
    days = F.sequence(F.lit(first).cast("date"), F.lit(last).cast("date"))
    in_zone = trip_rows.where("pickup_zip IS NOT NULL").groupBy("pickup_zip", date.alias("pickup_date")).agg(F.count(F.lit(1)).alias("rides"))
    all_days = in_zone.select("pickup_zip").distinct().withColumn("pickup_date", F.explode(days))
    rides = all_days.join(in_zone, ["pickup_zip", "pickup_date"], "left").fillna(0, ["rides"])
    zone = Window.partitionBy("pickup_zip").orderBy("pickup_date")
    return rides.select("pickup_zip", "pickup_date", "rides", F.lag("rides", 7).over(zone).alias("rides_week_ago"),
                        F.avg("rides").over(zone.rowsBetween(-28, -1)).alias("avg_28_days"))


def zone_demand_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return zone_demand(trips(spark, data_dir))


# Reference SQL (DuckDB) for the tests.

PICKUPS_BY_HOUR_SQL = """
SELECT strftime(tpep_pickup_datetime AT TIME ZONE 'UTC', '%H') AS "Pickup Hour", count(*) AS "Number of Rides"
FROM trips GROUP BY 1
"""

FARES_BY_WEEKDAY_SQL = """
WITH t AS (SELECT CAST(dayofweek(tpep_pickup_datetime AT TIME ZONE 'UTC') + 1 AS INTEGER) AS weekday,
                  fare_amount, trip_distance FROM trips)
SELECT weekday,
       CASE weekday WHEN 1 THEN 'Sunday' WHEN 2 THEN 'Monday' WHEN 3 THEN 'Tuesday' WHEN 4 THEN 'Wednesday'
                    WHEN 5 THEN 'Thursday' WHEN 6 THEN 'Friday' WHEN 7 THEN 'Saturday' ELSE 'N/A' END AS day_of_week,
       fare_amount, trip_distance
FROM t
"""

ZONE_DEMAND_DAILY_SQL = """
WITH t AS (SELECT pickup_zip, CAST(tpep_pickup_datetime AT TIME ZONE 'UTC' AS DATE) AS d FROM trips),
days AS (SELECT CAST(unnest(generate_series(min(d), max(d), INTERVAL 1 DAY)) AS DATE) AS d FROM t),
g AS (SELECT z.pickup_zip, days.d, count(t.d) AS rides
      FROM (SELECT DISTINCT pickup_zip FROM t WHERE pickup_zip IS NOT NULL) z CROSS JOIN days
      LEFT JOIN t ON t.pickup_zip = z.pickup_zip AND t.d = days.d GROUP BY ALL)
SELECT pickup_zip, d AS pickup_date, rides, lag(rides, 7) OVER (PARTITION BY pickup_zip ORDER BY d) AS rides_week_ago,
       avg(rides) OVER (PARTITION BY pickup_zip ORDER BY d ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING) AS avg_28_days
FROM g
"""
