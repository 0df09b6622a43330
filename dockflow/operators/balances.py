"""Running balances of vehicles: rides under way, stock that a day needs, and feed against trip log.

A day's changes are summed per instant and then run through in quarters of an hour, whose
results are joined in a second step.  So no task holds a hub's whole day.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dockflow.functions.timecols import utc_day
from dockflow.operators.common import once_per_key
from dockflow.operators.feed import dedupe_status_reports
from dockflow.plans.sequence import DAY_SECONDS, time_bucket, with_previous

QUARTER_SECONDS = 900


def daily_levels(changes: DataFrame, keys: list[str]) -> DataFrame:
    """Lowest and highest balance of each key, which holds its ``day``, and when it was highest first.

    ``changes`` has ``keys``, ``at`` and ``change``.  A balance starts at 0, which counts for neither
    bound; changes of one instant take effect together.
    """
    moments = changes.groupBy(*keys, "at").agg(F.sum("change").alias("change"))
    moments = moments.withColumn("_part", time_bucket(F.col("at"), QUARTER_SECONDS))
    inside = Window.partitionBy(*keys, "_part").orderBy("at")
    parts = moments.withColumn("_level", F.sum("change").over(inside)).groupBy(*keys, "_part").agg(
        F.sum("change").alias("_sum"), F.min("_level").alias("_low"), F.max("_level").alias("_high"),
        F.min_by("at", F.struct(-F.col("_level"), "at")).alias("_at"))
    earlier = Window.partitionBy(*keys).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    before = F.coalesce(F.sum("_sum").over(earlier), F.lit(0))
    return (parts.select(*keys, "_at", (before + F.col("_low")).alias("_low"), (before + F.col("_high")).alias("_high"))
            .groupBy(*keys).agg(F.min("_low").alias("lowest"), F.max("_high").alias("highest"),
                                F.min_by("_at", F.struct(-F.col("_high"), "_at")).alias("highest_at")))


def rides_under_way_daily(trips: DataFrame) -> DataFrame:
    """Per UTC day: rides under way at some time, the most at once and since when, and the mean over the day.

    A ride lasts from its start up to, but not including, its end; one that passes midnight counts on
    each day that it touches.  Trips without both times, or that end before they start, are left out.
    """
    rides = once_per_key(trips.where("end_time > start_time"), "trip_id")
    second = lambda at: F.unix_micros(at) / F.lit(1_000_000)
    first, last = (F.floor(F.unix_micros(at) / F.lit(DAY_SECONDS * 1_000_000)) for at in (
        F.col("start_time"), F.timestamp_micros(F.unix_micros("end_time") - 1)))
    midnight = F.timestamp_seconds(F.col("_day") * DAY_SECONDS)
    pieces = (rides.select("start_time", "end_time", F.explode(F.sequence(first, last)).alias("_day"))
              .select(F.date_add(F.lit("1970-01-01").cast("date"), F.col("_day").cast("int")).alias("day"),
                      F.greatest("start_time", midnight).alias("since"),
                      F.least("end_time", F.timestamp_seconds((F.col("_day") + 1) * DAY_SECONDS)).alias("until")))
    change = lambda at, by: F.struct(F.col(at).alias("at"), F.lit(by).alias("change"))
    levels = daily_levels(pieces.select("day", F.inline(F.array(change("since", 1), change("until", -1)))), ["day"])
    whole = pieces.groupBy("day").agg(
        F.count("*").alias("rides"),
        (F.sum(second(F.col("until")) - second(F.col("since"))) / DAY_SECONDS).alias("mean_under_way"))
    return whole.join(levels, "day").select(
        "day", "rides", F.col("highest").alias("peak"), F.col("highest_at").alias("peak_at"), "mean_under_way")


def _sides(trips: DataFrame) -> DataFrame:
    """``station_id, at, departures, arrivals``: both sides of each trip, where station and time are known."""
    side = lambda which, out, back: F.struct(
        F.col(f"{which}_station").alias("station_id"), F.col(f"{which}_time").alias("at"),
        F.lit(out).alias("departures"), F.lit(back).alias("arrivals"))
    return (once_per_key(trips, "trip_id").select(F.inline(F.array(side("start", 1, 0), side("end", 0, 1))))
            .where("station_id is not null and at is not null"))


def station_stock_needs_daily(trips: DataFrame, stations: DataFrame) -> DataFrame:
    """Vehicles that a station must hold at midnight, and docks that it needs, to serve a day's trips.

    ``docks_short`` tells how many docks the station lacks for that; it is null without a capacity.
    """
    changes = _sides(trips).select("station_id", utc_day(F.col("at")).alias("day"), "at",
                                   (F.col("arrivals") - F.col("departures")).alias("change"))
    lowest, highest = F.least("lowest", F.lit(0)), F.greatest("highest", F.lit(0))
    return (daily_levels(changes, ["station_id", "day"])
            .select("station_id", "day", (-lowest).alias("vehicles_needed"), (highest - lowest).alias("docks_needed"))
            .join(stations.select("station_id", "capacity"), "station_id", "left")
            .withColumn("docks_short", F.when(F.col("capacity").isNotNull(), F.greatest(
                F.col("docks_needed") - F.col("capacity"), F.lit(0)))))


def inventory_reconciliation(feed: DataFrame, trips: DataFrame) -> DataFrame:
    """Between successive reports of a station: how its vehicles changed, and what trips do not explain.

    Reports without station, time or a count of 0 or more are left out.  A trip that starts or ends at
    the instant of a report belongs to what that report has seen.
    """
    reports = dedupe_status_reports(feed).where(
        "station_id is not null and reported_at is not null and devices_available >= 0").select(
        "station_id", F.col("reported_at").alias("at"), "event_id", F.col("devices_available").cast("long").alias("devices"))
    moves = _sides(trips).groupBy("station_id", "at").agg(*(F.sum(c).alias(c) for c in ("departures", "arrivals")))
    rows = reports.unionByName(moves, True).withColumn("_day", time_bucket(F.col("at")))
    # Moves have no event id and so come before the reports of their instant.
    inside = Window.partitionBy("station_id", "_day").orderBy("at", F.asc_nulls_first("event_id")).rowsBetween(
        Window.unboundedPreceding, 0)
    earlier = Window.partitionBy("station_id").orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    none = F.lit(0).cast("long")
    totals = moves.groupBy("station_id", time_bucket(F.col("at")).alias("_day")).agg(
        *(F.sum(c).alias(c) for c in ("departures", "arrivals")))
    days = rows.select("station_id", "_day").distinct().join(totals, ["station_id", "_day"], "left").select(
        "station_id", "_day", *(F.coalesce(F.sum(c).over(earlier), none).alias(f"_{c}") for c in ("departures", "arrivals")))

    def so_far(name: str) -> Column:
        return (F.coalesce(F.col(f"_in_{name}"), none) + F.col(f"_{name}")).alias(name)

    counted = (rows.select("station_id", "_day", "at", "event_id", "devices",
                           *(F.sum(c).over(inside).alias(f"_in_{c}") for c in ("departures", "arrivals")))
               .where("event_id is not null").join(days, ["station_id", "_day"])
               .select("station_id", "at", "event_id", "devices", so_far("departures"), so_far("arrivals")))
    pairs = with_previous(counted, "station_id", ["at", "event_id"], ["at", "devices", "departures", "arrivals"],
                          time_bucket(F.col("at"))).where("has_prev")
    since = lambda name: F.col(name) - F.col(f"prev_{name}")
    return pairs.select(
        "station_id", "event_id", F.col("prev_at").alias("since"), F.col("at").alias("reported_at"),
        since("devices").alias("change"), since("departures").alias("departures"), since("arrivals").alias("arrivals"),
        (since("devices") - since("arrivals") + since("departures")).alias("unexplained"))


def rider_retention_weekly(trips: DataFrame, riders: DataFrame) -> DataFrame:
    """Of the riders who first rode in a week, how many ride in each week from then to the log's last.

    Weeks start on Monday, UTC.  Trips without a start time or a known rider are left out.
    """
    week = F.trunc(utc_day(F.col("start_time")), "week").alias("week")
    rides = (trips.where("start_time is not null").select("trip_id", week)
             .join(riders.where("rider_id is not null").select("trip_id", "rider_id"), "trip_id")
             .select("rider_id", "week").distinct())
    own = Window.partitionBy("rider_id")  # one row for each week of a rider
    active = (rides.withColumn("cohort", F.min("week").over(own)).groupBy("cohort", "week")
              .agg(F.count("*").alias("active")))
    cohorts = active.where("week = cohort").select("cohort", F.col("active").alias("riders"))
    weeks = (cohorts.crossJoin(F.broadcast(active.agg(F.max("week").alias("last"))))  # one row
             .select("cohort", "riders", F.explode(F.sequence("cohort", "last", F.expr("interval 7 days"))).alias("week")))
    found = F.coalesce("active", F.lit(0).cast("long"))
    return weeks.join(active, ["cohort", "week"], "left").select(
        "cohort", (F.date_diff("week", "cohort") / 7).cast("int").alias("weeks_later"), "riders", found.alias("active"),
        (found / F.col("riders")).alias("share"))
