"""Landing jobs: CSV exports into typed tables, with quarantines for rows that fail checks.

Each job reads with a declared schema (all columns as text, cast by name), writes its
outputs with Spark's file commit protocol, and returns the table it wrote, read back.
Re-running a job on the same input leaves its tables unchanged.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockflow.operators.stations import status_by_region
from dockflow.operators.common import is_number
from dockflow.sources.csv import STATION_SCHEMA, TRIP_SCHEMA, read_text_csv, typed_from_text
from dockflow.session import ensure_checkpoint_dir


def station_report(spark: SparkSession, csv_path: str, out_path: str) -> DataFrame:
    """The notebook's station profile: read the list, clean headers, count by region.

    Writes ``region, active_count, inactive_count`` (regions as stored, statuses exact)
    to ``out_path`` as Parquet and returns it.
    """
    stations = typed_from_text(read_text_csv(spark, csv_path), STATION_SCHEMA)
    status_by_region(stations).write.mode("overwrite").parquet(out_path)
    return spark.read.parquet(out_path)


def trip_report(spark: SparkSession, folder: str, out_path: str) -> DataFrame:
    """The notebook's trip section: every CSV file of ``folder``, row count and mean duration."""
    trips = typed_from_text(read_text_csv(spark, folder), TRIP_SCHEMA)
    report = trips.agg(F.count(F.lit(1)).alias("trip_rows"),
                       F.avg(F.when(is_number(F.col("duration")), F.col("duration"))).alias("mean_duration"))
    report.write.mode("overwrite").parquet(out_path)
    return spark.read.parquet(out_path)


def _station_checks(text: DataFrame) -> DataFrame:
    typed = typed_from_text(text, STATION_SCHEMA)
    lon, lat, cap = F.col("lon"), F.col("lat"), F.col("capacity")
    bad_id = F.col("station_id").isNull()
    reason = (F.when(bad_id, F.lit("bad_station_id"))
              .when(lon.isNull() != lat.isNull(), F.lit("half_position"))
              .when(F.abs(lat) > 90, F.lit("lat_out_of_range"))
              .when(F.abs(lon) > 180, F.lit("lon_out_of_range"))
              .when(cap < 0, F.lit("negative_capacity")))
    return typed.withColumn("reason", reason)


def ingest_stations(spark: SparkSession, csv_path: str, table_path: str, quarantine_path: str,
                    snapshot_date: str) -> DataFrame:
    """Load a dated station list into ``table_path/snapshot_date=...`` and quarantine bad rows.

    A row is bad when station_id is missing or not an integer, exactly one coordinate is
    missing, a coordinate is out of range, or capacity is negative; an id that repeats
    makes all its rows bad.  Good rows keep their text exactly (spaces, case, accents).
    Returns the good rows of this snapshot.
    """
    ensure_checkpoint_dir(spark)
    text = read_text_csv(spark, csv_path)
    checked = _station_checks(text)
    counts = (checked.where(F.col("station_id").isNotNull())
              .groupBy("station_id").agg(F.count(F.lit(1)).alias("_copies")))
    checked = (checked.join(counts, "station_id", "left")
               .withColumn("reason", F.coalesce(
                   F.col("reason"), F.when(F.col("_copies") > 1, F.lit("duplicate_station_id"))))
               .drop("_copies")).checkpoint()
    good = checked.where(F.col("reason").isNull()).select(*STATION_SCHEMA.fieldNames())
    bad = checked.where(F.col("reason").isNotNull())
    target = f"{table_path.rstrip('/')}/snapshot_date={snapshot_date}"
    good.write.mode("overwrite").parquet(target)
    bad.withColumn("snapshot_date", F.lit(snapshot_date)).write.mode("overwrite") \
        .parquet(f"{quarantine_path.rstrip('/')}/snapshot_date={snapshot_date}")
    return spark.read.parquet(target)


def ingest_trips(spark: SparkSession, folder: str, table_path: str, quarantine_path: str) -> DataFrame:
    """Load a folder of trip CSV files into a table partitioned by UTC start month.

    Bad rows (no trip_id or start_time, negative duration, end before start) go to the
    quarantine with a reason, in a sub-folder per source folder.  Good rows are merged with what the table already holds
    for the same months, each trip_id kept once, and only those months are rewritten
    (dynamic partition overwrite), so loading the same files again changes nothing.
    Returns the whole table.
    """
    ensure_checkpoint_dir(spark)
    trips = typed_from_text(read_text_csv(spark, folder), TRIP_SCHEMA)
    d = F.col("duration")
    reason = (F.when(F.col("trip_id").isNull(), F.lit("no_trip_id"))
              .when(F.col("start_time").isNull(), F.lit("no_start_time"))
              .when(d < 0, F.lit("negative_duration"))
              .when(F.col("end_time") < F.col("start_time"), F.lit("ends_before_start")))
    checked = trips.withColumn("reason", reason).checkpoint()
    # One quarantine folder per source: loading the same files again replaces it.
    load = hashlib.sha1(folder.encode("utf-8")).hexdigest()[:16]
    (checked.where(F.col("reason").isNotNull()).write.mode("overwrite")
     .parquet(f"{quarantine_path.rstrip('/')}/load={load}"))
    month = F.substring(F.col("_utc").cast("string"), 1, 7)
    good = (checked.where(F.col("reason").isNull()).drop("reason")
            .withColumn("_utc", F.date_from_unix_date(F.floor(F.unix_seconds("start_time") / 86400).cast("int")))
            .withColumn("start_month", month).drop("_utc"))
    merged = good
    try:
        existing = spark.read.parquet(table_path)
        months = good.select("start_month").distinct()
        merged = good.unionByName(existing.join(months, "start_month", "left_semi"))
    except Exception as err:
        if "PATH_NOT_FOUND" not in str(err) and "does not exist" not in str(err):
            raise
    merged = merged.dropDuplicates(["trip_id"]).checkpoint()
    (merged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("start_month").parquet(table_path))
    return spark.read.parquet(table_path)


def answer_requests_job(spark: SparkSession, requests: DataFrame, stations: DataFrame, feed: DataFrame,
                        answers_path: str, rejected_path: str) -> DataFrame:
    """Answer every request once and write the answers and the rejected requests.

    Rejected requests (bad kind, origin, k or destination) are written with their reason;
    the answers table holds the ranked stations of every valid request.  Returns the
    answers as written.
    """
    from dockflow.operators.nearest import answer_requests, request_checks

    checks = request_checks(requests)
    (checks.where(~F.col("valid")).select("request_id", "kind", "reason", "copies")
     .write.mode("overwrite").parquet(rejected_path))
    answer_requests(requests, stations, feed).write.mode("overwrite").parquet(answers_path)
    return spark.read.parquet(answers_path)


def request_validation_job(spark: SparkSession, requests: DataFrame, quarantine_path: str) -> DataFrame:
    """Classify every request and write the rejected ones to ``quarantine_path``."""
    from dockflow.operators.nearest import request_validation

    checked = request_validation(requests)
    checked.where(~F.col("valid")).write.mode("overwrite").parquet(quarantine_path)
    return checked


def quarantine_job(spark: SparkSession, feed: DataFrame, stations: DataFrame, clean_path: str,
                   quarantine_path: str) -> DataFrame:
    """Write valid feed rows to ``clean_path`` and invalid ones with reason to ``quarantine_path``;
    return the classification of every row (event_id, received_at, valid, reason)."""
    from dockflow.operators.feed import split_feed

    ensure_checkpoint_dir(spark)
    split_feed(feed, stations, clean_path, quarantine_path)
    clean = spark.read.parquet(clean_path).select("event_id", "received_at", F.lit(True).alias("valid"),
                                                  F.lit(None).cast("string").alias("reason"))
    bad = spark.read.parquet(quarantine_path).select("event_id", "received_at", F.lit(False).alias("valid"),
                                                     "reason")
    return clean.unionByName(bad)


def trip_distance_job(spark: SparkSession, trips: DataFrame, out_path: str) -> DataFrame:
    """Write every distinct trip with its air-line distance and speed to ``out_path``."""
    from dockflow.operators.trips import trip_air_distance

    trip_air_distance(trips).write.mode("overwrite").parquet(out_path)
    return spark.read.parquet(out_path)
