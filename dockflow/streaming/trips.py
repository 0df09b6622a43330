"""Hourly departures per start station from trip log files as they land."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockflow.functions.timecols import utc_hour
from dockflow.sources.csv import TRIP_SCHEMA
from dockflow.streaming.feed import _versions, latest_version


def trip_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Trip log rows as a stream of Parquet files landing in ``source``."""
    reader = spark.readStream.schema(TRIP_SCHEMA).format("parquet")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.load(source)


def departures_stream(spark: SparkSession, source: str, table: str, checkpoint: str,
                      max_files_per_trigger: int | None = None):
    """Keep ``start_station, hour, departures`` up to date as trip files land.

    Each micro-batch N keeps its trips not seen by an earlier batch (``table/seen/batch=N``,
    de-duplicated by trip_id, late trips included), counts them per station and UTC hour,
    and writes counts version N = version N-1 plus those increments (``table/counts``).
    Writing batch N again yields the same folders, so restarts neither lose nor double.
    """
    trips = trip_stream(spark, source, max_files_per_trigger)
    seen_path, counts_path = f"{table.rstrip('/')}/seen", f"{table.rstrip('/')}/counts"

    def apply(batch: DataFrame, batch_id: int) -> None:
        s = batch.sparkSession
        new = (batch.where(F.col("start_station").isNotNull() & F.col("start_time").isNotNull())
               .select("trip_id", "start_station", utc_hour(F.col("start_time")).alias("hour"))
               .dropDuplicates(["trip_id"]))
        seen = _versions(s, seen_path)
        if seen is not None:
            new = new.join(seen.where(F.col("batch") < F.lit(batch_id)).select("trip_id"),
                           "trip_id", "left_anti")
        new.write.mode("overwrite").parquet(f"{seen_path}/batch={batch_id}")
        fresh = s.read.parquet(f"{seen_path}/batch={batch_id}")
        inc = fresh.groupBy("start_station", "hour").agg(F.count(F.lit(1)).alias("departures"))
        counts = _versions(s, counts_path)
        if counts is not None:
            older = counts.where(F.col("batch") < F.lit(batch_id))
            newest = older.agg(F.max("batch")).first()[0]
            if newest is not None:
                prev = older.where(F.col("batch") == F.lit(newest)).drop("batch")
                inc = (prev.unionByName(inc).groupBy("start_station", "hour")
                       .agg(F.sum("departures").cast("bigint").alias("departures")))
        inc.write.mode("overwrite").parquet(f"{counts_path}/batch={batch_id}")

    query = (trips.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return query


def departures_table(spark: SparkSession, table: str) -> DataFrame:
    """Current hourly departures written by :func:`departures_stream`."""
    return latest_version(spark, f"{table.rstrip('/')}/counts").select(
        "start_station", "hour", F.col("departures").cast("bigint").alias("departures"))
