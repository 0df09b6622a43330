"""Learned models: the chance a station runs dry within 30 minutes, and trip durations.

Training and scoring use Spark MLlib (distributed, JVM-side).  Features are built with
DataFrame joins on bounded keys; labels that look ahead in time are equi-joins on
half-hour buckets rather than per-station windows, so a busy hub station is no larger a
task than any other.  Each model trains on the earlier part of the data and reports its
held-out quality next to the predictions.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockflow.functions.timecols import hour_of_day
from dockflow.operators.common import positive_number
from dockflow.operators.feed import distinct_events
from dockflow.operators.trips import dedupe_trips, pass_type
from dockflow.plans.sequence import time_bucket, with_previous
from dockflow.session import ensure_checkpoint_dir

HALF_HOUR = 1800


def empty_risk_examples(feed: DataFrame, stations: DataFrame, horizon_s: int = HALF_HOUR) -> DataFrame:
    """One example per valid report with vehicles: features and ``label``.

    The label is 1 when a report of the same station within the next ``horizon_s`` seconds
    shows no vehicle, 0 when those reports all show some, and null when there is none.
    """
    dev = F.col("devices_available")
    ev = (distinct_events(feed).where(dev.isNotNull() & (dev >= 0))
          .select("station_id", "event_id", "reported_at", "devices_available", "docks_available"))
    secs = F.unix_seconds("reported_at")
    seq = with_previous(ev, "station_id", ["reported_at", "event_id"], ["devices_available", "reported_at", "event_id"],
                        time_bucket(F.col("reported_at")))
    zeros = (ev.where(dev == 0).select("station_id", secs.alias("z"))
             .withColumn("zb", F.floor(F.col("z") / F.lit(horizon_s))))
    cand = (seq.where(dev > 0)
            .withColumn("t", secs)
            .withColumn("b", F.floor(F.col("t") / F.lit(horizon_s))))
    # A zero within (t, t + horizon] lies in bucket b or b + 1 of the report's own bucket,
    # so each report looks up exactly two (station, bucket) keys: an equi-join whose size
    # per key is one half hour of reports, whatever the station's volume.
    ahead = (cand.select("station_id", "event_id", "t",
                         F.explode(F.array(F.col("b"), F.col("b") + 1)).alias("zb"))
             .join(zeros, ["station_id", "zb"])
             .where((F.col("z") > F.col("t")) & (F.col("z") <= F.col("t") + F.lit(horizon_s)))
             .select("event_id").distinct().withColumn("label", F.lit(1.0)))
    followed = (seq.where(secs - F.unix_seconds("prev_reported_at") <= F.lit(horizon_s))
                .select(F.col("prev_event_id").alias("event_id"), F.lit(0.0).alias("seen")))
    cap = stations.select("station_id", F.col("capacity").cast("double").alias("capacity"))
    change = F.coalesce(dev - F.col("prev_devices_available"), F.lit(0)).cast("double")
    since = F.coalesce((secs - F.unix_seconds("prev_reported_at")) / F.lit(60.0), F.lit(0.0))
    return (cand.join(ahead, "event_id", "left").join(followed, "event_id", "left").join(cap, "station_id", "left")
            .select("station_id", "event_id", "reported_at",
                    dev.cast("double").alias("devices"),
                    F.coalesce(F.col("docks_available"), F.lit(0)).cast("double").alias("docks"),
                    F.coalesce(F.col("capacity"), F.lit(0.0)).alias("capacity"),
                    (dev / F.greatest(F.coalesce(F.col("capacity"), dev), F.lit(1.0))).alias("fill"),
                    hour_of_day(F.col("reported_at")).cast("double").alias("hour"),
                    change.alias("change"), since.alias("minutes_since_prev"),
                    F.coalesce("label", "seen").alias("label")))


def empty_risk_model(feed: DataFrame, stations: DataFrame, holdout_days: int = 14) -> DataFrame:
    """Probability that each station runs out of vehicles within 30 minutes of its current report.

    Logistic regression on the report's vehicle and dock counts, fill ratio, capacity,
    hour of day (one-hot), the change since the previous report and the time since it.
    Trains on reports older than the last ``holdout_days`` days whose outcome is known, and
    scores each station's newest report; one without vehicles has a probability of 1.  Columns: station_id, reported_at, devices,
    p_empty_30m, holdout_auc.
    """
    ensure_checkpoint_dir(feed.sparkSession)
    examples = empty_risk_examples(feed, stations).checkpoint()
    cut = examples.agg(F.max(F.unix_seconds("reported_at"))).first()[0]
    if cut is None:
        return examples.select("station_id", "reported_at", "devices",
                               F.lit(None).cast("double").alias("p_empty_30m"),
                               F.lit(None).cast("double").alias("holdout_auc"))
    split = cut - holdout_days * 86400
    known = examples.where(F.col("label").isNotNull())
    train = known.where(F.unix_seconds("reported_at") <= F.lit(split))
    test = known.where(F.unix_seconds("reported_at") > F.lit(split))
    hours = OneHotEncoder(inputCols=["hour"], outputCols=["hour_vec"], handleInvalid="keep")
    assemble = VectorAssembler(inputCols=["devices", "docks", "capacity", "fill", "change",
                                          "minutes_since_prev", "hour_vec"], outputCol="features")
    model = Pipeline(stages=[hours, assemble, LogisticRegression(maxIter=50, regParam=0.001)]).fit(train)
    auc = None
    if test.where(F.col("label") == 1).limit(1).count() and test.where(F.col("label") == 0).limit(1).count():
        auc = BinaryClassificationEvaluator(metricName="areaUnderROC").evaluate(model.transform(test))
    latest = (distinct_events(feed).where(F.col("devices_available") >= 0).groupBy("station_id")
              .agg(F.max(F.struct("reported_at", "event_id", "devices_available")).alias("m"))
              .select("station_id", "m.*"))
    risks = model.transform(examples.join(latest.select("event_id"), "event_id")).select(
        "event_id", _positive_probability().alias("risk"))
    return latest.join(risks, "event_id", "left").select(
        "station_id", "reported_at", F.col("devices_available").cast("double").alias("devices"),
        F.when(F.col("devices_available") == 0, F.lit(1.0)).otherwise(F.col("risk")).alias("p_empty_30m"),
        F.lit(auc).cast("double").alias("holdout_auc"))


def _positive_probability() -> F.Column:
    from pyspark.ml.functions import vector_to_array
    return vector_to_array(F.col("probability"))[1]


def duration_examples(trips: DataFrame) -> DataFrame:
    """Distinct trips with a positive duration and the model's inputs."""
    d = F.col("duration")
    return (dedupe_trips(trips)
            .where(positive_number(d) & F.col("start_time").isNotNull())
            .select("trip_id", "start_time", "duration",
                    F.coalesce(F.col("start_station").cast("string"), F.lit("none")).alias("start"),
                    F.coalesce(F.col("end_station").cast("string"), F.lit("none")).alias("end"),
                    hour_of_day(F.col("start_time")).cast("double").alias("hour"),
                    F.coalesce(pass_type(F.col("passholder_type")), F.lit("none")).alias("pass"),
                    F.coalesce(F.col("bike_type"), F.lit("none")).alias("vehicle"),
                    F.log(d).alias("log_duration")))


def trip_duration_model(trips: DataFrame, holdout_days: int = 14, smoothing: float = 5.0) -> DataFrame:
    """Predict trip durations from start and end stations, start hour, pass and vehicle type.

    The station pair enters as a smoothed mean of log duration over the training trips
    (pairs seen rarely lean on their start station's mean, then the global mean); hour,
    pass type and vehicle type are one-hot.  A linear model on log duration is trained on
    trips before the last ``holdout_days`` days and predicts the held-out trips.
    Columns: trip_id, duration, predicted_duration, holdout_mae, baseline_mae (median
    predictor).
    """
    ensure_checkpoint_dir(trips.sparkSession)
    ex = duration_examples(trips).checkpoint()
    cut = ex.agg(F.max(F.unix_seconds("start_time"))).first()[0]
    split = (cut or 0) - holdout_days * 86400
    train = ex.where(F.unix_seconds("start_time") <= F.lit(split))
    test = ex.where(F.unix_seconds("start_time") > F.lit(split))
    mu = train.agg(F.avg("log_duration")).first()[0] or 0.0
    k = F.lit(smoothing)
    by_start = train.groupBy("start").agg(
        ((F.sum("log_duration") + k * F.lit(mu)) / (F.count(F.lit(1)) + k)).alias("start_mean"))
    by_pair = train.groupBy("start", "end").agg(F.sum("log_duration").alias("s"), F.count(F.lit(1)).alias("n"))

    def encode(df: DataFrame) -> DataFrame:
        j = df.join(by_start, "start", "left").join(by_pair, ["start", "end"], "left")
        prior = F.coalesce(F.col("start_mean"), F.lit(mu))
        pair = (F.coalesce(F.col("s"), F.lit(0.0)) + k * prior) / (F.coalesce(F.col("n"), F.lit(0)) + k)
        return j.withColumn("pair_mean", pair)

    index = [StringIndexer(inputCol=c, outputCol=f"{c}_ix", handleInvalid="keep") for c in ("pass", "vehicle")]
    onehot = OneHotEncoder(inputCols=["hour", "pass_ix", "vehicle_ix"],
                           outputCols=["hour_vec", "pass_vec", "vehicle_vec"], handleInvalid="keep")
    assemble = VectorAssembler(inputCols=["pair_mean", "hour_vec", "pass_vec", "vehicle_vec"],
                               outputCol="features")
    reg = LinearRegression(labelCol="log_duration", regParam=0.01, maxIter=50)
    model = Pipeline(stages=[*index, onehot, assemble, reg]).fit(encode(train))
    median = train.agg(F.percentile_approx("duration", 0.5)).first()[0]
    pred = model.transform(encode(test)).withColumn("predicted_duration", F.exp("prediction"))
    pred = pred.checkpoint()
    quality = pred.agg(F.avg(F.abs(F.col("predicted_duration") - F.col("duration"))).alias("mae"),
                       F.avg(F.abs(F.lit(median) - F.col("duration"))).alias("base")).first()
    return pred.select("trip_id", "duration", "predicted_duration",
                       F.lit(quality["mae"]).cast("double").alias("holdout_mae"),
                       F.lit(quality["base"]).cast("double").alias("baseline_mae"))
