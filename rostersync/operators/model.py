"""A classifier of whether an event really took place in the theatre, trained on manual reviews.

Each event is described by its latest readable EVENT detail: words of its title, venue and
description (hashed term counts), its roster size, the hour and weekday of its date, and the
source's own in-theatre flag.  A logistic regression from Spark ML is fitted on reviewed
events outside the hold-out (event_id % 5 = 0) and scores every event.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, RegexTokenizer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, functions as F

from rostersync.functions import payload as P
from rostersync.functions.dates import parse_instant


def event_descriptions(detail_responses: DataFrame) -> DataFrame:
    """One row per event id: fields of its latest status-200 EVENT response with a data object."""
    v = P.parse(F.col("body"))
    events = detail_responses.where((F.col("schedule_type") == "EVENT") & (F.col("status") == 200)).select(
        "fetched_at", "status", "body", P.member(v, "$.data").alias("d")
    ).where(P.is_object(F.col("d")))
    d = F.col("d")
    described = events.select(
        F.try_variant_get(d, "$.event_id", "bigint").alias("event_id"),
        F.struct(
            "fetched_at", "status", F.xxhash64("body").alias("body_hash"),
            P.as_string(P.member(d, "$.title")).alias("title"),
            P.as_string(P.member(d, "$.venue")).alias("venue"),
            P.as_string(P.member(d, "$.description")).alias("description"),
            P.as_string(P.member(d, "$.date")).alias("date_raw"),
            F.coalesce(F.size(F.try_variant_get(d, "$.roster", "array<variant>")), F.lit(0)).alias("roster_size"),
            P.truthy(P.member(d, "$.is_in_theater")).alias("flagged"),
        ).alias("e"),
    ).where(F.col("event_id").isNotNull())
    # The latest response wins; status and a body hash only break exact ties in landing time.
    latest = described.groupBy("event_id").agg(F.max_by("e", F.struct("e.fetched_at", "e.status", "e.body_hash")).alias("e"))
    ts = parse_instant(F.col("e.date_raw"))
    return latest.select(
        "event_id",
        F.concat_ws(" ", F.coalesce("e.title", F.lit("")), F.coalesce("e.venue", F.lit("novenue")),
                    F.coalesce("e.description", F.lit(""))).alias("text"),
        F.col("e.roster_size").cast("double").alias("roster_size"),
        F.coalesce(F.hour(ts), F.lit(-1)).cast("double").alias("hour"),
        F.coalesce(F.dayofweek(ts), F.lit(0)).cast("double").alias("weekday"),
        F.col("e.flagged").alias("flagged"),
        F.col("e.flagged").cast("double").alias("flag_value"),
        F.col("e.venue").isNull().cast("double").alias("no_venue"),
    )


def held_out(event_id) -> F.Column:
    return (event_id % 5) == 0


def in_theater_flag_model(detail_responses: DataFrame, event_reviews: DataFrame) -> DataFrame:
    """(event_id, p_in_theater, flagged, suspect) for every described event."""
    events = event_descriptions(detail_responses)
    labelled = events.join(
        event_reviews.select("event_id", F.col("held_in_theater").cast("double").alias("label")), "event_id"
    )
    train = labelled.where(~held_out(F.col("event_id")))
    pipeline = Pipeline(stages=[
        RegexTokenizer(inputCol="text", outputCol="words", pattern=r"[^\p{L}\p{N}]+", toLowercase=True),
        HashingTF(inputCol="words", outputCol="terms", numFeatures=1 << 12),
        VectorAssembler(inputCols=["terms", "roster_size", "hour", "weekday", "flag_value", "no_venue"], outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", regParam=0.05, elasticNetParam=0.0, maxIter=100),
    ])
    if train.select("label").distinct().count() < 2:
        prior = train.agg(F.avg("label")).first()[0]
        scored = events.withColumn("p_in_theater", F.lit(0.5 if prior is None else float(prior)))
    else:
        model = pipeline.fit(train)
        scored = model.transform(events).withColumn("p_in_theater", vector_to_array("probability")[1])
    return scored.select(
        "event_id", F.col("p_in_theater").cast("double").alias("p_in_theater"), "flagged",
        (F.col("flagged") & (F.col("p_in_theater") < 0.5)).alias("suspect"),
    )


def holdout_auc(scored: DataFrame, event_reviews: DataFrame) -> float | None:
    """Area under the ROC curve of p_in_theater on the reviewed hold-out events."""
    from pyspark.ml.evaluation import BinaryClassificationEvaluator

    test = scored.join(event_reviews.select("event_id", F.col("held_in_theater").cast("double").alias("label")), "event_id").where(
        held_out(F.col("event_id"))
    )
    if test.select("label").distinct().count() < 2:
        return None
    return BinaryClassificationEvaluator(rawPredictionCol="p_in_theater", labelCol="label", metricName="areaUnderROC").evaluate(test)


