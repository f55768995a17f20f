"""Learned analyses with Spark ML: buyer segments, visit purchase propensity, a daily purchase
forecast and product recommendations.

Features are built with DataFrame aggregations over the event table; the models are Spark ML
estimators trained and applied on the cluster. Nothing is collected to the driver except model
coefficients.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopflow.functions import day_label, event_timestamp, hour_of_day, seconds_between
from shopflow.operators.ranking import count_by, top_k
from shopflow.operators.spread import tasks_for
from shopflow.plans.analyses import daily_purchase_trend
from shopflow.plans.buyers import user_rfm
from shopflow.plans.sequences import product_next_view_transitions
from shopflow.sources.tables import shared_work_dir

SEED = 42


def _count_if(cond: Column) -> Column:
    return F.count(F.when(cond, 1))


# Buyer segments.
def user_segments_kmeans(events: DataFrame, k: int = 4, seed: int = SEED) -> DataFrame:
    """``(user_id, segment, recency_days, frequency, monetary)``: buyers clustered by k-means on
    standardised recency, log frequency and log spend."""
    rfm = user_rfm(events)
    worst = rfm.agg(F.max("recency_days")).first()[0]
    features = rfm.select(
        "user_id",
        "recency_days",
        "frequency",
        "monetary",
        F.coalesce(F.col("recency_days"), F.lit((worst or 0) + 1)).cast("double").alias("r"),
        F.log1p(F.col("frequency").cast("double")).alias("f"),
        F.log1p(F.greatest(F.col("monetary"), F.lit(0.0))).alias("m"),
    )
    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=["r", "f", "m"], outputCol="raw"),
            StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
            KMeans(k=k, seed=seed, featuresCol="features", predictionCol="segment"),
        ]
    )
    model = pipeline.fit(features)
    return model.transform(features).select(
        "user_id", F.col("segment").cast("int"), "recency_days", "frequency", "monetary"
    )


# Visit purchase propensity.
def visit_features(events: DataFrame) -> DataFrame:
    """One row per visit: what happened before its first purchase, and whether it has one.

    In a visit with a purchase, events at or after it, or without a readable time, are not counted.
    """
    rows = events.where(F.col("user_session").isNotNull()).select(
        "user_session", event_timestamp(events).alias("ts"), "event_type", "product_id", "price"
    )
    # Both the join and the counts below find the rows of a visit in one place.
    rows = rows.repartition(tasks_for(events), "user_session")
    purchases = rows.where("event_type = 'purchase'").groupBy("user_session").agg(
        F.min("ts").alias("first_purchase"), F.lit(True).alias("has_purchase")
    )
    rows = rows.join(purchases, "user_session", "left")
    before = F.col("has_purchase").isNull() | (F.col("ts") < F.col("first_purchase"))
    kind = F.col("event_type")
    et = F.when(before | (kind == "purchase"), kind)
    visits = rows.groupBy("user_session").agg(
        F.min("ts").alias("first_time"),
        F.max(F.when(et != "purchase", F.col("ts"))).alias("last_browse"),
        _count_if(et == "view").alias("views"),
        _count_if(et == "cart").alias("carts"),
        _count_if(et == "remove_from_cart").alias("removals"),
        F.count_distinct(F.when(et != "purchase", F.col("product_id"))).alias("products"),
        F.max(F.when(et != "purchase", F.col("price"))).alias("max_price"),
        F.bool_or(et == "purchase").alias("bought"),
    )
    return visits.select(
        "user_session",
        "first_time",
        F.col("views").cast("double"),
        F.col("carts").cast("double"),
        F.col("removals").cast("double"),
        F.col("products").cast("double"),
        F.log1p(F.coalesce(F.greatest("max_price", F.lit(0.0)), F.lit(0.0))).alias("log_price"),
        F.coalesce(seconds_between(F.col("first_time"), F.col("last_browse")), F.lit(0)).cast("double").alias(
            "browse_seconds"
        ),
        F.coalesce(hour_of_day(F.col("first_time")), F.lit(-1)).cast("double").alias("hour"),
        F.coalesce(F.col("bought"), F.lit(False)).cast("double").alias("label"),
    )


PROPENSITY_FEATURES = ["views", "carts", "removals", "products", "log_price", "browse_seconds", "hour"]


def session_purchase_propensity(events: DataFrame, train_share: float = 0.7) -> DataFrame:
    """``(user_session, first_time, propensity, bought)``: the chance that a visit ends in a
    purchase, from a logistic regression trained on the earliest ``train_share`` of
    the visits and applied to every visit."""
    visits = visit_features(events)
    cutoff = visits.agg(F.percentile_approx("first_time", train_share).cast("string")).first()[0]
    train = visits.where(F.col("first_time") <= F.lit(cutoff).cast(T.TimestampNTZType()))
    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=PROPENSITY_FEATURES, outputCol="raw"),
            StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
            LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01),
        ]
    )
    model = pipeline.fit(train)
    scored = model.transform(visits)
    return scored.select(
        "user_session",
        "first_time",
        vector_to_array("probability")[1].alias("propensity"),
        (F.col("label") == 1.0).alias("bought"),
    )


# Daily purchase forecast.
def daily_purchase_forecast(events: DataFrame, horizon_days: int = 14) -> DataFrame:
    """``(event_date, forecast_purchases)`` for the ``horizon_days`` after the last day with
    purchases, from a linear trend plus day-of-week effects fitted to the daily purchase
    trend (days with a parseable time; a day without purchases counts as 0). The Huber loss keeps
    a few odd days from bending the trend."""
    daily = daily_purchase_trend(events).where(F.col("event_date").isNotNull())
    day = F.to_date("event_date")
    first_last = daily.agg(F.min(day).alias("first"), F.max(day).alias("last")).first()
    if first_last["first"] is None:
        return events.sparkSession.createDataFrame([], "event_date STRING, forecast_purchases DOUBLE")
    first, last = first_last["first"], first_last["last"]

    def with_features(df: DataFrame) -> DataFrame:
        d = F.to_date("event_date")
        return df.withColumn("t", F.datediff(d, F.lit(first)).cast("double")).withColumn(
            "weekday", (F.weekday(d)).cast("double")
        )

    encoder = OneHotEncoder(inputCols=["weekday"], outputCols=["weekday_vec"], dropLast=True)
    assembler = VectorAssembler(inputCols=["t", "weekday_vec"], outputCol="features")
    regression = LinearRegression(featuresCol="features", labelCol="y", regParam=0.1, loss="huber")
    spark = events.sparkSession
    days = spark.range((last - first).days + 1).select(
        F.date_add(F.lit(first), F.col("id").cast("int")).cast("string").alias("event_date")
    )
    counts = F.coalesce(F.col("purchase_count"), F.lit(0)).cast("double")
    train = with_features(days.join(daily, "event_date", "left")).withColumn("y", counts)
    # The weekday encoder is fitted on all seven days, so a history lacking one still encodes it.
    week = spark.range(7).select(F.col("id").cast("double").alias("weekday"))
    model = Pipeline(stages=[encoder.fit(week), assembler, regression]).fit(train)
    future = spark.range(1, horizon_days + 1).select(
        day_label(F.date_add(F.lit(last), F.col("id").cast("int")).cast(T.TimestampNTZType())).alias("event_date")
    )
    predicted = model.transform(with_features(future))
    return predicted.select("event_date", F.greatest(F.col("prediction"), F.lit(0.0)).alias("forecast_purchases"))


# Product recommendations.
def product_recommendations(events: DataFrame, k: int = 10) -> DataFrame:
    """``(user_id, rank, product_id, score)``: ``k`` products per user, not yet bought; fewer only if no more are left.

    First come the products most often looked at, carted or bought right before or after the last product the user
    touched; ``score`` counts these moves. Users for whom these don't suffice get the neighbours of their other
    products next, then the most popular products, both with a score of 0. Lists are read k + b places deep for a user
    who bought b products, which leaves k if there are as many.
    """
    shared_work_dir(events.sparkSession)  # makes sure a checkpoint folder is set
    is_touched = F.col("event_type").isin("view", "cart", "purchase") & F.col("product_id").isNotNull()
    rows = events.where(is_touched)
    moves = product_next_view_transitions(rows)
    both = moves.unionByName(
        moves.select(F.col("to_product").alias("from_product"), F.col("from_product").alias("to_product"), "transitions")
    )
    near = both.groupBy("from_product", "to_product").agg(F.sum("transitions").cast("double").alias("score"))
    order = Window.partitionBy("from_product").orderBy(F.desc("score"), "to_product")
    near = near.withColumn("place", F.row_number().over(order)).checkpoint()

    is_bought = F.col("event_type") == "purchase"
    bought = rows.where(is_bought).select("user_id", F.col("product_id").alias("to_product")).distinct()
    latest = F.max(F.when(is_touched, F.struct(event_timestamp(events).alias("ts"), "product_id")))["product_id"]
    # A user has about as many suggestions as events, so steps over either are dealt to this many tasks.
    n_tasks = tasks_for(events)
    seen = events.select("user_id", "event_type", "product_id", "event_time").where(F.col("user_id").isNotNull())
    seen = seen.repartition(n_tasks, "user_id", "product_id")
    users = seen.groupBy("user_id").agg(latest.alias("from_product"))
    users = users.join(bought.groupBy("user_id").agg(F.count("*").alias("b")), "user_id", "left").na.fill(0, ["b"])

    def places(depth: int) -> Column:
        return F.explode(F.sequence(F.lit(1), (F.lit(depth) + F.col("b")).cast("int"))).alias("place")

    def suggested(found: DataFrame, source: int, position: Column, score: Column) -> DataFrame:
        place = F.struct(F.lit(source).alias("source"), position.cast("double").alias("position"))
        return found.select("user_id", "to_product", place.alias("place"), score.alias("score"))

    by_last = users.select("user_id", "from_product", places(k)).join(near, ["from_product", "place"])
    by_last = suggested(by_last, 0, F.col("place"), F.col("score")).repartition(n_tasks, "user_id", "to_product")
    by_last = by_last.join(bought, ["user_id", "to_product"], "left_anti")
    by_last = by_last.checkpoint()
    found = by_last.groupBy("user_id").agg(F.count("*").alias("found"))
    short = users.join(found, "user_id", "left").where(F.coalesce("found", F.lit(0)) < k).select("user_id", "b").checkpoint()

    touched = rows.select("user_id", F.col("product_id").alias("from_product")).join(short, "user_id", "left_semi")
    by_others = touched.distinct().join(near.where(F.col("place") <= k), "from_product")
    by_others = by_others.groupBy("user_id", "to_product").agg(F.sum("score").alias("moves"))
    # No user needs more of the popular products than these, so only they are numbered.
    depth = 2 * k + (short.agg(F.max("b")).first()[0] or 0)
    popular = top_k(count_by(rows, "product_id", "n", "to_product"), "n", "to_product", depth)
    popular = popular.withColumn("place", F.row_number().over(Window.orderBy(F.desc("n"), "to_product")))
    by_popularity = short.select("user_id", places(2 * k)).join(popular, "place")
    none = F.lit(0.0)
    more = suggested(by_others, 1, -F.col("moves"), none).unionByName(
        suggested(by_popularity, 2, F.col("place"), none)
    )
    every = by_last.unionByName(more.join(bought, ["user_id", "to_product"], "left_anti"))
    every = every.repartition(n_tasks, "user_id").groupBy("user_id", "to_product").agg(F.min("place").alias("place"), F.max("score").alias("score"))
    best = Window.partitionBy("user_id").orderBy("place", "to_product")
    return every.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select(
        "user_id", "rank", F.col("to_product").alias("product_id"), "score"
    )
