"""A model of the carrier's late flag from facts known when an order is placed.

Training uses orders placed in 2021-2023 whose flag is known; scoring covers every distinct
(order item, load time) of orders placed in 2024.  Features are the shipping mode, market and country
(one-hot, with the mode-market pair as an interaction), the order's month and weekday, and the
quantity and sales (log scale, with missing-value indicators).  Shipping days, the delivery status and
the load time are never used.  Rows whose shipment or location key is NULL or unknown fall into an
"unknown" category and are still scored.

The pipeline is Spark ML end to end: the training rows are first reduced to weighted distinct feature
combinations (one aggregation), indexers and encoders are fitted with distributed aggregations, and
logistic regression trains with tree-aggregated gradients over the weighted combinations, so nothing
passes through the driver except the fitted coefficients.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.sources.star import Star

CATEGORICAL = ["shipping_mode", "market", "order_country", "mode_market"]
NUMERIC = ["order_month", "weekday", "log_quantity", "log_sales", "quantity_missing", "sales_missing"]
TRAIN_YEARS = (2021, 2023)
SCORE_YEAR = 2024


def features(star: Star) -> DataFrame:
    """Fact rows with the model's feature columns, the label and the order year."""
    f = star.fact
    ship = star.shipment.select("shipment_key", "shipping_mode")
    loc = star.location.select("order_location_key", "market", "order_country")
    days = star.date.select(F.col("date_key").alias("order_date_key"), "full_date")
    rows = f.join(ship, "shipment_key", "left").join(loc, "order_location_key", "left").join(
        days, "order_date_key", "left"
    )
    order_date = F.col("full_date")
    unknown = F.lit("unknown")
    mode = F.coalesce(F.col("shipping_mode"), unknown)
    market = F.coalesce(F.col("market"), unknown)
    return rows.select(
        "order_item_id",
        "loaded_at",
        (F.col("order_date_key") / 10000).cast("int").alias("order_year"),
        mode.alias("shipping_mode"),
        market.alias("market"),
        F.coalesce(F.col("order_country"), unknown).alias("order_country"),
        F.concat_ws("|", mode, market).alias("mode_market"),
        F.coalesce(F.month(order_date), F.lit(0)).cast("double").alias("order_month"),
        F.coalesce(F.dayofweek(order_date), F.lit(0)).cast("double").alias("weekday"),
        F.log1p(F.coalesce(F.col("order_item_quantity"), F.lit(0)).cast("double")).alias("log_quantity"),
        F.round(F.log1p(F.greatest(F.coalesce(F.col("sales"), F.lit(0)).cast("double"), F.lit(0.0))), 1)
        .alias("log_sales"),
        F.col("order_item_quantity").isNull().cast("double").alias("quantity_missing"),
        F.col("sales").isNull().cast("double").alias("sales_missing"),
        F.col("late_delivery_risk").cast("double").alias("label"),
    )


def pipeline() -> Pipeline:
    indexed = [f"{c}_idx" for c in CATEGORICAL]
    encoded = [f"{c}_vec" for c in CATEGORICAL]
    return Pipeline(
        stages=[
            StringIndexer(inputCols=CATEGORICAL, outputCols=indexed, handleInvalid="keep",
                          stringOrderType="alphabetAsc"),
            OneHotEncoder(inputCols=indexed, outputCols=encoded, handleInvalid="keep"),
            VectorAssembler(inputCols=encoded + NUMERIC, outputCol="features"),
            LogisticRegression(featuresCol="features", labelCol="label", weightCol="weight",
                               maxIter=60, regParam=1e-4),
        ]
    )


def training_rows(star: Star) -> DataFrame:
    """Distinct (features, label) combinations of the training orders, weighted by how often they occur.

    Every feature is categorical or discrete (sales enter as log-sales rounded to 0.1), so logistic
    regression on the weighted combinations optimises exactly the same objective as on the rows,
    while each of its iterations reads a table whose size is bounded by the feature combinations
    instead of by the fact rows.
    """
    rows = features(star).where(F.col("order_year").between(*TRAIN_YEARS) & F.col("label").isNotNull())
    return rows.groupBy(*CATEGORICAL, *NUMERIC, "label").agg(F.count(F.lit(1)).cast("double").alias("weight"))


def train(star: Star) -> PipelineModel:
    """Fit on orders placed in the training years whose flag is known."""
    return pipeline().fit(training_rows(star))


def score(model: PipelineModel, star: Star) -> DataFrame:
    """``late_probability`` for each distinct (order_item_id, loaded_at) of orders placed in 2024."""
    rows = features(star).where(F.col("order_year") == SCORE_YEAR).dropDuplicates(["order_item_id", "loaded_at"])
    scored = model.transform(rows)
    return scored.select(
        "order_item_id",
        "loaded_at",
        vector_to_array("probability")[1].alias("late_probability"),
    )


def late_delivery_risk_model(star: Star) -> DataFrame:
    """Train on 2021-2023 and score the 2024 order items."""
    return score(train(star), star)


def holdout_auc(scores: DataFrame, star: Star) -> float:
    """Area under the ROC curve of the scores against the flag on scored rows with a known flag."""
    labels = star.fact.where(F.col("late_delivery_risk").isNotNull()).select(
        "order_item_id", "loaded_at", F.col("late_delivery_risk").cast("double").alias("label")
    ).dropDuplicates(["order_item_id", "loaded_at"])
    joined = scores.join(labels, ["order_item_id", "loaded_at"])
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="late_probability", labelCol="label")
    return evaluator.evaluate(joined)
