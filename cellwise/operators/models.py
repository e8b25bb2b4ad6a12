"""Learned models over the cleansed tables (Spark MLlib).

Features are built with Spark joins and aggregations per key, the models
are MLlib pipelines fitted on the cluster, and scoring is a distributed
``transform``; nothing is collected to the driver except the fitted
coefficients and the evaluation metrics.

* ``churn_propensity``: probability that a customer is inactive, from lines,
  bills, usage, tickets and devices (never from the account status itself).
* ``resolution_time``: expected resolution hours of a ticket from its issue
  type, priority, agent and opening time, fitted on log hours.
"""

from __future__ import annotations

import datetime as dt
import math
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CHURN_STATUSES = ("Active", "Suspended", "Inactive")


def holdout_flag(key: str, folds: int = 5) -> F.Column:
    """Rows whose key is a multiple of ``folds`` form the holdout."""
    return F.pmod(F.col(key), F.lit(folds)) == 0


def save_and_reload(model: PipelineModel, path: str) -> PipelineModel:
    """Save a fitted pipeline and return the stored copy.

    Scoring uses the stored copy: it is what later runs will load, and it
    carries no training summary, so its tasks never serialize references
    to the training data or the session.
    """
    model.write().overwrite().save(path)
    return PipelineModel.load(path)


@dataclass
class ModelResult:
    predictions: DataFrame
    model: PipelineModel
    metrics: dict
    extra: dict | None = None


# ------------------------------------------------------------------ churn

CHURN_FEATURES = (
    "lines", "active_lines", "inactive_lines", "suspended_lines", "ended_lines", "auto_renew_lines",
    "bills", "overdue_bills", "pending_bills", "paid_bills", "days_since_bill", "outstanding",
    "usage_rows", "usage_rows_30d", "usage_rows_90d", "days_since_usage", "data_gb_90d",
    "tickets", "open_tickets", "devices", "active_devices", "tenure_days", "has_usage", "has_bill",
)


def churn_features(customers: DataFrame, lines: DataFrame, bills: DataFrame, usage: DataFrame,
                   tickets: DataFrame, devices: DataFrame, as_of: dt.date) -> DataFrame:
    """One feature row per customer; every side is aggregated per CustomerID first."""
    d = F.lit(as_of)
    line_f = lines.groupBy("CustomerID").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("Status") == "Active").alias("active_lines"),
        F.count_if(F.col("Status") == "Inactive").alias("inactive_lines"),
        F.count_if(F.col("Status") == "Suspended").alias("suspended_lines"),
        F.count_if(F.col("EndDate").isNotNull()).alias("ended_lines"),
        F.count_if(F.col("AutoRenew") == F.lit(True)).alias("auto_renew_lines"))
    bill_f = bills.groupBy("CustomerID").agg(
        F.count(F.lit(1)).alias("bills"),
        F.count_if(F.col("PaymentStatus") == "Overdue").alias("overdue_bills"),
        F.count_if(F.col("PaymentStatus") == "Pending").alias("pending_bills"),
        F.count_if(F.col("PaymentStatus") == "Paid").alias("paid_bills"),
        F.datediff(d, F.max("BillingDate")).alias("days_since_bill"),
        F.sum("OutstandingAmount").cast("double").alias("outstanding"))
    usage_f = usage.groupBy("CustomerID").agg(
        F.count(F.lit(1)).alias("usage_rows"),
        F.count_if(F.col("UsageDate") >= F.date_sub(d, 30)).alias("usage_rows_30d"),
        F.count_if(F.col("UsageDate") >= F.date_sub(d, 90)).alias("usage_rows_90d"),
        F.datediff(d, F.max("UsageDate")).alias("days_since_usage"),
        F.sum(F.when(F.col("UsageDate") >= F.date_sub(d, 90), F.col("DataUsedGB")))
        .cast("double").alias("data_gb_90d"))
    ticket_f = tickets.groupBy("CustomerID").agg(
        F.count(F.lit(1)).alias("tickets"),
        F.count_if(F.col("IsClosed") == F.lit(False)).alias("open_tickets"))
    device_f = devices.filter(F.col("CustomerID").isNotNull()).groupBy("CustomerID").agg(
        F.count(F.lit(1)).alias("devices"),
        F.count_if(F.col("Status") == "Active").alias("active_devices"))
    base = customers.select("CustomerID", F.datediff(d, F.col("CustomerSince")).alias("tenure_days"))
    joined = (base.join(line_f, "CustomerID", "left").join(bill_f, "CustomerID", "left")
              .join(usage_f, "CustomerID", "left").join(ticket_f, "CustomerID", "left")
              .join(device_f, "CustomerID", "left"))
    never = 3650  # days used when a customer has no bill or usage at all
    return joined.select(
        "CustomerID",
        F.col("usage_rows").isNotNull().cast("double").alias("has_usage"),
        F.col("bills").isNotNull().cast("double").alias("has_bill"),
        *[F.coalesce(F.col(c).cast("double"), F.lit(float(never) if c.startswith("days_") else 0.0))
          .alias(c) for c in CHURN_FEATURES if c not in ("has_usage", "has_bill")])


def churn_propensity(customers: DataFrame, lines: DataFrame, bills: DataFrame, usage: DataFrame,
                     tickets: DataFrame, devices: DataFrame, as_of: dt.date, model_path: str,
                     seed: int = 42) -> ModelResult:
    """Fit and score a logistic model of ``AccountStatus = 'Inactive'``.

    Population: customers whose status is Active, Suspended or Inactive.
    Customers whose id is a multiple of five are held out from training;
    the holdout ROC area is returned in the metrics.  The fitted pipeline
    is saved to ``model_path``.
    """
    population = (customers.filter(F.col("AccountStatus").isin(*CHURN_STATUSES))
                  .select("CustomerID", "CustomerSince",
                          (F.col("AccountStatus") == "Inactive").cast("double").alias("label")))
    feats = churn_features(population, lines, bills, usage, tickets, devices, as_of)
    data = (population.select("CustomerID", "label").join(feats, "CustomerID")
            .withColumn("InHoldout", holdout_flag("CustomerID")))
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=list(CHURN_FEATURES), outputCol="raw"),
        StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=100, regParam=0.01,
                           elasticNetParam=0.0, standardization=False),
    ])
    model = save_and_reload(pipeline.fit(data.filter(~F.col("InHoldout"))), model_path)
    scored = model.transform(data).withColumn(
        "ChurnProbability", vector_to_array("probability")[1])
    auc = BinaryClassificationEvaluator(rawPredictionCol="ChurnProbability", labelCol="label",
                                        metricName="areaUnderROC").evaluate(
        scored.filter(F.col("InHoldout")))
    predictions = scored.select("CustomerID", F.col("ChurnProbability").cast("double"), "InHoldout")
    return ModelResult(predictions, model, {"holdout_roc_auc": auc, "seed": seed})


# ------------------------------------------------------------- resolution

def resolution_features(tickets: DataFrame) -> DataFrame:
    return tickets.select(
        "TicketID",
        F.coalesce(F.col("IssueType"), F.lit("(none)")).alias("issue"),
        F.coalesce(F.col("Priority"), F.lit("(none)")).alias("priority"),
        F.coalesce(F.col("AgentID").cast("string"), F.lit("(none)")).alias("agent"),
        F.hour("OpenedDate").cast("double").alias("open_hour"),
        F.dayofweek("OpenedDate").cast("string").alias("open_dow"),
        F.col("ResolutionTimeHours").cast("double").alias("hours"))


def agent_effects(residuals: DataFrame, prior_rows: float = 50.0) -> DataFrame:
    """Per-agent mean residual of the training rows, shrunk toward zero.

    An agent with ``n`` training tickets keeps ``n / (n + prior_rows)`` of
    its mean residual, so agents seen a few times barely move the
    prediction; unseen agents get no adjustment.
    """
    return (residuals.groupBy("agent")
            .agg(F.sum("residual").alias("s"), F.count(F.lit(1)).alias("n"))
            .select("agent", (F.col("s") / (F.col("n") + F.lit(prior_rows))).alias("agent_effect")))


def resolution_time(tickets: DataFrame, model_path: str, prior_rows: float = 50.0) -> ModelResult:
    """Fit log resolution hours on issue type, priority, agent and opening time.

    ``tickets``: cleansed closed tickets with positive hours.  Tickets whose
    id is a multiple of five are held out; the metrics compare the mean
    absolute log error on the holdout with predicting the training median.

    Two stages: a linear model on one-hot issue type, priority and weekday
    plus the opening hour, then a per-agent adjustment equal to the agent's
    shrunken mean training residual (``agent_effects``), which the result
    carries for scoring new tickets.  The fitted pipeline is saved to
    ``model_path``.
    """
    data = (resolution_features(tickets)
            .withColumn("label", F.log(F.col("hours")))
            .withColumn("InHoldout", holdout_flag("TicketID")))
    cats = ("issue", "priority", "open_dow")
    pipeline = Pipeline(stages=[
        *[StringIndexer(inputCol=c, outputCol=f"{c}_ix", handleInvalid="keep") for c in cats],
        OneHotEncoder(inputCols=[f"{c}_ix" for c in cats], outputCols=[f"{c}_oh" for c in cats],
                      handleInvalid="keep"),
        VectorAssembler(inputCols=[f"{c}_oh" for c in cats] + ["open_hour"], outputCol="features"),
        LinearRegression(featuresCol="features", labelCol="label", regParam=0.01,
                         elasticNetParam=0.0, maxIter=100),
    ])
    train = data.filter(~F.col("InHoldout"))
    model = save_and_reload(pipeline.fit(train), model_path)
    effects = agent_effects(
        model.transform(train).withColumn("residual", F.col("label") - F.col("prediction")),
        prior_rows)
    median_hours = train.agg(F.percentile("hours", F.lit(0.5))).first()[0]
    holdout = (model.transform(data.filter(F.col("InHoldout")))
               .join(effects, "agent", "left")
               .withColumn("prediction", F.col("prediction") + F.coalesce("agent_effect", F.lit(0.0))))
    err = holdout.agg(
        F.avg(F.abs(F.col("prediction") - F.col("label"))).alias("model"),
        F.avg(F.abs(F.lit(math.log(median_hours)) - F.col("label"))).alias("baseline")).first()
    predictions = holdout.select("TicketID", F.exp("prediction").alias("PredictedHours"))
    return ModelResult(predictions, model, {
        "holdout_mean_abs_log_error": err["model"],
        "baseline_mean_abs_log_error": err["baseline"],
        "training_median_hours": median_hours}, {"agent_effects": effects})
