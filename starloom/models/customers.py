"""Customer segmentation and repeat purchase prediction."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions.dates import day
from starloom.functions.nulls import all_not_null
from starloom.operators.kmeans import kmeans, standardise
from starloom.plans.datasets import open_datasets
from starloom.reports.customers import REPORT_DATE, compute_rfm_metrics
from starloom.storage.scratch import materialize

LOOKBACK_DAYS = 4 * 365


def customer_segments(
    spark: SparkSession,
    data_dir: str,
    report_date: date = REPORT_DATE,
    segments: int = 5,
) -> DataFrame:
    """Cluster buyers into segments by recency, order count and spend."""
    return with_segments(
        materialize(
            compute_rfm_metrics(open_datasets(spark, data_dir).sales(), report_date)
        ),
        segments,
    )


def repeat_purchase_model(
    spark: SparkSession,
    data_dir: str,
    cutoff: date = date(2024, 7, 1),
    horizon_days: int = 90,
    memory_days: int = LOOKBACK_DAYS,
) -> DataFrame:
    """Return each buyer's probability of ordering within ``horizon_days`` of the cutoff, and the actual outcome."""
    return predict_repeat_purchases(
        open_datasets(spark, data_dir).sales(), cutoff, horizon_days, memory_days
    )


def with_segments(rfm_metrics: DataFrame, segments: int) -> DataFrame:
    """Add ``segment`` using k-means on standardised log RFM metrics, so no feature scale or outlier dominates."""
    log_features = [
        F.log1p(F.greatest(name, F.lit(0)))
        for name in ("recency_days", "order_count", "revenue")
    ]
    return rfm_metrics.withColumn(
        "segment", kmeans(rfm_metrics, standardise(rfm_metrics, log_features), segments)
    )


def predict_repeat_purchases(
    sales: DataFrame, cutoff: date, horizon_days: int, memory_days: int = LOOKBACK_DAYS
) -> DataFrame:
    """Predict repeat purchases, returning one row per customer who ordered before the cutoff.

    The model is trained on a snapshot taken one horizon earlier, whose labels are known at the cutoff. Order age is
    capped at ``memory_days``, which keeps placeholder dates from dominating the fit.
    """
    order_days = (
        sales.select("customer_id", "order_date")
        .filter(all_not_null("customer_id", "order_date"))
        .distinct()
    )
    customers = order_days.groupBy("customer_id").agg(
        _aggregate_features_and_label(
            cutoff - timedelta(horizon_days), horizon_days, memory_days
        ).alias("earlier"),
        _aggregate_features_and_label(cutoff, horizon_days, memory_days).alias(
            "present"
        ),
    )
    customers = materialize(customers.filter(all_not_null("present")))
    probability = _fit_logistic(
        customers.filter(all_not_null("earlier")).select("earlier.*"), "bought_again"
    )
    scoring_data = customers.select("customer_id", "present.*")
    return scoring_data.select(
        "customer_id", "bought_again", probability.alias("probability")
    )


def _aggregate_features_and_label(
    as_of: date, horizon_days: int, memory_days: int
) -> Column:
    """Aggregate order dates into features (before ``as_of``) and a label (from then on); null if no prior orders."""
    days_ago = F.datediff(day(as_of), "order_date")
    capped_age = F.when(days_ago > 0, F.least(days_ago, F.lit(memory_days)))
    features_and_label = F.struct(
        (F.min(capped_age) / 365).alias("years_idle"),
        F.log1p(F.min(capped_age)).alias("log_days_idle"),
        F.log1p(F.max(capped_age)).alias("log_days_known"),
        F.log1p(F.count(capped_age)).alias("log_order_days"),
        F.log1p(F.count_if(capped_age <= 365)).alias("log_order_days_in_year"),
        F.log1p(F.count_if(capped_age <= 90)).alias("log_order_days_in_quarter"),
        F.bool_or(days_ago.between(1 - horizon_days, 0)).alias("bought_again"),
    )
    return F.when(F.count(capped_age) > 0, features_and_label)


def _fit_logistic(training_data: DataFrame, label_col: str) -> Column:
    """Fit a logistic regression and return the probability of ``label_col`` as an expression over the other columns.

    Falls back to the smoothed base rate if the label is constant.
    """
    count, positives = training_data.agg(F.count("*"), F.count_if(label_col)).first()
    if positives in (0, count):
        return F.lit((positives + 1) / (count + 2))
    feature_cols = training_data.drop(label_col).columns
    labelled = training_data.withColumn("label", F.col(label_col).cast("double"))
    vectors = VectorAssembler(inputCols=feature_cols, outputCol="features").transform(
        labelled
    )
    model = GeneralizedLinearRegression(family="binomial", regParam=1e-3, tol=1e-4).fit(
        vectors
    )
    # Round the coefficients to remove floating-point noise caused by task completion order.
    terms = (
        F.col(name) * round(float(weight), 5)
        for name, weight in zip(feature_cols, model.coefficients)
    )
    return 1 / (1 + F.exp(-sum(terms, F.lit(round(model.intercept, 5)))))
