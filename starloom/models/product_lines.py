"""Product line imputation from a product's name, category and cost."""

from __future__ import annotations

import math
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions.amounts import total
from starloom.functions.dates import day
from starloom.functions.text import UNKNOWN
from starloom.operators.joins import lookup_join
from starloom.plans.datasets import open_datasets
from starloom.storage.scratch import materialize

# Pseudo-count added to each feature and distributed by the class priors, so that rare features carry little weight.
_SMOOTHING = 6
# Log odds are summed as fixed-point integers at this scale, so the result does not depend on summation order.
_FIXED_POINT_SCALE = 1_000_000


def product_line_imputation(
    spark: SparkSession, data_dir: str, test_from: date = date(2023, 7, 1)
) -> DataFrame:
    """Predict every product's line, training on labelled products with a start date before ``test_from``."""
    return predict_lines(
        open_datasets(spark, data_dir).products(category=True), test_from
    )


def predict_lines(products: DataFrame, test_from: date) -> DataFrame:
    """Predict product lines with naive Bayes.

    The model is a DataFrame with one row per feature, so it scales to any vocabulary size.
    """
    split = F.when(F.col("product_line") == UNKNOWN, "unknown").when(
        F.col("start_date") >= day(test_from), "test"
    )
    key_cols = ("product_key", "product_line", "data_role")
    dataset = materialize(
        products.withColumn("data_role", split.otherwise("train")).select(
            *key_cols, _extract_features()
        )
    )
    is_train = F.col("data_role") == "train"
    line_counts = dict(
        dataset.filter(is_train).groupBy("product_line").count().collect()
    )
    if not line_counts:
        return dataset.select(*key_cols, F.lit(UNKNOWN).alias("predicted_line"))
    priors = {
        line: count / sum(line_counts.values()) for line, count in line_counts.items()
    }

    def compute_feature_weight(line: str) -> Column:
        prob = (
            F.count_if(F.col("product_line") == line) + _SMOOTHING * priors[line]
        ) / (F.count("*") + _SMOOTHING)
        return (
            (F.log(prob / priors[line]) * _FIXED_POINT_SCALE).cast("long").alias(line)
        )

    def score_line(line: str) -> Column:
        score = total(line) + int(math.log(priors[line]) * _FIXED_POINT_SCALE)
        return F.struct(score.alias("score"), F.lit(line).alias("line"))

    features = dataset.select(*key_cols, F.explode("clues").alias("clue"))
    model = materialize(
        features.filter(is_train)
        .groupBy("clue")
        .agg(*map(compute_feature_weight, priors))
    )
    best_line = F.array_max(F.array(*map(score_line, priors)))["line"]
    return (
        lookup_join(features, model, "clue")
        .groupBy(*key_cols)
        .agg(best_line.alias("predicted_line"))
    )


def _extract_features() -> Column:
    """Build an array of distinct features: product name words, category labels and the log2 cost bucket."""
    words = F.regexp_extract_all(
        F.lower(F.coalesce("product_name", F.lit(""))), F.lit(r"[\p{L}\p{M}\p{N}]+"), 0
    )
    attributes = {
        "category": F.col("category"),
        "subcategory": F.col("subcategory"),
        "cost": F.floor(F.log2(F.greatest("cost", F.lit(1)))),
    }
    attribute_features = F.array(
        *(F.concat_ws("=", F.lit(name), value) for name, value in attributes.items())
    )
    return F.array_union(words, attribute_features).alias("clues")
