"""Test that models beat simple baselines on held-out data, avoid data leakage, and are deterministic."""

from collections import Counter, defaultdict
from datetime import date, timedelta
from itertools import islice, pairwise

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from starloom.definitions import load_query
from starloom.models import recommendations
from starloom.models.customers import (
    customer_segments,
    predict_repeat_purchases,
    repeat_purchase_model,
)
from starloom.models.demand import category_demand_forecast, forecast_demand
from starloom.models.product_lines import predict_lines, product_line_imputation
from starloom.models.recommendations import (
    product_recommendations,
    build_purchase_transitions,
    recommend,
)
from starloom.plans.datasets import open_datasets
from tests.support import to_multiset, costs, connect_duckdb, make_df

CUTOFF = date(2024, 7, 1)


@pytest.fixture
def data(spark, medium_dir):
    return open_datasets(spark, medium_dir)


def sales_lines(data_dir):
    connection = connect_duckdb(data_dir)
    return connection.sql(load_query("current_sales")).filter("order_date NOTNULL")


def filter_before_cutoff(cutoff, sales_df):
    return sales_df.where(F.col("order_date") < cutoff).repartition(5)


def area_under_roc(scores, labels):
    positives = labels.sum()
    negatives = (~labels).sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


def load_purchases(data_dir):
    past_purchases = defaultdict(set)
    future_purchases = defaultdict(set)
    lines = sales_lines(data_dir).filter(
        "customer_id NOTNULL AND product_number NOTNULL"
    )
    for customer, product, day in lines.select(
        "customer_id, product_number, order_date"
    ).fetchall():
        (past_purchases if day < CUTOFF else future_purchases)[customer].add(product)
    return dict(past_purchases), future_purchases


def test_segments_converge_with_inertia_close_to_best_random_restart(spark, medium_dir):
    segments_pdf = customer_segments(spark, medium_dir).toPandas()
    log_features = np.log1p(
        segments_pdf[["recency_days", "order_count", "revenue"]]
        .clip(lower=0)
        .to_numpy()
    )
    points = (log_features - log_features.mean(axis=0)) / log_features.std(axis=0)

    def squared_distances(labels):
        return np.array(
            [
                ((points - points[labels == label].mean(axis=0)) ** 2).sum(axis=1)
                for label in set(labels)
            ]
        )

    def compute_kmeans_inertia(seed):
        labels = np.random.default_rng(seed).integers(5, size=len(points))
        for _ in range(40):
            labels = squared_distances(labels).argmin(axis=0)
        return squared_distances(labels).min(axis=0).sum()

    segments = segments_pdf.segment.to_numpy()
    assert set(segments) == set(range(5))
    assert (squared_distances(segments).argmin(axis=0) == segments).mean() >= 0.95
    assert squared_distances(segments)[
        segments, np.arange(len(points))
    ].sum() <= 1.05 * min(map(compute_kmeans_inertia, range(10)))


def test_repeat_purchase_model_meets_baseline_auc_and_is_calibrated_without_leakage(
    spark, medium_dir, data
):
    predictions_df = repeat_purchase_model(spark, medium_dir, CUTOFF)
    actuals = sales_lines(medium_dir).aggregate(
        f"""customer_id, max(order_date) FILTER (order_date < '{CUTOFF}') AS last_order,
        bool_or(order_date - DATE '{CUTOFF}' BETWEEN 0 AND 89) AS bought_again"""
    )
    actuals = actuals.filter("customer_id NOTNULL AND last_order NOTNULL").df()
    joined_pdf = pd.merge(
        predictions_df.toPandas(), actuals, on=["customer_id", "bought_again"]
    )
    assert len(joined_pdf) == len(actuals) == predictions_df.count()
    assert area_under_roc(
        joined_pdf.probability, joined_pdf.bought_again
    ) >= area_under_roc(joined_pdf.last_order, joined_pdf.bought_again)
    assert joined_pdf.probability.mean() == pytest.approx(
        joined_pdf.bought_again.mean(), abs=0.08
    )
    no_holdout_df = predict_repeat_purchases(
        filter_before_cutoff(CUTOFF, data.sales()), CUTOFF, 90
    )
    assert to_multiset(no_holdout_df.drop("bought_again")) == to_multiset(
        predictions_df.drop("bought_again")
    )


def test_forecast_beats_trailing_mean_without_leakage(spark, medium_dir, data):
    cutoff = date(2024, 9, 2)
    daily_sales = (
        sales_lines(medium_dir)
        .filter("quantity > 0")
        .aggregate("category, order_date, sum(quantity)")
    )
    units = Counter(
        {(category, day): total for category, day, total in daily_sales.fetchall()}
    )
    forecast_df = category_demand_forecast(spark, medium_dir, cutoff)
    error = baseline_error = 0
    for category, day, actual, predicted in forecast_df.collect():
        assert actual == units[category, day]
        error += abs(predicted - actual)
        baseline_error += abs(
            sum(units[category, cutoff - timedelta(lag)] for lag in range(1, 29)) / 28
            - actual
        )
    assert error < baseline_error
    no_holdout_df = forecast_demand(
        filter_before_cutoff(cutoff, data.sales()),
        data.products(category=True),
        cutoff,
        28,
    )
    assert to_multiset(no_holdout_df.drop("actual_units")) == to_multiset(
        forecast_df.drop("actual_units")
    )


def test_product_line_imputation_beats_majority_class_without_leakage(
    spark, medium_dir, data
):
    predictions_df = product_line_imputation(spark, medium_dir)
    pdf = predictions_df.toPandas()
    train = pdf[pdf.data_role == "train"]
    test = pdf[pdf.data_role == "test"]
    baseline_accuracy = (test.product_line == train.product_line.mode()[0]).mean()
    assert (test.predicted_line == test.product_line).mean() > baseline_accuracy + 0.2

    is_held_out = (F.col("start_date") >= date(2023, 7, 1)) & (
        F.col("product_line") != "n/a"
    )
    masked_label = F.when(is_held_out, "Road").otherwise(F.col("product_line"))
    masked_df = predict_lines(
        data.products(category=True).withColumn("product_line", masked_label),
        date(2023, 7, 1),
    )
    assert to_multiset(masked_df.drop("product_line")) == to_multiset(
        predictions_df.drop("product_line")
    )


def test_recommendations_beat_popularity_baseline_without_leakage(
    spark, medium_dir, data
):
    past_purchases, future_purchases = load_purchases(medium_dir)
    buyer_counts = Counter(
        product for purchased in past_purchases.values() for product in purchased
    )
    best_sellers = sorted(
        buyer_counts, key=lambda product: (-buyer_counts[product], product)
    )
    baseline_hits = sum(
        not future_purchases[customer].isdisjoint(
            islice(
                (product for product in best_sellers if product not in purchased), 10
            )
        )
        for customer, purchased in past_purchases.items()
    )
    recs_df = product_recommendations(spark, medium_dir, CUTOFF)
    assert (
        recs_df.where("bought_later").select("customer_id").distinct().count()
        >= 1.1 * baseline_hits
    )
    no_holdout_df = recommend(filter_before_cutoff(CUTOFF, data.sales()), CUTOFF, 10)
    assert to_multiset(no_holdout_df.drop("bought_later")) == to_multiset(
        recs_df.drop("bought_later")
    )


def test_weak_rules_contribute_to_score_despite_many_stronger_rules(session):
    pairs = [
        (antecedent, f"{antecedent}{i}") for antecedent in "ab" for i in range(12)
    ] * 3
    pairs += [("a", "shared"), ("b", "shared")] * 2
    baskets = enumerate([("a", "b"), *pairs])
    rows = [
        (customer, product, date(2024, 1, 1))
        for customer, basket in baskets
        for product in basket
    ]
    sales_df = make_df(
        session, rows, "customer_id long, product_number string, order_date date"
    )
    recs_df = (
        recommend(sales_df, CUTOFF, 2).where("customer_id = 0").orderBy("list_rank")
    )
    assert [row.product_number for row in recs_df.collect()] == ["shared", "a0"]


def test_best_seller_rules_do_not_all_fan_out_to_every_buyer(spark):
    products = F.explode(
        F.array(F.lit("best"), F.format_string("p%04d", F.col("id") % 1000))
    ).alias("product_number")
    sales_df = spark.range(2000).select(F.col("id").alias("customer_id"), products)
    with costs(spark) as metrics:
        recs_df = recommend(
            sales_df.withColumn("order_date", F.lit(date(2024, 1, 1))), CUTOFF, 2
        )
    assert to_multiset(recs_df.where("customer_id = 1")) == to_multiset(
        [(1, 1, "p0000", False), (1, 2, "p0002", False)]
    )
    assert metrics["shuffled_rows"] < 100_000


def test_recommendations_match_exhaustive_scoring_with_low_initial_depth(
    spark, monkeypatch
):
    monkeypatch.setattr(recommendations, "_FIRST_DEPTH", 2)
    rng = np.random.default_rng(3)
    weights = 1 / np.arange(1, 121)
    sizes = rng.integers(1, 9, 1500)
    histories = [
        [f"p{i}" for i in rng.choice(120, size, False, weights / weights.sum())]
        for size in sizes
    ]
    buyer_counts = Counter(product for history in histories for product in history)
    transitions = defaultdict(Counter)
    for first, second in (pair for history in histories for pair in pairwise(history)):
        transitions[first][second] += 1
        transitions[second][first] += 1

    def get_top_products(history):
        scores = Counter()
        for rules in (transitions[product] for product in history):
            scores.update(
                {
                    consequent: count * 10**6 // rules.total()
                    for consequent, count in rules.items()
                    if count >= 2
                }
            )
        return sorted(
            buyer_counts.keys() - history,
            key=lambda product: (-scores[product], -buyer_counts[product], product),
        )[:5]

    rows = [
        (key, name, date(2024, 1, day))
        for key, history in enumerate(histories)
        for day, name in enumerate(history, 1)
    ]
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "50")
    recs_df = recommend(
        make_df(
            session, rows, "customer_id long, product_number string, order_date date"
        ),
        CUTOFF,
        5,
    )
    expected = [
        (key, rank, name, False)
        for key, history in enumerate(histories)
        for rank, name in enumerate(get_top_products(history), 1)
    ]
    assert to_multiset(recs_df) == to_multiset(expected)


def test_slice_size_does_not_change_recommendations(spark, small_dir):
    sales_df = open_datasets(spark, small_dir).sales()
    small, typical, unlimited = (
        to_multiset(recommend(sales_df, CUTOFF, 10, slice_size=size))
        for size in (4, 1024, 2**62)
    )
    assert small == typical == unlimited


def test_sliced_purchase_transitions_match_window_lag(large):
    day = F.lit(CUTOFF) + (F.col("id") % 7 % 4).cast("int")
    purchases_df = large.range(900).select(
        F.expr("if(id < 600, 0, id % 50)"), day, "id"
    )
    purchases_df = purchases_df.toDF("customer_id", "first_bought", "item")
    window = Window.partitionBy("customer_id").orderBy(
        "first_bought", F.xxhash64("customer_id", "item")
    )
    assert to_multiset(
        build_purchase_transitions(purchases_df, slice_size=4)
    ) == to_multiset(purchases_df.select("item", F.lag("item").over(window)).dropna())


def test_recommendations_exclude_past_purchases_and_fill_top_k_when_possible(
    large, odd_dir
):
    past_purchases, future_purchases = load_purchases(odd_dir)
    catalogue = set().union(*past_purchases.values())
    recs = defaultdict(list)
    for customer, rank, product, bought_later in sorted(
        product_recommendations(large, odd_dir, CUTOFF, 6).collect()
    ):
        recs[customer].append(product)
        assert (rank, bought_later) == (
            len(recs[customer]),
            product in future_purchases[customer],
        )
    assert set(recs) <= set(past_purchases)
    for customer, purchased in past_purchases.items():
        assert set(recs[customer]) <= catalogue - purchased
        assert (
            len(recs[customer])
            == len(set(recs[customer]))
            == min(6, len(catalogue - purchased))
        )


@pytest.mark.parametrize(
    ("model", "is_sound"),
    [
        (customer_segments, "segment BETWEEN 0 AND 4"),
        (repeat_purchase_model, "probability BETWEEN 0 AND 1"),
        (
            category_demand_forecast,
            "forecast_units >= 0 AND forecast_units < double('inf')",
        ),
        (product_line_imputation, "predicted_line != 'n/a'"),
    ],
)
def test_edge_case_rows_get_valid_predictions(large, odd_dir, model, is_sound):
    assert set(to_multiset(model(large, odd_dir).selectExpr(is_sound))) == {(True,)}
