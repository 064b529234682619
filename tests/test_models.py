"""Tests that each model beats its baseline on held-out data and handles edge-case and empty tables."""

from collections import Counter, defaultdict
from datetime import timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, try_to_date, when

from lakewright.plans.booking import confirmation
from lakewright.plans.booking.datasets import REQUEST
from lakewright.plans.booking.queries import booking_confirmation_model
from lakewright.plans.booking.sql import CURATED_CTES
from lakewright.plans.shop import forecast
from lakewright.plans.shop.offers import select_top_offers, recommend_products
from lakewright.plans.shop.queries import (
    shop_customer_segments,
    shop_demand_forecast,
    shop_product_recommendations,
)
from lakewright.plans.video import classifier, next_day
from lakewright.plans.video.queries import (
    video_category_classifier,
    video_next_day_views,
)
from lakewright.plans.video.sql import ENTRIES
from lakewright.sources.tables import read_table
from tests.support import to_multiset, make_df, get_sample_data_dir, fetch_sql_rows

PURCHASES_SQL = """
FROM shop_sales WHERE customerkey NOTNULL AND productkey NOTNULL AND orderdate NOTNULL AND orderquantity > 0"""


@pytest.fixture
def large() -> str:
    return get_sample_data_dir("sf0.1")


@pytest.fixture(params=["awkward", "empty"])
def odd(request) -> str:
    return request.getfixturevalue(request.param)


def test_confirmation_model_meets_minimum_auc(spark, large):
    test_pdf = (
        booking_confirmation_model(spark, large).where("split = 'test'").toPandas()
    )
    is_confirmed = test_pdf.label == 1
    u_statistic = (
        test_pdf.probability.rank()[is_confirmed].sum()
        - is_confirmed.sum() * (is_confirmed.sum() + 1) / 2
    )
    assert u_statistic / (is_confirmed.sum() * (~is_confirmed).sum()) >= 0.70


def test_every_request_is_labelled_and_scored(spark, odd):
    expected = fetch_sql_rows(
        odd,
        f"""WITH {CURATED_CTES}, labelled AS (
            SELECT id_request, min(request_date) AS made, CASE WHEN bool_or(request_status = 'CONFIRMED') THEN 1
                   WHEN bool_or(request_status IN ('REJECTED', 'CANCELLED', 'EXPIRED')) THEN 0 END AS label
            FROM requests GROUP BY ALL)
        SELECT id_request, CASE WHEN label ISNULL THEN 'open' WHEN made < '2024-10-01' THEN 'train' ELSE 'test' END,
               label
        FROM labelled""",
    )
    predictions = booking_confirmation_model(spark, odd).collect()
    assert Counter(tuple(row[:3]) for row in predictions) == Counter(expected)
    assert all(0 <= row.probability <= 1 for row in predictions)


def test_confirmation_model_does_not_leak_future_labels(spark, sample, tmp_path):
    requests_df = REQUEST.curated(spark, sample)
    past_ids = requests_df.where("request_date < '2024-10-01'").select("id_request")
    altered_df = requests_df.join(past_ids, "id_request", "left_anti").withColumn(
        "request_status", lit("REJECTED")
    )
    altered_df = altered_df.unionByName(
        requests_df.join(past_ids, "id_request", "left_semi")
    )
    original_scores, altered_scores = (
        confirmation.train_and_score(df, "2024-10-01", str(tmp_path / name)).select(
            "id_request", "probability"
        )
        for name, df in (("first", requests_df), ("second", altered_df))
    )
    assert dict(altered_scores.collect()) == pytest.approx(
        dict(original_scores.collect()), abs=1e-6
    )


def purchases_by_customer(data_dir: str, condition: str) -> dict[int, set[int]]:
    purchases = defaultdict(set)
    for customer, product in fetch_sql_rows(
        data_dir, f"SELECT customerkey, productkey {PURCHASES_SQL} AND {condition}"
    ):
        purchases[customer].add(product)
    return purchases


def test_recommendations_beat_popularity_baseline(spark, large):
    train_set, test_set = (
        purchases_by_customer(large, f"orderdate {op} '2024-10-01'")
        for op in ("<", ">=")
    )
    buyer_counts = Counter(
        product for products in train_set.values() for product in products
    )
    best_sellers = sorted(
        buyer_counts, key=lambda product: (-buyer_counts[product], product)
    )
    baseline_hits = 0
    for customer, purchased in train_set.items():
        candidates = [
            product
            for product in best_sellers[: 10 + len(purchased)]
            if product not in purchased
        ]
        baseline_hits += len(test_set[customer].intersection(candidates[:10]))
    offers_pdf = shop_product_recommendations(spark, large).toPandas()
    model_hits = sum(
        offer.productkey in test_set[offer.customerkey]
        for offer in offers_pdf.itertuples()
    )
    assert model_hits >= 1.5 * baseline_hits


def test_recommends_up_to_ten_unpurchased_products_per_buyer(spark, odd):
    purchases = purchases_by_customer(odd, "orderdate < '2024-10-01'")
    products = set().union(*purchases.values())
    offers = defaultdict(list)
    for customer, *offer in sorted(shop_product_recommendations(spark, odd).collect()):
        offers[customer].append(offer)
    assert set(offers) <= set(purchases)
    for customer, purchased in purchases.items():
        ranks, recommended, scores = (
            zip(*offers[customer], strict=True) if offers[customer] else ((), (), ())
        )
        assert list(ranks) == list(range(1, min(10, len(products - purchased)) + 1))
        assert (
            len(set(recommended)) == len(recommended)
            and set(recommended) <= products - purchased
        )
        assert (
            list(scores) == sorted(scores, reverse=True) and np.isfinite(scores).all()
        )


def test_recommendations_do_not_leak_future_purchases(spark, sample):
    sales_df = read_table(spark, sample, "shop_sales")
    in_test_period = col("orderdate") >= "2024-10-01"
    altered_df = sales_df.withColumn(
        "productkey", when(in_test_period, lit(-1)).otherwise(col("productkey"))
    )
    original_scores, altered_scores = (
        {row[:2]: row.score for row in recommend_products(df, "2024-10-01").collect()}
        for df in (sales_df, altered_df)
    )
    assert original_scores and altered_scores == pytest.approx(
        original_scores, abs=1e-4
    )


@pytest.mark.parametrize("products_per_tile", [100, 4])
def test_top_offers_are_exact_and_break_ties_by_lowest_product_key(
    spark, products_per_tile
):
    rng = np.random.default_rng(0)
    user_factors = rng.integers(-2, 3, (12, 2))
    item_factors = rng.integers(-2, 3, (15, 2))
    purchases = {(0, product) for product in range(14)} | {
        (customer, customer) for customer in range(12)
    }
    actual_df = select_top_offers(
        make_df(
            spark,
            "customerkey bigint, features array<float>",
            enumerate(user_factors.tolist()),
        ),
        make_df(
            spark,
            "productkey bigint, features array<float>",
            enumerate(item_factors.tolist()),
        ),
        make_df(spark, "customerkey bigint, productkey bigint", purchases),
        3,
        products_per_tile,
    )
    expected = Counter()
    for customer, scores in enumerate(user_factors @ item_factors.T):
        ranked = sorted(
            (-score, product)
            for product, score in enumerate(scores)
            if (customer, product) not in purchases
        )
        expected.update(
            (customer, rank, product, -score)
            for rank, (score, product) in enumerate(ranked[:3], start=1)
        )
    assert to_multiset(actual_df) == expected


def test_segments_have_low_inertia_and_match_nearest_centroid(spark, large):
    buyers_pdf = shop_customer_segments(spark, large).toPandas()
    log_features = np.log1p(
        buyers_pdf[["recency_days", "orders", "revenue"]].astype(float).clip(lower=0)
    )
    scaled_features = (log_features - log_features.mean()) / log_features.std(ddof=0)
    centroids = scaled_features.groupby(buyers_pdf.segment).mean()
    sq_distances = (
        (scaled_features.to_numpy()[:, None] - centroids.to_numpy()) ** 2
    ).sum(axis=2)
    assigned_sq_distances = sq_distances[np.arange(len(buyers_pdf)), buyers_pdf.segment]
    assert list(centroids.index) == [0, 1, 2, 3, 4]
    assert (assigned_sq_distances <= sq_distances.min(axis=1)).mean() >= 0.95
    assert assigned_sq_distances.sum() <= 0.4 * (scaled_features**2).to_numpy().sum()


def test_every_buyer_has_a_segment(spark, odd):
    expected = fetch_sql_rows(
        odd,
        """SELECT customerkey, (max(max(orderdate)) OVER () - max(orderdate))::INTEGER, count(*),
                  sum(coalesce(orderquantity::DECIMAL(20, 0) * productprice, 0))
           FROM shop_sales LEFT JOIN shop_products USING (productkey)
           WHERE customerkey NOTNULL AND orderdate NOTNULL GROUP BY customerkey""",
    )
    buyers = shop_customer_segments(spark, odd).collect()
    assert Counter(tuple(row[:4]) for row in buyers) == Counter(expected)
    assert {row.segment for row in buyers} <= set(range(5))


def daily_units(data_dir: str) -> dict:
    sql = """SELECT territorykey, orderdate, sum(orderquantity)::BIGINT FROM shop_sales
             WHERE territorykey NOTNULL AND orderdate NOTNULL AND orderquantity > 0 GROUP BY ALL"""
    return {
        (territory, day): units
        for territory, day, units in fetch_sql_rows(data_dir, sql)
    }


def test_forecast_beats_trailing_mean_baseline(spark, large):
    units = daily_units(large)
    forecasts = shop_demand_forecast(spark, large).collect()
    start_date = min(row.forecast_date for row in forecasts)

    def trailing_mean(territory: int) -> float:
        return (
            sum(
                units.get((territory, start_date - timedelta(lag)), 0)
                for lag in range(1, 29)
            )
            / 28
        )

    model_error = sum(abs(row.forecast_units - row.actual_units) for row in forecasts)
    assert model_error < sum(
        abs(trailing_mean(row.territorykey) - row.actual_units) for row in forecasts
    )


def test_forecast_covers_each_known_territory_and_day(spark, odd):
    units = daily_units(odd)
    test_dates = [
        max(day for _, day in units) - timedelta(lag)
        for lag in range(28 if units else 0)
    ]
    train_territories = {territory for territory, day in units if day < test_dates[-1]}
    forecasts = shop_demand_forecast(spark, odd).collect()
    assert Counter(tuple(row[:3]) for row in forecasts) == Counter(
        (territory, day, units.get((territory, day), 0))
        for territory in train_territories
        for day in test_dates
    )
    assert all(0 <= row.forecast_units < np.inf for row in forecasts)


def test_forecast_does_not_leak_test_period_sales(spark, sample):
    sales_df = read_table(spark, sample, "shop_sales")
    original_forecast = forecast.backtest(sales_df)
    in_test_period = (
        col("orderdate") >= original_forecast.agg(F.min("forecast_date")).first()[0]
    )
    inflated_quantity = col("orderquantity") * when(in_test_period, 9).otherwise(1)
    altered_forecast = forecast.backtest(
        sales_df.withColumn("orderquantity", inflated_quantity)
    )
    columns = ["territorykey", "forecast_date", "forecast_units"]
    assert to_multiset(original_forecast, *columns) == to_multiset(
        altered_forecast, *columns
    )


def test_category_classifier_beats_majority_class_baseline(spark, large):
    videos_pdf = video_category_classifier(spark, large).toPandas()
    majority_class = videos_pdf[videos_pdf.split == "train"].category_id.mode()[0]
    test_pdf = videos_pdf[videos_pdf.split == "test"]
    accuracy = (test_pdf.predicted_category_id == test_pdf.category_id).mean()
    assert accuracy >= (test_pdf.category_id == majority_class).mean() + 0.2


def test_every_video_is_assigned_a_category_from_the_training_set(spark, odd):
    expected = fetch_sql_rows(
        odd,
        f"""WITH {ENTRIES} SELECT video_id, CASE WHEN min(category_id) ISNULL THEN 'unlabelled'
            WHEN min(trending_day) < '2024-05-15' THEN 'train' ELSE 'test' END, min(category_id)
            FROM entries GROUP BY ALL""",
    )
    videos = video_category_classifier(spark, odd).collect()
    assert Counter(tuple(row[:3]) for row in videos) == Counter(expected)
    assert {row.predicted_category_id for row in videos} <= {
        row.category_id for row in videos if row.split == "train"
    }


def test_category_classifier_does_not_leak_test_labels(spark, sample, tmp_path):
    statistics_df = read_table(spark, sample, "video_statistics")
    original_predictions = classifier.train_and_predict(
        statistics_df, "2024-05-15", str(tmp_path / "first")
    )
    test_ids = [
        video_id
        for (video_id,) in original_predictions.where("split = 'test'")
        .select("video_id")
        .collect()
    ]
    altered_category = when(col("video_id").isin(test_ids), 999).otherwise(
        col("category_id")
    )
    altered_df = statistics_df.withColumn("category_id", altered_category)
    altered_predictions = classifier.train_and_predict(
        altered_df, "2024-05-15", str(tmp_path / "second")
    )
    columns = ["video_id", "predicted_category_id"]
    assert test_ids and to_multiset(original_predictions, *columns) == to_multiset(
        altered_predictions, *columns
    )


def test_next_day_views_model_does_not_leak_future_views(spark, sample):
    statistics_df = read_table(spark, sample, "video_statistics")
    days = sorted(
        day
        for (day,) in next_day.build_observations(statistics_df)
        .dropna()
        .select("trending_day")
        .collect()
    )
    cutoff = days[len(days) // 2] + timedelta(1)
    in_test_period = try_to_date("trending_date", "yy.dd.MM") >= cutoff
    altered_df = statistics_df.withColumn(
        "views", col("views") * when(in_test_period, 9).otherwise(1)
    )
    original_predictions, altered_predictions = (
        next_day.train_and_predict(df, cutoff)
        .where(col("trending_day") < cutoff)
        .collect()
        for df in (statistics_df, altered_df)
    )
    assert sum(row.next_views for row in original_predictions) < sum(
        row.next_views for row in altered_predictions
    )
    expected = {row[:3]: row.predicted_views for row in original_predictions}
    assert {
        row[:3]: row.predicted_views for row in altered_predictions
    } == pytest.approx(expected)


def test_next_day_views_model_beats_persistence_baseline(spark, large):
    test_pdf = video_next_day_views(spark, large).where("split = 'test'").toPandas()

    def mean_abs_log_error(predicted: pd.Series) -> float:
        return np.abs(np.log(predicted / test_pdf.next_views)).mean()

    assert mean_abs_log_error(test_pdf.predicted_views) <= 0.85 * mean_abs_log_error(
        test_pdf.views
    )


def test_every_consecutive_day_pair_has_a_prediction(spark, odd):
    expected = fetch_sql_rows(
        odd,
        f"""WITH {ENTRIES},
        days AS (SELECT region, video_id, trending_day, max(views) AS views FROM entries WHERE views > 0 GROUP BY ALL)
        SELECT region, video_id, a.trending_day, CASE WHEN b.trending_day < '2024-05-15' THEN 'train' ELSE 'test' END,
               a.views, b.views
        FROM days a JOIN days b USING (region, video_id) WHERE b.trending_day = a.trending_day + 1""",
    )
    predictions = video_next_day_views(spark, odd).collect()
    assert Counter(tuple(row[:6]) for row in predictions) == Counter(expected)
    assert all(0 < row.predicted_views < np.inf for row in predictions)
