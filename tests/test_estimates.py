"""Tests that approximate queries stay within their error bounds of the exact values."""

from bisect import bisect_left, bisect_right

import pytest

from lakewright import schemas
from lakewright.plans.booking.queries import approx_landing_profile
from lakewright.plans.shop.queries import approx_distinct_buyers
from lakewright.plans.video.queries import approx_frequent_tags, approx_view_quantiles
from lakewright.plans.video.sql import ENTRIES
from tests.support import get_sample_data_dir, fetch_sql_rows


@pytest.fixture(params=["large", "awkward", "empty"])
def data_dir(request) -> str:
    return (
        get_sample_data_dir("sf0.1")
        if request.param == "large"
        else request.getfixturevalue(request.param)
    )


def approx_count(count: int):
    return pytest.approx(count, rel=0.05, abs=2)


def test_approx_landing_profile(spark, data_dir):
    actual = {
        tuple(row[:2]): tuple(row[2:])
        for row in approx_landing_profile(spark, data_dir).collect()
    }
    expected = {}
    for table in ("booking_requests", "booking_movements", "airports"):
        for column in schemas.TABLES[table]:
            name = column.name
            is_string = column.dataType == schemas.STRING
            string_metrics = (
                f"count(*) FILTER ({name} = ''), max(length({name}))"
                if is_string
                else "NULL, NULL"
            )
            metrics = f"count(*), count(*) - count({name}), {string_metrics}, count(DISTINCT {name})"
            ((*exact_metrics, distinct_count),) = fetch_sql_rows(
                data_dir, f"SELECT {metrics} FROM {table}"
            )
            expected[table, name] = (*exact_metrics, approx_count(distinct_count))
    assert actual == expected


def test_approx_distinct_buyers(spark, data_dir):
    exact_rows = fetch_sql_rows(
        data_dir,
        """SELECT territorykey, grain, CASE WHEN grain <> 'all' THEN date_trunc(grain, orderdate)::DATE END,
                  count(*), count(DISTINCT customerkey)
           FROM (SELECT *, unnest(['month', 'year', 'all']) AS grain FROM shop_sales)
           WHERE customerkey NOTNULL AND territorykey NOTNULL AND orderdate NOTNULL GROUP BY ALL""",
    )
    actual = {
        tuple(row[:3]): tuple(row[3:])
        for row in approx_distinct_buyers(spark, data_dir).collect()
    }
    assert actual == {
        tuple(group_key): (orders, approx_count(buyers))
        for *group_key, orders, buyers in exact_rows
    }


def test_approx_view_quantiles(spark, data_dir):
    sql = f"""WITH {ENTRIES}
              SELECT region, category_id, list_sort(list(views)) FROM analysed WHERE views >= 0 GROUP BY ALL"""
    views_by_group = {
        (region, category): views
        for region, category, views in fetch_sql_rows(data_dir, sql)
    }
    actual = approx_view_quantiles(spark, data_dir).collect()
    assert len(actual) == len(views_by_group)
    for region, category, count, *estimates in actual:
        views, rank_tol = views_by_group[region, category], 0.005 * count + 1
        assert count == len(views)
        for q, estimate in zip((0.5, 0.9, 0.99), estimates, strict=True):
            assert estimate in views
            assert (
                bisect_left(views, estimate) + 1 - rank_tol
                <= q * count
                <= bisect_right(views, estimate) + rank_tol
            )


def test_approx_frequent_tags(spark, data_dir):
    sql = f"WITH {ENTRIES} SELECT tag, count(*) FROM (SELECT unnest(tag_list) AS tag FROM all_rows) GROUP BY ALL"
    exact_counts = dict(fetch_sql_rows(data_dir, sql))
    total = sum(exact_counts.values())
    actual = approx_frequent_tags(spark, data_dir).collect()
    assert {tag for tag, count in exact_counts.items() if count >= 0.002 * total} <= {
        row.tag for row in actual
    }
    for tag, estimate, occurrences in actual:
        assert occurrences == total
        assert exact_counts[tag] >= 0.001 * total
        assert abs(estimate - exact_counts[tag]) <= 0.001 * total
