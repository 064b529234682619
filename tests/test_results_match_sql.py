"""Compare every SQL-expressible query with DuckDB on sample, edge-case and empty datasets."""

import pytest

from lakewright.plans.booking import queries as booking
from lakewright.plans.booking import sql as booking_sql
from lakewright.plans.categories import queries as categories
from lakewright.plans.categories import sql as categories_sql
from lakewright.plans.shop import queries as shop
from lakewright.plans.shop import sql as shop_sql
from lakewright.plans.video import queries as video
from lakewright.plans.video import sql as video_sql
from lakewright.plans.warehouse import queries as warehouse
from lakewright.plans.warehouse import sql as warehouse_sql
from lakewright.session import setting
from tests.support import assert_matches_sql, get_physical_plan

REFERENCE_SQL = {
    booking.group_booking_from_landing: booking_sql.GROUP_BOOKINGS,
    booking.group_booking_incremental_refresh: booking_sql.GROUP_BOOKINGS_BY_LOAD,
    booking.booking_request_upsert: booking_sql.CURRENT_REQUESTS,
    booking.booking_request_quarantine: booking_sql.REJECTED_REQUESTS,
    booking.booking_csv_damage_report: booking_sql.EXPORT_DAMAGE,
    booking.booking_rule_report: booking_sql.RULE_LOSSES,
    booking.booking_join_losses: booking_sql.JOIN_LOSSES,
    booking.booking_orphan_movements: booking_sql.ORPHAN_MOVEMENTS,
    booking.group_booking_reconciliation: booking_sql.RECONCILIATION,
    booking.booking_duplicate_keys: booking_sql.DUPLICATE_KEYS,
    booking.booking_route_demand: booking_sql.ROUTE_DEMAND,
    booking.booking_country_flows: booking_sql.COUNTRY_FLOWS,
    booking.booking_movement_transitions: booking_sql.MOVEMENT_TRANSITIONS,
    booking.booking_error_bursts: booking_sql.ERROR_BURSTS,
    booking.booking_response_times: booking_sql.RESPONSE_TIMES,
    booking.booking_daily_backlog: booking_sql.DAILY_BACKLOG,
    booking.booking_linked_requests: booking_sql.LINKED_REQUESTS,
    booking.airport_fewest_legs: booking_sql.FEWEST_LEGS,
    warehouse.inbox_file_routing: warehouse_sql.FILE_ROUTING,
    warehouse.inbox_header_drift: warehouse_sql.HEADER_DRIFT,
    warehouse.inbox_resent_files: warehouse_sql.RESENT_FILES,
    warehouse.ledger_audit: warehouse_sql.LEDGER_FINDINGS,
    warehouse.ledger_freshness: warehouse_sql.LOAD_FRESHNESS,
    warehouse.star_integrity_audit: warehouse_sql.INTEGRITY_FINDINGS,
    warehouse.strict_csv_customers: warehouse_sql.CUSTOMER_RECORDS,
    warehouse.strict_csv_products: warehouse_sql.PRODUCT_RECORDS,
    warehouse.plain_text_territories: warehouse_sql.TERRITORY_RECORDS,
    warehouse.star_bad_records: warehouse_sql.BAD_RECORDS,
    warehouse.star_primary_key_violations: warehouse_sql.PRIMARY_KEY_VIOLATIONS,
    warehouse.star_foreign_key_violations: warehouse_sql.FOREIGN_KEY_VIOLATIONS,
    warehouse.shop_customer_upsert: warehouse_sql.MERGED_CUSTOMERS,
    warehouse.shop_price_history: warehouse_sql.PRICE_HISTORY,
    shop.shop_sales_star: shop_sql.SALES_STAR,
    shop.shop_revenue_rollup: shop_sql.REVENUE_ROLLUP,
    shop.shop_calendar_revenue: shop_sql.CALENDAR_REVENUE,
    shop.shop_category_growth: shop_sql.CATEGORY_GROWTH,
    shop.shop_top_products: shop_sql.TOP_PRODUCTS,
    shop.shop_customer_value: shop_sql.CUSTOMER_VALUE,
    shop.shop_cohort_retention: shop_sql.COHORT_RETENTION,
    shop.shop_revenue_by_demographics: shop_sql.REVENUE_BY_DEMOGRAPHICS,
    shop.shop_product_pairs: shop_sql.PRODUCT_PAIRS,
    categories.category_overwrite_modes: categories_sql.SURVIVING_ITEMS,
    categories.category_document_audit: categories_sql.DOCUMENT_AUDIT,
    categories.category_title_history: categories_sql.TITLE_HISTORY,
    video.video_delivery_gaps: video_sql.DELIVERY_GAPS,
    video.video_partition_overwrite: video_sql.LATEST_DELIVERIES,
    video.video_latest_upsert: video_sql.LATEST_VIDEOS,
    video.video_category_join: video_sql.TITLED_STATISTICS,
    video.video_category_engagement: video_sql.CATEGORY_ENGAGEMENT,
    video.video_top_channels: video_sql.TOP_CHANNELS,
    video.video_tag_performance: video_sql.TAG_PERFORMANCE,
    video.video_publish_slots: video_sql.PUBLISH_SLOTS,
    video.video_trending_streaks: video_sql.TRENDING_STREAKS,
    video.video_view_growth: video_sql.VIEW_GROWTH,
    video.video_region_spread: video_sql.REGION_SPREAD,
}

# These queries have separate handling for skewed groups.
GROUP_SPLITTING_QUERIES = (
    booking.group_booking_from_landing,
    booking.booking_movement_transitions,
    booking.booking_error_bursts,
    booking.booking_response_times,
    booking.booking_daily_backlog,
    booking.booking_linked_requests,
    booking.airport_fewest_legs,
    warehouse.inbox_resent_files,
    warehouse.star_foreign_key_violations,
    warehouse.shop_price_history,
    shop.shop_sales_star,
    shop.shop_customer_value,
    categories.category_title_history,
    video.video_category_engagement,
    video.video_publish_slots,
)


def name_of(query) -> str:
    return query.__name__


@pytest.mark.parametrize("tables", ["awkward", "sample", "empty"])
@pytest.mark.parametrize("query", REFERENCE_SQL, ids=name_of)
def test_query_matches_sql(spark, request, query, tables):
    data_dir = request.getfixturevalue(tables)
    result_df = query(spark, data_dir)
    assert_matches_sql(result_df, data_dir, REFERENCE_SQL[query])
    assert not any(
        join in get_physical_plan(result_df)
        for join in ("CartesianProduct", "BroadcastNestedLoopJoin")
    )


@pytest.mark.usefixtures("tiny_tasks")
@pytest.mark.parametrize("query", GROUP_SPLITTING_QUERIES, ids=name_of)
def test_query_matches_sql_with_split_groups_and_auto_broadcast_disabled(
    spark, awkward, query
):
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        assert_matches_sql(query(spark, awkward), awkward, REFERENCE_SQL[query])
