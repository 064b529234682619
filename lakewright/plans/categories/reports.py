"""Content and data quality reports for category documents."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_size,
    col,
    count,
    count_distinct,
    get,
    inline,
    isnotnull,
    lit,
    sort_array,
    struct,
    when,
)

from lakewright.functions.numbers import zero_if_null
from lakewright.functions.times import EPOCH, timestamp_ntz_lit
from lakewright.operators.flatten import member_path
from lakewright.operators.sequences import MIN, Sequences
from lakewright.plans.categories.documents import (
    DOCUMENT_VERSION_KEY,
    flatten_category_items,
)
from lakewright.runtime.workspace import checkpoint


def audit_documents(parsed: DataFrame) -> DataFrame:
    """Return one row per document version with its notification count, parse status and data quality counts."""
    ids = col("ids")
    duplicate_ids = F.filter(
        ids, lambda value, position: value == get(ids, position + 1)
    )
    metrics = {
        "item_count": array_size("items"),
        "without_id": array_size("items") - array_size(ids),
        "without_title": array_size("items")
        - array_size(array_compact("items.snippet.title")),
        "repeated_ids": array_size(array_distinct(duplicate_ids)),
    }
    audited = parsed.withColumn(
        "ids", sort_array(array_compact("items.id"))
    ).withColumns(
        {name: zero_if_null(metric).cast("bigint") for name, metric in metrics.items()}
    )
    versions = audited.groupBy(*DOCUMENT_VERSION_KEY, "region", "status", *metrics).agg(
        count("*").alias("notifications")
    )
    return versions.select(
        *DOCUMENT_VERSION_KEY, "region", "notifications", "status", *metrics
    )


def get_titled_items(parsed: DataFrame) -> DataFrame:
    """Return ``region``, ``id``, ``arrived_at`` and ``title`` for items that have both an id and a title."""
    items = flatten_category_items(parsed, "region", "arrived_at")
    return items.select(
        "region", "id", "arrived_at", col("snippet_title").alias("title")
    ).dropna()


def get_current_titles(parsed: DataFrame) -> DataFrame:
    """Return the latest ``category_title`` per ``region`` and numeric ``category_id``.

    Ties on arrival time go to the smallest title.
    """
    category_id = col("id").try_cast("bigint")
    age = timestamp_ntz_lit(EPOCH) - col("arrived_at")
    latest = (
        get_titled_items(parsed)
        .groupBy("region", "id")
        .agg(F.min(struct(age, "title"))["title"].alias("title"))
    )
    # "07" and "+7" also cast to 7, but only an id in canonical decimal form identifies the category.
    return latest.where(category_id.cast("string") == col("id")).select(
        "region", category_id.alias("category_id"), col("title").alias("category_title")
    )


def build_title_history(parsed: DataFrame) -> DataFrame:
    """Build an SCD Type 2 title history with one row per region, category and period of unchanged title.

    Observations belong to the same period exactly when they share the same next title change.
    """
    category_keys = ["region", "id"]
    observations = (
        get_titled_items(parsed)
        .groupBy(*category_keys, "arrived_at")
        .agg(F.min("title").alias("title"))
    )
    changed_at = when(col("title") != col("earlier.title"), col("arrived_at"))
    timeline = Sequences.of(checkpoint(observations), category_keys, ["arrived_at"])
    periods = (
        timeline.previous("earlier", "title")
        .after("valid_to", MIN, changed_at)
        .rows.groupBy(*category_keys, "title", "valid_to")
        .agg(
            F.min("arrived_at").alias("valid_from"),
            F.max("arrived_at").alias("last_seen"),
            count("*").alias("observations"),
        )
    )
    return periods.select(
        *category_keys, "valid_from", "title", "last_seen", "valid_to", "observations"
    )


def profile_item_fields(items: DataFrame) -> DataFrame:
    """Profile the completeness, cardinality and source versions of each item field, per region.

    ``items`` must come from a table written with schema evolution.
    """
    field_names = [field.name for field in items.schema if member_path(field)]
    entries = array(
        *[
            struct(lit(name), col(name).cast("string").alias("value"))
            for name in field_names
        ]
    )
    entries = entries.cast("array<struct<column_name: string, value: string>>")
    # An empty partition value reads back as null.
    unpivoted = items.fillna("", ["region"]).select(
        "region", *DOCUMENT_VERSION_KEY, inline(entries)
    )
    has_value = isnotnull("value")
    profile = unpivoted.groupBy("region", "column_name").agg(
        count("*").alias("region_rows"),
        count("value").alias("filled_rows"),
        count_distinct(when(has_value, struct(*DOCUMENT_VERSION_KEY))).alias(
            "versions"
        ),
        F.max(when(has_value, col("arrived_at"))).alias("last_arrived"),
        count_distinct("value").alias("distinct_values"),
    )
    return profile.where("filled_rows > 0")
