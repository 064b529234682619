"""Request handling metrics over time. All inputs come from the curated layer.

A single request in a retry loop can heavily skew the movements, so order-dependent
computations use :class:`~lakewright.operators.sequences.Sequences`.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    isnotnull,
    lit,
    struct,
    when,
)

from lakewright.functions.numbers import safe_ratio
from lakewright.functions.times import month_start, seconds_between
from lakewright.operators.ranking import exact_quantiles
from lakewright.operators.sequences import MIN, Sequences
from lakewright.operators.skew import salted_join
from lakewright.plans.booking.datasets import TERMINAL_STATUSES, QUOTED

SECONDS_PER_DAY = 86_400


def movement_transitions(movements: DataFrame) -> DataFrame:
    """Compute the frequency and duration of transitions between consecutive movements of a request."""
    order_cols = ["movement_date", "id_request_movement", "movement"]
    steps = Sequences.merging_ties(
        movements.dropna(subset="movement"), ["id_request"], order_cols
    )

    def aggregate_transitions(df: DataFrame) -> DataFrame:
        seconds = seconds_between(
            col("before.movement_date"), col("movement_date")
        ).cast("double")
        grouped = df.where(isnotnull("before")).groupBy(
            "id_request",
            col("before.movement").alias("from_movement"),
            col("movement").alias("to_movement"),
        )
        return grouped.agg(
            count("*").alias("moves"),
            F.sum(seconds).alias("seconds"),
            F.max(seconds).alias("longest"),
        )

    per_request = steps.previous("before").per_key(aggregate_transitions)
    transitions = per_request.groupBy("from_movement", "to_movement").agg(
        F.sum("moves").alias("transitions"),
        count("*").alias("requests"),
        safe_ratio(F.sum("seconds"), F.sum("moves")).alias("mean_seconds"),
        F.max("longest").alias("max_seconds"),
    )
    outgoing_total = F.sum("transitions").over(Window.partitionBy("from_movement"))
    return transitions.withColumn(
        "share", safe_ratio(col("transitions"), outgoing_total)
    )


def error_bursts(movements: DataFrame, min_failures: int = 3) -> DataFrame:
    """Find bursts of at least ``min_failures`` consecutive failed events per request, with their recovery times.

    Failures belong to the same burst if and only if they share the same next successful event.
    """
    order_cols = ["movement_date", "id_request_movement"]
    failed = (count_if("movement_error_flag") > 0).alias("failed")
    events = Sequences.merging_ties(movements, ["id_request"], order_cols, failed)

    def aggregate_bursts(df: DataFrame) -> DataFrame:
        failures = df.where("failed").groupBy("id_request", "recovery")
        return failures.agg(
            F.min(struct(*order_cols)).alias("first"),
            F.max("movement_date").alias("ended_at"),
            count("*").alias("failures"),
        )

    success_event = when(~col("failed"), struct(*order_cols))
    bursts = events.after("recovery", MIN, success_event).per_key(aggregate_bursts)
    return bursts.where(col("failures") >= min_failures).select(
        "id_request",
        col("first.movement_date").alias("started_at"),
        col("first.id_request_movement").alias("first_movement_id"),
        "ended_at",
        "failures",
        col("recovery.movement_date").alias("recovered_at"),
    )


def response_times(requests: DataFrame, movements: DataFrame) -> DataFrame:
    """Count quoted requests and compute the exact median and p90 response time per month and office type.

    Requests and quotes are unioned into one timeline per request id, and each request is matched to
    the next quote. This avoids a many-to-many join between a request's versions and its quotes.
    """
    request_events = requests.select(
        "id_request",
        col("request_date").alias("at"),
        lit(False).alias("is_quote"),
        "office_type",
    )
    quote_events = movements.where(col("movement") == QUOTED).select(
        "id_request", col("movement_date").alias("at"), lit(True).alias("is_quote")
    )
    events = request_events.unionByName(quote_events, allowMissingColumns=True)
    timeline = Sequences.merging_ties(
        events, ["id_request"], ["at", "is_quote", "office_type"]
    )
    with_next_quote = timeline.after(
        "quoted_at", MIN, when(col("is_quote"), col("at"))
    ).rows
    wait_times = with_next_quote.where(~col("is_quote")).select(
        month_start("at").alias("request_month"),
        "office_type",
        seconds_between(col("at"), col("quoted_at")).alias("wait"),
    )
    return exact_quantiles(
        wait_times,
        ["request_month", "office_type"],
        "wait",
        {"median_seconds": 0.5, "p90_seconds": 0.9},
        sums={
            "cases": lit(1),
            "quoted": col("wait").isNotNull().cast("int"),
            "quoted_within_day": when(col("wait") <= SECONDS_PER_DAY, 1).otherwise(0),
        },
    )


def daily_backlog(requests: DataFrame, movements: DataFrame) -> DataFrame:
    """Count opened, closed and still-open requests per office type and day, omitting days without changes."""
    opened_requests = requests.groupBy("id_request").agg(
        F.min("request_date").alias("opened_at"),
        F.min("office_type").alias("office_type"),
    )
    terminal_events = movements.where(col("movement").isin(*TERMINAL_STATUSES)).select(
        "id_request", "movement_date"
    )
    closed_requests = (
        salted_join(terminal_events, opened_requests, ["id_request"])
        .where(col("movement_date") >= col("opened_at"))
        .groupBy("id_request", "office_type")
        .agg(F.min("movement_date").alias("closed_at"))
    )
    changes = opened_requests.unionByName(closed_requests, allowMissingColumns=True)
    daily = changes.groupBy(
        "office_type",
        coalesce("opened_at", "closed_at").cast("date").alias("backlog_date"),
    ).agg(count("opened_at").alias("opened"), count("closed_at").alias("closed"))
    cumulative_window = Window.partitionBy("office_type").orderBy("backlog_date")
    return daily.withColumn(
        "open_at_end", F.sum(col("opened") - col("closed")).over(cumulative_window)
    )
