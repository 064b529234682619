"""Group booking demand reports. All inputs are curated; a request counts once however many versions it has."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from lakewright.functions.numbers import zero_if_null, safe_ratio
from lakewright.functions.times import month_start
from lakewright.operators.joins import join_role_playing_dimension
from lakewright.plans.booking.datasets import CONFIRMED


def route_demand(requests: DataFrame) -> DataFrame:
    """Aggregate total and confirmed requests and seats by flight month and route."""
    group_cols = ["flight_month", "airport_origin", "airport_destination"]
    per_request = (
        requests.withColumn("flight_month", month_start("flight_date"))
        .dropna(subset=group_cols)
        .groupBy(*group_cols, "id_request")
        .agg(
            F.max("seats").alias("seats"),
            F.max(when(col("request_status") == CONFIRMED, col("seats"))).alias(
                "confirmed"
            ),
        )
    )
    return per_request.groupBy(*group_cols).agg(
        count("*").alias("requests"),
        F.sum("seats").alias("seats_requested"),
        count("confirmed").alias("confirmed_requests"),
        zero_if_null(F.sum("confirmed")).alias("seats_confirmed"),
        safe_ratio(count("confirmed"), count("*")).alias("confirmation_rate"),
    )


def country_flows(requests: DataFrame, airports: DataFrame) -> DataFrame:
    """Aggregate requests and seats by origin and destination country, with each pair's share of the origin's seats."""
    countries = airports.select("iata", "country").distinct()
    for role in ("origin", "destination"):
        column_aliases = {"iata": f"{role}_iata", "country": f"{role}_country"}
        requests = join_role_playing_dimension(
            requests, f"airport_{role}", countries, "iata", column_aliases
        )
    group_cols = ["origin_country", "destination_country"]
    per_request = requests.groupBy(*group_cols, "id_request").agg(
        F.max("seats").alias("seats")
    )
    flows = per_request.groupBy(*group_cols).agg(
        count("*").alias("requests"), F.sum("seats").alias("seats")
    )
    origin_total_seats = F.sum("seats").over(Window.partitionBy("origin_country"))
    return flows.withColumn(
        "share_of_origin", safe_ratio(col("seats"), origin_total_seats)
    )
