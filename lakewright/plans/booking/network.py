"""Graph analytics on requests and airports. All inputs come from the curated layer."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, nullif

from lakewright.operators.components import connected_components
from lakewright.operators.page_rank import page_rank
from lakewright.operators.shortest_chains import find_shortest_paths
from lakewright.operators.skew import salted_join
from lakewright.plans.booking.datasets import CONFIRMED
from lakewright.runtime.workspace import materialize


def linked_requests(requests: DataFrame) -> DataFrame:
    """Assign each request to a travelling party: a connected component of requests that share booking locators.

    Each request is linked to its locator's anchor (the lowest request id), giving one edge per request
    and locator rather than one per pair of requests.
    """
    links = requests.select("id_request", nullif("booking", lit("")).alias("booking"))
    non_null_links = links.dropna()
    anchors = materialize(
        non_null_links.groupBy("booking").agg(F.min("id_request").alias("anchor")),
        "anchors",
    )
    edges = (
        salted_join(non_null_links, anchors, ["booking"])
        .select("id_request", "anchor")
        .toDF("source", "target")
    )
    components = connected_components(edges).toDF("id_request", "component")

    # Count each locator only at its anchor, so summing per party gives the distinct locator count.
    anchor_flags = links.select("id_request", lit(0).alias("anchored")).union(
        anchors.select("anchor", lit(1))
    )
    members = materialize(
        anchor_flags.groupBy("id_request")
        .agg(F.sum("anchored").alias("anchored"))
        .join(components, "id_request", "left")
        .withColumn("component", coalesce("component", "id_request")),
        "members",
    )
    parties = members.groupBy("component").agg(
        F.min("id_request").alias("party_id"),
        count("*").alias("party_requests"),
        F.sum("anchored").alias("party_bookings"),
    )
    return salted_join(members, parties, ["component"]).drop("component", "anchored")


def hub_rank(requests: DataFrame, airports: DataFrame) -> DataFrame:
    """Compute each airport's outbound and inbound request counts and its PageRank, weighted by requests per route."""
    airport_codes = airports.select("iata").distinct()
    trips = _build_trip_edges(requests, airport_codes).distinct()
    routes = materialize(
        trips.groupBy("source", "target").agg(count("*").alias("weight")), "routes"
    )
    hubs = page_rank(airport_codes, routes).toDF("iata", "hub_score")
    for endpoint, metric in (("source", "requests_out"), ("target", "requests_in")):
        hubs = hubs.join(
            routes.groupBy(col(endpoint).alias("iata")).agg(
                F.sum("weight").alias(metric)
            ),
            "iata",
            "left",
        )
    return hubs.fillna(0).select("iata", "requests_out", "requests_in", "hub_score")


def fewest_legs(requests: DataFrame, airports: DataFrame) -> DataFrame:
    """Return the shortest path's leg count and first stop for each airport pair connected by confirmed routes."""
    edges = _build_trip_edges(
        requests.where(col("request_status") == CONFIRMED), airports.select("iata")
    )
    return find_shortest_paths(edges).toDF(
        "origin", "destination", "legs", "first_stop"
    )


def _build_trip_edges(requests: DataFrame, airport_codes: DataFrame) -> DataFrame:
    """Build an edge list from the requests between known airports, excluding self-loops."""
    trips = requests.selectExpr(
        "airport_origin AS source", "airport_destination AS target", "id_request"
    )
    for endpoint in ("source", "target"):
        trips = trips.join(airport_codes.toDF(endpoint), endpoint, "left_semi")
    return trips.where(col("source") != col("target"))
