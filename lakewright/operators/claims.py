"""Greedy, all-or-nothing allocation of keys to claimants.

Claimants are processed in order. Each *provides* some keys and *requires* others. A claimant is rejected as
``taken`` if an earlier accepted claimant provided one of the same keys, or else as ``unmet`` if a required key has
not been provided. Rejected claimants provide no keys, so an outcome can depend on a long chain of earlier ones.
"""

import math
from functools import partial
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit

from lakewright.operators.columns import union_all
from lakewright.operators.skew import salted_join
from lakewright.runtime.sizes import rows_per_task
from lakewright.runtime.workspace import materialize

KEY_TAKEN = "taken"
UNMET_DEPENDENCY = "unmet"


def find_rejected_claimants(claims: DataFrame, at_most: float = math.inf) -> DataFrame:
    """Return each rejected ``claimant`` and its ``outcome``.

    ``claims`` must be materialized, with columns ``turn``, ``claimant``, ``key`` and ``brings`` (true if the key is
    provided, false if required). Claimant and key are strings. All claimants that provide a key must precede all
    those that require it.

    Each distributed pass resolves the unblocked claimants and rejects those that conflict with the accepted ones
    (Blelloch, Fineman and Shun, 2012). Once a row count shows that the remaining claims fit in one task, they are
    resolved sequentially in ``turn`` order, which avoids many passes over long dependency chains. Passing a known
    upper bound on the number of claims as ``at_most`` can avoid that count.
    """
    rejected, max_rows = [], rows_per_task(claims.sparkSession)
    while at_most > max_rows and claims.count() > max_rows:
        # Claims may be heavily skewed towards one claimant or key.
        join = partial(salted_join, sized_by=claims)
        unblocked = materialize(_find_unblocked_claimants(claims), "claimants")
        allocated_keys = materialize(
            join(
                claims, unblocked.where(~col("unmet")), ["claimant"], "left_semi"
            ).select("key"),
            "held",
        )
        blocked_claims = join(claims, unblocked, ["claimant"], "left_anti")
        conflicts = join(
            blocked_claims.where("brings"), allocated_keys, ["key"], "left_semi"
        )
        conflicting_claimants = materialize(
            conflicts.select("claimant").distinct(), "beaten"
        )
        rejected += [
            unblocked.where("unmet").select("claimant", lit(UNMET_DEPENDENCY)),
            conflicting_claimants.select("claimant", lit(KEY_TAKEN)),
        ]
        pending_claims = join(
            blocked_claims, conflicting_claimants, ["claimant"], "left_anti"
        )
        claims = materialize(
            join(pending_claims, allocated_keys, ["key"], "left_anti"), "claims"
        )
    return union_all(
        df.toDF("claimant", "outcome")
        for df in [*rejected, _resolve_sequentially(claims)]
    )


def _find_unblocked_claimants(claims: DataFrame) -> DataFrame:
    """Return claimants with no key that an earlier one could still provide. Remaining requirements are ``unmet``."""
    earliest_turns = (
        claims.where("brings").groupBy("key").agg(F.min("turn").alias("next_up"))
    )
    claimants = (
        salted_join(claims, earliest_turns, ["key"], "left")
        .groupBy("claimant")
        .agg(
            count_if(col("next_up") < col("turn")).alias("waits"),
            F.max(~col("brings")).alias("unmet"),
        )
    )
    return claimants.where(col("waits") == 0)


def _resolve_sequentially(claims: DataFrame) -> DataFrame:
    def resolve_partition(batches):
        rows = (
            row
            for batch in batches
            for row in zip(*batch.to_pydict().values(), strict=True)
        )
        allocated_keys, rejected = set(), {}
        for claimant, claimant_rows in groupby(rows, itemgetter(0)):
            provided_keys, required_keys = set(), set()
            for _, key, is_provided in claimant_rows:
                (provided_keys if is_provided else required_keys).add(key)
            if not allocated_keys.isdisjoint(provided_keys):
                rejected[claimant] = KEY_TAKEN
            elif not required_keys <= allocated_keys:
                rejected[claimant] = UNMET_DEPENDENCY
            else:
                allocated_keys |= provided_keys
        claimants = pa.array(rejected, pa.string())
        outcomes = pa.array(rejected.values(), pa.string())
        yield pa.record_batch({"claimant": claimants, "outcome": outcomes})

    sorted_claims = claims.repartition(1).sortWithinPartitions("turn", "claimant")
    return sorted_claims.select("claimant", "key", "brings").mapInArrow(
        resolve_partition, "claimant string, outcome string"
    )
