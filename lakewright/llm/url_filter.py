"""URL allowlist and blocklist filtering by host and path, using only built-in Spark functions.

As in Safe Browsing lookups, matching is an equi-join on hashes, so it scales to any number of rules.
"""

import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_max,
    call_function,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    explode,
    from_json,
    inline,
    isnotnull,
    left,
    length,
    lit,
    posexplode_outer,
    regexp_extract,
    sequence,
    sha2,
    size,
    split,
    struct,
    substring,
    transform,
    translate,
    unhex,
)

from lakewright.operators.skew import salted_join
from lakewright.runtime.workspace import materialize

ALLOW, BLOCK = "allow", "block"
_HOST_AND_PATH = "://([^/?#]*)([^?#]*)"


def create_rule_table(
    spark: SparkSession, rules: Sequence[tuple[str, str, str]]
) -> DataFrame:
    """Build the rules DataFrame for :func:`classify_urls` from a short list of (verdict, host, path) tuples."""
    rule_array = array(*[struct(*map(lit, rule)) for rule in rules])
    return spark.range(1).select(
        inline(
            rule_array.cast(
                "array<struct<verdict: string, host: string, path: string>>"
            )
        )
    )


def classify_urls(
    pages: DataFrame,
    rules: DataFrame,
    *,
    default: str = ALLOW,
    prefix_bytes: int = 4,
    id_column: str = "page_id",
    url_column: str = "url",
) -> DataFrame:
    """Return each page's ``page_id``, ``host`` and ``path``, with the best matching ``rule`` and its ``verdict``.

    The host runs from the first ``://`` to the next ``/``, ``?`` or ``#`` and is ASCII-lowercased; the path ends at
    ``?`` or ``#``. ``rules`` has ``verdict``, ``host`` and ``path`` columns. A rule matches its host and all
    subdomains if its path is a prefix of the page's path. The longest rule takes precedence, then the longest host,
    then a block verdict. If no rule matches, the rule is null and the verdict is ``default``.

    Each URL is expanded into the combinations of host suffix and path prefix whose lengths occur in some rule. These
    are joined to the rules on the first ``prefix_bytes`` of their SHA-256, then verified against the full digest.

    A null URL, or one without ``://``, has an empty host and path. Each input row produces one output row, even with
    a null or duplicate id. Other columns are ignored, and empty input produces an empty result. A rule with a null
    path matches every path. A rule with no host or verdict, or whose path lacks the leading ``/``, never matches.
    """
    hashed_rules = materialize(
        _group_rules_by_hash_prefix(rules, prefix_bytes), "url-rules"
    )
    # The number of shapes collected is bounded by the maximum host label count times the maximum path length.
    shapes = sorted(
        shape
        for (shape,) in hashed_rules.select(explode("rules.shape")).distinct().collect()
    )

    host, path = (
        regexp_extract(coalesce(url_column, lit("")), _HOST_AND_PATH, group)
        for group in (1, 2)
    )
    urls = pages.select(
        col(id_column).alias("page_id"),
        _ascii_lower(host).alias("host"),
        path.alias("path"),
    )
    lookups = urls.select(
        "*",
        posexplode_outer(_build_lookup_expressions(shapes)).alias(
            "place", "expression"
        ),
    )
    lookups = lookups.withColumn(
        "prefix", substring(_digest(col("expression")), 1, prefix_bytes)
    )
    prefix_matches = salted_join(lookups, hashed_rules, ["prefix"], "left")

    matching_rules = F.filter(
        "rules", lambda rule: rule.digest == _digest(col("expression"))
    )
    classified = prefix_matches.groupBy(*urls.columns).agg(
        F.max(array_max(matching_rules.claim)).alias("winner"),
        count_if(coalesce("place", lit(0)) == 0).alias("rows"),
    )
    return classified.withColumn("row", explode(sequence(lit(1), "rows"))).select(
        *urls.columns,
        col("winner.rule"),
        coalesce("winner.verdict", lit(default)).alias("verdict"),
    )


def _group_rules_by_hash_prefix(rules: DataFrame, prefix_bytes: int) -> DataFrame:
    """Group distinct, valid ``rules`` by hash ``prefix``. The rule with the greater ``claim`` takes precedence."""
    host, path = col("host"), col("path")
    normalized = rules.select(
        _ascii_lower(host).alias("host"),
        coalesce(path, lit("")).alias("path"),
        "verdict",
    )
    valid_rules = normalized.where(
        host.rlike("^[^/]+$")
        & ((path == "") | path.startswith("/"))
        & isnotnull("verdict")
    )
    rule = concat(host, path)
    priority = struct(
        length(rule).alias("length"),
        length(host).alias("host_length"),
        (col("verdict") == BLOCK).alias("blocks"),
        rule.alias("rule"),
        "verdict",
    )
    shape = array(size(split(host, r"\.")), length(path))
    hashed = valid_rules.distinct().select(
        _digest(rule).alias("digest"), shape.alias("shape"), priority.alias("claim")
    )
    by_prefix = hashed.groupBy(substring("digest", 1, prefix_bytes).alias("prefix"))
    return by_prefix.agg(collect_list(struct(*hashed.columns)).alias("rules"))


def _build_lookup_expressions(shapes: Sequence[Sequence[int]]) -> Column:
    """Concatenate a host suffix and a path prefix for each applicable (label count, path length) shape."""
    host, path = col("host"), col("path")
    applicable_shapes = F.filter(
        from_json(lit(str(shapes)), "array<array<int>>"),
        lambda shape: shape[1] <= length(path),
    )

    def build_expression(shape: Column) -> Column:
        return concat(
            call_function("substring_index", host, lit("."), -shape[0]),
            left(path, shape[1]),
        )

    return array_distinct(transform(applicable_shapes, build_expression))


def _digest(text: Column) -> Column:
    return unhex(sha2(text, 256))


def _ascii_lower(text: Column) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)
