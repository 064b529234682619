"""Row validation: named rules that split data into valid and rejected rows."""

import operator
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    count_if,
    get,
    inline,
    isnotnull,
    length,
    lit,
    size,
    struct,
    when,
)


@dataclass(frozen=True)
class Rule:
    """A validation rule for one column. Null values fail every rule."""

    name: str
    column: str
    test: Callable[[Column], Column]

    def holds(self) -> Column:
        """Return a predicate that is never null and can be pushed down to Parquet scans."""
        value = col(self.column)
        return value.isNotNull() & self.test(value)


def required(column: str) -> Rule:
    """Require a non-null value. Empty strings are allowed."""
    return Rule(f"{column}_required", column, isnotnull)


def max_length(column: str, max_chars: int) -> Rule:
    """Require a string of at most ``max_chars`` characters, including whitespace."""
    return Rule(f"{column}_length", column, lambda value: length(value) <= max_chars)


def not_negative(column: str) -> Rule:
    """Require a value greater than or equal to 0."""
    return Rule(f"{column}_not_negative", column, lambda value: value >= 0)


def passes_all_rules(rules: Sequence[Rule]) -> Column:
    """Return a predicate that is true for rows that pass every rule."""
    return reduce(operator.and_, [rule.holds() for rule in rules], lit(True))


def get_valid_rows(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return the rows that pass every rule, unchanged."""
    return df.where(passes_all_rules(rules))


def get_rejected_rows(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return invalid rows with their first failed rule (``failed_rule``) and failure count (``rules_failed``)."""
    failed = array_compact(array(*[when(~rule.holds(), rule.name) for rule in rules]))
    return df.where(~passes_all_rules(rules)).withColumns(
        {"failed_rule": get(failed, 0), "rules_failed": size(failed)}
    )


def build_rule_report(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """For each rule, count the rows that fail it, fail it first, and remain after it, in a single scan."""
    rule_metrics = [
        struct(
            lit(index + 1).alias("rule_no"),
            lit(rule.column).alias("column_name"),
            count("*").alias("rows_total"),
            count_if(~rule.holds()).alias("rows_failing"),
            count_if(passes_all_rules(rules[:index]) & ~rule.holds()).alias(
                "rows_failing_first"
            ),
            count_if(passes_all_rules(rules[: index + 1])).alias("rows_remaining"),
        )
        for index, rule in enumerate(rules)
    ]
    return df.agg(array(*rule_metrics).alias("rules")).select(inline("rules"))
