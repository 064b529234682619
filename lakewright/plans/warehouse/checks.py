"""Validate parsed records against primary and foreign key constraints.

A record *provides* its own primary key and *references* parent keys. Both count as *occurrences* of a key.
"""

from collections.abc import Mapping, Sequence
from functools import lru_cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_min,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    inline,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from lakewright.operators.claims import KEY_TAKEN, find_rejected_claimants
from lakewright.operators.columns import union_all
from lakewright.operators.keys import (
    KEY_COLUMNS,
    serialize_key,
    find_key_violations,
    find_missing_references,
)
from lakewright.operators.skew import salted_join
from lakewright.plans.warehouse.config import TableSpec
from lakewright.plans.warehouse.routing import is_routed_to, load_order
from lakewright.runtime.sizes import fits_broadcast
from lakewright.runtime.workspace import materialize_and_measure
from lakewright.sources.strict_csv import UNREADABLE_FILE

# File rejection reasons, in priority order. If several apply to a file, only the first is reported.
UNREADABLE = "unreadable"
MALFORMED = "malformed"
KEY_VIOLATION = "key_violation"
MISSING_REFERENCE = "missing_reference"
FAULTS = (UNREADABLE, MALFORMED, KEY_VIOLATION, MISSING_REFERENCE)


def select_constraint_columns(
    parsed: DataFrame, tables: Sequence[TableSpec]
) -> DataFrame:
    """Prune parsed records to the columns that :class:`ConstraintValidator` needs."""
    key_structs = []
    for table in tables:
        key_names = dict.fromkeys([*table.key, *table.references])
        key_structs.append(
            struct(*[table.value(name).alias(name) for name in key_names]).alias(
                table.values
            )
        )
    return parsed.select(
        "file_name", "arrived_at", "table_name", "record_no", "reason", *key_structs
    )


class ConstraintValidator:
    """Find primary and foreign key violations in the ``parsed`` records of ``tables``, given each table's ``stored`` rows.

    The records are parsed once and materialized to scratch space. The same pass counts ``flawed_records`` and
    computes the range of keys that occur in the records. Since keys mostly increase over time, Parquet min/max
    statistics then let the checks skip most of the stored data.
    """

    def __init__(
        self,
        parsed: DataFrame,
        tables: Sequence[TableSpec],
        stored: Mapping[str, DataFrame],
    ) -> None:
        self.tables = tables = tuple(tables)
        metric_exprs = {
            "flawed": count(_record_fault(tables)),
            "ranges": _key_ranges(tables),
        }
        self.parsed, metrics = materialize_and_measure(
            parsed, "records", **metric_exprs
        )
        self.flawed_records: int = metrics["flawed"]
        self.stored = {}
        for table, bounds in zip(tables, metrics["ranges"], strict=True):
            key_field = table.stored_schema[0]
            min_key, max_key = (
                lit(bound).cast(key_field.dataType.simpleString()) for bound in bounds
            )
            self.stored[table.name] = stored[table.name].where(
                col(key_field.name).between(min_key, max_key)
            )

    def primary_key_violations(self) -> DataFrame:
        """Return the keys of well-formed records that are null, duplicated within or across files, or already stored."""
        return find_key_violations(
            self._new_keys(self.tables), self._stored_keys(self.tables)
        )

    def foreign_key_violations(self) -> DataFrame:
        """Return, per file and column, the foreign keys with no parent in the stored rows or well-formed records."""
        parent_names = {
            parent for table in self.tables for parent in table.references.values()
        }
        parents = [
            table for table in self.tables if table.name in parent_names
        ] or self.tables
        parent_keys = self._stored_keys(parents).union(
            self._new_keys(parents).select(*KEY_COLUMNS)
        )
        per_file = self._references().groupBy(
            "file_name", "table_name", "column_name", "parent", "key_value"
        )
        references = per_file.agg(
            count("*").alias("records"), F.min("record_no").alias("first_record_no")
        )
        missing = find_missing_references(references, parent_keys).withColumnRenamed(
            "key_value", "missing_key"
        )
        return missing.select(
            "file_name",
            "column_name",
            "missing_key",
            "table_name",
            "records",
            "first_record_no",
        )

    def _new_keys(self, tables: Sequence[TableSpec]) -> DataFrame:
        key_value = _primary_key_text(tuple(tables)).alias("key_value")
        return self._well_formed(tables).select(
            "table_name", key_value, "file_name", "arrived_at"
        )

    def _stored_keys(self, tables: Sequence[TableSpec]) -> DataFrame:
        """Return the stored keys, pruned by a semi join on the incoming keys if only the incoming side fits a broadcast."""
        keys = union_all(
            self.stored[table.name].select(*_stored_key_columns(table))
            for table in tables
        )
        if fits_broadcast(keys) or not fits_broadcast(
            incoming_keys := self._mentions().select(*KEY_COLUMNS)
        ):
            return keys
        return keys.join(incoming_keys.distinct(), KEY_COLUMNS, "left_semi")

    def _references(self) -> DataFrame:
        children = tuple(table for table in self.tables if table.references)
        foreign_keys = inline(_foreign_key_references(children))
        return self._well_formed(children).select(
            "file_name", "arrived_at", "table_name", "record_no", foreign_keys
        )

    def _mentions(self) -> DataFrame:
        """Return one row per key occurrence; ``brings`` is true for a primary key and false for a foreign key."""
        file_columns = [
            "file_name",
            "arrived_at",
            col("table_name").alias("file_table"),
        ]
        primary_keys = self._new_keys(self.tables).select(
            *KEY_COLUMNS, *file_columns, lit(True).alias("brings")
        )
        foreign_keys = self._references().select(
            "parent", "key_value", *file_columns, lit(False)
        )
        return primary_keys.union(foreign_keys).dropna(subset="key_value")

    def _well_formed(self, tables: Sequence[TableSpec]) -> DataFrame:
        return self.parsed.where(isnull("reason") & is_routed_to(tables))


class LoadValidator(ConstraintValidator):
    """Determine which files a load must reject. Both validation modes return ``file_name`` and ``fault`` rows that
    supplement those of :meth:`faults_of_records`.
    """

    def faults_of_records(self) -> DataFrame:
        """Return each record's ``file_name`` and record-level ``fault``, which is null if there is none."""
        return self.parsed.select(
            "file_name", _record_fault(self.tables).alias("fault")
        )

    def faults_of_whole_load(self) -> DataFrame:
        """Return the constraint violations from loading all files as a single batch."""
        key_count = col("brought") + col("stored")
        is_primary_key = col("brings")
        occurrences = self._mentions_of(
            ((col("brought") > 0) & (key_count > 1)) | (key_count == 0)
        )
        if occurrences is None:
            return self.faults_of_records().limit(0)
        fault = when(is_primary_key, KEY_VIOLATION).otherwise(MISSING_REFERENCE)
        return occurrences.where(is_primary_key | (key_count == 0)).select(
            "file_name", fault.alias("fault")
        )

    def faults_file_by_file(self) -> DataFrame:
        """Return the constraint violations as if files were loaded sequentially, with rejected files having no effect.

        Files are ordered by table, then arrival time, then name. No loop is needed: order only matters for keys
        that several files provide or that one file references from another, and those are resolved as key claims.
        """
        is_primary_key = col("brings")
        is_stored = col("stored") > 0
        is_duplicate = (col("brought") > 0) & (col("brought") + col("stored") > 1)
        candidates = self._mentions_of(
            is_duplicate | ((col("needed") > 0) & ~is_stored)
        )
        if candidates is None:
            return self.faults_of_records().limit(0)
        per_file = (
            candidates.where(is_primary_key | ~is_stored)
            .groupBy(*candidates.columns)
            .count()
        )
        per_file, metrics = materialize_and_measure(
            per_file, "claims", claims=count("*")
        )

        # A primary key that is already stored or duplicated within a file fails regardless of the other files.
        conflicts = per_file.where(is_primary_key & (is_stored | (col("count") > 1)))
        conflicts = conflicts.select("file_name", lit(KEY_VIOLATION).alias("fault"))
        already_rejected = self.faults_of_records().dropna().union(conflicts)

        sort_key = struct(
            load_order(self.tables, col("file_table")).alias("load_order"),
            "arrived_at",
            "file_name",
        )
        claims = per_file.join(already_rejected, "file_name", "left_anti").select(
            sort_key.alias("turn"),
            col("file_name").alias("claimant"),
            concat_ws("/", *KEY_COLUMNS).alias("key"),
            "brings",
        )
        fault = when(col("outcome") == KEY_TAKEN, KEY_VIOLATION).otherwise(
            MISSING_REFERENCE
        )
        return conflicts.union(
            find_rejected_claimants(claims, at_most=metrics["claims"]).select(
                "claimant", fault
            )
        )

    def _mentions_of(self, key_filter: Column) -> DataFrame | None:
        """Return the occurrences of the keys that match ``key_filter``, or None if no key matches.

        The filter can use the per-key counts ``brought`` (as primary key), ``needed`` (as foreign key) and ``stored``.
        They are computed in a single aggregation, which combines hot foreign keys map-side before the shuffle.
        """
        occurrences = self._mentions()
        is_primary_key = col("brings")
        key_counts = (
            occurrences.unionByName(
                self._stored_keys(self.tables), allowMissingColumns=True
            )
            .groupBy(*KEY_COLUMNS)
            .agg(
                count_if(is_primary_key).alias("brought"),
                count_if(~is_primary_key).alias("needed"),
                count_if(is_primary_key.isNull()).alias("stored"),
            )
        )
        # Usually few or no keys match. Once their size is known, the join can avoid shuffling the records.
        key_counts, metrics = materialize_and_measure(
            key_counts.where(key_filter), "keys", count=count("*")
        )
        return (
            salted_join(occurrences, key_counts, KEY_COLUMNS)
            if metrics["count"]
            else None
        )


# These expressions are cached because each takes hundreds of JVM calls to build and every load needs the same ones.


@lru_cache(maxsize=64)
def _primary_key_text(tables: tuple[TableSpec, ...]) -> Column:
    return coalesce(
        *[serialize_key(list(map(table.value, table.key))) for table in tables]
    )


@lru_cache(maxsize=64)
def _stored_key_columns(table: TableSpec) -> tuple[Column, Column]:
    return lit(table.name).alias("table_name"), serialize_key(
        list(map(col, table.key))
    ).alias("key_value")


@lru_cache(maxsize=64)
def _foreign_key_references(children: tuple[TableSpec, ...]) -> Column:
    foreign_keys = [
        struct(
            lit(column),
            lit(parent),
            serialize_key([table.value(column)]).alias("key_value"),
        )
        for table in children
        for column, parent in table.references.items()
    ]
    return array(*foreign_keys).cast(
        "array<struct<column_name: string, parent: string, key_value: string>>"
    )


@lru_cache(maxsize=64)
def _record_fault(tables: tuple[TableSpec, ...]) -> Column:
    """Return the record-level fault, if any: unreadable, malformed or a null primary key."""
    parse_fault = when(col("reason") == UNREADABLE_FILE, UNREADABLE).when(
        isnotnull("reason"), MALFORMED
    )
    return parse_fault.when(_primary_key_text(tables).isNull(), KEY_VIOLATION)


@lru_cache(maxsize=64)
def _key_ranges(tables: tuple[TableSpec, ...]) -> Column:
    """Aggregate the min and max of each table's first key column, including foreign keys referencing it, as strings."""
    columns_by_table = {table.name: [table.value(table.key[0])] for table in tables}
    for child in tables:
        for column, parent in child.references.items():
            columns_by_table[parent].append(child.value(column))
    key_arrays = [array(*columns) for columns in columns_by_table.values()]
    return array(
        *[
            array(F.min(array_min(keys)), F.max(array_max(keys))).cast("array<string>")
            for keys in key_arrays
        ]
    )
