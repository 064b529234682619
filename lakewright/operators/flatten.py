"""Flatten nested objects into columns with catalog-safe names."""

import json
import re
from collections import defaultdict
from collections.abc import Collection, Iterator, Sequence
from itertools import chain, count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_contains,
    col,
    collect_set,
    desc,
    explode,
    flatten,
    from_json,
    lit,
    map_entries,
    map_from_entries,
    regexp_extract,
    schema_of_variant,
    struct,
    to_json,
    transform,
    try_variant_get,
    when,
)
from pyspark.sql.types import DataType, StructField, StructType

from lakewright.schemas import BIGINT, BOOLEAN, DOUBLE, STRING

FieldPath = tuple[str, ...]

MAX_COLUMNS = 1000
OVERFLOW_COLUMN = "other_members"
_MAX_DEPTH = 16
_OBJECT = "OBJECT"


def make_column_name(path: FieldPath, taken: Collection[str] = ()) -> str:
    """Build a column name from a field path, adding a numeric suffix if the name is already ``taken``.

    For example, ``("snippet", "channelId")`` becomes ``snippet_channelid``.
    """
    name = re.sub("[^a-z0-9]+", "_", "_".join(path).lower()).strip("_")
    if not name[:1].isalpha():
        name = f"member_{name}".rstrip("_")
    return next(
        candidate
        for candidate in chain([name], (f"{name}_{suffix}" for suffix in count(2)))
        if candidate not in taken
    )


def flatten_struct(df: DataFrame, column: str) -> DataFrame:
    """Recursively flatten a struct column, replacing it with one column per leaf field."""

    def iter_leaves(
        value: Column, data_type: DataType, path: FieldPath
    ) -> Iterator[tuple[FieldPath, Column]]:
        if isinstance(data_type, StructType):
            for field in data_type:
                yield from iter_leaves(
                    value[field.name], field.dataType, (*path, field.name)
                )
        else:
            yield path, value

    output_columns = {name: col(name) for name in df.columns if name != column}
    for path, value in iter_leaves(col(column), df.schema[column].dataType, ()):
        output_columns[make_column_name(path, output_columns)] = value
    return df.select(*[value.alias(name) for name, value in output_columns.items()])


def flatten_objects(
    df: DataFrame,
    column: str,
    existing_fields: Sequence[StructField] = (),
    max_columns: int = MAX_COLUMNS,
    *,
    as_text: bool = False,
) -> DataFrame:
    """Replace a ``map<string, variant>`` column by one typed column for each member found in any row.

    Members that are always integers, numbers or flags get that type, unless all are wanted ``as_text``; the others,
    arrays included, are text. Each column's comment holds its member's path. A ``known`` column from an earlier run
    is reused if it can hold the member's values, so names stay stable as documents change.

    Only the known and then the commonest members get one of the ``max_columns``. If there are more, or they are
    nested very deeply, the map ``other_members`` holds their JSON text by path. ``rows`` is scanned once per level.
    """
    output_columns = {name: col(name) for name in df.columns if name != column}
    fields_by_path = defaultdict(list)
    for field in filter(member_path, existing_fields):
        fields_by_path[member_path(field)].append(field)
    selected_fields, has_overflow = _select_fields(
        df, column, fields_by_path.keys(), max_columns
    )

    used_names = {
        *output_columns,
        *[field.name for field in existing_fields],
        OVERFLOW_COLUMN,
    }
    for path, variant_types in sorted(selected_fields.items()):
        candidate_types = [STRING] if as_text else _get_candidate_types(variant_types)
        reusable = [
            field for field in fields_by_path[path] if field.dataType in candidate_types
        ]
        name, data_type = (
            (reusable[0].name, reusable[0].dataType)
            if reusable
            else (make_column_name(path, used_names), candidate_types[0])
        )
        used_names.add(name)

        value = col(column)[path[0]]
        for key in path[1:]:
            value = _get_variant_fields(value)[key]
        leaf = when(
            _get_variant_fields(value).isNull(),
            try_variant_get(value, "$", data_type.simpleString()),
        )
        output_columns[name] = leaf.alias(name, metadata={"comment": json.dumps(path)})
    if has_overflow:
        output_columns[OVERFLOW_COLUMN] = map_from_entries(
            _collect_overflow_fields(col(column), (), list(selected_fields))
        ).alias(OVERFLOW_COLUMN)
    return df.select(*output_columns.values())


def member_path(field: StructField) -> FieldPath:
    """Return the source path of a column created by :func:`flatten_objects`, or an empty tuple for other columns."""
    comment = field.metadata.get("comment", "")
    return tuple(json.loads(comment)) if comment.startswith('["') else ()


def _select_fields(
    df: DataFrame, column: str, existing_paths: Collection[FieldPath], max_columns: int
) -> tuple[dict[FieldPath, set[str]], bool]:
    """Return the field paths to flatten with their non-object variant types, and whether any fields overflow."""
    is_existing = array_contains(
        from_json(lit(json.dumps(list(existing_paths))), "array<array<string>>"),
        col("path"),
    )
    current_level = df.select(
        array().cast("array<string>").alias("path"), col(column).alias("members")
    )
    discovered = []
    limit = max(max_columns, len(existing_paths))
    has_overflow = False
    for _ in range(_MAX_DEPTH):
        values = current_level.select("path", explode("members")).withColumn(
            "path", array_append("path", col("key"))
        )
        variant_type = regexp_extract(schema_of_variant("value"), "^[A-Z]+", 0)
        field_stats = values.groupBy("path").agg(
            collect_set(variant_type), F.count("*").alias("uses")
        )
        field_stats = field_stats.orderBy(
            is_existing.desc(), desc("uses"), "path"
        ).take(limit + 1)
        has_overflow |= len(field_stats) > limit
        for path, variant_types, frequency in field_stats:
            if set(variant_types) - {"VOID"} != {_OBJECT}:
                discovered.append(
                    (-frequency, tuple(path), set(variant_types) - {_OBJECT, "VOID"})
                )
        if not any(_OBJECT in variant_types for _, variant_types, _ in field_stats):
            break
        current_level = values.select(
            "path", _get_variant_fields(col("value")).alias("members")
        )
    else:
        has_overflow = True
    new_paths = [
        path for _, path, _ in sorted(discovered) if path not in existing_paths
    ]
    overflow_paths = set(new_paths[limit - len(existing_paths) :])
    return {
        path: variant_types
        for _, path, variant_types in discovered
        if path not in overflow_paths
    }, has_overflow or bool(overflow_paths)


def _collect_overflow_fields(
    fields: Column, path: FieldPath, selected_paths: Sequence[FieldPath]
) -> Column:
    """Return (path, JSON) entries for fields not covered by ``selected_paths``, which must all be under ``path``."""
    leaf_keys, nested_paths = [], defaultdict(list)
    for selected_path in selected_paths:
        if len(selected_path) == len(path) + 1:
            leaf_keys.append(selected_path[-1])
        else:
            nested_paths[selected_path[len(path)]].append(selected_path)

    def is_overflow(entry: Column) -> Column:
        return ~when(
            _get_variant_fields(entry.value).isNull(), entry.key.isin(leaf_keys)
        ).otherwise(entry.key.isin(list(nested_paths)))

    def serialize_entry(entry: Column) -> Column:
        return struct(to_json(array(*map(lit, path), entry.key)), to_json(entry.value))

    direct_entries = transform(
        F.filter(map_entries(fields), is_overflow), serialize_entry
    )
    nested_entries = [
        _collect_overflow_fields(
            _get_variant_fields(fields[name]), (*path, name), paths
        )
        for name, paths in nested_paths.items()
    ]
    return flatten(array_compact(array(direct_entries, *nested_entries)))


def _get_candidate_types(variant_types: set[str]) -> list[DataType]:
    """Return the column types compatible with all of ``variant_types``, in order of preference."""
    if not variant_types:
        return [STRING, BIGINT, DOUBLE, BOOLEAN]
    if variant_types == {"BOOLEAN"}:
        return [BOOLEAN, STRING]
    if variant_types == {"BIGINT"}:
        return [BIGINT, DOUBLE, STRING]
    return (
        [DOUBLE, STRING]
        if variant_types <= {"BIGINT", "DECIMAL", "DOUBLE"}
        else [STRING]
    )


def _get_variant_fields(value: Column) -> Column:
    """Return a variant's fields as a map, or null if it is not an object."""
    return try_variant_get(value, "$", "map<string, variant>")
