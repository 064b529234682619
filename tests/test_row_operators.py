"""Unit tests for validation rules, column mappings, flattening and joins."""

import json
from collections import Counter

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql.functions import parse_json

from lakewright.operators import rules
from lakewright.operators.columns import (
    ColumnMapping,
    MissingColumnsError,
    apply_mapping,
    conform_to_schema,
)
from lakewright.operators.flatten import (
    flatten_objects,
    flatten_struct,
    make_column_name,
)
from lakewright.operators.joins import (
    distinct_new_rows,
    join_role_playing_dimension,
    null_safe_semi_join,
    null_safe_anti_join,
)
from lakewright.operators.periods import split_by_time
from lakewright.schemas import BIGINT, BOOLEAN, INT, STRING, schema_of
from tests.support import parse_timestamp, to_multiset, make_df

RULES = (rules.required("id"), rules.max_length("pos", 2), rules.not_negative("seats"))
ROWS = [
    (1, "", 0),
    (1, "", 0),
    (2, "😀😀", 5),
    (None, "abc", -1),
    (3, None, 1),
    (4, "a  ", None),
    (5, "a", -1),
]


@pytest.fixture
def requests(spark):
    return make_df(spark, "id int, pos string, seats int", ROWS)


def test_rules_split_all_rows_into_valid_and_rejected(requests):
    assert to_multiset(rules.get_valid_rows(requests, RULES)) == Counter(ROWS[:3])
    assert to_multiset(
        rules.get_rejected_rows(requests, RULES), "id", "failed_rule", "rules_failed"
    ) == Counter(
        [
            (None, "id_required", 3),
            (3, "pos_length", 1),
            (4, "pos_length", 2),
            (5, "seats_not_negative", 1),
        ]
    )


def test_rule_report(requests):
    assert to_multiset(rules.build_rule_report(requests, RULES)) == Counter(
        [(1, "id", 7, 1, 1, 6), (2, "pos", 7, 3, 2, 4), (3, "seats", 7, 3, 1, 3)]
    )


def test_mapping_selects_renames_and_casts_columns(spark):
    df = make_df(
        spark,
        "`Count.All` string, flag string, big bigint, other int",
        [(" 12\n", "TRUE", 2**40, 1), ("1,204", "t", 7, 2)],
    )
    mapping = [
        ColumnMapping("count.all", "total", BIGINT),
        ColumnMapping("flag", "flag", BOOLEAN),
        ColumnMapping("big", "small", INT),
    ]
    mapped_df = apply_mapping(df, mapping)
    assert mapped_df.dtypes == [
        ("total", "bigint"),
        ("flag", "boolean"),
        ("small", "int"),
    ]
    assert to_multiset(mapped_df) == Counter([(12, True, None), (None, None, 7)])


def test_mapping_reports_all_missing_columns(requests):
    with pytest.raises(MissingColumnsError, match="views, likes"):
        apply_mapping(
            requests,
            [ColumnMapping(name, name, BIGINT) for name in ("id", "views", "likes")],
        )


def test_conform_reorders_and_upcasts_but_rejects_incompatible_schemas(requests):
    assert conform_to_schema(requests, schema_of(seats=BIGINT, id=INT)).dtypes == [
        ("seats", "bigint"),
        ("id", "int"),
    ]
    with pytest.raises(MissingColumnsError):
        conform_to_schema(requests, schema_of(booking=STRING))
    with pytest.raises(AnalysisException):
        conform_to_schema(requests, schema_of(pos=INT))


def test_column_names_are_sanitized_and_avoid_collisions():
    assert make_column_name(("snippet", "channelId")) == "snippet_channelid"
    assert (
        make_column_name(("a b", "c.d"), taken=["a_b_c_d", "a_b_c_d_2"]) == "a_b_c_d_3"
    )
    assert [make_column_name((name,)) for name in ("2x", "", "é")] == [
        "member_2x",
        "member",
        "member",
    ]


def test_flatten_struct(spark):
    df = make_df(
        spark,
        "id int, item struct<id: string, Deep: struct<Er: int>>",
        [(1, {"id": "a", "Deep": None})],
    )
    flat_df = flatten_struct(df, "item")
    assert flat_df.columns == ["id", "id_2", "deep_er"]
    assert to_multiset(flat_df) == Counter([(1, "a", None)])


def make_json_objects_df(spark, *objects):
    json_df = make_df(spark, "text string", [(json.dumps(obj),) for obj in objects])
    return json_df.select(parse_json("text").cast("map<string, variant>").alias("item"))


def test_flatten_objects_infers_all_fields_and_types(spark):
    items_df = make_json_objects_df(
        spark,
        {"n": 1, "a": {"B": True, "c": [1]}, "x": 1},
        {"n": 2.5, "a": "?", "x": "y"},
    )
    flat_df = flatten_objects(items_df, "item")
    assert flat_df.dtypes == [
        ("a", "string"),
        ("a_b", "boolean"),
        ("a_c", "string"),
        ("n", "double"),
        ("x", "string"),
    ]
    assert to_multiset(flat_df) == Counter(
        [(None, True, "[1]", 1.0, "1"), ("?", None, None, 2.5, "y")]
    )


def test_flatten_objects_stores_overflow_fields_in_map(spark):
    flat_df = flatten_objects(
        make_json_objects_df(spark, {"a": 1, "b": 2}, {"c": 3}), "item", max_columns=2
    )
    assert list(map(tuple, flat_df.orderBy("a").collect())) == [
        (None, None, {'["c"]': "3"}),
        (1, 2, {}),
    ]


def test_join_role_playing_dimension(spark):
    trips_df = make_df(
        spark,
        "origin string, destination string",
        [("A", "B"), ("A", "A"), ("A", "?"), (None, "B")],
    )
    airports_df = make_df(
        spark,
        "code string, name string",
        [("A", "Alpha"), ("B", "Beta"), ("B", "Bravo"), (None, "")],
    )
    for role in ("origin", "destination"):
        trips_df = join_role_playing_dimension(
            trips_df,
            role,
            airports_df,
            "code",
            {"code": f"{role}_code", "name": f"{role}_name"},
        )
    assert to_multiset(trips_df, "origin_name", "destination_name") == Counter(
        [("Alpha", "Beta"), ("Alpha", "Bravo"), ("Alpha", "Alpha")]
    )


def test_null_safe_joins_match_null_keys(spark):
    left_df = make_df(spark, "a int, b string", [(1, None), (1, ""), (None, None)])
    right_df = make_df(spark, "a int, b string", [(1, None), (1, None)])
    assert to_multiset(null_safe_semi_join(left_df, right_df, ["a", "b"])) == Counter(
        [(1, None)]
    )
    assert to_multiset(null_safe_anti_join(left_df, right_df, ["a", "b"])) == Counter(
        [(1, ""), (None, None)]
    )


def test_distinct_new_rows_drops_only_exact_duplicates(spark):
    incoming_df = make_df(
        spark, "id int, note string", [(1, None), (1, ""), (1, ""), (2, "a")]
    )
    existing_df = make_df(
        spark, "id int, note string", [(1, None), (1, "other"), (3, "a")]
    )
    assert to_multiset(distinct_new_rows(incoming_df, existing_df, "id")) == Counter(
        [(1, ""), (2, "a")]
    )


def test_split_by_time_preserves_all_rows(spark):
    timestamps = [
        None,
        parse_timestamp("2024-02-29 23:59:59.999999"),
        parse_timestamp("2024-03-01"),
        parse_timestamp("2024-05-01"),
    ]
    df = make_df(spark, "id int, moment timestamp_ntz", enumerate(timestamps))
    period_dfs = split_by_time(df, "moment", ["2024-03-01", "2024-05-01"])
    assert [
        sorted(row.id for row in period_df.collect()) for period_df in period_dfs
    ] == [[0, 1], [2], [3]]
