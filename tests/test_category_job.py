"""Test flattening directories of category JSON documents. The malformed documents are synthetic."""

import json
from collections import Counter
from functools import reduce

import pytest

from lakewright.cli import main
from lakewright.plans.categories.flatten import (
    UnreadableDocumentError,
    get_failures_table_name,
    flatten_documents,
    flatten_folder,
)
from lakewright.plans.categories.queries import category_flatten_evolving_schema
from lakewright.plans.categories.sql import DOCUMENTS
from lakewright.schemas import CATEGORY_DOCUMENTS
from tests.support import (
    parse_timestamp,
    to_multiset,
    make_df,
    fetch_sql_rows,
    write_files,
)


def make_category_json(*items: dict) -> str:
    return json.dumps({"kind": "list", "items": items}, indent=1)


FILES = {
    "lists%2FGB_ids.json": make_category_json(
        {"id": "1", "snippet": {"title": "Film", "assignable": True}}, {"id": 2}
    ),
    "US_old.json": make_category_json(
        {"id": "1", "snippet": {"title": "Old", "assignable": "yes"}}
    ),
    "US_new.json": make_category_json({"id": "1", "snippet": {"title": "New"}}),
    "US_none.json": make_category_json(),
    "US_cut+off.json": make_category_json({"id": "3"})[:-2],
    "US_error.json": '{"error": "quota"}',
    "US_blank.json": "",
}
GB_ITEMS = [("gb", "1", "Film", True), ("gb", "2", None, None)]
OLD = ("us", "1", "Old", None)
NEW = ("us", "1", "New", None)


@pytest.mark.parametrize(
    ("options", "expected"),
    [
        ([], [*GB_ITEMS, OLD, NEW] * 2),
        (["--mode=overwrite"], [NEW]),
        (["--mode=overwrite_partitions", "--partition-by=region"], [*GB_ITEMS, NEW]),
    ],
)
def test_rerun_in_each_write_mode(spark, database, tmp_path, options, expected):
    input_dir = write_files(tmp_path, FILES)
    table = f"{database}.items"
    for _ in range(2):
        assert (
            main(
                [
                    "flatten-categories",
                    f"--folder={input_dir}",
                    f"--table={table}",
                    *options,
                ]
            )
            == 0
        )
    assert to_multiset(
        spark.table(table), "region", "id", "snippet_title", "snippet_assignable"
    ) == Counter(expected)
    assert set(
        to_multiset(spark.table(get_failures_table_name(table)), "decoded_key", "error")
    ) == {
        ("US_cut off.json", "invalid_json"),
        ("US_blank.json", "invalid_json"),
        ("US_error.json", "no_items"),
    }


def test_fail_on_unreadable_aborts_job(spark, database, tmp_path):
    with pytest.raises(UnreadableDocumentError, match="US_"):
        flatten_folder(
            spark,
            write_files(tmp_path, FILES),
            f"{database}.items",
            fail_on_unreadable=True,
        )
    assert not spark.catalog.tableExists(f"{database}.items")


def test_schema_evolution_adds_columns_for_new_fields(spark, database):
    batches = [
        [{"id": "1", "snippet": {"title": "Film", "rank": 1}}],
        [
            {
                "id": "2",
                "snippet": {
                    "Title": "Music",
                    "rank": "high",
                    'owner\'s "note"': {"a.b": True},
                },
            },
            {},
        ],
    ]
    for items in batches:
        documents = make_df(
            spark,
            CATEGORY_DOCUMENTS,
            [
                (
                    "CA_ids.json",
                    parse_timestamp("2024-01-01"),
                    make_category_json(*items),
                )
            ],
        )
        flattened_df = flatten_documents(documents, f"{database}.items", evolving=True)
    columns = [
        "id",
        "snippet_title",
        "snippet_title_2",
        "snippet_rank",
        "snippet_rank_2",
        "snippet_owner_s_note_a_b",
    ]
    assert to_multiset(flattened_df, *columns) == Counter(
        [
            ("1", "Film", None, 1, None, None),
            ("2", None, "Music", None, "high", True),
            (None,) * 6,
        ]
    )


def test_fields_beyond_max_columns_are_preserved_in_map_column(spark, database):
    nested_value = reduce(lambda acc, _: {"in": acc}, range(20), "core")
    wide_item = {
        "id": "2",
        "snippet": {f"m{i}": i for i in range(2000)},
        "z": [1],
        "zz": nested_value,
    }
    body = make_category_json(
        *[{"id": "1", "snippet": {"title": "Film"}}] * 2, wide_item
    )
    documents = make_df(
        spark,
        CATEGORY_DOCUMENTS,
        [("CA_ids.json", parse_timestamp("2024-01-01"), body)],
    )
    flattened_df = flatten_documents(
        documents, f"{database}.items", evolving=True, max_columns=4
    )
    assert flattened_df.columns[4:] == [
        "id",
        "snippet_m0",
        "snippet_m1",
        "snippet_title",
        "other_members",
    ]
    narrow_row, _, wide_row = flattened_df.orderBy("item_no").collect()
    assert narrow_row.other_members == {} and (
        wide_row.snippet_m0,
        wide_row.snippet_m1,
    ) == (0, 1)
    overflow_fields = {
        tuple(json.loads(path)): json.loads(value)
        for path, value in wide_row.other_members.items()
    }
    assert overflow_fields == {("snippet", f"m{i}"): i for i in range(2, 2000)} | {
        ("z",): [1],
        ("zz",): nested_value,
    }


@pytest.mark.parametrize("schema", [[], ["--evolving-schema"]])
def test_both_schema_modes_handle_duplicate_json_keys_and_write_to_target(
    spark, database, tmp_path, schema
):
    input_dir = write_files(
        tmp_path / "in",
        FILES | {"US_twice.json": '{"items": [{"id": "1", "id": "7"}]}'},
    )
    options = [
        f"--folder={input_dir}",
        f"--table={database}.items",
        f"--target={tmp_path / 'out'}",
        *schema,
    ]
    assert main(["flatten-categories", *options, "--mode=overwrite_partitions"]) == 0
    items = spark.read.parquet(str(tmp_path / "out"))
    assert to_multiset(items, "region", "id") == Counter(
        [("gb", "1"), ("gb", "2"), ("us", "7")]
    )
    assert spark.table(get_failures_table_name(f"{database}.items")).count() == 3


@pytest.mark.parametrize("tables", ["awkward", "sample", "empty"])
def test_inferred_schema_returns_same_rows_as_declared_schema(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    columns = [
        "object_key",
        "arrived_at",
        "region",
        "item_no",
        "kind",
        "id",
        "snippet_channelid",
        "snippet_title",
    ]
    expected = Counter(
        fetch_sql_rows(
            data_dir, f"WITH {DOCUMENTS} SELECT {', '.join(columns)} FROM items"
        )
    )
    items = category_flatten_evolving_schema(spark, data_dir)
    assert to_multiset(items, *(columns if expected else items.columns)) == expected
