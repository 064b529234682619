"""Tests that split reads return the same records as whole-file reads. The malformed input is synthetic."""

import random
from collections import Counter
from collections.abc import Iterator

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PythonException
from pyspark.sql.functions import col, count, count_distinct, lit, spark_partition_id

from lakewright.plans.warehouse.config import SALES, TERRITORIES
from lakewright.plans.warehouse.routing import filter_files_for_tables
from lakewright.runtime.sizes import ROWS_PER_TASK_SETTING
from lakewright.schemas import BIGINT, STRING, schema_of
from lakewright.session import setting
from lakewright.sources.files import MANIFEST, MANIFEST_SCHEMA, ChosenFiles, list_files
from lakewright.sources.lenient_csv import (
    FIELD_OUTCOMES,
    build_parse_quality_report,
    read_lenient_csv,
)
from lakewright.sources.strict_csv import parse_selected_files
from tests import brute_force
from tests.support import (
    make_arrow_table,
    parse_timestamp,
    to_multiset,
    make_df,
    get_physical_plan,
    write_files,
)

LENIENT_SCHEMA = schema_of(number=BIGINT, first=STRING, second=STRING)
TABLES = (TERRITORIES, SALES)


@pytest.fixture
def tiny_splits(spark) -> Iterator[None]:
    """Read files in 16-byte splits."""
    with setting(spark, ROWS_PER_TASK_SETTING, "1"):
        yield


@pytest.fixture(params=["whole", "in_pieces"])
def any_file_size(request) -> None:
    if request.param == "in_pieces":
        request.getfixturevalue("tiny_splits")


def make_chosen_files(spark, input_dir: str, read_filter=None) -> ChosenFiles:
    return ChosenFiles(
        filter_files_for_tables(list_files(spark, input_dir), TABLES), read_filter
    )


@pytest.mark.usefixtures("tiny_splits")
def test_parses_multiline_records_across_split_boundaries(spark, tmp_path):
    rng = random.Random(0)
    chunks = ["abc", "é", ",", '"', '""', "\n", "\n", "\r\n", "\ra", "\n\n"]
    texts = ["".join(rng.choices(chunks, k=length)) for length in (5, 200, 400, 800)]
    texts = [text + '"' * (text.count('"') % 2) for text in texts] + [
        '\n"a\nheader"\n1,"' + "long\r\n" * 90 + '",2\n3'
    ]
    texts += [
        "\r\n" * 30 + "late header\n" + "x" * size + "\r\n\r\r\nlone return\r"
        for size in range(16)
    ]
    files = {
        f"{table.name}_é+ %20[{i}].csv": text
        for table in TABLES
        for i, text in enumerate(texts)
    }

    expected = Counter()
    for name, text in files.items():
        records = (
            brute_force.split_csv_records(text)
            if name.startswith("sales")
            else brute_force.lines(text)
        )
        expected.update(
            (name, record_no, record)
            for record_no, record in enumerate(records[1:], start=1)
        )
    selected_files = make_chosen_files(spark, write_files(tmp_path, files))
    assert selected_files.records(quoted=lit(True)).count() > 3 * len(files)
    chunks = sorted(
        selected_files.lines().select("file_name", "piece_start", "content").collect()
    )
    assert {
        name: "".join(chunk.content for chunk in chunks if chunk.file_name == name)
        for name in files
    } == files
    assert (
        to_multiset(
            parse_selected_files(selected_files, TABLES),
            "file_name",
            "record_no",
            "record",
        )
        == expected
    )


@pytest.mark.usefixtures("any_file_size")
def test_unclosed_quote_makes_rest_of_file_one_malformed_record(spark, tmp_path):
    valid_line = "1/2/2025,,A,1,1,1,1,1\n"
    input_dir = write_files(
        tmp_path,
        {"sales_1.csv": "header\n" + valid_line * 9 + ',,"cut\n' + valid_line * 30},
    )
    assert to_multiset(
        parse_selected_files(make_chosen_files(spark, input_dir), TABLES),
        "record_no",
        "reason",
        "record",
    ) == Counter(
        [
            *[(i, None, valid_line[:-1]) for i in range(1, 10)],
            (10, "open_quote", ',,"cut\n' + valid_line * 30),
        ]
    )


@pytest.mark.usefixtures("tiny_splits")
@pytest.mark.parametrize("records", [1, 100])
def test_file_deleted_after_listing_raises_error(spark, tmp_path, records):
    files = make_chosen_files(
        spark, write_files(tmp_path, {"sales_1.csv": "header\n" + "record\n" * records})
    )
    (tmp_path / "sales_1.csv").unlink()
    with pytest.raises(PythonException, match="sales_1.csv"):
        parse_selected_files(files, TABLES).collect()


def test_only_the_selected_file_is_opened(spark, tmp_path):
    write_files(tmp_path, {"sales_old.csv": "header\nold"})
    input_dir = write_files(
        tmp_path,
        {"sales_new.csv": "header\nnew", "sales_other.csv": "header\nother"},
        1_800_000_000,
    )
    files = make_chosen_files(spark, input_dir, col("file_name") == "sales_new.csv")
    for name in ("sales_old.csv", "sales_other.csv"):
        (tmp_path / name).unlink()
    parsed_df = parse_selected_files(files, TABLES)
    assert to_multiset(parsed_df, "record") == Counter([("new",)])
    assert "Exchange hashpartitioning" not in get_physical_plan(parsed_df)


def test_list_files_handles_special_names_and_applies_manifest_overrides(
    spark, tmp_path
):
    names = ["_hidden.csv", ".dot", "10:00.csv", "a b+%20[1]*.csv", "stored"]
    input_dir = write_files(
        tmp_path / "in box",
        dict.fromkeys([*names, "._hidden.csv.crc"], ""),
        arrived_at=0,
    )
    (tmp_path / "in box" / MANIFEST).mkdir()
    entry = ("stored", "any/name", parse_timestamp("2025-01-01 10:00:00.000001"))
    pq.write_table(
        make_arrow_table(MANIFEST_SCHEMA, [entry]), f"{input_dir}/{MANIFEST}/0.parquet"
    )
    expected = [
        (name, parse_timestamp(f"1970-01-01 00:00:0{second}"))
        for second, name in enumerate(names[:-1])
    ]
    assert to_multiset(
        list_files(spark, input_dir), "file_name", "arrived_at"
    ) == Counter([*expected, entry[1:]])
    assert to_multiset(
        list_files(spark, f"{input_dir}/_hidden.csv"), "file_name"
    ) == Counter([("_hidden.csv",)])


@pytest.mark.usefixtures("any_file_size")
def test_lenient_csv_matches_quality_report_for_blank_lines_and_bare_carriage_returns(
    spark, tmp_path
):
    files = {
        "_a.csv": "\n" * 40 + "a header of some length\r\n   \n2,a\rb,c\r\n\n3,\r",
        "b:1.csv": " \n4",
        "c": "only",
    }
    parsed_df = read_lenient_csv(
        spark, write_files(tmp_path, files), LENIENT_SCHEMA, with_file_name=True
    )
    assert to_multiset(parsed_df) == Counter(
        [
            ("_a.csv", None, None, None),
            ("_a.csv", 2, "a\rb", "c"),
            ("_a.csv", 3, "\r", None),
        ]
        + [("b:1.csv", 4, None, None)]
    )
    report = build_parse_quality_report(
        make_df(spark, "file_name string, content string", files.items()),
        LENIENT_SCHEMA,
    ).collect()
    record_counts = Counter(
        {
            (row.file_name,): sum(row[outcome] for outcome in FIELD_OUTCOMES)
            for row in report
        }
    )
    assert to_multiset(parsed_df, "file_name") == record_counts


def test_large_file_is_read_by_multiple_tasks(spark, tmp_path):
    records = "".join(f"{number},some,text\n" for number in range(200_000))
    input_dir = write_files(tmp_path, {"a.csv": f"header\n{records}"})
    with setting(spark, ROWS_PER_TASK_SETTING, "10000"):
        df = read_lenient_csv(spark, input_dir, LENIENT_SCHEMA).withColumn(
            "task", spark_partition_id()
        )
    n_rows, n_distinct, n_tasks = df.agg(
        count("*"), count_distinct("number"), count_distinct("task")
    ).first()
    assert n_rows == n_distinct == 200_000 and n_tasks > 1
