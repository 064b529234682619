"""Tests for loading CSV files from an inbox directory into the warehouse. The malformed files are synthetic."""

import json
import os
from collections import Counter, defaultdict
from dataclasses import replace
from datetime import date
from decimal import Decimal
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from lakewright.cli import main
from lakewright.plans.warehouse.config import (
    CUSTOMERS,
    PRODUCTS,
    SALES,
    SHOP_TABLES,
    TERRITORIES,
    WarehouseConfig,
)
from lakewright.plans.warehouse.inputs import read_stored_tables
from lakewright.plans.warehouse.load import Load, OnBadFile, load_new_files
from lakewright.plans.warehouse.merges import (
    CustomerDimension,
    PriceHistory,
    read_records,
)
from lakewright.plans.warehouse.store import LEDGER, QUARANTINE, Warehouse
from lakewright.runtime.workspace import CHECKPOINT_SETTING
from lakewright.schemas import SHOP_PRODUCTS
from lakewright.sources.files import MANIFEST
from lakewright.sources.tables import read_table
from tests import brute_force
from tests.awkward_tables import write_tables
from tests.support import (
    parse_timestamp,
    to_multiset,
    list_parquet_files,
    make_df,
    write_files,
)

FILES_SCHEMA = (
    "file_name string, table_name string, arrived_at timestamp_ntz, content string"
)


def make_sales_csv(*orders: str) -> str:
    """Build a sales CSV from orders formatted as ``ordernumber,productkey,customerkey,territorykey``."""
    return "header\n" + "".join(
        f"1/2/2025,2024-12-01,{order},1,2\n" for order in orders
    )


# Sales files arrive before the dimensions they reference; the load order puts parent tables first.
VALID_FILES = {
    "Sales_2024.csv": make_sales_csv("A,1,1,1", "B,,,"),
    "sales_none.csv": "",
    "Products_1.csv": 'header\r\n1,1,SKU,"Tent, ""big""",,"two\nlines","",,,1.005,-2.345\r\n',
    "Customers_1.csv": "header\n1,,Ann,,1990-01-02,M,F,,,0,,,Y",
    "Product_Subcategories_1.csv": "header\n1,,\\N\n",
    "Territories_1.csv": 'header\n1,"North,East",\\N\n',
    "Returns_1.csv": "header\n1\n",
    "Sales_ignored.CSV": "not,a,sales,file\nat all",
}


@pytest.fixture
def config(tmp_path, database) -> WarehouseConfig:
    return WarehouseConfig(
        str(tmp_path / "inbox"), str(tmp_path / "warehouse"), database
    )


@pytest.fixture
def deliver(tmp_path):
    return lambda files, arrived_at=1_700_000_000: write_files(
        tmp_path / "inbox", files, arrived_at
    )


def stored(spark, config: WarehouseConfig, table: str, *columns: str) -> Counter:
    return to_multiset(spark.table(f"{config.database}.{table}"), *columns)


@pytest.mark.usefixtures("any_task_size")
def test_file_is_loaded_or_quarantined_atomically_regardless_of_size(
    spark, config, deliver
):
    orders = [f'"L{number}\n",1,1,1' for number in range(60)]
    rejected_files = {
        ("sales_overlapping.csv", "key_violation"): make_sales_csv(*orders[29:]),
        ("sales_return.csv", "malformed"): make_sales_csv(*orders[40:])[:-1] + "\r",
        ("sales_open.csv", "malformed"): make_sales_csv(*orders[40:])
        + '"é'
        + "never closed\r\n" * 30,
        ("_sales_hidden.csv", "unknown_table"): make_sales_csv(*orders),
        ("Returns_1.csv", "unknown_table"): VALID_FILES["Returns_1.csv"],
    }
    deliver(VALID_FILES | {"sales_10:00.csv": make_sales_csv(*orders[:30])})
    deliver(
        {name: content for (name, _), content in rejected_files.items()}, 1_800_000_000
    )
    load = load_new_files(spark, config, OnBadFile.QUARANTINE)
    assert ("sales_10:00.csv", "sales", "loaded", 30) in to_multiset(load.file_report())
    assert stored(spark, config, "sales", "source_file") == Counter(
        {("Sales_2024.csv",): 2, ("sales_10:00.csv",): 30}
    )
    quarantined_files = defaultdict(str)
    for *file_key, _, content in sorted(
        stored(
            spark, config, QUARANTINE, "file_name", "status", "piece_start", "content"
        )
    ):
        quarantined_files[*file_key] += content
    assert quarantined_files == rejected_files


def test_unreadable_files_are_rejected_without_blocking_others(
    spark, config, deliver, tmp_path
):
    deliver(
        VALID_FILES
        | {
            "sales_gone.csv": make_sales_csv("C,1,1,1"),
            "sales_growing.csv": make_sales_csv("D,1,1,1"),
        }
    )
    load = Load.prepare(Warehouse(spark, config), OnBadFile.QUARANTINE)
    (tmp_path / "inbox" / "sales_gone.csv").unlink()
    deliver({"sales_growing.csv": make_sales_csv("D,1,1,1", "E,1,1,1")})
    load.write_rows()
    load.commit()
    rejected_files = Counter(
        [("sales_gone.csv", "unreadable"), ("sales_growing.csv", "unreadable")]
    )
    assert to_multiset(load.refused_files(), "file_name", "status") == rejected_files
    assert stored(spark, config, "sales", "ordernumber") == Counter([("A",), ("B",)])


def test_load_retains_only_file_level_checkpoints_and_dropped_tables_are_reregistered(
    spark, config, deliver
):
    checkpoint_dir = Path(spark.conf.get(CHECKPOINT_SETTING))
    existing_paths = set(checkpoint_dir.iterdir())
    deliver(VALID_FILES)
    load_new_files(spark, config, OnBadFile.QUARANTINE)
    retained_prefixes = {
        path.name.partition("-")[0]
        for path in set(checkpoint_dir.iterdir()) - existing_paths
    }
    assert retained_prefixes - {"lakewright"} == {"files", "verdicts"}

    for table_name in ("sales", LEDGER):
        spark.sql(f"DROP TABLE {config.database}.{table_name}")
        Warehouse(spark, config)
        assert stored(spark, config, table_name)


@pytest.mark.parametrize(
    ("table", "broken"),
    [
        (
            CUSTOMERS,
            {
                "2,,,,2/30/1990,,,,,,,,": ("bad_value", "birthdate"),
                "3": ("too_few_fields", None),
            },
        ),
        (
            PRODUCTS,
            {
                "2,,,,,,,,,,,": ("too_many_fields", None),
                '3,,,"cut\noff': ("open_quote", None),
            },
        ),
        (
            TERRITORIES,
            {
                '2,"a,b",c,d': ("too_many_fields", None),
                ",a,b,c": ("bad_value", "salesterritorykey"),
            },
        ),
    ],
)
def test_malformed_records_are_quarantined_with_raw_text(
    spark, tmp_path, table, broken
):
    content = "\n".join(["header", "1" + "," * (len(table.columns) - 1), *broken])
    files_df = make_df(
        spark,
        FILES_SCHEMA,
        [("a.csv", table.name, parse_timestamp("2025-01-01"), content)],
    )
    assert to_multiset(
        read_records(files_df, table, str(tmp_path)), *table.key
    ) == Counter([(1,)])
    quarantined = to_multiset(
        spark.read.parquet(str(tmp_path)),
        "file_name",
        "record_no",
        "record",
        "reason",
        "column_name",
    )
    assert quarantined == Counter(
        ("a.csv", record_no, record, *broken[record])
        for record_no, record in enumerate(broken, 2)
    )


def test_merge_quarantines_null_key_and_malformed_records(spark, tmp_path):
    content = "header\n1,,Ann,,,,,,,,,,\n,,Bob,,,,,,,,,,\n2,short"
    dimension = CustomerDimension(spark, str(tmp_path))
    dimension.merge_files(
        make_df(
            spark,
            FILES_SCHEMA,
            [("a.csv", "customers", parse_timestamp("2025-01-01"), content)],
        )
    )
    assert to_multiset(dimension.table.read(), "firstname", "merge_action") == Counter(
        [("Ann", "inserted")]
    )
    assert to_multiset(
        spark.read.parquet(dimension.quarantine), "record", "reason"
    ) == Counter([(",,Bob,,,,,,,,,,", "null_key"), ("2,short", "too_few_fields")])


def test_valid_files_are_loaded_exactly_once(spark, config, deliver):
    deliver(VALID_FILES)
    load = load_new_files(spark, config)
    assert to_multiset(load.table_report()) == Counter(
        [(table.name, "committed", 1, 1, 1) for table in SHOP_TABLES[:-1]]
        + [("sales", "committed", 2, 2, 2)]
    )
    assert ("Returns_1.csv", "returns", "unknown_table", 0) in to_multiset(
        load.file_report()
    )
    territories = stored(spark, config, "territories", "region", "country", "continent")
    assert territories == Counter([('"North', 'East"', None)])
    assert stored(spark, config, "customers", "prefix", "gender") == Counter(
        [(None, "F  ")]
    )
    assert stored(
        spark,
        config,
        "products",
        "productname",
        "productdescription",
        "productcolor",
        "productsize",
        "productprice",
    ) == Counter([('Tent, "big"', "two\nlines", "", None, Decimal("-2.35"))])

    deliver(
        {
            "SALES_2024.csv": make_sales_csv("C,1,1,1"),
            "sales_2025.csv": make_sales_csv("D,1,1,1"),
        },
        1_800_000_000,
    )
    for _ in range(2):
        load_new_files(spark, config)
    assert stored(
        spark, config, "sales", "ordernumber", "orderdate", "source_file"
    ) == Counter(
        [
            ("A", date(2025, 1, 2), "Sales_2024.csv"),
            ("B", date(2025, 1, 2), "Sales_2024.csv"),
        ]
        + [("D", date(2025, 1, 2), "sales_2025.csv")]
    )
    ledger = stored(spark, config, LEDGER, "filename", "tablename")
    assert ledger.total() == len(ledger) == 7 and ("sales_none.csv", "sales") in ledger


def test_load_rolls_back_until_bad_files_are_fixed(spark, config, deliver):
    bad_files = {
        "sales_short.csv": make_sales_csv("E,1,1"),
        "sales_null.csv": make_sales_csv(",1,1,1"),
        "sales_twice.csv": make_sales_csv("F,1,1,1", "F,1,1,1"),
        "sales_orphan.csv": make_sales_csv("G,1,2,1"),
    }
    deliver(VALID_FILES | bad_files)
    load = load_new_files(spark, config)
    assert load.rolled_back
    assert to_multiset(load.refused_files(), "file_name", "status") == Counter(
        zip(
            bad_files,
            ["malformed", "key_violation", "key_violation", "missing_reference"],
            strict=True,
        )
    )
    assert ("Sales_2024.csv", "sales", "rolled_back", 0) in to_multiset(
        load.file_report()
    )
    assert not list_parquet_files(config.root)
    malformed_df, key_violations_df, missing_references_df = load.findings().values()
    assert to_multiset(malformed_df, "reason", "record") == Counter(
        [("too_few_fields", "1/2/2025,2024-12-01,E,1,1,1,2")]
    )
    assert to_multiset(key_violations_df, "key_value") == Counter([(None,), ("F",)])
    assert to_multiset(missing_references_df, "column_name", "missing_key") == Counter(
        [("customerkey", "2")]
    )

    deliver({name: make_sales_csv(f"{name},1,1,1") for name in bad_files})
    assert not load_new_files(spark, config).rolled_back
    assert stored(spark, config, "sales").total() == 6


def test_quarantined_files_are_stored_once_and_retried(spark, config, deliver):
    early_sales_csv = make_sales_csv("H,1,2,1")
    deliver(VALID_FILES | {"sales_early.csv": early_sales_csv})
    for _ in range(2):
        load_new_files(spark, config, OnBadFile.QUARANTINE)
    assert stored(
        spark, config, QUARANTINE, "file_name", "status", "content"
    ) == Counter(
        [
            ("sales_early.csv", "missing_reference", early_sales_csv),
            ("Returns_1.csv", "unknown_table", "header\n1\n"),
        ]
    )
    deliver({"customers_2.csv": "header\n2,,,,,,,,,,,,"}, 1_800_000_000)
    load_new_files(spark, config, OnBadFile.QUARANTINE)
    assert stored(spark, config, "sales", "ordernumber") == Counter(
        [("A",), ("B",), ("H",)]
    )


def test_load_interrupted_before_ledger_commit_has_no_effect(spark, config, deliver):
    deliver(VALID_FILES)
    Load.prepare(Warehouse(spark, config), OnBadFile.ROLL_BACK).write_rows()
    assert Warehouse(spark, config).table(SALES.name).isEmpty() and not stored(
        spark, config, "sales"
    )

    # The retry has no sales to write, so its commit must not expose the interrupted load's uncommitted rows.
    deliver(
        {"Sales_2024.csv": make_sales_csv("A"), "sales_none.csv": make_sales_csv("B")}
    )
    load_new_files(spark, config, OnBadFile.QUARANTINE)
    assert stored(spark, config, "products").total() == 1 and not stored(
        spark, config, "sales"
    )


@pytest.mark.parametrize(("seed", "split"), [(1, False), (2, False), (3, True)])
def test_quarantine_policy_matches_sequential_load(
    spark, request, config, tmp_path, seed, split
):
    if split:
        request.getfixturevalue("tiny_tasks")
    data_dir = write_tables(tmp_path, seed)
    files = pq.read_table(
        f"{data_dir}/inbox_files.parquet", filters=[("feed", "=", "shop")]
    )
    contents = {
        str(index): content
        for index, content in enumerate(files["content"].to_pylist())
    }
    write_files(tmp_path / "inbox", contents)
    pq.write_to_dataset(
        files.append_column("stored_name", [list(contents)]),
        tmp_path / "inbox" / MANIFEST,
    )
    Warehouse(spark, config).adopt(
        read_stored_tables(spark, data_dir), read_table(spark, data_dir, "load_ledger")
    )

    report_df = load_new_files(spark, config, OnBadFile.QUARANTINE).file_report()
    assert {
        name: tuple(outcome) for name, *outcome in report_df.collect()
    } == brute_force.load_files_sequentially(data_dir)


def test_cli_loads_configured_warehouse_and_enforces_composite_key(
    spark, database, deliver, tmp_path
):
    settings = {
        "inbox": deliver(
            {"orders_1.csv": "header\n7", "lines_1.csv": "header\n7,1,ab\n7,2,\n"}
        ),
        "root": str(tmp_path / "warehouse"),
        "database": database,
        "tables": [
            {"name": "orders", "format": "plain", "columns": "id int", "key": ["id"]},
            {
                "name": "lines",
                "format": "quoted",
                "columns": "order_id int, line int, code char(3)",
                "key": ["order_id", "line"],
                "references": {"order_id": "orders"},
            },
        ],
    }
    (tmp_path / "warehouse.json").write_text(json.dumps(settings))
    command = ["warehouse-load", "--config", os.fspath(tmp_path / "warehouse.json")]
    assert main(command) == 0
    deliver({"lines_2.csv": "header\n7,3,\n07,2,\n"})
    assert main(command) == 1
    assert to_multiset(
        spark.table(f"{database}.lines"), "order_id", "line", "code"
    ) == Counter([(7, 1, "ab "), (7, 2, None)])


def test_config_rejects_table_listed_before_its_parents():
    with pytest.raises(ValueError, match="must refer to an earlier table"):
        WarehouseConfig("inbox", "root", "shop", SHOP_TABLES[::-1])


def test_config_rejects_non_lowercase_table_name():
    with pytest.raises(ValueError, match="lower-case"):
        replace(SALES, name="Sales")


def test_price_history_continues_across_merges(spark, tmp_path):
    def make_files_df(*prices: tuple[str, str]):
        rows = [
            (
                f"products_{day}.csv",
                "products",
                parse_timestamp(day),
                f"header\n1,,,,,,,,,,{price}",
            )
            for day, price in prices
        ]
        return make_df(spark, FILES_SCHEMA, rows)

    history = PriceHistory(spark, str(tmp_path))
    history.start_from(
        make_df(spark, SHOP_PRODUCTS, [{"productkey": 1, "productprice": Decimal(5)}])
    )
    first_df = make_files_df(("2025-01-01", "5.001"), ("2025-01-02", "6"))
    second_df = make_files_df(("2025-01-03", "6"), ("2025-01-04", ""))
    for batch_df in (first_df, second_df, second_df):
        history.merge_files(batch_df)
    assert to_multiset(
        history.table.read(),
        "version_no",
        "productprice",
        "valid_from",
        "valid_to",
        "is_current",
    ) == Counter(
        [
            (1, 5, None, parse_timestamp("2025-01-02"), False),
            (2, 6, parse_timestamp("2025-01-02"), parse_timestamp("2025-01-04"), False),
            (3, None, parse_timestamp("2025-01-04"), None, True),
        ]
    )
