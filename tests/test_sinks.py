"""Tests for the write semantics and failure handling of folder, catalog table and batch table sinks."""

from collections import Counter
from itertools import groupby
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, when

from lakewright.cli import main
from lakewright.operators.columns import MissingColumnsError
from lakewright.runtime import filesystem
from lakewright.runtime.steps import run_concurrently, run_with_retries
from lakewright.runtime.workspace import (
    CHECKPOINT_SETTING,
    materialize,
    scratch_scope,
    get_checkpoint_folder,
)
from lakewright.schemas import BIGINT, INT, STRING, schema_of
from lakewright.sinks.batches import BatchFolder
from lakewright.sinks.catalog import write_table
from lakewright.sinks.compaction import compact_partitions
from lakewright.sinks.folders import write_folder
from lakewright.sinks.keyed import KeyedTable
from lakewright.sinks.publication import PublishedTable, publish_folder
from tests.support import to_multiset, list_parquet_files, inject_failure, make_df

SCHEMA = schema_of(id=INT, region=STRING)
FIRST_BATCH = [(1, "ca"), (2, "us")]
SECOND_BATCH = [(3, "us"), (4, "gb")]


@pytest.fixture
def rows(spark):
    return lambda values: make_df(spark, SCHEMA, values)


@pytest.mark.parametrize(
    ("mode", "expected"),
    [
        ("append", FIRST_BATCH + SECOND_BATCH),
        ("overwrite", SECOND_BATCH),
        ("overwrite_partitions", [(1, "ca"), *SECOND_BATCH]),
    ],
)
def test_write_modes(spark, database, rows, mode, expected):
    for batch in (FIRST_BATCH, SECOND_BATCH):
        write_table(rows(batch), f"{database}.t", mode, partition_by=["region"])
    assert to_multiset(spark.table(f"{database}.t")) == Counter(expected)


def test_write_table_rejects_invalid_mode_or_partitioning(database, rows):
    with pytest.raises(ValueError, match="unknown write mode"):
        write_table(rows(FIRST_BATCH), f"{database}.t", "merge")
    with pytest.raises(ValueError, match="needs a partitioned table"):
        write_table(rows(FIRST_BATCH), f"{database}.t", "overwrite_partitions")
    write_table(rows(FIRST_BATCH), f"{database}.t", "append")
    with pytest.raises(ValueError, match="partitioned by"):
        write_table(
            rows(FIRST_BATCH),
            f"{database}.t",
            "overwrite_partitions",
            partition_by=["region"],
        )


def test_single_file_is_written_only_on_request(spark, tmp_path):
    df = spark.range(100, numPartitions=4)
    write_folder(df, str(tmp_path / "many"), "overwrite")
    write_folder(df, str(tmp_path / "one"), "overwrite", files=1)
    assert (
        len(list_parquet_files(tmp_path / "many")),
        len(list_parquet_files(tmp_path / "one")),
    ) == (4, 1)


def test_failed_or_interrupted_publish_leaves_table_unchanged(spark, database, rows):
    table = PublishedTable(spark, f"{database}.t")
    table.publish(rows(FIRST_BATCH))
    with pytest.raises(PySparkException):
        table.publish(inject_failure(rows(SECOND_BATCH)))
    table.stage(rows(SECOND_BATCH).select("id"))
    assert to_multiset(spark.table(table.name)) == Counter(FIRST_BATCH)
    table.publish(rows(SECOND_BATCH))
    assert to_multiset(spark.table(table.name)) == Counter(SECOND_BATCH)
    assert [(version, to_multiset(df)) for version, df in table.stored()] == [
        (1, Counter(FIRST_BATCH)),
        (2, Counter(SECOND_BATCH)),
    ]


def test_schema_change_is_atomic_for_readers(spark, database, rows, monkeypatch):
    table = PublishedTable(spark, f"{database}.t", keep=1)
    snapshots = []
    original_sql = spark.sql
    table.publish(rows(FIRST_BATCH))

    def run_sql_and_snapshot(*args, **kwargs):
        result_df = original_sql(*args, **kwargs)
        snapshots.append(to_multiset(spark.table(table.name)))
        return result_df

    monkeypatch.setattr(spark, "sql", run_sql_and_snapshot)
    table.publish(rows(SECOND_BATCH).select("region"))
    assert [snapshot for snapshot, _ in groupby(snapshots)] == [
        Counter(FIRST_BATCH),
        Counter([("us",), ("gb",)]),
    ]
    assert [version for version, _ in table.stored()] == [table.current()] == [2]


def test_expired_versions_from_previous_run_are_reported_but_not_deleted(
    spark, database, rows, monkeypatch, tmp_path
):
    rows(FIRST_BATCH).write.parquet(str(tmp_path / "rows"))
    write_table(rows(SECOND_BATCH), f"{database}.t", "append")
    command = [
        "publish",
        f"--folder={tmp_path}",
        f"--table={database}.t",
        "--schema=id bigint",
        "--keep=1",
    ]
    assert main(command) == 0
    monkeypatch.setattr(filesystem, "_own_folders", set())
    assert main(command) == 0
    (expired_folder,) = PublishedTable(spark, f"{database}.t").expired_folders()
    assert list_parquet_files(expired_folder) and to_multiset(
        spark.table(f"{database}.t")
    ) == Counter([(1,), (2,)])
    assert to_multiset(spark.table(f"{database}.t_v0")) == Counter(SECOND_BATCH)


def test_publish_reads_only_parquet_files_and_requires_at_least_one(
    spark, database, rows, tmp_path
):
    table_name = f"{database}.t"
    target_schema = schema_of(region=STRING, id=BIGINT)
    rows(FIRST_BATCH).write.parquet(str(tmp_path / "full" / "deeper"))
    for folder in ("full", "other"):
        (tmp_path / folder).mkdir(exist_ok=True)
        (tmp_path / folder / "notes.PARQUET").write_text("not a data file")

    assert publish_folder(spark, str(tmp_path / "full"), table_name, target_schema)
    assert not publish_folder(spark, str(tmp_path / "other"), table_name, target_schema)
    assert not publish_folder(
        spark, str(tmp_path / "absent"), table_name, target_schema
    )
    with pytest.raises(MissingColumnsError):
        publish_folder(
            spark, str(tmp_path / "full"), table_name, schema_of(seats=BIGINT)
        )
    assert spark.table(table_name).dtypes == [("region", "string"), ("id", "bigint")]
    assert to_multiset(spark.table(table_name)) == Counter([("ca", 1), ("us", 2)])


def test_batch_is_read_once_and_only_when_committed(spark, rows, tmp_path):
    folder = BatchFolder(spark, str(tmp_path), SCHEMA)
    assert folder.read().isEmpty() and folder.latest() is None
    for batch_id, batch in ((0, SECOND_BATCH), (0, FIRST_BATCH), (1, SECOND_BATCH)):
        folder.write(batch_id, rows(batch))
    (tmp_path / "batch_no=1" / "_SUCCESS").unlink()
    assert folder.numbers() == [0] and folder.latest() == 0 and folder.was_started(1)
    assert to_multiset(folder.read()) == Counter(FIRST_BATCH)


@pytest.mark.parametrize("snapshot_every", [2, 16])
def test_upsert_replaces_all_rows_with_matching_keys(
    spark, rows, tmp_path, snapshot_every
):
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["region"], snapshot_every)
    for batch in (
        [(1, "ca"), (2, "us"), (3, "us"), (4, None)],
        [(5, "us"), (6, None)],
        [],
        [(7, "us"), (8, "us")],
    ):
        table.upsert(rows(batch))
    expected = Counter([(1, "ca"), (6, None), (7, "us"), (8, "us")])
    assert to_multiset(table.read()) == expected

    table.upsert(rows([(9, "ca")]), number=3)
    with pytest.raises(PySparkException):
        table.upsert(inject_failure(rows([(9, "ca")])))
    assert to_multiset(table.read()) == expected


def test_only_latest_snapshots_are_retained(spark, rows, tmp_path):
    table = KeyedTable(
        spark, str(tmp_path), SCHEMA, ["region"], snapshot_every=1, keep_snapshots=2
    )
    for batch_id in range(4):
        table.upsert(rows([(batch_id, "ca")]))
    assert sorted(folder.name for folder in tmp_path.glob("*/*")) == [
        "batch_no=2",
        "batch_no=3",
    ]
    assert to_multiset(table.read()) == Counter([(3, "ca")])


def test_scratch_scope_cleans_up_all_but_retained_results(spark, rows):
    with scratch_scope(spark) as retain:
        (temp_df,) = run_concurrently(
            spark, [lambda: materialize(rows(FIRST_BATCH), "passing")]
        )
        retained_df = retain(temp_df, "kept")
    assert not any(filesystem.exists(spark, file) for file in temp_df.inputFiles())
    assert to_multiset(retained_df) == Counter(FIRST_BATCH)


def test_compaction_preserves_rows_and_minimizes_file_count(spark, tmp_path):
    region = when(col("id") < 47, "us").when(col("id") < 50, "ca")
    df = spark.range(60, numPartitions=6).select(
        (col("id") % 9).cast("int").alias("id"), region.alias("region")
    )
    for _ in range(2):
        write_folder(df, str(tmp_path), "append", partition_by=["region"])

    compact_partitions(spark, str(tmp_path), SCHEMA, ["region"], 20)
    assert to_multiset(spark.read.schema(SCHEMA).parquet(str(tmp_path))) == to_multiset(
        df.union(df)
    )
    file_row_counts = {
        folder.name: sorted(
            pq.read_metadata(file).num_rows for file in list_parquet_files(folder)
        )
        for folder in tmp_path.glob("region=*")
    }
    assert file_row_counts == {
        "region=us": [14, 20, 20, 20, 20],
        "region=ca": [6],
        "region=__HIVE_DEFAULT_PARTITION__": [20],
    }

    compacted_files = list_parquet_files(tmp_path)
    compact_partitions(spark, str(tmp_path), SCHEMA, ["region"], 20)
    assert list_parquet_files(tmp_path) == compacted_files


def test_materialize_writes_to_checkpoint_folder(spark, rows):
    checkpoint_folder = Path(spark.conf.get(CHECKPOINT_SETTING))
    files = materialize(rows(FIRST_BATCH), "example").inputFiles()
    assert files and all(file.startswith(checkpoint_folder.as_uri()) for file in files)


def test_cluster_requires_configured_checkpoint_folder():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        get_checkpoint_folder(cluster_session)


def test_steps_are_retried_and_final_failure_propagates(spark):
    outcomes = [OSError("first"), OSError("second"), "done"]

    def run_flaky_step() -> str:
        if isinstance(outcome := outcomes.pop(0), Exception):
            raise outcome
        return outcome

    with pytest.raises(OSError, match="second"):
        run_concurrently(
            spark,
            [
                lambda: run_with_retries(
                    "step", run_flaky_step, retries=1, delay_seconds=0
                ),
                lambda: None,
            ],
        )
    assert (
        run_with_retries("step", run_flaky_step, retries=1, delay_seconds=0) == "done"
    )
