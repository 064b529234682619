"""Incremental warehouse load: find files not in the ledger, validate them, append their rows and update the ledger."""

import logging
from dataclasses import dataclass
from enum import StrEnum
from functools import cached_property
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    current_timestamp,
    isnotnull,
    isnull,
    lit,
    lower,
    try_element_at,
    when,
)

from lakewright.functions.numbers import zero_if_null
from lakewright.functions.times import to_utc_ntz
from lakewright.operators.columns import union_all
from lakewright.plans.warehouse.checks import FAULTS, LoadValidator
from lakewright.plans.warehouse.config import WarehouseConfig
from lakewright.plans.warehouse.routing import (
    UNKNOWN_TABLE,
    is_routed_to,
    find_unloaded_files,
)
from lakewright.plans.warehouse.store import LEDGER, QUARANTINE, Warehouse
from lakewright.runtime.workspace import release, scratch_scope
from lakewright.sources.files import ChosenFiles, list_files
from lakewright.sources.strict_csv import (
    get_malformed_records,
    parse_selected_files,
    get_well_formed_records,
)

LOADED = "loaded"
COMMITTED = "committed"
ROLLED_BACK = "rolled_back"

log = logging.getLogger(__name__)


class OnBadFile(StrEnum):
    """How a load handles a file that is malformed or violates a primary or foreign key constraint."""

    ROLL_BACK = "roll_back"
    QUARANTINE = "quarantine"


def load_new_files(
    spark: SparkSession, config: WarehouseConfig, on_bad_file: str = OnBadFile.ROLL_BACK
) -> "Load":
    """Run one load. It depends only on persisted state, so calling it again restarts an interrupted load.

    With ``roll_back``, a single bad file aborts the whole load. With ``quarantine``, bad files are quarantined
    in full and the rest are loaded. Rejected files are not recorded in the ledger, so the next load retries them.
    """
    load = Load.prepare(Warehouse(spark, config), OnBadFile(on_bad_file))
    try:
        if load.tables_to_write:
            load.write_rows()
            load.commit()
            log.info(
                "committed a load into %s", ", ".join(sorted(load.tables_to_write))
            )
        elif load.rolled_back:
            log.warning("loaded nothing, because %s holds a bad file", config.inbox)
        else:
            log.info("found nothing to load in %s", config.inbox)
    finally:
        load.release()
    return load


class _ValidationResults(NamedTuple):
    """Each new file's ``status`` and ``set_aside`` (quarantine) flag, plus the rejected file count and target tables."""

    files: DataFrame
    faulty_files: int
    target_tables: frozenset[str]


@dataclass
class Load:
    """A single load of ``new_files`` on top of the ``stored`` rows. The files are read and validated lazily."""

    warehouse: Warehouse
    on_bad_file: OnBadFile
    new_files: ChosenFiles
    stored: dict[str, DataFrame]
    _checks: LoadValidator | None = None

    @classmethod
    def prepare(cls, warehouse: Warehouse, on_bad_file: OnBadFile) -> "Load":
        """Discover the new files without modifying the warehouse."""
        inbox = list_files(warehouse.spark, warehouse.config.inbox)
        tables = warehouse.config.tables
        new_files = ChosenFiles(
            find_unloaded_files(inbox, warehouse.table(LEDGER)),
            to_read=is_routed_to(tables),
            tolerated=True,
        )
        return cls(
            warehouse,
            on_bad_file,
            new_files,
            {table.name: warehouse.table(table.name) for table in tables},
        )

    @property
    def checks(self) -> LoadValidator:
        """The validator for the new files' records, created on first access."""
        if self._checks is None:
            tables = self.warehouse.config.tables
            text_if_malformed = when(isnotnull("reason"), col("record"))
            parsed = parse_selected_files(self.new_files, tables).withColumn(
                "record", text_if_malformed
            )
            self._checks = LoadValidator(parsed, tables, self.stored)
        return self._checks

    def release(self) -> None:
        """Free the records' scratch space. Reports need only one row per file; :meth:`findings` re-reads the records."""
        if self._checks is not None:
            release(self._checks.parsed)
            self._checks = None

    @cached_property
    def rolled_back(self) -> bool:
        """Whether a bad file aborts the whole load. A record-level fault short-circuits the constraint checks."""
        return self.on_bad_file == OnBadFile.ROLL_BACK and (
            self.checks.flawed_records > 0 or self.faulty_files > 0
        )

    @property
    def faulty_files(self) -> int:
        """The number of rejected files; see :meth:`refused_files`."""
        return self._verdicts.faulty_files

    @property
    def tables_to_write(self) -> frozenset[str]:
        """The target tables of the valid files, plus the quarantine table if any file needs to be quarantined."""
        return frozenset() if self.rolled_back else self._verdicts.target_tables

    def write_rows(self) -> None:
        """Write the valid files' rows and the quarantined files. They become visible only after :meth:`commit`."""
        records = self._accepted_records().withColumnRenamed("file_name", "source_file")
        rows_by_table = {
            table.name: get_well_formed_records(records, table, "source_file")
            for table in self.warehouse.config.tables
            if table.name in self.tables_to_write
        }
        if QUARANTINE in self.tables_to_write:
            rows_by_table[QUARANTINE] = self.new_files.narrowed(
                self._verdicts.files.where("set_aside")
            ).lines()
        self.warehouse.write_rows(rows_by_table)

    def commit(self) -> None:
        """Record the valid files in the ledger."""
        self.warehouse.commit(
            build_ledger_entries(self._verdicts.files.where(col("status") == LOADED))
        )

    def file_report(self) -> DataFrame:
        """Return one row per new file with its ``table_name``, ``status`` and ``rows_loaded``."""
        report = self._verdicts.files.select(
            "file_name", "table_name", "status", self._rows_loaded()
        )
        return (
            report.replace(LOADED, ROLLED_BACK, "status")
            if self.rolled_back
            else report
        )

    def refused_files(self) -> DataFrame:
        """Return the files that failed validation: ``file_name``, ``table_name`` and the reason as ``status``."""
        return self._verdicts.files.where(col("status").isin(*FAULTS)).select(
            "file_name", "table_name", "status"
        )

    def findings(self) -> dict[str, DataFrame]:
        """Return the record-level and key-level validation errors in the new files, by error type."""
        return {
            "malformed records": get_malformed_records(self.checks.parsed),
            "null or repeated keys": self.checks.primary_key_violations(),
            "missing references": self.checks.foreign_key_violations(),
        }

    def table_report(self) -> DataFrame:
        """Return one row per table with the load's ``status``, ``files_taken``, ``rows_added`` and ``rows_after``."""
        tables = self.warehouse.config.tables
        stored_rows = [
            self.warehouse.table(table.name).select(lit(table.name).alias("table_name"))
            for table in tables
        ]
        report_parts = [
            self.warehouse.spark.tvf.explode(
                lit([table.name for table in tables])
            ).toDF("table_name"),
            self.new_files.listing.where(self.new_files.to_read).select(
                "table_name", lit(1).alias("files_taken")
            ),
            union_all(stored_rows).selectExpr(
                "table_name", "1 AS rows_after", "0 AS rows_added"
            ),
        ]
        if not self.rolled_back:
            routed_files = self._verdicts.files.where(self.new_files.to_read)
            report_parts.append(
                routed_files.select(
                    "table_name", self._rows_loaded().alias("rows_added")
                )
            )
        status = lit(ROLLED_BACK if self.rolled_back else COMMITTED).alias("status")
        totals = [
            zero_if_null(F.sum(metric)).alias(metric)
            for metric in ("files_taken", "rows_added", "rows_after")
        ]
        return (
            union_all(report_parts, fill_missing=True)
            .groupBy("table_name")
            .agg(status, *totals)
        )

    @cached_property
    def _verdicts(self) -> _ValidationResults:
        status = col("status")
        observation = Observation()
        target_table = when(status == LOADED, col("table_name")).when(
            col("set_aside"), QUARANTINE
        )
        metric_exprs = count_if(status.isin(*FAULTS)).alias("faulty"), collect_set(
            target_table
        ).alias("targets")
        validator = self.checks
        with scratch_scope(self.warehouse.spark) as materialize_result:
            if self.on_bad_file == OnBadFile.ROLL_BACK:
                files = self._with_status(validator.faults_of_whole_load()).withColumn(
                    "set_aside", lit(False)
                )
            else:
                files = self._with_set_aside(
                    self._with_status(validator.faults_file_by_file())
                )
            files = materialize_result(
                files.observe(observation, *metric_exprs), "verdicts"
            )
        return _ValidationResults(
            files, observation.get["faulty"], frozenset(observation.get["targets"])
        )

    def _rows_loaded(self) -> Column:
        is_loaded = (col("status") == LOADED) & (not self.rolled_back)
        return zero_if_null(when(is_loaded, col("records"))).alias("rows_loaded")

    def _with_status(self, faults: DataFrame) -> DataFrame:
        """Return the new files with a ``records`` count and ``status``: highest-priority fault, loaded or unknown table."""
        fault_order = lit(list(FAULTS))
        first_fault = try_element_at(
            fault_order, F.min(array_position(fault_order, col("fault"))).cast("int")
        )
        check_results = union_all(
            [self.checks.faults_of_records().withColumn("record", lit(1)), faults],
            fill_missing=True,
        )
        per_file = check_results.groupBy("file_name").agg(
            first_fault.alias("fault"), count("record").alias("records")
        )
        status = when(self.new_files.to_read, coalesce("fault", lit(LOADED))).otherwise(
            UNKNOWN_TABLE
        )
        return (
            self.new_files.listing.join(per_file, "file_name", "left")
            .withColumn("status", status)
            .drop("fault")
        )

    def _with_set_aside(self, files: DataFrame) -> DataFrame:
        """Flag files that won't be loaded for quarantine (``set_aside``), unless already quarantined for the same reason."""
        join_keys = ["file_name", "arrived_at", "status"]
        already_quarantined = self.warehouse.table(QUARANTINE).select(
            *join_keys, lit(True).alias("kept")
        )
        should_quarantine = (col("status") != LOADED) & isnull("kept")
        return (
            files.join(already_quarantined, join_keys, "left")
            .withColumn("set_aside", should_quarantine)
            .drop("kept")
        )

    def _accepted_records(self) -> DataFrame:
        records = self.checks.parsed
        if self.rolled_back:
            return records.limit(0)
        return (
            records.join(self.refused_files(), "file_name", "left_anti")
            if self.faulty_files
            else records
        )


def build_ledger_entries(files: DataFrame) -> DataFrame:
    """Build the ledger rows for newly loaded files."""
    return files.select(
        lower("file_name").alias("filename"),
        col("table_name").alias("tablename"),
        to_utc_ntz(current_timestamp()).alias("timeloaded"),
    )
