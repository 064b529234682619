"""Tests for general CLI behaviour. Job-specific commands are covered by each job's tests."""

import pytest
from pyspark.errors import AnalysisException

from lakewright.cli import main, queries
from lakewright.plans.warehouse.sql import LEDGER_FINDINGS
from tests.support import assert_matches_sql


def test_query_writes_result_and_fails_if_output_exists(spark, awkward, tmp_path):
    options = [f"--data-dir={awkward}", f"--output={tmp_path / 'result'}"]
    assert main(["query", "ledger_audit", *options]) == 0
    with pytest.raises(AnalysisException, match="already exists"):
        main(["query", "inbox_file_routing", *options])
    assert_matches_sql(
        spark.read.parquet(str(tmp_path / "result")), awkward, LEDGER_FINDINGS
    )


def test_help_lists_every_query_with_its_docstring(capsys):
    with pytest.raises(SystemExit):
        main(["query", "--help"])
    help_text = capsys.readouterr().out
    assert all(
        f"{name}\n    {query.__doc__}" in help_text for name, query in queries().items()
    )
