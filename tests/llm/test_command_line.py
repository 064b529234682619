"""Tests for running corpus queries from the command line."""

from lakewright.llm import queries
from lakewright.llm.__main__ import main
from tests.support import to_multiset


def test_cli_writes_full_query_result(spark, sample, tmp_path):
    main(["token_counts", f"--data-dir={sample}", f"--output={tmp_path / 'counts'}"])
    assert to_multiset(spark.read.parquet(str(tmp_path / "counts"))) == to_multiset(
        queries.token_counts(spark, sample)
    )
