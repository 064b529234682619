"""Explode file contents into records, numbered from 1 after the header."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    floor,
    isnotnull,
    lit,
    posexplode,
    posexplode_outer,
    when,
)

from lakewright.session import get_shuffle_partitions

RECORDS_PER_CHUNK = 4096
_MAX_SLICE_LENGTH = 2**31 - 2


def explode_file_records(
    files: DataFrame, records: Column, *, keep_empty_files: bool = False
) -> DataFrame:
    """Explode each file's ``content`` into one row per ``record``, with its ``record_no``.

    ``records`` is an expression that splits the content into an array. With ``keep_empty_files``, a file without
    records produces one row with a null record.
    """
    explode = posexplode_outer if keep_empty_files else posexplode
    file_cols = [name for name in files.columns if name != "content"]
    exploded = files.select(
        *file_cols,
        explode(F.slice(records, 2, _MAX_SLICE_LENGTH)).alias("record_no", "record")
    )
    return exploded.withColumn("record_no", col("record_no").cast("bigint") + 1)


def explode_split_records(splits: DataFrame, records: Column) -> DataFrame:
    """Like :func:`explode_file_records`, but for record-aligned file splits with a ``records_before`` offset.

    An unreadable split produces one row with a null record and record number.
    """
    file_cols = [
        name
        for name in splits.columns
        if name not in ("piece_start", "records_before", "content")
    ]
    exploded = splits.select(
        "*", posexplode(coalesce(records, array(lit(None)))).alias("position", "record")
    )
    record_no = when(isnotnull("record"), col("records_before") + col("position"))
    return exploded.where(~record_no.eqNullSafe(0)).select(
        *file_cols, record_no.alias("record_no"), "record"
    )


def repartition_records(records: DataFrame) -> DataFrame:
    """Repartition records by file and chunk to balance field parsing across tasks, even if file sizes are skewed."""
    chunk_id = floor(col("record_no") / RECORDS_PER_CHUNK)
    return records.repartition(
        get_shuffle_partitions(records.sparkSession), "file_name", chunk_id
    )
