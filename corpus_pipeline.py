"""Pipeline that turns raw documents into packed training sequences.

Each stage takes (spark, docs, sf_dir) and processes the full output of the previous stage. All but the last preserve
their input columns. Handling of nulls, empty and very long texts, duplicate rows and empty tables is defined by each
stage's operator, and extra columns pass through regardless of their names.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length, struct

from lakewright.llm import queries
from lakewright.llm.jaccard import drop_near_duplicates
from lakewright.llm.mixing import mix_sources, tempered_weights
from lakewright.llm.pii import mask_pii
from lakewright.llm.quality import with_quality_metrics
from lakewright.runtime.workspace import materialize, scratch_scope


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out documents that fail a quality rule, including all null and empty ones."""
    return (
        with_quality_metrics(_wrap_documents(docs, "text", "lang"))
        .where("kept")
        .select("document.*")
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping the smallest id in each group of exact and near duplicates."""
    return drop_near_duplicates(docs)


def mask_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholders such as ``[EMAIL]``, and recompute ``n_chars`` from the masked text."""
    return mask_pii(docs).withColumn("n_chars", length("text").cast("bigint"))


def mix_to_target_weights(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Sample one shuffled epoch with the sources at their target weights. Copies of a document keep its id."""
    mixed_df = mix_sources(
        _wrap_documents(docs, "doc_id", "source", "text"),
        tempered_weights(queries.MIXING_EXPONENT),
    )
    return mixed_df.select("document.*")


def pack_into_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack every token of every row into training sequences. ``row_id`` distinguishes copies of a document."""
    return queries.piece_layout(docs)


STAGES = [
    ("quality_rules", keep_good_documents),
    ("near_duplicates", keep_one_of_each_group),
    ("personal_data", mask_texts),
    ("source_mixing", mix_to_target_weights),
    ("packing", pack_into_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output as Parquet for the next to read."""
    docs = queries.read_documents(spark, sf_dir)
    *upstream_stages, (last_name, last_stage) = STAGES
    with scratch_scope(spark) as persist_result:
        for name, stage in upstream_stages:
            docs = materialize(stage(spark, docs, sf_dir), name)
        return persist_result(last_stage(spark, docs, sf_dir), last_name)


def _wrap_documents(docs: DataFrame, *input_columns: str) -> DataFrame:
    """Select an operator's input columns, plus the full row as a ``document`` struct to avoid name collisions."""
    return docs.select(*input_columns, struct("*").alias("document"))
