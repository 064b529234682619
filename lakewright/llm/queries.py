"""Queries that run each corpus operator with production settings on a directory of ``<name>.parquet`` tables.

The tables are ``documents`` (doc_id, text, lang, source, n_chars), ``pages`` (page_id, url, html) and
``embeddings`` (vec_id, embedding). Vocabularies are loaded from the directory set by ``TOKENIZER_DIR``.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrays_overlap,
    coalesce,
    col,
    concat,
    concat_ws,
    crc32,
    length,
    lit,
    sha2,
    size,
    transform,
)

from lakewright.llm import mixing, pii, token_files, url_filter, warc
from lakewright.llm.encoder import resolve_tokenizer_path
from lakewright.llm.jaccard import jaccard_components
from lakewright.llm.packing import pack_documents
from lakewright.llm.quality import with_quality_metrics
from lakewright.llm.token_counts import with_token_counts
from lakewright.llm.top_k import quantize, top_k_search
from lakewright.runtime.sizes import repartition_small_scan
from lakewright.runtime.workspace import create_scratch_folder

COUNTING_VOCABULARY = "byte_bpe_50k.json"
TOKEN_LIMIT = 512
TRAINING_VOCABULARY = "word_bpe_49k.json"
END_ID = 2
SEQUENCE_TOKENS = 4096
MIXING_EXPONENT = 0.5
BASE_PII_TYPES = ("email", "ip", "card", "phone")
BASE_RULES = ("words", "repeated_word_share")
URL_RULES = (
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
)
VECTOR_SCALE, QUERY_EVERY, NEIGHBOURS = 64, 20, 20

_MIN_SPLIT_BYTES = 4 << 20


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, which can be a file or a directory."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ``documents``, repartitioning across all cores if the table is too small for one input split per core."""
    return repartition_small_scan(
        read_corpus_table(spark, data_dir, "documents"), _MIN_SPLIT_BYTES
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds the token limit."""
    counts_df = with_token_counts(
        read_documents(spark, data_dir), resolve_tokenizer_path(COUNTING_VOCABULARY)
    )
    return counts_df.select(
        "doc_id",
        "n_bytes",
        "n_tokens",
        (col("n_tokens") > TOKEN_LIMIT).alias("over_limit"),
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document chunk's position in the training sequences, with a checksum of its token ids."""
    return piece_layout(read_corpus_table(spark, data_dir, "documents"))


def piece_layout(docs: DataFrame) -> DataFrame:
    """Pack ``docs`` into training sequences and replace each chunk's token ids with their checksum."""
    chunks = pack_documents(
        docs,
        resolve_tokenizer_path(TRAINING_VOCABULARY),
        end_id=END_ID,
        window=SEQUENCE_TOKENS,
    )
    checksum = crc32("ids").alias("ids_crc32")
    return chunks.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "row_id",
    )


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to a WARC archive with deduplicated payloads, then read it back and return record metadata."""
    folder = create_scratch_folder(spark, "archive")
    warc.write_archive(read_corpus_table(spark, data_dir, "pages"), folder)
    return warc.read_archive(spark, folder).select(
        "page_id",
        coalesce(length("payload"), "payload_bytes").alias("payload_bytes"),
        coalesce(sha2("payload", 256), "payload_digest").alias("payload_digest"),
        "record_type",
        "refers_to",
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts and a digest for the four base PII types."""

    def filter_spans_by_kind(kind: str) -> Column:
        return F.filter("spans", lambda span: span.kind == kind)

    def format_spans(kinds: Sequence[str]) -> Column:
        spans = concat(*map(filter_spans_by_kind, kinds))
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    return pii.with_pii_spans(read_documents(spark, data_dir)).select(
        "doc_id",
        *[
            size(filter_spans_by_kind(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in BASE_PII_TYPES
        ],
        sha2(format_spans(BASE_PII_TYPES), 256).alias("base_sha256"),
        format_spans([recognizer.kind for recognizer in pii.RECOGNIZERS]).alias(
            "spans"
        ),
    )


def token_file_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all token ids to Huffman-coded files, then decode them and return a summary of each document."""
    folder = create_scratch_folder(spark, "tokens")
    docs = read_documents(spark, data_dir)
    token_files.write_token_files(
        docs, resolve_tokenizer_path(TRAINING_VOCABULARY), folder, end_id=END_ID
    )
    decoded = token_files.read_token_files(spark, folder)
    return decoded.select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a shuffled epoch where each source's share of the text is proportional to the square root of its size."""
    return mixing.mix_sources(
        read_corpus_table(spark, data_dir, "documents"),
        mixing.tempered_weights(MIXING_EXPONENT),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's main counts, whether it passes the quality rules, and which rules it fails."""
    base_failed = arrays_overlap("failed_rules", lit(list(BASE_RULES))).alias(
        "base_failed"
    )
    count_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    metrics_df = with_quality_metrics(read_documents(spark, data_dir))
    failed_rules = array_join("failed_rules", ",").alias("failed_rules")
    return metrics_df.select(
        "doc_id", *count_columns, base_failed, "kept", failed_rules
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page's URL as allowed or blocked, and report the matching rule."""
    return url_filter.classify_urls(
        read_corpus_table(spark, data_dir, "pages"),
        url_filter.create_rule_table(spark, URL_RULES),
    )


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate cluster, using Jaccard similarity >= 0.8 on five-word shingles."""
    return jaccard_components(read_documents(spark, data_dir))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 neighbours of every 20th embedding by integer inner product, excluding self-matches."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    vectors = embeddings.select(
        "vec_id", quantize(col("embedding"), VECTOR_SCALE).alias("vector")
    )
    return top_k_search(
        vectors.where(col("vec_id") % QUERY_EVERY == 0), vectors, NEIGHBOURS
    )
