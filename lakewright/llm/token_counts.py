"""Per-document token counts."""

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, lit, octet_length

from lakewright.llm.encoder import load_encoder
from lakewright.llm.piece_counter import load_piece_counter
from lakewright.runtime.tasks import ship_library


def with_token_counts(
    docs: DataFrame, tokenizer_path: str, *, text_column: str = "text"
) -> DataFrame:
    """Add ``n_bytes`` (UTF-8) and ``n_tokens`` columns for each full text, without a shuffle.

    An Arrow UDF tokenizes batches of equal byte size, splits long texts at boundaries that preserve tokenization,
    and returns only the counts to Spark. Paths ending in ``.model`` are loaded with ``sentencepiece`` and all others
    with ``tokenizers``. Special token strings in a text follow that library's default handling.

    Both counts are 0 for null or empty texts. All rows are kept, including duplicates; empty input gives an empty result.
    Other columns pass through, including nulls, and existing ``n_bytes`` or ``n_tokens`` columns are replaced.
    """
    ship_library(docs.sparkSession)
    load_tokenizer = (
        load_piece_counter if tokenizer_path.endswith(".model") else load_encoder
    )

    @arrow_udf("bigint")
    def count_tokens(texts: pa.Array) -> pa.Array:
        return pa.array(load_tokenizer(tokenizer_path).lengths(texts))

    text = coalesce(text_column, lit(""))
    return docs.withColumns(
        {"n_bytes": octet_length(text).cast("bigint"), "n_tokens": count_tokens(text)}
    )
