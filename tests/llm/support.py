"""Test helpers for small corpora with edge-case rows. All texts are synthetic."""

import random
import struct
from functools import cache

import duckdb
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from lakewright.llm.encoder import resolve_tokenizer_path
from tests.support import make_df

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
_COMMON_WORDS = "the of and to in is that with".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n",
    "one",
    "It's  5 o'clock,\r\nisn't it?  ",
    "<|endoftext|>a  <|endoftext|> <|startoftext|>\n",
    "ΟΔΟΣ İstanbul straße e\u0301 \u0301x 𝔘𝔫𝔦 😀😀 漢字、かな。",
    "no\u00a0 break\u2003 wide\u3000\nnext\x85 line\x1c end\x0b\x0c\x00",
]


def generate_prose(seed: int, num_words: int) -> str:
    """Generate synthetic sentences that pass the quality filters."""
    rng = random.Random(seed)

    def generate_word(index: int) -> str:
        random_word = "".join(rng.choices("bdefgiklmnoprstu", k=rng.randint(4, 9)))
        return (rng.choice(_COMMON_WORDS) if index % 3 == 0 else random_word) + (
            ".\n" if index % 17 == 16 else " "
        )

    return "".join(map(generate_word, range(num_words))).rstrip()


def documents(spark: SparkSession, rows, *extra_columns: str) -> DataFrame:
    """Build a documents DataFrame from (doc_id, text) or (doc_id, text, source) tuples, adding ``extra_columns``."""
    records = [
        dict(zip(("doc_id", "text", "source"), row, strict=False)) for row in rows
    ]
    return with_extra_columns(make_df(spark, DOCUMENTS_SCHEMA, records), *extra_columns)


def with_extra_columns(df: DataFrame, *names: str) -> DataFrame:
    return df.select("*", *[lit("extra").alias(name) for name in names])


def reference_token_ids(vocabulary: str, text: str | None) -> list[int]:
    """Return the token IDs from encoding the whole text in a single tokenizer call."""
    return _tokenizer(vocabulary).encode(text or "", add_special_tokens=False).ids


def unpack_ids(packed_ids: bytes) -> list[int]:
    return [token_id for (token_id,) in struct.iter_unpack("<I", packed_ids)]


def run_corpus_sql(data_dir: str, sql: str) -> list[tuple]:
    with duckdb.connect() as conn:
        for name in ("documents", "pages", "embeddings", "labels"):
            conn.execute(
                f"CREATE VIEW {name} AS FROM read_parquet('{data_dir}/{name}.parquet')"
            )
        return conn.sql(sql).fetchall()


def uses_python_workers(df: DataFrame) -> bool:
    plan = df._jdf.queryExecution().executedPlan().toString()
    return any(
        marker in plan for marker in ("Python", "Pandas", "InArrow", "ExistingRDD")
    )


@cache
def _tokenizer(vocabulary: str) -> Tokenizer:
    return Tokenizer.from_file(resolve_tokenizer_path(vocabulary))
