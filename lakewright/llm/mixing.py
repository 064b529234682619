"""Mix the sources of a corpus to target weights using Poisson resampling."""

import operator
from collections.abc import Mapping, Sequence
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_prepend,
    coalesce,
    col,
    element_at,
    explode,
    floor,
    greatest,
    least,
    lit,
    octet_length,
    sequence,
    shiftrightunsigned,
    sqrt,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from lakewright.llm.expressions import unique_column_name, let, prefix_scan
from lakewright.operators.skew import salted_join
from lakewright.runtime.workspace import materialize, materialize_and_measure
from lakewright.session import get_shuffle_partitions

_BYTES_PER_TASK = 128 << 20
# Above this many copies, a document's replication is split across multiple tasks.
_COPIES_PER_TASK = 64
# Counts more than this many standard deviations from the mean are too unlikely for a 53-bit uniform sample.
_TAIL_STDDEVS = 10


def fixed_weights(weights: Mapping[str | None, float]) -> Column:
    """Build a weight expression from relative weights by source name. Unlisted sources are excluded from the mix."""
    if any(not 0 <= weight < float("inf") for weight in weights.values()):
        raise ValueError("weights must be finite and not negative")
    cases = [
        when(col("source").eqNullSafe(source), float(weight))
        for source, weight in weights.items()
    ]
    return coalesce(*cases, lit(0.0))


def tempered_weights(exponent: float) -> Column:
    """Weight each source by ``size ** exponent``: 1 keeps the original proportions, and 0 weights sources equally."""
    return F.pow("size", lit(exponent))


def compute_repetition_rates(
    docs: DataFrame,
    weight: Column,
    *,
    epochs: float = 1.0,
    source_column: str = "source",
    text_column: str = "text",
) -> DataFrame:
    """Return each ``source`` with its text ``size`` in bytes, ``target_share`` and required ``repetition_rate``.

    ``weight`` is an expression over ``source`` and ``size``, and the mix is ``epochs`` times the size of the corpus.
    A source with no text cannot contribute to the mix and gets a rate of 0.
    """
    if epochs < 0:
        raise ValueError("epochs must not be negative")
    size = coalesce(F.sum(octet_length(text_column)), lit(0))
    source_sizes = docs.groupBy(col(source_column).alias("source")).agg(
        size.alias("size")
    )
    weight = when((col("size") > 0) & (weight > 0), weight.cast("double"))
    weighted_sources = materialize(source_sizes.withColumn("weight", weight), "sources")
    total_size, total_weight = weighted_sources.agg(
        F.sum("size"), F.sum("weight")
    ).first()
    share = coalesce(col("weight") / total_weight, lit(0.0))
    rate = coalesce(try_divide(share * epochs * total_size, "size"), lit(0.0))
    return weighted_sources.select(
        "source", "size", share.alias("target_share"), rate.alias("repetition_rate")
    )


def mix_sources(
    docs: DataFrame,
    weight: Column,
    *,
    epochs: float = 1.0,
    seed: int = 0,
    id_column: str = "doc_id",
    source_column: str = "source",
    text_column: str = "text",
) -> DataFrame:
    """Resample and shuffle documents so that each source's expected share of the text matches its target.

    Each document's copy count is Poisson-distributed, with its source's rate from :func:`compute_repetition_rates`
    as the mean. Counts are drawn by inverse transform sampling on a hash of the id and ``seed``, so they are
    independent of partitioning and retries. The copies are globally sorted by a second hash, using one shuffle.

    Adds ``target_share``, ``repetition_rate``, ``copy_no`` (zero-based) and ``shuffle_key``, replacing existing
    columns with those names; all other columns pass through. Null is treated as a separate source. Null and empty
    texts have zero size but are sampled like the rest of their source. Rows with a null or duplicate id, including
    identical rows, are sampled and shuffled independently, so they neither distort the shares nor cause partition
    skew. Empty input or all-zero weights return an empty result.
    """
    rates = compute_repetition_rates(
        docs,
        weight,
        epochs=epochs,
        source_column=source_column,
        text_column=text_column,
    )
    rate = col("repetition_rate")
    max_rate, output_bytes = rates.agg(F.max(rate), F.sum(rate * col("size"))).first()
    num_partitions = max(
        get_shuffle_partitions(docs.sparkSession),
        ceil((output_bytes or 0) / _BYTES_PER_TASK),
    )

    join_key, cdf_column, count_column, tiebreak_column = (
        unique_column_name(docs, name)
        for name in ("source_key", "cdf", "copies", "twin")
    )
    docs = _disambiguate_duplicate_ids(
        docs, tiebreak_column, id_column, text_column, num_partitions
    )
    # Wrap the source in a struct to make the join null-safe.
    rate_lookup = rates.where(rate > 0).select(
        struct("source").alias(join_key),
        "target_share",
        rate,
        _poisson_cdf(rate).alias(cdf_column),
    )
    keyed_docs = docs.drop("target_share", "repetition_rate").withColumn(
        join_key, struct(col(source_column).alias("source"))
    )
    docs_with_rates = salted_join(
        keyed_docs, materialize(rate_lookup, "rates"), [join_key], salt_by=[id_column]
    )

    hash_keys = [lit(seed), col(id_column), col(tiebreak_column)]
    cdf_index = let(
        _hash_to_uniform(*hash_keys),
        lambda draw: F.size(F.filter(cdf_column, lambda cum_prob: cum_prob <= draw)),
    )
    sampled_docs = (
        docs_with_rates.withColumn(count_column, _poisson_lower_bound(rate) + cdf_index)
        .drop(join_key, cdf_column)
        .where(col(count_column) > 0)
    )

    copies = _replicate_rows(
        sampled_docs,
        count_column,
        "copy_no",
        hash_keys,
        num_partitions if (max_rate or 0) > _COPIES_PER_TASK else None,
    )
    keyed_copies = copies.withColumn(
        "shuffle_key", _hash_to_uniform(*hash_keys, col("copy_no"))
    ).drop(tiebreak_column)
    # The keys are uniform, so equal-width ranges are balanced without the sampling pass of a range partitioner.
    return keyed_copies.repartitionById(
        num_partitions, (col("shuffle_key") * num_partitions).cast("int")
    ).sortWithinPartitions("shuffle_key")


def _disambiguate_duplicate_ids(
    docs: DataFrame,
    tiebreak_column: str,
    id_column: str,
    text_column: str,
    num_partitions: int,
) -> DataFrame:
    """Add ``tiebreak_column``: null for unique, non-null ids, otherwise a hash of the row and its duplicate index.

    Only ids are shuffled to find the affected rows. Identical rows are counted and then replicated, because numbering
    them with a window function would send them all to a single task.
    """
    join_key = unique_column_name(docs, "id_key")
    keyed_docs = docs.withColumn(join_key, struct(col(id_column).alias("id")))
    ambiguous_ids = (
        keyed_docs.groupBy(join_key)
        .count()
        .where((col("count") > 1) | col(join_key).id.isNull())
        .select(join_key)
    )
    ambiguous_ids, metrics = materialize_and_measure(
        ambiguous_ids, "unclear-ids", ids=F.count("*")
    )
    null_tiebreak = lit(None).cast("bigint")
    if not metrics["ids"]:
        return docs.withColumn(tiebreak_column, null_tiebreak)

    def join_ambiguous_ids(how: str) -> DataFrame:
        return salted_join(
            keyed_docs, ambiguous_ids, [join_key], how, salt_by=[text_column]
        ).drop(join_key)

    row_hash = xxhash64(col("row").cast("string"))
    row_counts = (
        join_ambiguous_ids("left_semi")
        .select(struct("*").alias("row"))
        .groupBy("row")
        .count()
    )
    disambiguated = _replicate_rows(
        row_counts, "count", "number", [row_hash], num_partitions
    ).select("row.*", xxhash64(row_hash, "number"))
    return (
        join_ambiguous_ids("left_anti")
        .withColumn(tiebreak_column, null_tiebreak)
        .union(disambiguated)
    )


def _replicate_rows(
    df: DataFrame,
    count_column: str,
    index_column: str,
    hash_keys: Sequence[Column],
    num_partitions: int | None,
) -> DataFrame:
    """Replicate each row ``count_column`` times, with a zero-based copy index in ``index_column``.

    If ``num_partitions`` is set, the work is distributed across that many partitions in batches.
    """
    batch_start = col(index_column)
    last_index = col(count_column) - 1
    batch_size = greatest(F.ceil(sqrt(count_column)), lit(_COPIES_PER_TASK))
    batches = df.withColumn(
        index_column, explode(sequence(lit(0), last_index, batch_size))
    )
    if num_partitions:
        batches = batches.repartition(num_partitions, *hash_keys, batch_start)
    return batches.withColumn(
        index_column,
        explode(sequence(batch_start, least(batch_start + batch_size - 1, last_index))),
    ).drop(count_column)


def _hash_to_uniform(*values: Column) -> Column:
    """Hash ``values`` to a deterministic, uniformly distributed number in [0, 1)."""
    return shiftrightunsigned(xxhash64(*values), 11) / float(2**53)


def _poisson_lower_bound(mean: Column) -> Column:
    return greatest(floor(mean - _TAIL_STDDEVS * sqrt(mean)), lit(0))


def _poisson_cdf(mean: Column) -> Column:
    """Return the Poisson CDF as an array of P(X <= k), starting at k = ``_poisson_lower_bound(mean)``.

    Uses the recurrence P(k) = P(k - 1) * mean / k to avoid computing exp(-mean), which underflows to 0 for a
    large mean.
    """
    counts = sequence(
        _poisson_lower_bound(mean) + 1, F.ceil(mean + _TAIL_STDDEVS * (sqrt(mean) + 1))
    )
    unnormalized_pmf = prefix_scan(
        array_prepend(transform(counts, lambda count: mean / count), 1.0), operator.mul
    )
    return let(
        prefix_scan(unnormalized_pmf, operator.add),
        lambda cum_sums: transform(cum_sums, lambda x: x / element_at(cum_sums, -1)),
    )
