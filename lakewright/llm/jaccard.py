"""The exact Jaccard self-join of documents on word shingles, as a blocked sparse matrix product.

With A the incidence matrix of shingle sets by shingles, A times its transpose holds every overlap. Nearly all of
that product is too small to matter, and bounds that follow from the sets' sizes say where:

1. Blocks of columns drop the shingles that only one set has, and number the others from rare to common.
2. Blocks of rows drop the sets that have too few shingles left to reach the threshold with any partner.
3. The other rows are grouped into blocks so that similar ones tend to lie together. A row takes part in the tile
   of two blocks only if the other block has a row of a possible size that shares one of its rarest shingles, which
   every true partner does (prefix filtering; Bayardo, Ma and Srikant, 2007).
4. Each tile accumulates its overlaps and keeps the pairs that reach the bound for their sizes. It reports one line
   per row, never the pairs, so a group of near copies yields no flood of them.

Where only the components are wanted, a link between two rows that are known to be connected adds nothing. The blocks
of a large group are then first multiplied in a ring, and the rows that this connects are never compared again.
"""

from collections.abc import Iterator
from fractions import Fraction
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count_if,
    desc,
    explode,
    flatten,
    get,
    greatest,
    inline,
    isnull,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    sort_array,
    struct,
    xxhash64,
)

from lakewright.llm.arrays import lengths_to_offsets, rebatch_by_bytes
from lakewright.llm.expressions import unique_column_name
from lakewright.llm.incidence import BLOCK_SCHEMA, SparseRows, count_overlaps
from lakewright.operators.components import connected_components
from lakewright.operators.skew import salted_join
from lakewright.runtime.sizes import rows_per_task
from lakewright.runtime.tasks import returning_memory, ship_library
from lakewright.runtime.workspace import (
    materialize,
    materialize_and_measure,
    scratch_scope,
)
from lakewright.session import setting, get_shuffle_partitions

_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_SET_KEY_COLUMNS = ["digest", "size"]
_TEXT_BYTES_PER_BATCH = 8 << 20
_ENTRIES_PER_BLOCK = 2_500_000
# A row with more entries than this counts as several when blocks are filled.
_ENTRIES_PER_ROW = 1024
_SAMPLED_ROWS_PER_HOT_COLUMN = 50
_MAX_HOT_COLUMNS = 1 << 20
# The ``cluster`` of the rows that are not known to be connected with many others.
_UNCLUSTERED = -1

# A column's number is the binary logarithm of its frequency, followed by this many bits of its hash.
_HASH_BITS = 58
_HASH_MASK = (1 << _HASH_BITS) - 1
_TOP_FREQUENCY_CLASS = 31


def jaccard_components(
    docs: DataFrame,
    *,
    threshold: float = 0.8,
    width: int = 5,
    count_links: bool = True,
    block_rows: int = 1024,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Link the documents whose sets of shingles have a Jaccard similarity of at least ``threshold``.

    Words are separated by ASCII white space, with A-Z in lower case. A shingle is ``width`` words in a row, or all
    words of a shorter text. Shingles and whole sets are compared by hashes; nothing else is approximate.

    Returns a row per document: ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id that links lead to,
    its own included) and, with ``count_links``, ``n_links`` (the other documents that it is linked with).

    Documents with equal sets are one row of the matrix, so any number of copies is cheap. Counting the links within
    a group of n different near copies costs (n / ``block_rows``) squared tiles, which spread over all tasks. Without
    ``count_links`` such a group costs about n / ``block_rows`` tiles, and the components are the same.

    A text that is null or has no words is linked with nothing. Rows with a repeated or null id are documents of
    their own, and a component without any id has a null ``component_id``. Other columns are ignored, and an empty
    table gives an empty result.
    """
    if not 0 < threshold <= 1 or width < 1:
        raise ValueError(
            "the threshold must be above 0 and at most 1, and the width at least 1"
        )
    spark = docs.sparkSession
    bound = Fraction(threshold).limit_denominator(1_000_000)
    ship_library(spark)
    texts = docs.select(
        col(id_column).alias("doc_id"), col(text_column).cast("string").alias("text")
    )
    members = materialize(_compute_set_keys(texts, width), "set-members")
    documents, entries = members.agg(F.count("*"), F.sum("size")).first()

    # Every step stores its result, so its shuffle files can go as soon as it ends.
    with setting(spark, _SHUFFLE_CLEANUP_SETTING, "true"), scratch_scope(spark) as keep:
        sets = (
            members.where("size > 0")
            .groupBy(_SET_KEY_COLUMNS)
            .agg(F.min("doc_id").alias("first"), F.count("*").alias("copies"))
        )
        sets = materialize(
            sets.withColumn("node", monotonically_increasing_id()), "sets"
        )
        shared = _find_shared_entries(
            texts.select("text"), width, documents, entries or 0
        )
        rows = materialize(_select_candidate_rows(shared, bound), "rows")
        labels = keep(
            _label_sets(
                sets, _compute_links(sets, rows, bound, block_rows, count_links)
            ),
            "set-labels",
        )

    found = salted_join(members, labels, _SET_KEY_COLUMNS, "left").select(
        "doc_id",
        col("size").cast("bigint").alias("n_shingles"),
        coalesce("component_id", "doc_id").alias("component_id"),
        coalesce("n_links", lit(0)).alias("n_links"),
    )
    return found if count_links else found.drop("n_links")


def drop_near_duplicates(
    docs: DataFrame,
    *,
    threshold: float = 0.8,
    width: int = 5,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep exactly one row of each of the :func:`jaccard_components`, with all its columns.

    It is the row with the smallest id. Rows without id come last and ties go by a hash of the text, so a document
    that has no copy stays whatever its id. Of rows that agree in id and text, one stays even if they have no words.

    Only the surplus rows are listed. While that list fits a broadcast, the texts are filtered where they lie;
    beyond that they are shuffled once. An empty table gives an empty result.
    """
    key = unique_column_name(docs, "row_key")
    precedence = (
        isnull(id_column).alias("no_id"),
        col(id_column).alias("id"),
        xxhash64(text_column).alias("text"),
    )
    keyed = docs.withColumn(key, struct(*precedence))
    found = jaccard_components(
        keyed,
        threshold=threshold,
        width=width,
        count_links=False,
        id_column=key,
        text_column=text_column,
    )
    judged = found.select(
        col("doc_id").alias(key), (col("doc_id") == col("component_id")).alias("first")
    )
    surplus = (
        judged.groupBy(key, "first").count().where(~col("first") | (col("count") > 1))
    )
    surplus, measured = materialize_and_measure(
        surplus, "surplus", repeated_firsts=count_if("first")
    )

    def matched(listed: DataFrame, how: str) -> DataFrame:
        return salted_join(
            keyed, listed.select(key), [key], how, sized_by=judged, salt_by=[key]
        )

    kept = matched(surplus, "left_anti")
    if measured["repeated_firsts"]:
        kept = kept.union(
            matched(surplus.where("first"), "left_semi").dropDuplicates([key])
        )
    return kept.drop(key)


def _compute_set_keys(texts: DataFrame, width: int) -> DataFrame:
    """The set of each document, as its ``digest`` and ``size``."""

    @returning_memory
    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_bytes(batches, "text", _TEXT_BYTES_PER_BATCH):
            rows = SparseRows.of_texts(batch["text"], width)
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "digest": rows.digests, "size": rows.sizes}
            )

    return texts.mapInArrow(
        describe, f"doc_id {texts.dtypes[0][1]}, digest bigint, size int"
    )


def _find_shared_entries(
    texts: DataFrame, width: int, documents: int, entries: int
) -> DataFrame:
    """The entries of the columns that several rows have, under their new numbers and dealt to blocks of rows.

    Shingling the texts again is cheaper than storing the matrix. A column too large for one block is dealt out
    by row, and numbered by its estimated frequency: any order is right, as long as all rows use the same.
    """
    tasks = get_shuffle_partitions(texts.sparkSession)
    blocks = max(ceil(entries / _ENTRIES_PER_BLOCK), tasks)
    hot_columns, hot_frequencies = _estimate_hot_columns(texts, width, documents)

    def find_hot(columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        places = pc.index_in(columns, pa.array(hot_columns))
        return (
            np.asarray(places.is_valid()),
            hot_frequencies[places.drop_null().to_numpy()],
        )

    @returning_memory
    def deal_by_column(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_bytes(batches, "text", _TEXT_BYTES_PER_BATCH):
            rows = SparseRows.of_texts(batch["text"], width).distinct()
            is_hot, _ = find_hot(rows.columns)
            yield rows.deal(
                np.where(is_hot, np.repeat(rows.digests, rows.counts), rows.columns)
                % blocks
            )

    def deal_shared_by_row(block: pa.Table) -> pa.Table:
        rows = SparseRows.of_blocks(block).distinct()
        frequencies = rows.frequencies()
        is_hot, estimates = find_hot(rows.columns)
        frequencies[is_hot] = estimates
        is_shared = frequencies > 1
        classes = np.minimum(
            np.frexp(frequencies[is_shared])[1] - 1, _TOP_FREQUENCY_CLASS
        ).astype(np.int64)
        rows = rows.keeping(
            is_shared, classes << _HASH_BITS | rows.columns[is_shared] & _HASH_MASK
        )
        return pa.table(rows.deal(np.repeat(rows.digests % blocks, rows.counts)))

    by_column = texts.mapInArrow(deal_by_column, BLOCK_SCHEMA).repartitionById(
        tasks, "block"
    )
    return (
        by_column.groupBy("block")
        .applyInArrow(deal_shared_by_row, BLOCK_SCHEMA)
        .repartitionById(tasks, "block")
    )


def _estimate_hot_columns(
    texts: DataFrame, width: int, documents: int
) -> tuple[np.ndarray, np.ndarray]:
    """The shingles that seem to be in more documents than a task should take, and in how many.

    They come from a sample and only steer where entries are counted, so an error changes no result.
    """
    limit = rows_per_task(texts.sparkSession)
    if documents <= limit:
        return np.empty(0, np.int64), np.empty(0)

    @returning_memory
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_bytes(batches, "text", _TEXT_BYTES_PER_BATCH):
            columns, counts = np.unique(
                SparseRows.of_texts(batch["text"], width).columns, return_counts=True
            )
            yield pa.record_batch({"column": columns, "count": counts})

    fraction = min(1.0, _SAMPLED_ROWS_PER_HOT_COLUMN / limit)
    counts = texts.sample(fraction, seed=0).mapInArrow(
        count, "column bigint, count bigint"
    )
    estimates = counts.groupBy("column").agg(
        (F.sum("count") / fraction).alias("frequency")
    )
    hot = (
        estimates.where(col("frequency") > limit)
        .orderBy(desc("frequency"))
        .limit(_MAX_HOT_COLUMNS)
        .toArrow()
    )
    return hot["column"].to_numpy(), hot["frequency"].to_numpy()


def _select_candidate_rows(shared: DataFrame, bound: Fraction) -> DataFrame:
    """The rows that could reach the bound, with their ``columns`` from rare to common.

    Any partner shares one of the first ``prefix`` of them. The ``anchor`` is the least hash among the columns of
    about the row's median frequency, on which most members of a group of near copies agree.
    """

    def assemble(block: pa.Table) -> pa.Table:
        rows = SparseRows.of_blocks(block).merged()
        least_overlaps = -(
            -rows.sizes.astype(np.int64) * bound.numerator // bound.denominator
        )
        prefixes = rows.counts - least_overlaps + 1
        rows = rows.take(np.flatnonzero(prefixes > 0))
        columns = rows.columns[np.lexsort((rows.columns, rows.owners()))]
        offsets = lengths_to_offsets(rows.counts)
        classes = columns >> _HASH_BITS
        typical = (
            abs(
                classes
                - np.repeat(classes[offsets[:-1] + rows.counts // 2], rows.counts)
            )
            <= 1
        )
        return pa.table(
            {
                "digest": rows.digests,
                "size": rows.sizes,
                "anchor": np.minimum.reduceat(
                    np.where(typical, columns & _HASH_MASK, _HASH_MASK), offsets[:-1]
                ),
                "entries": rows.counts.astype(np.int32),
                "prefix": prefixes[prefixes > 0].astype(np.int32),
                "columns": pa.ListArray.from_arrays(offsets, columns),
            }
        )

    schema = "digest bigint, size int, anchor bigint, entries int, prefix int, columns array<bigint>"
    return shared.groupBy("block").applyInArrow(assemble, schema)


def _compute_links(
    sets: DataFrame,
    rows: DataFrame,
    bound: Fraction,
    block_rows: int,
    count_links: bool,
) -> DataFrame:
    """The lines of :func:`_multiply`: for every link once, or without ``count_links`` for enough to connect as much."""

    def multiplied(members: DataFrame) -> DataFrame:
        tiles = members.join(sets.drop("first"), _SET_KEY_COLUMNS).join(
            rows.select(*_SET_KEY_COLUMNS, "columns"), _SET_KEY_COLUMNS
        )
        return materialize(_multiply(tiles, bound), "links")

    placed = _with_block_counts(
        rows.withColumn("cluster", lit(_UNCLUSTERED)), block_rows
    )
    crowded = placed.where("blocks > 1")
    if count_links or crowded.isEmpty():
        return multiplied(_assign_tiles(placed, bound, block_rows))
    ring_links = multiplied(_assign_ring_tiles(crowded))
    placed = _with_block_counts(
        _with_clusters(rows, sets, ring_links, block_rows), block_rows
    )
    return ring_links.union(multiplied(_assign_tiles(placed, bound, block_rows)))


def _with_block_counts(rows: DataFrame, block_rows: int) -> DataFrame:
    """Add the number of ``blocks`` over which the rows of the same anchor and cluster are dealt."""
    family = ["anchor", "cluster"]
    load = F.sum(greatest(col("entries"), lit(_ENTRIES_PER_ROW))) / (
        block_rows * _ENTRIES_PER_ROW
    )
    crowded = materialize(
        rows.groupBy(family).agg(F.ceil(load).alias("blocks")).where("blocks > 1"),
        "anchors",
    )
    return salted_join(rows, crowded, family, "left", salt_by=["digest"]).fillna(
        {"blocks": 1}
    )


def _block_id(step: int = 0) -> Column:
    """A row's block, or the one ``step`` places further in the ring of the blocks of its anchor and cluster."""
    return xxhash64(
        "anchor", "cluster", pmod(pmod("digest", "blocks") + step, "blocks")
    )


def _assign_ring_tiles(placed: DataFrame) -> DataFrame:
    """Like :func:`_tile_members`, for the tiles of each whole block with the next one of its ring."""
    sides = [
        struct(
            _block_id(step).alias("low"),
            _block_id(step + 1).alias("high"),
            lit(step == 0).alias("in_low"),
        )
        for step in (-1, 0)
    ]
    return placed.select(inline(array(*sides)), *_SET_KEY_COLUMNS)


def _with_clusters(
    rows: DataFrame, sets: DataFrame, links: DataFrame, block_rows: int
) -> DataFrame:
    """Add a ``cluster`` to the rows that ``links`` connect. Too few to fill a block stay loose, so tiles stay full."""
    parts = materialize(_find_components(links), "parts")
    large = materialize(
        parts.groupBy("component").count().where(col("count") >= block_rows),
        "large-parts",
    )
    clustered = (
        salted_join(parts, large, ["component"], "left_semi")
        .join(sets, "node")
        .select(*_SET_KEY_COLUMNS, "component")
    )
    joined = rows.join(materialize(clustered, "clusters"), _SET_KEY_COLUMNS, "left")
    return joined.withColumn("cluster", coalesce("component", lit(_UNCLUSTERED)))


def _assign_tiles(placed: DataFrame, bound: Fraction, block_rows: int) -> DataFrame:
    """Which sets take part in the tile of the blocks ``low`` and ``high``, and whether they lie ``in_low``."""
    column = explode(F.slice("columns", 1, "prefix")).alias("column")
    prefixes = placed.select(
        *_SET_KEY_COLUMNS, "cluster", _block_id().alias("block"), column
    )
    postings = prefixes.groupBy("column", "cluster", "block").agg(
        collect_list(struct(*_SET_KEY_COLUMNS)).alias("sets"),
        F.count("*").alias("height"),
        F.min("size").cast("bigint").alias("smallest"),
        F.max("size").cast("bigint").alias("largest"),
    )

    def within_reach(small: str, large: str) -> Column:
        return (
            col(f"{small}.largest") * bound.denominator
            >= col(f"{large}.smallest") * bound.numerator
        )

    own = col("own.block")
    other = col("other.block")
    meetings = _pair_postings(materialize(postings, "postings"), block_rows)
    meetings = meetings.where(
        within_reach("own", "other") & within_reach("other", "own")
    )
    sides = meetings.where((own != other) | (col("own.height") > 1)).groupBy(
        least(own, other).alias("low"),
        greatest(own, other).alias("high"),
        (own <= other).alias("in_low"),
    )
    members = sides.agg(sort_array(flatten(collect_list("sets"))).alias("sets"))
    # Spark's array_distinct compares every two structs, so repeats are dropped from the sorted list.
    once = F.filter("sets", lambda member, at: ~member.eqNullSafe(get("sets", at - 1)))
    return members.select("low", "high", "in_low", inline(once))


def _pair_postings(postings: DataFrame, block_rows: int) -> DataFrame:
    """Each posting as ``own`` beside every ``other`` one of its column, unless both lie in the same cluster.

    A column's postings are split by cluster and into lanes of about a block's rows, and the others are sent to each
    lane without their sets. So a frequent column is many join keys, and a cluster's own pairs are never listed.
    """
    lanes = postings.groupBy("column", "cluster").agg(
        F.ceil(F.sum("height") / block_rows).alias("lanes")
    )
    hosts = postings.join(lanes, ["column", "cluster"]).withColumn(
        "lane", pmod("block", "lanes")
    )
    guests = postings.select(
        "column", col("cluster").alias("home"), "block", "smallest", "largest"
    )
    guests = guests.join(lanes, "column").where(
        (col("home") != col("cluster")) | (col("home") == _UNCLUSTERED)
    )
    guests = guests.withColumn("lane", explode(sequence(lit(0), col("lanes") - 1)))
    return hosts.alias("own").join(guests.alias("other"), ["column", "cluster", "lane"])


def _multiply(tiles: DataFrame, bound: Fraction) -> DataFrame:
    """Per tile and linked ``node``: how many documents it ``links`` to there, and the ``root`` of its part."""

    def multiply(tile: pa.Table) -> pa.Table:
        nodes, copies, sizes, in_low = (
            tile[name].to_numpy() for name in ("node", "copies", "size", "in_low")
        )
        on_diagonal = tile["low"][0] == tile["high"][0]
        left = np.flatnonzero(in_low)
        right = left if on_diagonal else np.flatnonzero(~in_low)
        columns = tile["columns"].combine_chunks()
        shared = count_overlaps(columns.take(left), columns.take(right))
        united = sizes[left, None].astype(np.int64) + sizes[right] - shared
        linked = shared * bound.denominator >= united * bound.numerator
        from_left, from_right = np.nonzero(
            np.triu(linked, 1) if on_diagonal else linked
        )
        sources = np.concatenate([left[from_left], right[from_right]])
        targets = np.concatenate([right[from_right], left[from_left]])
        links = np.bincount(sources, copies[targets], len(nodes)).astype(np.int64)
        roots = nodes[_find_roots(sources, targets, len(nodes))]
        return pa.table(
            {
                "node": nodes[links > 0],
                "root": roots[links > 0],
                "links": links[links > 0],
            }
        )

    # A tile is more work than its bytes suggest, so Spark must not merge tasks by their size.
    spread = tiles.drop("digest").repartition(
        get_shuffle_partitions(tiles.sparkSession), "low", "high"
    )
    return spread.groupBy("low", "high").applyInArrow(
        multiply, "node bigint, root bigint, links bigint"
    )


def _find_roots(sources: np.ndarray, targets: np.ndarray, nodes: int) -> np.ndarray:
    """The first node that each node is connected with, given the links in both directions."""
    roots = np.arange(nodes)
    while (apart := roots[sources] != roots[targets]).any():
        sources, targets = sources[apart], targets[apart]
        np.minimum.at(roots, roots[sources], roots[targets])
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots


def _find_components(links: DataFrame) -> DataFrame:
    return connected_components(
        links.select(col("node").alias("source"), col("root").alias("target"))
    )


def _label_sets(sets: DataFrame, links: DataFrame) -> DataFrame:
    """The ``component_id`` and ``n_links`` of the members of each set that has a copy or a link."""
    degrees = links.groupBy("node").agg(F.sum("links").alias("links"))
    joined = sets.join(degrees, "node", "left").join(
        _find_components(links), "node", "left"
    )
    n_links = col("copies") - 1 + coalesce("links", lit(0))
    linked = joined.select(
        *_SET_KEY_COLUMNS,
        "first",
        coalesce("component", "node").alias("component"),
        n_links.alias("n_links"),
    )
    linked = materialize(linked.where("n_links > 0"), "linked-sets")
    firsts = linked.groupBy("component").agg(F.min("first").alias("component_id"))
    return salted_join(linked, firsts, ["component"]).select(
        *_SET_KEY_COLUMNS, "component_id", "n_links"
    )
