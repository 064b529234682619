"""Heuristic quality rules based on Rae et al. (2021), implemented as a single projection of built-in functions."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_join,
    coalesce,
    col,
    concat_ws,
    flatten,
    get,
    length,
    lit,
    lower,
    regexp_count,
    regexp_extract_all,
    rtrim,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    when,
)

from lakewright.llm.expressions import let, with_struct_fields

# The most common function words in each language.
STOP_WORDS = {
    "en": "a an and are as at be by for from have in is it not of on or that the this to was with".split(),
    "de": "als auf das dem den der des die ein eine für im in ist mit nicht sich und von zu".split(),
    "fr": "au avec dans de des du en est et la le les par pas pour que qui sur un une".split(),
    "es": "al con de del el en es la las lo los no para por que se su un una y".split(),
}

# In Java regexes, whitespace is U+0020 and U+0009 to U+000D.
_WORD = r"\S+"
_SYMBOL = r"[#*$%&|<>]"
_BULLET_LINE = r"^\s*+[-*•‣◦]"
_REPEAT_NGRAM_SIZE = 3
_START_BITS = 31

# Metrics available to rules, derived from a text's counts. A ratio with a zero denominator is null and fails no rule.
METRICS: dict[str, Callable[[Column], Column]] = {
    "words": lambda counts: counts.n_words,
    "mean_word_length": lambda counts: try_divide(counts.word_chars, counts.n_words),
    "symbols_per_word": lambda counts: try_divide(counts.n_symbols, counts.n_words),
    "letterless_word_share": lambda counts: try_divide(
        counts.n_letterless_words, counts.n_words
    ),
    "stop_word_share": lambda counts: try_divide(counts.n_stop_words, counts.n_words),
    "repeated_word_share": lambda counts: try_divide(
        counts.n_repeat_words, counts.n_words
    ),
    "duplicate_line_share": lambda counts: try_divide(
        counts.n_dup_lines, counts.n_lines
    ),
    "bullet_line_share": lambda counts: try_divide(
        counts.n_bullet_lines, counts.n_lines
    ),
    "ellipsis_line_share": lambda counts: try_divide(
        counts.n_ellipsis_lines, counts.n_lines
    ),
}


@dataclass(frozen=True)
class Threshold:
    """The allowed range (inclusive) for one of the ``METRICS``."""

    measure: str
    minimum: float = float("-inf")
    maximum: float = float("inf")

    def broken(self, counts: Column) -> Column:
        return ~METRICS[self.measure](counts).between(self.minimum, self.maximum)


THRESHOLDS = (
    Threshold("words", minimum=50),
    Threshold("mean_word_length", minimum=3, maximum=10),
    Threshold("symbols_per_word", maximum=0.1),
    Threshold("letterless_word_share", maximum=0.2),
    Threshold("stop_word_share", minimum=0.04),
    Threshold("repeated_word_share", maximum=0.5),
    Threshold("duplicate_line_share", maximum=0.5),
    Threshold("bullet_line_share", maximum=0.9),
    Threshold("ellipsis_line_share", maximum=0.3),
)


def with_quality_metrics(
    docs: DataFrame,
    thresholds: Sequence[Threshold] = THRESHOLDS,
    *,
    stop_words: Mapping[str, Sequence[str]] = STOP_WORDS,
    text_column: str = "text",
    language_column: str | None = "lang",
) -> DataFrame:
    """Add counts for each full text, ``failed_rules`` (the out-of-range metrics) and ``kept`` (true if none failed).

    Words are split on ASCII whitespace and lines on LF; blank lines are ignored. The count columns are
    ``n_words``, ``word_chars``, ``n_symbols``, ``n_letterless_words``, ``n_stop_words``, ``n_repeat_words`` (words
    in a trigram that occurs more than once), ``n_lines``, ``n_dup_lines`` (duplicates of an earlier line),
    ``n_bullet_lines`` and ``n_ellipsis_lines``.

    Stop word matching is case-insensitive and allows a trailing comma or period. The lists of all configured
    languages are combined, so a wrong or null language label is harmless. For a text labelled with a language
    that is not configured, the stop word count is null and fails no rule.

    Null texts are treated as empty. Rows are evaluated independently and none are dropped; empty input gives an
    empty result. Other columns pass through, and existing columns with the same names as the new ones are replaced.
    """
    if unknown := [
        threshold.measure
        for threshold in thresholds
        if threshold.measure not in METRICS
    ]:
        raise ValueError(f"unknown measures {unknown}; choose from {list(METRICS)}")
    text = coalesce(text_column, lit(""))
    language = col(language_column) if language_column else lit(None)
    use_stop_words = language.isNull() | language.isin(*stop_words)
    all_stop_words = sorted(
        {
            word + suffix
            for words in stop_words.values()
            for word in words
            for suffix in ("", ",", ".")
        }
    )

    def compute_counts(words: Column, lines: Column) -> dict[str, Column]:
        return {
            "n_words": size(words),
            "word_chars": length(array_join(words, "")),
            "n_symbols": regexp_count(text, lit(_SYMBOL)),
            "n_letterless_words": _count_matching(words, _has_no_letter),
            "n_stop_words": when(
                use_stop_words,
                _count_matching(words, lambda word: lower(word).isin(all_stop_words)),
            ),
            "n_repeat_words": _count_repeated_words(words),
            "n_lines": size(lines),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_bullet_lines": _count_matching(
                lines, lambda line: line.rlike(_BULLET_LINE)
            ),
            "n_ellipsis_lines": _count_matching(lines, _ends_in_ellipsis),
        }

    def evaluate_rules(words: Column, lines: Column) -> Column:
        counts = compute_counts(words, lines)
        counts_struct = struct(
            *[value.cast("bigint").alias(name) for name, value in counts.items()]
        )
        return let(
            counts_struct,
            lambda bound_counts: _apply_thresholds(
                bound_counts, list(counts), thresholds
            ),
        )

    all_words = regexp_extract_all(text, lit(_WORD), 0)
    all_lines = F.filter(split(text, "\n"), lambda line: line.rlike(_WORD))
    return with_struct_fields(
        docs,
        let(
            all_words,
            lambda words: let(all_lines, lambda lines: evaluate_rules(words, lines)),
        ),
    )


def _apply_thresholds(
    counts: Column, field_names: Sequence[str], thresholds: Sequence[Threshold]
) -> Column:
    violations = [
        when(threshold.broken(counts), threshold.measure) for threshold in thresholds
    ]
    failed_rules = array_compact(array(*violations).cast("array<string>"))
    fields = [counts[name].alias(name) for name in field_names]
    return struct(
        *fields,
        failed_rules.alias("failed_rules"),
        (size(failed_rules) == 0).alias("kept"),
    )


def _count_matching(items: Column, condition: Callable[[Column], Column]) -> Column:
    return size(F.filter(items, condition))


def _has_no_letter(word: Column) -> Column:
    # Most words start with a-z, so the range check short-circuits the regex.
    return ((word < "a") | (word >= "{")) & ~word.rlike(r"\p{L}")


def _ends_in_ellipsis(line: Column) -> Column:
    return let(
        rtrim(line, lit(" \t\v\f\r")),
        lambda trimmed: trimmed.endswith("...") | trimmed.endswith("…"),
    )


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by repeated n-grams in O(n log n), by sorting so that duplicates are adjacent.

    N-grams are sorted as integer keys that pack their hash and start index. Only hash matches are compared as text.
    """

    def get_ngram(start: Column) -> list[Column]:
        return [
            words[start],
            *[words[start + offset] for offset in range(1, _REPEAT_NGRAM_SIZE)],
        ]

    def find_candidate_keys(keys: Column) -> Column:
        indices = sequence(lit(1), size(keys) - 1)
        match_indices = F.filter(
            indices,
            lambda i: shiftright(keys[i].bitwiseXOR(keys[i - 1]), _START_BITS) == 0,
        )
        return array_distinct(
            flatten(transform(match_indices, lambda i: array(keys[i - 1], keys[i])))
        )

    def key_to_ngram(key: Column) -> Column:
        start = key.bitwiseAND(2**_START_BITS - 1).cast("int")
        return struct(
            concat_ws(" ", *get_ngram(start)).alias("content"), start.alias("start")
        )

    def count_covered_words(ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, i: Column) -> Column:
            return (ngram.content == get(ngrams, i - 1).content) | (
                ngram.content == get(ngrams, i + 1).content
            )

        starts = F.filter(ngrams, is_duplicate).start
        positions = transform(
            starts,
            lambda start: array(
                *[start + offset for offset in range(_REPEAT_NGRAM_SIZE)]
            ),
        )
        return size(array_distinct(flatten(positions)))

    starts = sequence(lit(0), size(words) - _REPEAT_NGRAM_SIZE)
    keys = transform(
        starts,
        lambda start: shiftleft(F.hash(*get_ngram(start)).cast("bigint"), _START_BITS)
        + start,
    )
    ngrams = transform(let(sort_array(keys), find_candidate_keys), key_to_ngram)
    return when(
        size(words) > _REPEAT_NGRAM_SIZE, let(sort_array(ngrams), count_covered_words)
    ).otherwise(0)
