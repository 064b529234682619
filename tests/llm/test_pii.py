"""Tests for PII detection and masking, using simple reference regexes. All addresses and numbers are synthetic."""

import hashlib
import random
import re
from collections import Counter

from lakewright.llm import queries
from lakewright.llm.pii import mask_pii, with_pii_spans
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    run_corpus_sql,
    documents,
    uses_python_workers,
)
from tests.support import to_multiset


def extract_digits(text: str) -> list[int]:
    return [int(char) for char in text if char.isdigit()]


def is_card(text: str) -> bool:
    luhn_digits = [
        sum(divmod(digit * (1 + i % 2), 10))
        for i, digit in enumerate(extract_digits(text)[::-1])
    ]
    return 13 <= len(luhn_digits) <= 19 and sum(luhn_digits) % 10 == 0


REFERENCE_DETECTORS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (r"[0-9]+(\.[0-9]+){3}", lambda text: max(map(int, text.split("."))) <= 255),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda text: 9 <= len(extract_digits(text)) <= 15,
    ),
}


def reference_spans(text: str | None) -> list[tuple]:
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_DETECTORS.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


def found(spark, texts) -> list[list]:
    rows = (
        with_pii_spans(documents(spark, enumerate(texts), "spans"))
        .select("doc_id", "spans")
        .collect()
    )
    return [spans for _, spans in sorted(rows)]


def mask_texts(spark, texts) -> list[str]:
    return [
        row.text
        for row in sorted(mask_pii(documents(spark, enumerate(texts))).collect())
    ]


def test_base_spans_match_reference_patterns(spark):
    rng = random.Random(0)
    fragments = [*"@.+-_ ()\n😀é0", "a", "b.c", "x@y.z"]
    fragments += ["1.2", ".255", ".256", "007", "4111111111111111", "+49 30", "1234567"]
    texts = [
        *EDGE_CASE_TEXTS,
        "a@b.c_d@e.f",
        "1.2.3.4.5.6.7.8",
        "0" * 40 + "1.2.3.4",
        "9" * 40 + ".2.3.4",
        "+4222222222222",
    ]
    texts += [
        "".join(rng.choices(fragments, k=rng.randint(1, 40))) for _ in range(2000)
    ]
    results = found(spark, texts)
    for text, spans in zip(texts, results, strict=True):
        assert sorted(
            span[:3] for span in spans if span.kind in REFERENCE_DETECTORS
        ) == sorted(reference_spans(text)), text
    assert {
        span.kind for spans in results for span in spans
    } >= REFERENCE_DETECTORS.keys()


def test_detection_uses_checksums_and_context(spark):
    cases = {
        "pay 4111 1111 1111 1111 now": [("card", 0.8)],
        "VISA 4111 1111 1111 1111": [("card", 1.0)],
        "order 4111 1111 1111 1111": [("card", 0.6)],
        "visa 4111 1111 1111 1112": [],
        "version 1.2.3.4": [("ip", 0.5)],
        "to GB82 WEST 1234 5698 7654 32.": [("iban", 0.8)],
        "IBAN DE89370400440532013000": [("iban", 1.0)],
        "IBAN DE89370400440532013001": [],
        "see 123-45-6789": [],
        "123-45-6789 is my SSN": [("ssn", 0.6)],
        "ssn 000-45-6789": [],
        "ssn" + " far" * 20 + " 123-45-6789": [],
        "Telefon: 030 1234 5678": [("local_phone", 0.6)],
        "hotel 030 1234 5678": [],
        "call +1 (555) 555-0100": [("phone", 1.0)],
        "+1 (555) 555-0100 4111111111111111": [
            ("area_phone", 0.6),
            ("listed_card", 0.6),
        ],
    }
    assert [
        [(span.kind, span.score) for span in spans] for spans in found(spark, cases)
    ] == list(cases.values())


def test_masking_replaces_only_pii_spans(spark):
    cases = {
        "\ufeff😀 a@b.example\ufeff and 10.0.0.1 😀": "\ufeff😀 [EMAIL]\ufeff and [IP] 😀",
        "a@b.c_d@e.f": "[EMAIL][EMAIL]",
        "x@10.0.0.1, +4222222222222!": "[EMAIL], [PHONE]!",
        "+49 30 1234567@b.example end": "[PHONE] end",
        **{text: text for text in EDGE_CASE_TEXTS},
    }
    assert mask_texts(spark, cases) == list(cases.values())


def test_masking_handles_long_runs_and_many_spans(spark):
    long_runs = [
        "7" * 300_000,
        "1 " * 150_000,
        "a" * 300_000 + "@",
        "+1" + " " * 300_000,
    ]
    texts = [*long_runs, "x@" + "a." * 100_000, "é a@b.c " * 30_000]
    assert mask_texts(spark, texts) == [*long_runs, "[EMAIL].", "é [EMAIL] " * 30_000]


def test_preserves_duplicate_rows_and_handles_empty_input(spark):
    assert to_multiset(
        mask_pii(documents(spark, [(None, "a@b.c")] * 2)), "doc_id", "text"
    ) == {(None, "[EMAIL]"): 2}
    assert found(spark, []) == mask_texts(spark, []) == []


def test_query_matches_reference_without_python_workers(spark, sample):
    result_df = queries.personal_data(spark, sample)
    expected = Counter()
    assert not uses_python_workers(result_df)
    for doc_id, text in run_corpus_sql(sample, "SELECT doc_id, text FROM documents"):
        spans_str = ",".join(":".join(map(str, span)) for span in reference_spans(text))
        expected[
            doc_id,
            *map(spans_str.count, REFERENCE_DETECTORS),
            hashlib.sha256(spans_str.encode()).hexdigest(),
            spans_str,
        ] += 1
    assert to_multiset(result_df) == expected
