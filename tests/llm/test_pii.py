"""Tests for anchor-based PII detection against regexes. All addresses, numbers and keys are fake."""

import hashlib
import random
import re

import pytest

from seatlens.llm import pii, queries
from tests.compare import assert_same_rows, run_sql
from tests.llm.corpus import add_extra_columns, column, documents, create_documents_df


def passes_luhn(digits):
    return (
        sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(digits[::-1]))
        % 10
        == 0
    )


PATTERNS = {
    "email": (
        r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
        lambda text, digits: True,
    ),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda text, digits: max(map(int, text.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda text, digits: 13 <= len(digits) <= 19 and passes_luhn(digits),
    ),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda text, digits: 9 <= len(digits) <= 15),
}


def reference_find_pii(text):
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in PATTERNS.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0], re.sub("[^0-9]", "", match[0]))
    ]


def test_base_pii_kinds_match_regex_reference():
    rng = random.Random(1)
    scanner = pii.PiiScanner()
    seen_kinds = set()
    fragments = [
        *"0129..  -+@()aé😀٣\n",
        "255",
        "256",
        "1.2.",
        "4111",
        "1111 1111",
        "+1 ",
        "x.y",
        "0" * 7,
    ]
    for _ in range(20_000):
        text = "".join(rng.choices(fragments, k=rng.randrange(25)))
        expected = reference_find_pii(text)
        assert [
            span for span in scanner.spans(text) if span.kind in pii.BASE_KINDS
        ] == expected
        seen_kinds.update(kind for kind, *_ in expected)
    assert seen_kinds == set(pii.BASE_KINDS)


@pytest.mark.parametrize(
    ("text", "redacted"),
    [
        ("😀 a.b@mail.example.org.", "😀 [EMAIL]."),
        ("10.0.0.1 and 10.0.0.256", "[IP] and 10.0.0.256"),
        ("4111-1111-1111-1111, 4111111111111112", "[CARD], 4111111111111112"),
        ("+1 (555) 555-0100 4111111111111111", "[EMBEDDED_PHONE] [EMBEDDED_CARD]"),
        ("+1 (555) 555-0100 today", "[PHONE] today"),
        ("Tel: (555) 555-0100", "Tel: [LOCAL_PHONE]"),
        ("ftp://ann:s3cret@host/x", "ftp://[LOGIN]@host/x"),
        (
            'accessToken = "0a1b2c3d" db_password=hunter22',
            'accessToken = "[SECRET]" db_password=[SECRET]',
        ),
        ("AKIA" + "MADEUP01" * 2, "[ACCESS_KEY]"),
        (
            "IBAN GB82 WEST 1234 5698 7654 32, IBAN GB83WEST12345698765432",
            "IBAN [IBAN], IBAN GB83WEST12345698765432",
        ),
        (
            "account no. 12345678, SSN 000-12-3456",
            "account no. [ACCOUNT], SSN [ACCOUNT]",
        ),
        ("1.2.3.4@example.org", "[EMAIL]"),
    ],
)
def test_redaction(text, redacted):
    assert pii.PiiScanner().redact(text) == redacted


def test_no_false_positives_on_clean_text():
    text = "The secret: patience. Version 2.0 took 1 + 2 days @ home: https://example.org:80/a@b"
    assert pii.PiiScanner().spans(text) == []


def test_handles_edge_case_rows(spark):
    adversarial_text = " x ".join(
        fragment * 50_000
        for fragment in ("a", "@", "1", "1 ", "+1", "a@", "token=", "9" * 9)
    )
    texts = [None, "", "a@b.cd", "a@b.cd", f"{adversarial_text} x {'0' * 5000}1.2.3.4"]
    docs = add_extra_columns(create_documents_df(spark, texts), "spans")
    spans = column(pii.detect_pii(docs), "spans")
    assert spans[:4] == [[], [], [("email", 0, 6)], [("email", 0, 6)]]
    assert spans[4][0] == ("ip", len(adversarial_text) + 3, len(texts[4]))
    assert pii.redact(docs).columns == docs.columns
    assert column(pii.redact(docs), "text")[:3] == [None, "", "[EMAIL]"]
    assert pii.detect_pii(documents(spark, [])).collect() == []


def test_detection_matches_regex_reference_on_sample_data(spark, sample_dir):
    expected = []
    for doc_id, text in run_sql(
        sample_dir, "SELECT doc_id, coalesce(text, '') FROM documents"
    ):
        spans = reference_find_pii(text)
        serialized_spans = ",".join("{}:{}:{}".format(*span) for span in spans)
        counts = [sum(span[0] == kind for span in spans) for kind in PATTERNS]
        expected.append(
            (doc_id, *counts, hashlib.sha256(serialized_spans.encode()).hexdigest())
        )
    assert_same_rows(queries.personal_data(spark, sample_dir).drop("spans"), expected)
