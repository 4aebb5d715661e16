"""Test PII detection. Every address, number and key is synthetic or a published test value."""

import hashlib
import re
import time

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from soundshelf.llm.pii import find_spans, mask_spans, detect_pii_spans, redact_pii
from soundshelf.llm.queries import BASE_KINDS, personal_data
from tests.compare import assert_same_rows
from tests.llm.corpus import documents, make_edge_case_rows
from tests.tables import read_rows

REFERENCE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
FRAGMENTS = [*"a_@.+-() 019é\U0001f3bb٣", "b@c.d", "1.2", "255.", "256", "0007."]
FRAGMENTS += ["4111 1111", "version", "4111111111111111", "+44 20 7946"]
# Synthetic test values; neither is a real credential.
RANDOM_HEX = hashlib.sha1(b"made up").hexdigest()
FAKE_KEY = "AKIA" + "MADEUP" * 2 + "TEST"


def is_valid(kind: str, match: str) -> bool:
    digits = [int(char) for char in reversed(match) if char.isdigit()]
    luhn = sum(
        sum(divmod(digit * (1 + index % 2), 10)) for index, digit in enumerate(digits)
    )
    if kind == "ip":
        return max(map(int, match.split("."))) <= 255
    if kind == "card":
        return 16 <= len(digits) <= 19 and luhn % 10 == 0
    return kind == "email" or 8 <= len(digits) <= 15


def reference_spans(text: str) -> list[tuple]:
    matches = (
        (kind, m)
        for kind, pattern in REFERENCE_PATTERNS.items()
        for m in re.finditer(pattern, text)
    )
    return [
        (kind, *match.span()) for kind, match in matches if is_valid(kind, match[0])
    ]


def detect_spans(text: str) -> list:
    return find_spans(pa.array([text]))[0]


@settings(deadline=None, max_examples=600)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=20).map("".join))
def test_base_kinds_match_reference_spans(text):
    assert [
        span[:3] for span in detect_spans(text) if span.kind in BASE_KINDS
    ] == reference_spans(text)


@pytest.mark.parametrize(
    ("text", "masked"),
    [
        ("a@b.c_d@e.f, x@y", "[EMAIL][EMAIL], x@y"),
        ("10.0.0.255 10.0.0.256", "[IP] 10.0.0.256"),
        ("4111-1111-1111-1111 or 4111111111111112", "[CARD] or 4111111111111112"),
        ("call +1 (555) 555-0100.", "call [PHONE]."),
        ("GB82 WEST 1234 5698 7654 32 BIC", "[IBAN] BIC"),
        (
            "DE89370400440532013000, DE88370400440532013000",
            "[IBAN], DE88370400440532013000",
        ),
        ("2001:db8::8a2e:370:7334 at 2024:10:05", "[IPV6] at 2024:10:05"),
        ("Amex 3782 822463 10005", "Amex [SHORT_CARD]"),
        ("Phone: (555) 555-0100", "Phone: [LOCAL_PHONE]"),
        (
            "078-05-1120 is the SSN, not 000-05-1120",
            "[SSN] is the SSN, not 000-05-1120",
        ),
        ("root@10.0.0.1 logs in", "[EMAIL] logs in"),
        (f'token = "{RANDOM_HEX}"', 'token = "[SECRET]"'),
        ("API_KEY: made/Up+For7The3Test9Only0x==", "API_KEY: [SECRET]"),
        (f"use {FAKE_KEY}.", "use [ACCESS_KEY]."),
        (f"token ghp_{RANDOM_HEX}", "token [ACCESS_KEY]"),
    ],
)
def test_masking_uses_validators_and_context(text, masked):
    assert mask_spans(text, detect_spans(text)) == masked


@pytest.mark.parametrize(
    "text",
    [
        "378282246310005, 555-555-0100 and 078-05-1120",
        "call about order 555-555-0100",
        f"phone {'far ' * 20}555-555-0100",
        "In 2019, 3.5% of 1,200 people read version 3.1.4 at 10:30.",
        f"fixed in commit {RANDOM_HEX}",
        f"the key is a-long-name-with-many-parts-2021, or token {'01ab' * 10}",
    ],
)
def test_ignores_low_confidence_matches(text):
    assert detect_spans(text) == []


def test_context_words_adjust_score():
    scores = [
        detect_spans(f"{word} 1.2.3.4")[0].score
        for word in ("Version", "see", "server")
    ]
    assert scores == [0.55, 0.85, 1.0]
    assert [span.kind for span in detect_spans("phone +1 (555) 555-0100")] == ["phone"]


def test_repetitive_input_is_scanned_in_linear_time():
    start_time = time.process_time()
    for unit in (
        "a",
        "1",
        "1 ",
        "1.1x",
        "a.",
        "+1",
        "(",
        "a@",
        "2001:",
        "0",
        "eyJ",
        "xoxb-",
    ):
        assert detect_spans(f"+1{unit * 200_000}x.1 1.1 @ a@b.c")[0].kind == "email"
    assert detect_spans(f"{'0' * 9000}1.2.3.4")[0][:3] == ("ip", 0, 9007)
    assert time.process_time() - start_time < 20


def test_column_functions_handle_edge_case_rows(spark):
    rows = make_edge_case_rows() + [(None, "\U0001f3bb é a@b.c")] * 2
    actual = documents(spark, rows).select(
        "doc_id", detect_pii_spans("text"), redact_pii("text")
    )
    span = {"kind": "email", "start": 4, "end": 9, "score": 0.9}
    expected = [(id_, [], text) for id_, text in rows[:-2]]
    assert_same_rows(actual, expected + [(None, [span], "\U0001f3bb é [EMAIL]")] * 2)
    assert (
        documents(spark, [])
        .select(detect_pii_spans("text"), redact_pii("text"))
        .collect()
        == []
    )


def test_personal_data_on_sample_documents(spark, medium_dir):
    expected = []
    for doc in read_rows(medium_dir, "documents"):
        spans = reference_spans(doc["text"])
        serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
        counts = (sum(span[0] == kind for span in spans) for kind in BASE_KINDS)
        digest = hashlib.sha256(serialized_spans.encode()).hexdigest()
        injected_secrets = re.finditer('(?<=token = ")[0-9a-f]+', doc["text"])
        secret_spans = (
            f"secret:{match.start()}:{match.end()}" for match in injected_secrets
        )
        all_spans = ",".join(filter(None, [serialized_spans, *secret_spans]))
        expected.append((doc["doc_id"], *counts, digest, all_spans))
    assert sum("secret" in row[-1] for row in expected) > 5
    assert_same_rows(personal_data(spark, medium_dir), expected)
