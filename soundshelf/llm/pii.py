"""Detect and redact personally identifiable information (PII) and secrets.

A regular expression finds candidate spans, and a validator filters them if the format has one. Each
span starts with its recognizer's base score, which context words raise or lower. Email addresses,
IPv4 addresses, long card numbers, international phone numbers and IBANs meet the default threshold
regardless of context. More ambiguous formats need a supporting context word. So do high-entropy
strings, which count as secrets near a word like ``token`` and are assumed to be checksums otherwise.
"""

import ipaddress
import math
from collections import Counter
from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F

from soundshelf.llm.texts import slices_by_size

THRESHOLD = 0.5
CONTEXT_CHARS = 48
CONTEXT_WEIGHT = 0.3
# Entropy in bits per character. Nearly all random 32-digit hexadecimal strings reach this value.
MIN_SECRET_ENTROPY_BITS = 2.8

# Words that suggest a number is a non-sensitive identifier.
NEGATIVE_CONTEXT_WORDS = frozenset(
    "build invoice isbn model order serial sku tracking version".split()
)
# Country codes by IBAN length, per ISO 13616.
_IBAN_COUNTRIES = {
    15: "NO",
    16: "BE",
    18: "DK FI FO GL NL",
    19: "MK SI",
    20: "AT BA EE KZ LT LU XK",
    21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA",
    23: "AE GI IL IQ",
    24: "AD CZ ES MD PK RO SA SE SK TN",
    25: "PT",
    26: "IS TR",
    27: "FR GR IT MC MR SM",
    28: "AL AZ BY CY DO GT HU LB PL",
    29: "BR EG QA UA",
    30: "JO KW MU",
    31: "MT",
}
_IBAN = "|".join(
    rf"(?:{countries.replace(' ', '|')})[0-9]{{2}}(?: ?[A-Z0-9]){{{length - 4}}}"
    for length, countries in _IBAN_COUNTRIES.items()
)
_WORD = regex.compile(r"\p{L}+")
_DIGIT_RUN = regex.compile("[0-9]+")
_NOT_DIGIT = regex.compile("[^0-9]+")

Validator = Callable[[str], bool]


class Span(NamedTuple):
    """A detected PII span. Offsets are zero-based code points, and ``end`` is exclusive."""

    kind: str
    start: int
    end: int
    score: float


class Recognizer(NamedTuple):
    """Detection rules for one kind of PII.

    Attributes:
        hint: Cheap RE2 prefilter that must match every text containing a match. Texts that fail it
            are skipped.
        pattern: Regex whose leftmost non-overlapping matches are the candidates.
        is_valid: Validates a candidate. A rejected candidate is not searched for nested matches.
        score: Base score of a valid match, before adjusting for context.
        words: Lowercase context words that raise the score.
    """

    kind: str
    hint: str
    pattern: str
    is_valid: Validator
    score: float
    words: frozenset[str]


def passes_luhn(digits: str) -> bool:
    """Return whether a payment card number has a valid Luhn checksum."""
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def passes_mod97(account: str) -> bool:
    """Return whether an IBAN has a valid mod-97 checksum."""
    compact = account.replace(" ", "")
    return (
        int("".join(str(int(char, 36)) for char in compact[4:] + compact[:4])) % 97 == 1
    )


def _make_digit_validator(
    min_digits: int, max_digits: int, check: Validator = bool
) -> Validator:
    def is_valid(match: str) -> bool:
        digits = _NOT_DIGIT.sub("", match)
        return min_digits <= len(digits) <= max_digits and check(digits)

    return is_valid


def _is_ipv4(match: str) -> bool:
    octets = [octet.lstrip("0") or "0" for octet in match.split(".")]
    return all(len(octet) <= 3 and int(octet) <= 255 for octet in octets)


def _is_ipv6(match: str) -> bool:
    try:
        return ipaddress.IPv6Address(match) in ipaddress.IPv6Network("2000::/3")
    except ValueError:
        return False


def _is_ssn(match: str) -> bool:
    area, group, serial = map(int, match.split("-"))
    return 0 < area < 900 and area != 666 and group > 0 and serial > 0


def _looks_random(match: str) -> bool:
    """Return whether the match has a letter, at least two digit runs and high Shannon entropy."""
    probabilities = (count / len(match) for count in Counter(match).values())
    is_mixed = len(_DIGIT_RUN.findall(match)) >= 2 and any(map(str.isalpha, match))
    return (
        is_mixed
        and -sum(p * math.log2(p) for p in probabilities) >= MIN_SECRET_ENTROPY_BITS
    )


_SECRET_WORDS = frozenset(
    "apikey auth authorization bearer credentials key passwd password secret token".split()
)
_CARD_WORDS = frozenset(
    "amex card carte credit debit karte mastercard tarjeta visa".split()
)
_PHONE_WORDS = frozenset(
    "call cell fax mobile phone tel telefon telephone teléfono téléphone".split()
)
_HOST_WORDS = frozenset("address client host ip ipv login server".split())

# The lookbehinds and possessive quantifiers in the first two patterns do not affect what matches.
# They keep the search linear on long runs of letters or digits.
RECOGNIZERS = (
    Recognizer(
        "email",
        "@",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+",
        bool,
        0.9,
        frozenset("contact correo courriel email mail mailto write".split()),
    ),
    Recognizer(
        "ip",
        r"[0-9]\.[0-9]",
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        _is_ipv4,
        0.85,
        _HOST_WORDS,
    ),
    Recognizer(
        "card",
        "(?:[0-9][ -]?){16}",
        "[0-9]++(?:[ -][0-9]++)*+",
        _make_digit_validator(16, 19, passes_luhn),
        0.9,
        _CARD_WORDS,
    ),
    Recognizer(
        "phone",
        r"\+[0-9]",
        r"\+[0-9][ ().0-9-]+[0-9]",
        _make_digit_validator(8, 15),
        0.85,
        _PHONE_WORDS,
    ),
    Recognizer(
        "iban",
        "[A-Z]{2}[0-9]{2}",
        rf"\b(?:{_IBAN})\b",
        passes_mod97,
        0.9,
        frozenset("account bank compte cuenta iban konto transfer".split()),
    ),
    Recognizer(
        "ipv6",
        "[0-9a-fA-F]{4}:",
        r"(?<![\w:])[23][0-9a-fA-F]{3}(?::[0-9a-fA-F]{0,4}){2,7}(?![\w:])",
        _is_ipv6,
        0.6,
        _HOST_WORDS,
    ),
    Recognizer(
        "access_key",
        "A[KS]IA|gh[oprsu]_|xox[abprs]-|eyJ",
        r"(?<![\w-])(?:A[KS]IA[A-Z2-7]{16}\b|gh[oprsu]_\w{36,}+|xox[abprs]-[\w-]{20,}+"
        r"|eyJ[\w-]{10,}+\.eyJ[\w-]{10,}+\.[\w-]{10,}+)",
        bool,
        0.9,
        _SECRET_WORDS,
    ),
    Recognizer(
        "secret",
        "[A-Za-z0-9+/_-]{24}",
        "(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{24,}+={0,2}",
        _looks_random,
        0.3,
        _SECRET_WORDS,
    ),
    Recognizer(
        "short_card",
        "(?:[0-9][ -]?){13}",
        "[0-9]++(?:[ -][0-9]++)*+",
        _make_digit_validator(13, 15, passes_luhn),
        0.4,
        _CARD_WORDS,
    ),
    Recognizer(
        "local_phone",
        "[0-9]{3}[ .-][0-9]{4}",
        r"(?<![\w+-])(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}\b",
        bool,
        0.3,
        _PHONE_WORDS,
    ),
    Recognizer(
        "ssn",
        "-[0-9]{2}-",
        r"(?<![\w-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![\w-])",
        _is_ssn,
        0.4,
        frozenset("security social ssn taxpayer".split()),
    ),
)
# PII kinds that can match without containing a digit.
_WORD_LIKE_KINDS = ("email", "access_key")


def detect_pii_spans(text: Column | str, threshold: float = THRESHOLD) -> Column:
    """Return spans scoring at least ``threshold`` as an array of ``kind, start, end, score``.

    Spans are ordered by kind, following ``RECOGNIZERS``, then by start offset. Spans of different
    kinds may overlap. The full text is scanned in linear time, and null or empty text yields an
    empty array. Rows are processed independently, so duplicates and other columns have no effect,
    and empty input produces empty output.
    """
    fields = {
        "kind": pa.string(),
        "start": pa.int64(),
        "end": pa.int64(),
        "score": pa.float64(),
    }

    @F.arrow_udf("array<struct<kind: string, start: long, end: long, score: double>>")
    def find(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for chunk in slices_by_size(texts):
                yield pa.array(
                    find_spans(texts[chunk], threshold), pa.list_(pa.struct(fields))
                )

    return find(text)


def redact_pii(text: Column | str, threshold: float = THRESHOLD) -> Column:
    """Replace each PII span with a placeholder for its kind, such as ``[EMAIL]``.

    Overlapping spans are merged and use the first span's placeholder. Nulls and text without PII
    are returned unchanged.
    """

    @F.arrow_udf("string")
    def redact(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for chunk in slices_by_size(texts):
                pairs = zip(
                    texts[chunk].to_pylist(), find_spans(texts[chunk], threshold)
                )
                yield pa.array(
                    [text and mask_spans(text, spans) for text, spans in pairs],
                    pa.string(),
                )

    return redact(text)


def find_spans(texts: pa.Array, threshold: float = THRESHOLD) -> list[list[Span]]:
    """Return the PII spans detected in each text."""
    results = [[] for _ in range(len(texts))]
    any_hint = "|".join(
        recognizer.hint
        for recognizer in RECOGNIZERS
        if recognizer.kind in _WORD_LIKE_KINDS
    )
    indices = pc.indices_nonzero(pc.match_substring_regex(texts, f"[0-9]|{any_hint}"))
    candidates = texts.take(indices)
    for recognizer in RECOGNIZERS:
        has_hint = pc.match_substring_regex(candidates, recognizer.hint)
        for i, text in zip(
            indices.filter(has_hint).to_pylist(),
            candidates.filter(has_hint).to_pylist(),
        ):
            spans = [
                span for span in _recognize(text, recognizer) if span.score >= threshold
            ]
            is_ambiguous = recognizer.score < THRESHOLD
            results[i] += (
                _drop_covered_spans(spans, results[i], len(text))
                if is_ambiguous
                else spans
            )
    return results


def mask_spans(text: str, spans: Sequence[Span]) -> str:
    """Replace each span in ``text`` with a placeholder for its kind."""
    parts, offset = [], 0
    for span in sorted(spans, key=lambda span: (span.start, -span.end)):
        if span.start >= offset:
            parts += text[offset : span.start], f"[{span.kind.upper()}]"
        offset = max(offset, span.end)
    return "".join(parts) + text[offset:]


def _recognize(text: str, recognizer: Recognizer) -> Iterator[Span]:
    for match in regex.finditer(recognizer.pattern, text):
        if recognizer.is_valid(match[0]):
            start, end = match.span()
            before = text[max(0, start - CONTEXT_CHARS) : start]
            context = set(
                _WORD.findall(f"{before} {text[end : end + CONTEXT_CHARS]}".lower())
            )
            evidence = bool(context & recognizer.words) - bool(
                context & NEGATIVE_CONTEXT_WORDS
            )
            score = min(1.0, max(0.0, recognizer.score + CONTEXT_WEIGHT * evidence))
            yield Span(recognizer.kind, start, end, round(score, 2))


def _drop_covered_spans(
    spans: list[Span], accepted_spans: list[Span], text_length: int
) -> list[Span]:
    """Drop spans fully covered by accepted spans, such as the local part of a phone number."""
    covered = bytearray(text_length)
    for span in accepted_spans:
        covered[span.start : span.end] = b"\x01" * (span.end - span.start)
    return [span for span in spans if not all(covered[span.start : span.end])]
