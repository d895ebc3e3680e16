"""Extract known and candidate PII mentions from a single text, along with their context words."""

import re
import string
from bisect import bisect_left
from collections.abc import Collection, Iterator
from itertools import accumulate

# PII kinds detected by format alone, in the tie-break order for spans with the same start offset.
BASE_KINDS = ("email", "ip", "card", "phone")
# A code that can only be identified as PII from context, and a number known not to be PII.
CANDIDATE, HARMLESS = "identifier", "harmless"
# A number short enough to mean other things elsewhere, so only its local context can mark it as PII.
SHORT_NUMBER = "number"

# Matches the tokens that are compared against seeds.
TOKEN_PATTERN = r"\w++(?:[./-]\w++)*+"

_EMAIL_LOCAL_CHARS = string.ascii_letters + string.digits + "._%+-"
_EMAIL_DOMAIN_PATTERN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# The lookbehinds are only an optimisation: they avoid rescanning a long run from every character.
_IP_PATTERN = re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}")
_CARD_PATTERN = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE_PATTERN = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_CODE_PATTERN = re.compile(
    r"(?<![\w./-])(?=[A-Za-z_./-]*+[0-9])[A-Za-z0-9]++(?:[_./-][A-Za-z0-9]++)*+"
)
# Dates, year ranges, decimals, version numbers, ordinals and times of day.
_NON_PII_PATTERN = re.compile(
    r"\d{4}[-/.]\d\d?[-/.]\d\d?|\d\d?[-/.]\d\d?[-/.]\d{2,4}|(?:19|20)\d\d[-/](?:19|20)?\d\d"
    r"|\d+\.\d+|v?\d\d?\.\d+\.\d+|\d{1,3}(?:st|nd|rd|th)|\d\d?[ap]m"
)
_NON_DIGIT_PATTERN = re.compile(r"[^0-9]+")
_WORD_PATTERN = re.compile(r"[^\W\d_]+")
_CONTEXT_CHARS = 64
_LONG_NUMBER_CHARS, _LONG_NUMBER_DIGITS = 6, 4


def find_mentions(text: str, seeds: Collection[str] = ()) -> list[dict]:
    """Return each mention's `start`, `end`, `kind`, `instance` and `patterns`, sorted by start.

    Base spans of the same kind are leftmost, non-overlapping matches. Other mentions never overlap
    a base span. They are codes of any length that contain a digit, and tokens whose lowercase form
    is in `seeds`.
    """
    base_spans = sorted(_find_base_spans(text), key=lambda span: span[0])
    spans = sorted(
        [*base_spans, *_find_code_spans(text, base_spans, seeds)],
        key=lambda span: span[0],
    )
    return [
        {
            "start": start,
            "end": end,
            "kind": kind,
            "instance": text[start:end].lower(),
            "patterns": _extract_context_patterns(text, start, end),
        }
        for start, end, kind in spans
    ]


def _find_base_spans(text: str) -> Iterator[tuple[int, int, str]]:
    yield from _find_email_spans(text)
    for match in _IP_PATTERN.finditer(text):
        octets = [octet.lstrip("0") for octet in match[0].split(".")]
        if all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets):
            yield *match.span(), "ip"
    for match in _CARD_PATTERN.finditer(text):
        if 12 <= len(digits := _extract_digits(match[0])) <= 19 and _passes_luhn(
            digits
        ):
            yield *match.span(), "card"
    for match in _PHONE_PATTERN.finditer(text):
        if 9 <= len(_extract_digits(match[0])) <= 15:
            yield *match.span(), "phone"


def _find_email_spans(text: str) -> Iterator[tuple[int, int, str]]:
    """Find emails by scanning outwards from each @, which takes linear time even in very long words."""
    scan_start = 0
    for domain_match in _EMAIL_DOMAIN_PATTERN.finditer(text):
        start = scan_start + len(
            text[scan_start : domain_match.start()].rstrip(_EMAIL_LOCAL_CHARS)
        )
        scan_start = domain_match.start()
        if start < domain_match.start():
            scan_start = domain_match.end()
            yield start, domain_match.end(), "email"


def _find_code_spans(
    text: str, base_spans: list[tuple[int, int, str]], seeds: Collection[str]
) -> Iterator[tuple[int, int, str]]:
    base_starts = [start for start, _, _ in base_spans]
    running_max_ends = list(
        accumulate((end for _, end, _ in base_spans), max, initial=0)
    )
    kind_by_span = {
        match.span(): _classify_code(match[0]) for match in _CODE_PATTERN.finditer(text)
    }
    if seeds:
        seed_spans = {
            m.start(): m.end()
            for m in re.finditer(TOKEN_PATTERN, text)
            if m[0].lower() in seeds
        }
        kind_by_span = {
            span: kind
            for span, kind in kind_by_span.items()
            if span[0] not in seed_spans
        }
        kind_by_span |= dict.fromkeys(seed_spans.items(), CANDIDATE)
    for (start, end), kind in kind_by_span.items():
        if running_max_ends[bisect_left(base_starts, end)] <= start:
            yield start, end, kind


def _classify_code(code: str) -> str:
    if _NON_PII_PATTERN.fullmatch(code):
        return HARMLESS
    is_long = (
        len(code) >= _LONG_NUMBER_CHARS
        and len(_extract_digits(code)) >= _LONG_NUMBER_DIGITS
    )
    return CANDIDATE if is_long or _WORD_PATTERN.search(code) else SHORT_NUMBER


def _extract_context_patterns(text: str, start: int, end: int) -> list[str]:
    """Return the word patterns before, around and after a span, with `_` as its placeholder."""
    left_words = _WORD_PATTERN.findall(
        text[max(0, start - _CONTEXT_CHARS) : start].lower()
    )
    right_words = _WORD_PATTERN.findall(text[end : end + _CONTEXT_CHARS].lower())
    return [
        " ".join([*left_words[len(left_words) - n_left :], "_", *right_words[:n_right]])
        for n_left, n_right in ((1, 0), (2, 0), (1, 1), (0, 2))
        if n_left <= len(left_words) and n_right <= len(right_words)
    ]


def _extract_digits(text: str) -> str:
    return _NON_DIGIT_PATTERN.sub("", text)


def _passes_luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0
