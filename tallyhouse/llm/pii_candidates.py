"""Recognizers that generate candidate PII spans. They favour recall, so spans overlap and many are false positives.

Every pattern matches within a single line and runs in time linear in the line length.
"""

import ipaddress
import re
from collections.abc import Callable, Iterator
from typing import NamedTuple

import regex

CONTEXT_CHARACTERS = 40


class Candidate(NamedTuple):
    """A span in code point offsets, `end` exclusive. `verified` means it passed checksum or range validation."""

    kind: str
    start: int
    end: int
    certain: bool
    verified: bool
    generator: int
    before: str
    value: str
    after: str


class _Recognizer(NamedTuple):
    """A pattern and validator for one kind of PII.

    A `strict` pattern is specific enough that a verified match needs no classifier. The span is the pattern's
    capture group if it has one, otherwise the whole match.
    """

    kind: str
    pattern: re.Pattern | regex.Pattern
    verify: Callable[[str], bool] = bool
    strict: bool = False


def _extract_digits(value: str) -> str:
    return re.sub("[^0-9]", "", value)


def passes_luhn(value: str) -> bool:
    reversed_digits = enumerate(map(int, reversed(_extract_digits(value))))
    return (
        sum(
            sum(divmod(digit * (1 + index % 2), 10)) for index, digit in reversed_digits
        )
        % 10
        == 0
    )


def is_iban(value: str) -> bool:
    compact = value.replace(" ", "")
    return (
        int("".join(str(int(char, 36)) for char in compact[4:] + compact[:4])) % 97 == 1
    )


def _is_card(value: str) -> bool:
    return 12 <= len(_extract_digits(value)) <= 19 and passes_luhn(value)


def _is_phone(value: str) -> bool:
    return 9 <= len(_extract_digits(value)) <= 15


def _is_ipv4(value: str) -> bool:
    return all(
        len(octet.lstrip("0")) <= 3 and int(octet[-3:]) <= 255
        for octet in value.split(".")
    )


def _is_ipv6(value: str) -> bool:
    try:
        return not ipaddress.IPv6Address(value).is_unspecified
    except ValueError:
        return False


def _is_social_security_number(value: str) -> bool:
    return bool(
        re.fullmatch(
            r"(?!000|666|9)[0-9]{3}(?!00)[0-9]{2}(?!0000)[0-9]{4}",
            _extract_digits(value),
        )
    )


_MONTH = r"(?:Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec)[a-z]{0,6}"
_STREET = "Street|St|Avenue|Ave|Road|Rd|Lane|Ln|Drive|Dr|Boulevard|Blvd|Court|Way|Place"
_AT, _DOT = (rf"(?: ?[\[(]{word}[\])] ?| {word} )" for word in ("at", "dot"))

# Lookbehinds in the strict patterns do not affect the matches. They avoid retrying a long run at every offset.
RECOGNIZERS = (
    _Recognizer(
        "email",
        regex.compile(
            r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+"
        ),
        strict=True,
    ),
    _Recognizer(
        "ip", re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"), _is_ipv4, strict=True
    ),
    _Recognizer(
        "card", re.compile(r"[0-9](?:[ -]?[0-9]){11,}+"), _is_card, strict=True
    ),
    _Recognizer(
        "phone", re.compile(r"\+[0-9][ ().0-9-]+[0-9]"), _is_phone, strict=True
    ),
    _Recognizer(
        "email",
        re.compile(
            rf"(?i)\b[\w.+-]{{1,64}}{_AT}[\w-]{{1,63}}(?:(?:{_DOT}|\.)[a-z-]{{2,63}}){{1,4}}\b"
        ),
    ),
    _Recognizer(
        "ip",
        re.compile(r"(?i)(?<![\w:])(?:[0-9a-f]{0,4}:){2,7}[0-9a-f]{1,4}(?![\w:])"),
        _is_ipv6,
    ),
    _Recognizer(
        "card",
        re.compile(r"(?<![0-9])(?=([0-9]{4}(?:[ .-]?[0-9]{4}){3})(?![0-9]))"),
        _is_card,
    ),
    _Recognizer(
        "phone",
        re.compile(
            r"(?<![\w+])(?:\+[0-9]{1,3}[ .-]?)?(?:\([0-9]{3}\) ?|[0-9]{3}[ .-]?)[0-9]{3}[ .-]?[0-9]{4}(?!\w)"
        ),
        _is_phone,
    ),
    _Recognizer(
        "phone",
        re.compile(r"(?<![\w+.-])\(?0[0-9]{1,4}\)?(?:[ ./-]?[0-9]){6,10}(?!\w)"),
        _is_phone,
    ),
    _Recognizer(
        "national_id",
        re.compile(r"\b[0-9]{3}[ -]?[0-9]{2}[ -]?[0-9]{4}\b"),
        _is_social_security_number,
    ),
    _Recognizer(
        "iban",
        re.compile(r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[0-9]{1,3})?\b"),
        is_iban,
    ),
    _Recognizer(
        "secret",
        re.compile(
            r"\b(?:(?:AKIA|ASIA)[A-Z0-9]{16}\b|(?:gh[pousr]_|xox[abps]-|AIza|[sr]k_live_|sk-)[\w-]{20,}+)"
        ),
    ),
    _Recognizer(
        "secret",
        re.compile(
            r"""(?i)(?:(?:password|passwd|pwd|secret|token|key)["']? ?[:=] ?["']?|bearer )([^\s"',;]{6,}+)"""
        ),
    ),
    _Recognizer(
        "secret",
        re.compile(r"(?<![\w+/-])(?=[A-Za-z_+/-]*+[0-9])[A-Za-z0-9_+/-]{24,}+={0,2}"),
    ),
    _Recognizer(
        "birth_date",
        re.compile(
            rf"\b(?:[0-9]{{1,2}}[./-][0-9]{{1,2}}[./-]|[0-9]{{1,2}} {_MONTH} |{_MONTH} [0-9]{{1,2}}, )[12][0-9]{{3}}\b"
            r"|\b[12][0-9]{3}-[01][0-9]-[0-3][0-9]\b"
        ),
    ),
    _Recognizer(
        "address",
        re.compile(rf"\b[0-9]{{1,5}} (?:[A-Za-z]{{2,20}} ){{1,3}}(?i:{_STREET})\b"),
    ),
)

PII_KINDS = tuple(dict.fromkeys(recognizer.kind for recognizer in RECOGNIZERS))

# Every recognizer match contains this pattern or one of these keywords (case-insensitive).
_PREFILTER_PATTERN = re.compile(r"[0-9@=:_\[(]|\.\S")
_PREFILTER_KEYWORDS = (" dot ", "bearer ", "akia", "asia", "aiza", "xox", "sk-")


def find_candidates(text: str) -> list[Candidate]:
    """Return the matches of all recognizers. Matches from a single recognizer are leftmost and non-overlapping."""
    return [
        _build_candidate(text, line_offset, recognizer_index, match)
        for line_offset, line in _prefilter_lines(text)
        for recognizer_index, recognizer in enumerate(RECOGNIZERS)
        for match in recognizer.pattern.finditer(line)
    ]


def _prefilter_lines(text: str) -> Iterator[tuple[int, str]]:
    """Yield (offset, line) for lines that may contain PII. Most are plain prose, which a cheap check rules out."""
    offset = 0
    for line in text.split("\n"):
        lowered = line.lower()
        if _PREFILTER_PATTERN.search(line) or any(
            keyword in lowered for keyword in _PREFILTER_KEYWORDS
        ):
            yield offset, line
        offset += len(line) + 1


def _build_candidate(
    text: str, line_offset: int, recognizer_index: int, match: re.Match
) -> Candidate:
    recognizer = RECOGNIZERS[recognizer_index]
    start, end = (
        line_offset + position for position in match.span(match.lastindex or 0)
    )
    value = text[start:end]
    verified = recognizer.verify(value)
    before = text[max(start - CONTEXT_CHARACTERS, 0) : start]
    after = text[end : end + CONTEXT_CHARACTERS]
    return Candidate(
        recognizer.kind,
        start,
        end,
        recognizer.strict and verified,
        verified,
        recognizer_index,
        before,
        value,
        after,
    )
