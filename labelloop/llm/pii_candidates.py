"""Extract validated and candidate PII spans from text. Offsets are in code points.

Every search runs in time linear in the text length, regardless of content.
"""

import re
import string
from bisect import bisect_left
from collections.abc import Iterator
from itertools import accumulate
from typing import NamedTuple

BASE_KINDS = ("email", "ip", "card", "phone")
# Patterns for the candidate spans that labelers vote on, by kind. Earlier patterns take precedence.
CANDIDATE_PATTERNS = {
    "mailbox": (
        r"[\w.+-]{1,64}+ ?[\[(]at[\])] ?[\w-]{1,63}(?:(?: ?[\[(]dot[\])] ?|\.)[\w-]{1,63}){1,6}"
    ),
    "host": r"(?:[0-9A-Fa-f]{1,4}:){7}[0-9A-Fa-f]{1,4}",
    "account": r"[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[0-9]{1,3})?",
    "address": r"[0-9]{1,5}(?: [A-Z][a-z]{1,20}){2,4}",
    "date": r"[0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{1,2}[./][0-9]{1,2}[./][0-9]{4}",
    "number": r"\(?[0-9](?:[ ().-]{0,2}[0-9]){6,22}",
    "secret": (
        r"(?:(?<==)|(?<==[\"'])|(?<=[=:] [\"']))[\w/+-]{6,200}"
        r"|[A-Za-z_-]*+[0-9][A-Za-z0-9_-]*+(?<=[\w-]{6})|AKIA[A-Z]{16}"
    ),
    "name": r"[A-ZÀ-Þ][a-zß-ÿ]{1,20}(?: [A-ZÀ-Þ][a-zß-ÿ]{1,20}){1,3}",
}
KINDS = (*BASE_KINDS, *CANDIDATE_PATTERNS)

_LOCAL_PART = frozenset(string.ascii_letters + string.digits + "._%+-")
_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IP = re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_CANDIDATE = re.compile(
    r"(?<![\w-])(?:"
    + "|".join(f"(?P<{kind}>{pattern})" for kind, pattern in CANDIDATE_PATTERNS.items())
    + r")(?!\w)"
)


class Span(NamedTuple):
    """A text span. ``valid`` is the validation result, or ``None`` if its kind has no validator."""

    kind: str
    start: int
    end: int
    valid: bool | None


def base_spans(text: str) -> Iterator[Span]:
    """Yield the leftmost, non-overlapping matches of each base kind that pass validation."""
    yield from _find_emails(text)
    for kind, pattern, is_valid in (
        ("ip", _IP, _is_valid_ip),
        ("card", _CARD, _is_valid_card),
        ("phone", _PHONE, _is_valid_phone),
    ):
        yield from (
            Span(kind, *m.span(), True)
            for m in pattern.finditer(text)
            if is_valid(m[0])
        )


def all_spans(text: str) -> list[Span]:
    """Return the base spans and any candidates of other kinds that do not overlap them."""
    spans = sorted(base_spans(text), key=lambda span: span.start)
    starts = [span.start for span in spans]
    max_ends = [0, *accumulate((span.end for span in spans), max)]
    for match in _CANDIDATE.finditer(text):
        if max_ends[bisect_left(starts, match.end())] <= match.start():
            valid = _is_valid_iban(match[0]) if match.lastgroup == "account" else None
            spans.append(Span(match.lastgroup, *match.span(), valid))
    return spans


def _find_emails(text: str) -> Iterator[Span]:
    """Yield the usual email regex's matches, scanning left from ``@`` to avoid backtracking."""
    last_end = 0
    for domain in _DOMAIN.finditer(text):
        start = domain.start()
        while start > last_end and text[start - 1] in _LOCAL_PART:
            start -= 1
        if start < domain.start():
            last_end = domain.end()
            yield Span("email", start, last_end, True)


def _is_valid_ip(value: str) -> bool:
    octets = [octet.lstrip("0").zfill(3) for octet in value.split(".")]
    return all(len(octet) == 3 and octet <= "255" for octet in octets)


def _is_valid_card(value: str) -> bool:
    digits = value.replace(" ", "").replace("-", "")
    if not 16 <= len(digits) <= 19:
        return False
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def _is_valid_phone(value: str) -> bool:
    return 8 <= sum(map(str.isdigit, value)) <= 15


def _is_valid_iban(value: str) -> bool:
    rotated = (value[4:] + value[:4]).replace(" ", "")
    return int("".join(str(int(character, 36)) for character in rotated)) % 97 == 1
