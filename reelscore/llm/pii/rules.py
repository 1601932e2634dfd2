"""The kinds of personal data, and the four that a pattern and a check can find on their own."""

import re
from typing import NamedTuple

RULE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*RULE_KINDS, "name", "address", "national_id", "secret")


class Span(NamedTuple):
    """A labelled text span with code point offsets. The end is exclusive."""

    start: int
    end: int
    kind: str

    def order(self) -> tuple[int, int, int]:
        """Return the sort key: start offset, then position in KINDS, then end offset."""
        return self.start, KINDS.index(self.kind), self.end


def passes_luhn(digits: str) -> bool:
    """Return whether the last digit is a valid Luhn check digit."""
    doubled_sum = sum(sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (doubled_sum + sum(map(int, digits[::-2]))) % 10 == 0


def _digits(found: str) -> str:
    return re.sub("[^0-9]", "", found)


def _is_ip(found: str) -> bool:
    octets = [octet.lstrip("0") or "0" for octet in found.split(".")]
    return len(octets) == 4 and all(
        len(octet) <= 3 and int(octet) <= 255 for octet in octets
    )


def _is_card(found: str) -> bool:
    return (
        len(found) >= 12
        and 12 <= len(_digits(found)) <= 19
        and passes_luhn(_digits(found))
    )


# The email and IP patterns make their suffixes optional and rely on the validators to require them. This way an
# invalid run of letters or digits is scanned once, instead of being rescanned from each of its characters.
RULES = {
    "email": (
        re.compile(r"[A-Za-z0-9._%+-]+(@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+)?"),
        lambda found: "@" in found,
    ),
    "ip": (re.compile(r"[0-9]+((\.[0-9]+){3})?"), _is_ip),
    "card": (re.compile(r"[0-9](?:[ -]?[0-9])++"), _is_card),
    "phone": (
        re.compile(r"\+[0-9][ ().0-9-]+[0-9]"),
        lambda found: 9 <= len(_digits(found)) <= 15,
    ),
}


def find_rule_spans(text: str) -> list[Span]:
    """Return the leftmost non-overlapping matches for each kind. Invalid matches are dropped, not shortened."""
    has_digit = any(digit in text for digit in "0123456789")
    return [
        Span(*match.span(), kind)
        for kind, (pattern, is_valid) in RULES.items()
        if ("@" in text if kind == "email" else has_digit)
        for match in pattern.finditer(text)
        if is_valid(match[0])
    ]
