"""Regex rules for secret detection."""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import astuple, dataclass

from xxhash import xxh3_64_digest


@dataclass(frozen=True)
class SecretRule:
    """A regex whose capture ``group`` is reported as a secret if it has at least ``min_length`` characters.

    Patterns must use syntax supported by both Python and RE2. Character classes and case folding are ASCII-only.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1

    @property
    def version(self) -> int:
        """A hash of the rule definition, so any edit invalidates the rule's cached findings in the ledger."""
        return int.from_bytes(xxh3_64_digest(repr(astuple(self)).encode()), signed=True)

    def spans(self, text: str) -> Iterator[tuple[int, int, int, int]]:
        """Yield the match and secret offsets of each leftmost, non-overlapping match whose secret is long enough."""
        for match in re.finditer(self.pattern, text, re.ASCII):
            start, end = match.span(self.group)
            if end - start >= self.min_length:
                yield *match.span(), start, end


# Assignments to credential-like names, cloud access key ids, and long hexadecimal strings.
BASE_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{16,}"),
    SecretRule("hex", r"[0-9a-f]{24,}"),
)
# Publicly documented key, token and credential formats.
FORMAT_RULES = (
    SecretRule(
        "private_key",
        r"-----BEGIN [A-Z ]*PRIVATE KEY-----[A-Za-z0-9+/=\s]+-----END [A-Z ]*PRIVATE KEY-----",
    ),
    SecretRule(
        "jwt", r"\beyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}"
    ),
    SecretRule(
        "bearer",
        r"(?i)authorization:\x20*(?:bearer|basic)\x20+([A-Za-z0-9+/_.~=-]+)",
        1,
        16,
    ),
    SecretRule("url_password", r"://[^\s:/@]+:([^\s:/@]+)@", 1, 3),
    SecretRule("github", r"\bgh[oprsu]_[A-Za-z0-9]{36,}"),
    SecretRule("google", r"\bAIza[A-Za-z0-9_-]{35}"),
    SecretRule("slack", r"\bxox[abprs]-[A-Za-z0-9-]{10,}"),
    SecretRule("stripe", r"\b[rs]k_live_[A-Za-z0-9]{16,}"),
)
STANDARD_RULES = BASE_RULES + FORMAT_RULES
