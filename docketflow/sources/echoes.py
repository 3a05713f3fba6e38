"""Redaction of secrets echoed in a response, however the service encoded them.

Encoders differ in which characters they escape and in hex digit case, so a fixed list of encoded
strings would be incomplete. Secrets are instead matched character by character, each as a literal
or as any of its JSON, URL or HTML escapes. ASCII alphanumerics are assumed never to be escaped, so
one substring search rules out a response that lacks the secret's longest alphanumeric run.
"""

import json
import re
from collections.abc import Iterable, Mapping, Sequence
from html.entities import codepoint2name

MASK = "[secret]"

_NEVER_ESCAPED = re.compile("[A-Za-z0-9]+")
_ENTITY_NAMES = {**codepoint2name, ord("'"): "apos"}


class SecretRedactor:
    """Redacts secrets in a single pass, longest first, to avoid partial redaction.

    ``min_lengths`` maps a secret to the minimum length at which its prefixes are also redacted.
    """

    def __init__(
        self, secrets: Iterable[str] = (), min_lengths: Mapping[str, int] | None = None
    ) -> None:
        originals = set(filter(None, secrets))
        misdecoded = {
            s.encode("latin-1").decode(errors="replace")
            for s in originals
            if max(s) <= "\xff"
        }
        self._secrets = sorted(
            originals | misdecoded, key=lambda secret: (-len(secret), secret)
        )
        self._cuts = {
            s: n
            for s, n in (min_lengths or {}).items()
            if s in originals and n < len(s)
        }
        prefixes = (secret[: self._cuts.get(secret)] for secret in originals)
        self._anchors = {
            max(_NEVER_ESCAPED.findall(s), key=len, default="") for s in prefixes
        }
        self._patterns: dict[tuple[str, ...], re.Pattern] = {}

    def masked(self, text: str) -> str:
        """Redact all literal and escaped occurrences of the secrets from ``text``."""
        if not any(anchor in text for anchor in self._anchors):
            return text
        return self._pattern().sub(MASK, text)

    def masked_bytes(self, content: bytes, encodings: Sequence[str]) -> bytes:
        """Redact the secrets from ``content`` in all ``encodings``; earlier ones take priority."""
        anchors = (
            anchor.encode(encoding)
            for anchor in self._anchors
            for encoding in encodings
        )
        if not any(anchor in content for anchor in anchors):
            return content
        masks = [MASK.encode(encoding) for encoding in encodings]
        return self._pattern(*encodings).sub(
            lambda match: masks[match.lastindex - 1], content
        )

    def _pattern(self, *encodings: str) -> re.Pattern:
        """Return a cached text regex or, given encodings, a bytes regex with a group for each."""
        if encodings not in self._patterns:
            groups = "|".join(
                f"({self._expression(encoding)})" for encoding in encodings
            )
            self._patterns[encodings] = re.compile(
                groups.encode("latin-1") or self._expression()
            )
        return self._patterns[encodings]

    def _expression(self, encoding: str | None = None) -> str:
        """Build the regex source. With an encoding, each character represents one byte."""

        def build_char_pattern(character: str) -> str:
            variants = _encoded_variants(character)
            if encoding:
                encoded = {
                    variant: variant.encode(encoding, "ignore") for variant in variants
                }
                lossless = (
                    raw
                    for variant, raw in encoded.items()
                    if raw.decode(encoding) == variant
                )
                variants = {raw.decode("latin-1") for raw in lossless}
            longest_first = sorted(
                variants, key=lambda variant: (-len(variant), variant)
            )
            return f"(?:{'|'.join(map(re.escape, longest_first))})"

        def build_prefix_pattern(secret: str, min_length: int) -> str:
            parts = list(map(build_char_pattern, secret))
            return "".join(parts[:min_length]) + _longest_prefix_pattern(
                parts[min_length:]
            )

        full_patterns = (
            "".join(map(build_char_pattern, secret)) for secret in self._secrets
        )
        return "|".join(
            [
                *full_patterns,
                *map(build_prefix_pattern, self._cuts, self._cuts.values()),
            ]
        )


def _longest_prefix_pattern(parts: Sequence[str]) -> str:
    """Build a regex matching the longest prefix of ``parts``, bisecting to limit nesting depth."""
    if len(parts) == 1:
        return f"{parts[0]}?"
    left = parts[: len(parts) // 2]
    right = parts[len(parts) // 2 :]
    return f"(?:{''.join(left)}{_longest_prefix_pattern(right)}|{_longest_prefix_pattern(left)})"


def _encoded_variants(character: str) -> set[str]:
    """Return a character as is, escaped, percent-encoded once or twice, and as Latin-1 mojibake."""
    if _NEVER_ESCAPED.match(character):
        return {character}
    codepoint = ord(character)
    utf8, utf16 = (
        character.encode(name, "surrogatepass") for name in ("utf-8", "utf-16-be")
    )
    variants = {
        character,
        json.dumps(character)[1:-1],
        f"&#{codepoint};",
        utf8.decode("latin-1"),
    }
    for case_fn in (str.lower, str.upper):
        variants.add(f"&#x{case_fn(format(codepoint, 'x'))};")
        variants.add(
            "".join(rf"\u{case_fn(unit)}" for unit in utf16.hex(" ", 2).split())
        )
        for octets in (utf8, character.encode("latin-1", "ignore") or utf8):
            for prefix in ("%", "%25", r"\x"):
                variants.add(
                    "".join(
                        prefix + case_fn(octet) for octet in octets.hex(" ").split()
                    )
                )
    if codepoint in _ENTITY_NAMES:
        variants |= {f"&{_ENTITY_NAMES[codepoint]};", f"&#{codepoint:03};"}
    if character in "/'":
        variants.add(f"\\{character}")
    if character == " ":
        variants |= {"+", "%2b", "%2B"}
    return variants
