"""PII mention extraction for a single text: validated seeds, candidates and their contexts."""

import re
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import xxhash

from docketflow.llm.contexts import Context, extract_contexts
from docketflow.llm.phrases import HashedText, Sieve, code_points

MENTIONS_TYPE = """array<struct<
    kind: string, start: int, end: int, instance: long, prior: double,
    contexts: array<struct<pattern: string, cue: string>>, only_if_known: boolean>>"""


class Mention(NamedTuple):
    """One occurrence of an identifier, located by code point offsets.

    ``instance`` is Spark's ``xxhash64`` of the matched text. ``prior`` is 1 for a seed, 0 for a
    number known not to be PII, and None for any other candidate. ``kind`` is set only for seeds
    that match one of ``SEED_RULES``. ``only_if_known`` marks unconfirmed matches that have only
    passed the prefilter of :class:`KnownIdentifierMatcher`.
    """

    kind: str | None
    start: int
    end: int
    instance: int
    prior: float | None
    contexts: list[Context]
    only_if_known: bool


class CandidateConfig(NamedTuple):
    """Criteria for discoverable candidates: at least ``min_chars`` long and containing ``mark``."""

    min_chars: int = 6
    mark: re.Pattern = re.compile(r"[0-9@_]")


@dataclass(frozen=True)
class KnownIdentifierMatcher:
    """Finds possible occurrences of any number of known identifiers, regardless of format."""

    sieve: Sieve
    outlines: Sequence[tuple[int, int, int]]

    @staticmethod
    def outline(identifier: str) -> tuple[int, int, int]:
        """Count the leading non-word characters, the words and the trailing non-word characters."""
        separators = re.split(r"\w+", identifier)
        return len(separators[0]), len(separators) - 1, len(separators[-1])

    def spans(self, text: str) -> Iterator[tuple[int, int]]:
        """Yield the span of every occurrence that splits no word, plus a few false positives."""
        hashed = HashedText(code_points(text))
        for prefix_len, n_words, suffix_len in self.outlines:
            ends = hashed.ends[n_words - 1 :] + suffix_len
            spans = np.stack([hashed.starts[: len(ends)] - prefix_len, ends])
            spans = spans[:, (spans[0] >= 0) & (spans[1] <= len(text))]
            yield from zip(*spans[:, self.sieve.passes(hashed.hashes(*spans))].tolist())


def _extract_digits(spelling: str) -> list[int]:
    return [int(character) for character in spelling if "0" <= character <= "9"]


def _is_ip(spelling: str) -> bool:
    octets = [octet.lstrip("0") or "0" for octet in spelling.split(".")]
    return all(len(octet) <= 3 and int(octet) <= 255 for octet in octets)


def _is_card(spelling: str) -> bool:
    digits = _extract_digits(spelling)[::-1]
    luhn_sum = sum(digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    return 14 <= len(digits) <= 19 and luhn_sum % 10 == 0


def _is_phone(spelling: str) -> bool:
    return 10 <= len(_extract_digits(spelling)) <= 15


# The regex and validator for each kind of seed. To keep matching linear-time, the email regex makes
# the domain optional and an IP address cannot start inside a number.
SEED_RULES: dict[str, tuple[re.Pattern, Callable[[str], bool]]] = {
    "email": (
        re.compile(r"[A-Za-z0-9._%+-]+(?:@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)++)?"),
        lambda spelling: "@" in spelling,
    ),
    "ip": (re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}"), _is_ip),
    "card": (re.compile(r"[0-9](?:[ -]?[0-9])++"), _is_card),
    "phone": (re.compile(r"\+[0-9][ ().0-9-]+[0-9]"), _is_phone),
}

# The seed rules miss card and phone numbers that run into another number, such as an expiry date,
# or lack a country code. These stricter fallback patterns are applied to the unmatched text.
_NARROW_RULES = [
    (
        re.compile(
            r"(?<![\w.])(?:[0-9]{14,19}|[0-9]{4}([ -])[0-9]{4}(?:\1[0-9]{4}){2})\b"
        ),
        _is_card,
    ),
    (re.compile(r"\+[0-9](?:[ ().-]{0,2}[0-9]){9,14}\b"), _is_phone),
    (re.compile(r"(?<!\w)\([0-9]{2,3}\) ?[0-9]{3,5}[ .-][0-9]{4}\b"), _is_phone),
    (re.compile(r"(?<![\w.])[0-9]{3}\.[0-9]{3}\.[0-9]{4}(?!\w|\.[0-9])"), _is_phone),
]

_SEED_PREFILTER = re.compile(r"[0-9@]")
# Digit groups, or alphanumeric tokens joined by punctuation used in codes, addresses and handles.
_CANDIDATE = re.compile(
    r"[0-9]+(?: [0-9]+){1,9}(?![\w@]|[.:/-]\w)|@?\w+(?:[@.:/+-]\w+|,[0-9]{3}\b)*+"
)
# Amounts, versions and times; dates and year ranges; quantities; invalid card numbers.
_NON_PII_PATTERN = re.compile(
    r"v?[0-9]+(?:[.,:][0-9]+)++"
    r"|[0-9]{4}[-/][0-9]{1,2}[-/][0-9]{1,2}(?:T.*)?|[0-9]{1,2}[-/][0-9]{1,2}[-/][0-9]{2,4}"
    r"|[12][0-9]{3}[-/ ][12][0-9]{3}"
    r"|[0-9]{1,4}(?:-?[a-z]+)++"
    r"|(?:[0-9][ -]?){14,19}"
)
# A credential is a long value with both letters and digits, assigned to one of these names.
_CREDENTIAL_NAME = re.compile(
    r"""(?i)(?:token|secret|passw(?:or)?d|api.?key)["' ]*[:=]["' ]*$"""
)
_CREDENTIAL = re.compile(r"(?=.*[0-9])(?=.*[A-Za-z])[^.]{16}")
_SPARK_HASH_SEED = 42
_CONTEXT_CHARS = 80


def find_mentions(
    raw: bytes,
    candidates: CandidateConfig = CandidateConfig(),
    known: KnownIdentifierMatcher | None = None,
) -> list[Mention]:
    """Return a text's seeds (leftmost, non-overlapping within each kind) and other mentions."""
    text = raw.decode(errors="replace")
    mentions, offset = [], 0
    for line in text.split("\n"):
        if _SEED_PREFILTER.search(line) or candidates.mark.search(line):
            for kind, start, end, prior in _find_identifiers(line, candidates):
                mentions.append(
                    _build_mention(text, offset + start, offset + end, kind, prior)
                )
        offset += len(line) + 1
    if known is not None:
        extra_spans = set(known.spans(text)) - {
            (mention.start, mention.end) for mention in mentions
        }
        mentions += (
            _build_mention(text, *span, only_if_known=True)
            for span in sorted(extra_spans)
        )
    return mentions


def _build_mention(
    text: str,
    start: int,
    end: int,
    kind: str | None = None,
    prior: float | None = None,
    only_if_known: bool = False,
) -> Mention:
    digest = xxhash.xxh64_digest(text[start:end].encode(), _SPARK_HASH_SEED)
    before = text[max(0, start - _CONTEXT_CHARS) : start].rpartition("\n")[2]
    after = text[end : end + _CONTEXT_CHARS].partition("\n")[0]
    instance = int.from_bytes(digest, signed=True)
    contexts = extract_contexts(before, after)
    return Mention(kind, start, end, instance, prior, contexts, only_if_known)


def _find_identifiers(
    line: str, candidates: CandidateConfig
) -> Iterator[tuple[str | None, int, int, float | None]]:
    masked_line = list(line)

    def match_and_mask(
        text: str, pattern: re.Pattern, is_valid: Callable[[str], bool]
    ) -> Iterator[re.Match]:
        for match in pattern.finditer(text):
            if is_valid(match[0]):
                masked_line[match.start() : match.end()] = "\n" * len(match[0])
                yield match

    for kind, rule in SEED_RULES.items():
        yield from ((kind, *match.span(), 1.0) for match in match_and_mask(line, *rule))
    for rule in _NARROW_RULES:
        yield from (
            (None, *match.span(), 1.0)
            for match in match_and_mask("".join(masked_line), *rule)
        )
    for match in _CANDIDATE.finditer("".join(masked_line)):
        if len(match[0]) >= candidates.min_chars and candidates.mark.search(match[0]):
            yield None, *match.span(), _estimate_prior(line, match)


def _estimate_prior(line: str, candidate: re.Match) -> float | None:
    before = line[max(0, candidate.start() - _CONTEXT_CHARS) : candidate.start()]
    if _CREDENTIAL.match(candidate[0]) and _CREDENTIAL_NAME.search(before):
        return 1.0
    return 0.0 if _NON_PII_PATTERN.fullmatch(candidate[0]) else None
