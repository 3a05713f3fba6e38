"""Decoding of HTTP responses for storage, preserving raw bytes and redacting credentials.

A service may echo a credential, especially in an error. However, a password may also be a common
word or number that appears in a court notice by chance, and notices must never be altered.
Redaction therefore depends on context:

- In feed items, only full credentials are redacted.
- In the rest of a feed's JSON, the password alone is also redacted, keeping the JSON valid.
- In failed polls, all other responses, headers and errors, both are redacted everywhere.

Services often truncate the values they echo. Outside feed items, a truncated credential is also
redacted if enough characters follow its public prefix to rule out a false positive.
"""

import base64
import json
import re
from collections.abc import Mapping
from email.message import Message
from math import ceil
from typing import NamedTuple

from docketflow.functions.json_arrays import JSON_STRING, locate_array
from docketflow.sources.echoes import MASK, SecretRedactor

_STRING_OR_NUMBER = re.compile(rf"{JSON_STRING}|-?[0-9][0-9.eE+-]*")
# Encodings to search for secrets, in addition to the response's declared charset.
_COMMON_ENCODINGS = (
    "utf-32-le",
    "utf-32-be",
    "utf-16-le",
    "utf-16-be",
    "utf-8",
    "latin-1",
)
# Minimum match lengths for a truncated token or base64 value, and for a truncated password.
_MIN_CUT_CHARS, _MIN_CUT_PASSWORD_CHARS = 12, 3


class Credential(NamedTuple):
    """An ``Authorization`` header and the redactors that remove its secrets from responses.

    ``whole`` matches the token or the user and password pair. ``any_part`` also matches their
    truncated forms and the password alone.
    """

    header: str | None = None
    whole: SecretRedactor = SecretRedactor()
    any_part: SecretRedactor = SecretRedactor()

    @classmethod
    def basic(cls, user: str, password: str) -> "Credential":
        """Create a credential for HTTP Basic authentication."""
        user_pass = f"{user}:{password}"
        encoded = base64.b64encode(user_pass.encode()).decode()
        # With a blank username, the pair is as prone to false positives as the password alone.
        secrets = [encoded, encoded.rstrip("="), user_pass if user.strip() else ""]
        min_prefix = f"{user}:{password[:_MIN_CUT_PASSWORD_CHARS]}"
        min_encoded_length = max(_MIN_CUT_CHARS, ceil(len(min_prefix.encode()) * 4 / 3))
        min_lengths = {user_pass: len(min_prefix), encoded: min_encoded_length}
        return cls(
            f"Basic {encoded}",
            SecretRedactor(secrets),
            SecretRedactor([*secrets, password], min_lengths),
        )

    @classmethod
    def bearer(cls, token: str) -> "Credential":
        """Create a bearer credential, stripping any whitespace left by a secret file."""
        token = token.strip()
        # Signed tokens may share everything up to the last dot.
        min_lengths = {token: token.rfind(".") + 1 + _MIN_CUT_CHARS}
        return cls(
            f"Bearer {token}",
            SecretRedactor([token]),
            SecretRedactor([token], min_lengths),
        )

    def masked(self, text: str) -> str:
        """Redact every representation of the secret from ``text``."""
        return self.any_part.masked(text)

    def masked_bytes(self, content: bytes, charset: str) -> bytes:
        """Redact the secret from raw bytes, even if the declared charset is wrong."""
        return self.any_part.masked_bytes(content, (*_COMMON_ENCODINGS, charset))

    def masked_feed(self, text: str, envelope_key: str) -> str | None:
        """Redact a feed, masking only full credentials in its items. Return None if not JSON."""
        try:
            items_start, items_end, json_end = locate_array(text, envelope_key)
        except ValueError:
            return None
        return (
            _redact_json_values(text[:items_start], self.any_part)
            + _redact_json_values(text[items_start:items_end], self.whole)
            + _redact_json_values(text[items_end:json_end], self.any_part)
            + self.masked(text[json_end:])
        )


class ResponseBody(NamedTuple):
    """A response's text and bytes, with flags for decoding errors and redaction."""

    text: str | None = None
    content: bytes | None = None
    damaged: bool = False
    masked: bool = False


def decode_and_redact_body(
    body: bytes | str | None,
    headers: Mapping[str, str],
    credential: Credential,
    envelope_key: str | None = None,
) -> ResponseBody:
    """Decode a response body with its declared charset (default UTF-8) and redact the credential.

    No charset detection or normalisation is applied. Each maximal incomplete byte sequence becomes
    one U+FFFD, as does any other invalid byte. With an ``envelope_key`` the body is treated as a
    feed: it is parsed only if it contains the secret, and its bytes change only if its text does.
    """
    if body is None:
        return ResponseBody()
    if isinstance(body, str):
        charset = "utf-8"
        content = body.encode(errors="replace")
    else:
        charset, content = declared_charset(headers), body
    try:
        text, is_malformed = content.decode(charset), False
    except UnicodeError:
        text, is_malformed = content.decode(charset, "replace"), True

    masked_text = credential.masked(text)
    # Valid UTF-8 with no NUL bytes cannot contain the secret in another encoding.
    is_plain_utf8 = charset == "utf-8" and not is_malformed and b"\0" not in content
    masked_content = (
        masked_text.encode()
        if is_plain_utf8
        else credential.masked_bytes(content, charset)
    )
    if envelope_key is not None and (masked_text != text or masked_content != content):
        if (feed_json := credential.masked_feed(text, envelope_key)) is not None:
            masked_text = feed_json
            masked_content = (
                content if feed_json == text else feed_json.encode(charset, "replace")
            )
    return ResponseBody(
        masked_text,
        masked_content,
        is_malformed,
        masked_text != text or masked_content != content,
    )


def declared_charset(headers: Mapping[str, str]) -> str:
    """The charset that ``Content-Type`` names; UTF-8 if there is none or it is unknown."""
    message = Message()
    for name, value in headers.items():
        message[name] = value
    charset = message.get_content_charset("utf-8")
    try:
        MASK.encode(charset, "ignore").decode(charset, "replace")
    except (LookupError, ValueError):
        return "utf-8"
    return charset


def _redact_json_values(json_text: str, redactor: SecretRedactor) -> str:
    """Redact secrets within a JSON fragment's strings, and any numbers that equal a secret."""

    def redact_token(token: re.Match) -> str:
        if not token[0].startswith('"'):
            return json.dumps(MASK) if redactor.masked(token[0]) == MASK else token[0]
        value = json.loads(token[0])
        masked_value = redactor.masked(value)
        return token[0] if masked_value == value else json.dumps(masked_value)

    return _STRING_OR_NUMBER.sub(redact_token, json_text)
