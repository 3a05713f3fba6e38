"""Line-level quality filters: drop failing lines, then reject documents that lose too much text."""

from collections.abc import Callable, Mapping
from functools import reduce
from operator import or_

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_join,
    col,
    greatest,
    isnull,
    length,
    lit,
    regexp_count,
    transform,
    when,
    zip_with,
)

from docketflow.functions.columns import evaluate_once, case_when
from docketflow.llm.texts import (
    has_word,
    in_repeated_trigram,
    split_lines,
    apply_text_udf,
    split_words,
    dictionary_encode_words,
)

LineRule = Callable[[Column], Column]

# Phrases from legal footers, consent banners and placeholders; each has at least two words.
_BOILERPLATE_PATTERNS = [
    r"\(c\) \d{4}",
    r"copyright \d{4}",
    "all rights reserved",
    "alle rechte vorbehalten",
    "tous droits réservés",
    "todos los derechos reservados",
    "(licensed|released) under",
    "privacy policy",
    "terms of (use|service)",
    "cookie (policy|settings)",
    "(uses?|accept) cookies",
    "enable javascript",
    "subscribe to our newsletter",
    "lorem ipsum",
]
# Link and button labels that appear alone on a line.
_MENU_LABELS = (
    r"home|menu|search|log ?(in|out)|sign (in|up)|next( page)?|previous( page)?|read more"
    r"|skip to (main )?content|back to top|share( this)?|contact us|about us"
)
# Spaced separators delimit menu entries only when surrounded by spaces.
_SEPARATORS = "|•·›"
_SPACED_SEPARATORS = ">»/"
_MENU_SEPARATOR = f"[{_SEPARATORS}]| [{_SPACED_SEPARATORS}] "
_SENTENCE_END = r"""[.!?…]["'”’»)\]]*(?:\s|$)|[。！？]"""
_PUNCTUATION_MARKS = "!?#*$%&"
_REPEATED_PUNCTUATION = f"[{_PUNCTUATION_MARKS}]{{2,}}"
_SYMBOLS = b"#*$%&|<>"
_WHITE_SPACE = b" \t\n\v\f\r"

# Longer lines are treated as prose even if they contain a boilerplate phrase.
_MAX_BOILERPLATE_CHARS = 200
# Density threshold: one match per this many characters (about four words).
_CHARS_PER_DENSE_MARK = 25


def is_boilerplate(line: Column) -> Column:
    """Check for a short line containing a stock legal, consent or placeholder phrase."""
    phrases = "|".join(_BOILERPLATE_PATTERNS)
    # Prefilter on suffixes: they are tried only after a space, full phrases at every character.
    suffixes = "|".join(phrase.partition(" ")[2] for phrase in _BOILERPLATE_PATTERNS)
    has_phrase = line.rlike(f"(?iu) ({suffixes})") & line.rlike(f"(?iu){phrases}")
    return (length(line) <= _MAX_BOILERPLATE_CHARS) & (line.contains("©") | has_phrase)


def is_navigation(line: Column) -> Column:
    """Check for a menu label, or short delimited entries as in a menu bar or breadcrumb trail."""
    is_menu = _is_dense(line, _MENU_SEPARATOR, _SEPARATORS + _SPACED_SEPARATORS)
    return line.rlike(rf"(?i)^\W*+({_MENU_LABELS})\W*+$") | is_menu


def is_badly_punctuated(line: Column) -> Column:
    """Check for a line with no sentence terminator, or dense runs such as ``!!`` and ``###``."""
    # Checking for a plain full stop first short-circuits the regex for most lines.
    ends_sentence = line.endswith(".") | line.contains(". ") | line.rlike(_SENTENCE_END)
    return ~ends_sentence | _is_dense(line, _REPEATED_PUNCTUATION, _PUNCTUATION_MARKS)


LINE_RULES: Mapping[str, LineRule] = {
    "boilerplate": is_boilerplate,
    "navigation": is_navigation,
    "punctuation": is_badly_punctuated,
}


def clean_lines(
    docs: DataFrame, max_loss: float = 0.5, rules: Mapping[str, LineRule] = LINE_RULES
) -> DataFrame:
    """Remove lines that fail a rule and flag each document by the fraction of text removed.

    Adds ``line_failures`` (the first failed rule per line, or null), ``clean_text``, ``loss`` (the
    fraction of characters removed) and ``kept`` (true if a word remains and the loss is at most
    ``max_loss``). Blank lines are preserved. A null or empty text has zero loss and is not kept.

    Rows are evaluated independently, without a shuffle, so duplicate rows and null ids need no
    special handling. Long texts are not truncated. Other columns pass through unless an added
    column overwrites them.
    """

    def first_failure(line: Column) -> Column:
        return when(
            has_word(line), case_when((r(line), name) for name, r in rules.items())
        )

    lines = split_lines("text")
    n_chars = length("text")
    valid_lines = zip_with(
        lines, "line_failures", lambda line, rule: when(isnull(rule), line)
    )
    loss = when(n_chars > 0, (n_chars - length("clean_text")) / n_chars).otherwise(0.0)
    return (
        docs.withColumn("line_failures", evaluate_once(transform(lines, first_failure)))
        .withColumn("clean_text", array_join(valid_lines, "\n"))
        .withColumn("loss", loss)
        .withColumn("kept", has_word("clean_text") & (col("loss") <= max_loss))
    )


def evaluate_quality(
    docs: DataFrame,
    min_words: int = 50,
    max_repeat_percent: int = 50,
    max_loss: float = 0.5,
) -> DataFrame:
    """Apply :func:`clean_lines` and reject documents whose raw text is too short or repetitive.

    Adds ``base_failed`` to flag those documents, and ``statistics`` for the raw text: ``n_words``,
    ``word_chars``, ``n_symbols``, ``n_dup_lines`` (non-blank lines that duplicate an earlier line)
    and ``n_repeat_words`` (words in a trigram that occurs more than once in the text). All are
    zero for a null text.
    """
    schema = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"
    n_words = col("statistics.n_words")
    n_repeats = col("statistics.n_repeat_words")
    base_failed = (n_words < min_words) | (
        100 * n_repeats > max_repeat_percent * n_words
    )
    with_stats = docs.withColumn(
        "statistics", apply_text_udf(_compute_text_stats, schema, vectorized=True)
    )
    cleaned = clean_lines(with_stats.withColumn("base_failed", base_failed), max_loss)
    return cleaned.withColumn("kept", col("kept") & ~col("base_failed"))


def _is_dense(line: Column, pattern: str, prefilter_chars: str) -> Column:
    """Check for dense matches of ``pattern``. Any match must contain one of ``prefilter_chars``."""
    # Most lines have none of these characters, and substring search is much faster than the regex.
    has_any = reduce(or_, map(line.contains, prefilter_chars))
    min_matches = greatest(lit(2), length(line) / _CHARS_PER_DENSE_MARK)
    return has_any & (regexp_count(line, lit(pattern)) >= min_matches)


def _compute_text_stats(texts: list[bytes]) -> list[dict[str, int]]:
    words, text_indices = split_words(texts)
    word_ids, _ = dictionary_encode_words(words)
    n_words = np.bincount(text_indices, minlength=len(texts))
    n_repeats = np.bincount(
        text_indices[in_repeated_trigram(word_ids, text_indices)], minlength=len(texts)
    )
    return [
        {
            "n_words": word_count,
            "n_repeat_words": repeat_count,
            **_compute_char_stats(text),
        }
        for text, word_count, repeat_count in zip(
            texts, n_words.tolist(), n_repeats.tolist()
        )
    ]


def _compute_char_stats(text: bytes) -> dict[str, int]:
    lines = [line for line in text.split(b"\n") if line.strip()]
    return {
        "word_chars": len(text.translate(None, _WHITE_SPACE).decode(errors="replace")),
        "n_symbols": len(text) - len(text.translate(None, _SYMBOLS)),
        "n_dup_lines": len(lines) - len(set(lines)),
    }
