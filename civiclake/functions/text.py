"""Whitespace normalization, tokenization and sentence splitting for text that mixes Arabic and Latin script."""

from collections.abc import Callable
from string import Formatter

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode whitespace plus the four separators U+001C to U+001F. The highest such code point is U+3000.
WHITESPACE = "".join(
    character for character in map(chr, range(0x3001)) if character.isspace()
)

_WHITESPACE_CLASS = r"\p{IsWhite_Space}\x1c-\x1f"

# Token patterns: whitespace-delimited, alphanumeric, and alphanumeric with hyphens.
NON_WHITESPACE_PATTERN = rf"[^{_WHITESPACE_CLASS}]+"
WORD_PATTERN = r"\p{javaLetterOrDigit}+"
HYPHENATED_WORD_PATTERN = r"[\p{javaLetterOrDigit}-]+"

# Matches a sentence and its trailing whitespace. This is several times faster than splitting with a lookbehind.
_SENTENCE_PATTERN = rf"(?!\z)((?:[^.!?]++|[.!?](?![{_WHITESPACE_CLASS}]))*+[.!?]?)[{_WHITESPACE_CLASS}]*+"


def strip(text: Column | str) -> Column:
    """Remove leading and trailing Unicode whitespace; plain ``trim`` removes only U+0020."""
    return F.btrim(text, F.lit(WHITESPACE))


def strip_to_null(text: Column | str) -> Column:
    return F.nullif(strip(text), F.lit(""))


def null_to_empty(text: Column | str) -> Column:
    return F.coalesce(text, F.lit(""))


def collapse_ascii_space(text: Column | str) -> Column:
    """Trim spaces, then collapse each run of ASCII whitespace to one space. Non-breaking spaces are preserved."""
    return F.regexp_replace(F.trim(text), r"[ \x09-\x0d]+", " ")


def collapse_whitespace(text: Column | str) -> Column:
    """Strip the text, then collapse each run of Unicode whitespace to one space."""
    return F.regexp_replace(strip(text), rf"[{_WHITESPACE_CLASS}]+", " ")


def tokens(text: Column | str, pattern: str = NON_WHITESPACE_PATTERN) -> Column:
    """Lowercase the text and return all matches of `pattern`. Null input yields an empty array."""
    return F.regexp_extract_all(F.lower(null_to_empty(text)), F.lit(pattern), 0)


def words(text: Column | str) -> Column:
    return tokens(text, WORD_PATTERN)


def token_counts(token_array: Column) -> Column:
    """Compute per-row term frequencies as ``array<struct<term, tf>>``, sorted by term.

    Run-length encodes the sorted array, so the cost is O(n log n) even for very long texts.
    """

    def run_length_encode(sorted_tokens: Column) -> Column:
        indices = F.transform(sorted_tokens, lambda _, index: index)
        end_indices = F.filter(
            indices,
            lambda index: ~sorted_tokens[index].eqNullSafe(
                F.get(sorted_tokens, index + 1)
            ),
        )
        return _bind_once(
            end_indices,
            lambda run_ends: F.transform(
                run_ends,
                lambda end, run_index: build_entry(
                    sorted_tokens, run_ends, end, run_index
                ),
            ),
        )

    def build_entry(
        sorted_tokens: Column, run_ends: Column, end: Column, run_index: Column
    ) -> Column:
        run_length = end - F.coalesce(F.get(run_ends, run_index - 1), F.lit(-1))
        return F.struct(sorted_tokens[end].alias("term"), run_length.alias("tf"))

    return _bind_once(F.sort_array(token_array), run_length_encode)


def _bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once per row and pass it to `func`. Inlined in a lambda, it would be evaluated per element."""
    return F.transform(F.array(value), func)[0]


def sentences(text: Column | str) -> Column:
    """Split the stripped text on whitespace that follows '.', '!' or '?'. Null or blank input yields null."""
    return F.regexp_extract_all(strip_to_null(text), F.lit(_SENTENCE_PATTERN), 1)


def digest(text: Column | str) -> Column:
    """Return the 32-byte SHA-256 digest of the text, for use as a fixed-size shuffle key."""
    return F.unhex(F.sha2(text, 256))


def snippet(text: Column | str, length: int = 100) -> Column:
    return F.substring(text, 1, length)


def one_line_preview(text: Column | str, length: int = 200) -> Column:
    return F.translate(snippet(text, length), "\n", " ")


def fill_template(template: str, **values: Column) -> Column:
    """Replace each ``{name}`` with the given value, defaulting to the column of that name. Nulls render as empty."""
    parts = []
    for literal, name, _, _ in Formatter().parse(template):
        parts.append(F.lit(literal))
        if name:
            parts.append(values.get(name, F.col(name)))
    return F.concat_ws("", *parts)
