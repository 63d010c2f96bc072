"""Text cleaning as native Spark column expressions.

All functions take and return :class:`pyspark.sql.Column` objects, so they run
inside whole-stage code generation with no Python in the data path.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Markup patterns for decoded text.  Each match is replaced by one space.
SELF_CLOSING_ANCHOR = r"<a [^>]*/>"
CODE_BLOCK = r"(?s)<code>.*?</code>"
ANY_TAG = r"<[^>]*>"

# Characters that normalize_text turns into spaces: line feed, carriage return,
# tab, ASCII digits and the punctuation  " / & \ # - ' = ( ) ? : ! . , ; { } * [ ]
BREAK_CHARS = r"[\n\r\t0-9\"/&\\#\-'=()?:!.,;{}*\[\]]"

# The same markup rules applied literally to JSON-encoded text, where every
# match is the shortest span from its opening to its closing marker.
LITERAL_ANCHOR = r"(?s)<a .*?/>"
LITERAL_CODE = r"(?s)<code>.*?</code>"
LITERAL_TAG = r"(?s)<.*?>"

# Literal cleaning of JSON-encoded text: an escaped line feed (backslash, n)
# goes first; then the characters  " / & \ # -  ' = ( ) ? : ! . , ; { } * [ ]
# and ASCII digits.
LITERAL_ESCAPED_NEWLINE = r"\\n"
LITERAL_BREAK_CHARS = r"[\"/&\\#\-'=()?:!.,;{}*0-9\[\]]"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def join_title_body(title: Column | str, body: Column | str) -> Column:
    """Title, one space, body; a null part counts as empty."""
    return F.concat(F.coalesce(_col(title), F.lit("")), F.lit(" "), F.coalesce(_col(body), F.lit("")))


def strip_markup(text: Column | str) -> Column:
    """Blank out self-closing anchors, code blocks with their content, then every tag.

    Entities are kept as they are, and so is the text of elements other than
    a lower-case ``<code>`` without attributes.
    """
    t = F.regexp_replace(_col(text), SELF_CLOSING_ANCHOR, " ")
    t = F.regexp_replace(t, CODE_BLOCK, " ")
    return F.regexp_replace(t, ANY_TAG, " ")


def normalize_text(text: Column | str) -> Column:
    """Turn line breaks, digits and listed punctuation into spaces, lower-case,
    collapse runs of spaces and trim."""
    t = F.lower(F.regexp_replace(_col(text), BREAK_CHARS, " "))
    t = F.regexp_replace(t, " {2,}", " ")
    return F.trim(t)


def tokenize(text: Column | str) -> Column:
    """Split on runs of U+0020 and drop empty strings; never null for a non-null text."""
    return F.filter(F.split(_col(text), " +"), lambda t: t != F.lit(""))


def clean_tokens(title: Column | str, body: Column | str) -> Column:
    """The tokens of strip_markup, normalize_text and tokenize over title and body.

    Spaces need not be collapsed for that, as a split at single ones leaves empty strings, which are dropped at once.
    """
    spaced = F.regexp_replace(strip_markup(join_title_body(title, body)), BREAK_CHARS + "+", " ")
    return F.array_remove(F.split(F.lower(spaced), " "), "")


def json_string_literal(text: Column | str) -> Column:
    """Encode a string as a JSON string literal, quotes included.

    Backslash and double quote are escaped, control characters are written as
    ``\\n``, ``\\r``, ``\\t``, ``\\b``, ``\\f`` or ``\\u00XX``; nothing else changes.
    A null becomes the literal of the empty string.
    """
    wrapped = F.to_json(F.struct(F.coalesce(_col(text), F.lit("")).alias("v")))
    # to_json gives {"v":"..."}; keep what lies between {"v": and the closing brace.
    return wrapped.substr(F.lit(6), F.length(wrapped) - F.lit(6))


def strip_markup_literal(title: Column | str, body: Column | str) -> Column:
    """Markup removal on JSON-encoded title and body, shortest match first.

    Kept to compare with the behaviour of cleaning escaped text: an anchor
    opening runs to the next ``/>`` even across other tags and prose.
    """
    t = F.concat(json_string_literal(title), F.lit(" "), json_string_literal(body))
    t = F.regexp_replace(t, LITERAL_ANCHOR, " ")
    t = F.regexp_replace(t, LITERAL_CODE, " ")
    return F.regexp_replace(t, LITERAL_TAG, " ")


def literal_tokens(title: Column | str, body: Column | str) -> Column:
    """Tokens as they come out of cleaning the JSON-encoded text literally."""
    t = F.regexp_replace(strip_markup_literal(title, body), LITERAL_ESCAPED_NEWLINE, " ")
    t = F.lower(F.regexp_replace(t, LITERAL_BREAK_CHARS, " "))
    return tokenize(t)
