"""The chat template, ``<s>role<|text|>text</s>`` per turn, as built-in expressions to write and to read it.

Control strings within a role or text have their first character written as an entity, so content can never
open or close a turn. An ampersand is escaped only where it would read as such an entity.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    array_remove,
    concat,
    lit,
    regexp_replace,
    replace,
    split,
    struct,
    substr,
    substring_index,
    transform,
)

OPEN, SEPARATOR, CLOSE = "<s>", "<|text|>", "</s>"
# Each escaped character, its entity, and what must follow it to be escaped. The markers of other common
# templates are escaped too, as a tokenizer may treat them specially.
_ESCAPES = (
    ("&", "&amp;", "amp;|lt;|lsqb;"),
    ("<", "&lt;", r"/?s>|\||</?SYS>>"),
    ("[", "&lsqb;", r"/?INST\]"),
)


def escape_text(text: Column) -> Column:
    for character, entity, following in _ESCAPES:
        text = regexp_replace(text, rf"\{character}(?={following})", entity)
    return text


def unescape_text(text: Column) -> Column:
    for character, entity, _ in reversed(_ESCAPES):
        text = replace(text, lit(entity), lit(character))
    return text


def render_turn_header(role: Column) -> Column:
    """What stands before a turn's escaped text."""
    return concat(lit(OPEN), escape_text(role), lit(SEPARATOR))


def parse_turns(formatted: Column) -> Column:
    """The turns of a formatted text, as an array of structs of the original ``role`` and ``text``."""

    def parsed(turn: Column) -> Column:
        role = substr(substring_index(turn, SEPARATOR, 1), lit(len(OPEN) + 1))
        return struct(
            unescape_text(role).alias("role"),
            unescape_text(substring_index(turn, SEPARATOR, -1)).alias("text"),
        )

    return transform(array_remove(split(formatted, CLOSE), ""), parsed)


def extract_span_text(formatted: Column, spans: Column) -> Column:
    """The original text under spans of ``start``, counted in characters from 0, and ``length``."""
    parts = transform(
        spans,
        lambda span: unescape_text(
            substr(formatted, span["start"] + 1, span["length"])
        ),
    )
    return array_join(parts, "")
