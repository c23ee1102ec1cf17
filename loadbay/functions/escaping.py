"""Lossless string escaping for delimited text.

Quoting cannot distinguish null from the empty string, and quoted line breaks force a reader to scan each
file in a single task. This module percent-encodes all special characters instead, so every record
occupies one line and files remain splittable.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

NULL_MARKER = "%N"
# Decodes to an empty string. Prevents empty or non-printing strings from being read as null or as a blank line.
_NON_NULL_MARKER = "%Z"
# The percent sign comes first so that it is encoded first and decoded last. Readers drop a leading byte order mark.
_RESERVED_CHARS = '%\n\r"\\\0\ufeff\uffff'


def _get_escape_sequences(delimiter: str) -> list[tuple[str, str]]:
    characters = dict.fromkeys(_RESERVED_CHARS + delimiter)
    return [
        (character, "".join(f"%{byte:02X}" for byte in character.encode()))
        for character in characters
    ]


def escape_text(text: Column, delimiter: str) -> Column:
    """Escape a string as a non-empty field with no delimiters, quotes or line breaks. Nulls are preserved."""
    escaped = text
    for character, escape_sequence in _get_escape_sequences(delimiter):
        escaped = F.replace(escaped, F.lit(character), F.lit(escape_sequence))
    return F.concat(
        F.when(text.rlike(r"[^\x00-\x20]"), "").otherwise(_NON_NULL_MARKER), escaped
    )


def unescape_text(field: Column, delimiter: str) -> Column:
    """Decode a field produced by :func:`escape_text` back to the original string."""
    text = F.replace(field, F.lit(_NON_NULL_MARKER), F.lit(""))
    for character, escape_sequence in reversed(_get_escape_sequences(delimiter)):
        text = F.replace(text, F.lit(escape_sequence), F.lit(character))
    return F.when(field.contains("%"), text).otherwise(field)
