"""Column expressions that the operators use to read documents."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A word is a sequence of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def document_id() -> Column:
    """Return ``doc_id`` cast to long."""
    return F.col("doc_id").cast("long").alias("doc_id")


def document_text() -> Column:
    """Return ``text``, replacing null with an empty string and invalid UTF-8 with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(F.col("text").cast("string"), F.lit("")))


def digest_columns(*columns: Column | str) -> Column:
    """Return a 32-byte SHA-256 digest of the column values that also distinguishes which of them are null."""
    fields = [
        (F.col(column) if isinstance(column, str) else column).alias(str(i))
        for i, column in enumerate(columns)
    ]
    return F.unhex(F.sha2(F.to_json(F.struct(*fields)), 256))
