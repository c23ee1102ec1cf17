"""Repair text that mixes UTF-8 with a legacy encoding."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadbay.session import scoped_settings


def decode_lines(
    lines: DataFrame, source_col: str = "line", fallback_charset: str = "ISO-8859-1"
) -> DataFrame:
    """Replace ``source_col`` with a ``was_utf8`` flag and a ``line`` column containing its text as valid UTF-8.

    Each line is validated independently. If it is not well-formed UTF-8, the entire line is decoded with
    the fallback charset, which can be any charset Java supports. No replacement characters are added, and
    decoding is idempotent. The source may be binary, or a string from Spark's text reader, which passes
    bytes through without validation.
    """
    as_utf8 = F.col(source_col).cast("string")
    was_utf8 = F.is_valid_utf8(as_utf8)
    line = F.when(was_utf8, as_utf8).otherwise(
        F.decode(F.col(source_col).cast("binary"), fallback_charset)
    )
    other_columns = [
        name for name in lines.columns if name not in (source_col, "was_utf8")
    ]
    with scoped_settings(lines.sparkSession, {"spark.sql.legacy.javaCharsets": "true"}):
        return lines.select(
            *other_columns, was_utf8.alias("was_utf8"), line.alias("line")
        )


def detect_file_encodings(lines: DataFrame, source_col: str = "line") -> DataFrame:
    """Count lines by encoding for each ``file_name``, and classify the file's encoding in ``verdict``.

    The counts are ``n_ascii``, ``n_utf8`` (valid non-ASCII UTF-8) and ``n_invalid``. Any UTF-8 reader can read
    an 'ascii' or 'utf8' file. A 'legacy' file has no line that requires UTF-8, so it can be decoded entirely
    with its legacy charset. A 'mixed' file must be repaired line by line.
    """
    text = F.col(source_col).cast("string")
    line_encoding = F.when(~F.is_valid_utf8(text), "invalid").when(
        F.length(text) < F.octet_length(text), "utf8"
    )
    file_encoding = (
        F.when((F.col("n_utf8") > 0) & (F.col("n_invalid") > 0), "mixed")
        .when(F.col("n_invalid") > 0, "legacy")
        .when(F.col("n_utf8") > 0, "utf8")
        .otherwise("ascii")
    )
    return (
        lines.select("file_name", line_encoding.otherwise("ascii").alias("kind"))
        .groupBy("file_name")
        .agg(
            *[
                F.count_if(F.col("kind") == name).alias(f"n_{name}")
                for name in ("ascii", "utf8", "invalid")
            ]
        )
        .withColumn("verdict", file_encoding)
    )
