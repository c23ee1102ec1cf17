"""Detect schema drift (new fields or changed types) in JSON files before schema inference alters a loaded table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadbay.functions.json_lines import is_json_object, infer_json_type


def profile_json_field_types(lines: DataFrame) -> DataFrame:
    """Report ``n_lines``, ``n_files`` and ``first_file`` per top-level ``field_name`` and JSON type (``kind``).

    ``lines`` must have ``file_name`` and ``line`` columns. Lines that are not a single valid JSON object are
    skipped. ``first_file`` is the file name that sorts first.
    """
    fields = F.from_json(
        F.when(is_json_object(F.col("line")), F.col("line")), "map<string,variant>"
    )
    raw_value = F.try_element_at(
        F.from_json("line", "map<string,string>"), F.col("field_name")
    )
    return (
        lines.select(
            "file_name", "line", F.explode(fields).alias("field_name", "value")
        )
        .groupBy(
            "field_name",
            infer_json_type(F.col("value"), raw_value).alias("kind"),
            "file_name",
        )
        .agg(F.count("*").alias("n_lines"))
        .groupBy("field_name", "kind")
        .agg(
            F.sum("n_lines").alias("n_lines"),
            F.count("*").alias("n_files"),
            F.min("file_name").alias("first_file"),
        )
    )
