"""Parse the text load reports written by :mod:`loadbay.plans.report` into a table of timings."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Report line patterns. Only full lines are matched, so a truncated report cannot produce misleading values.
_NUMBER_PATTERN = r"[0-9]+(?:\.[0-9]+)?"
_FINISHED_LINE_PATTERN = r"Load Test Finished at: ([0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(?:\.[0-9]{6})?)"
_TIMING_LINE_PATTERN = rf"Time to convert '(.*)' was ({_NUMBER_PATTERN})s"
_SETTINGS_HEADING = r"Spark configuration follows:"
_SETTING_LINE_PATTERN = r"\('{name}', '(.*)'\)"


def read_report_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return ``report_key`` and ``report_text`` for every report file under a directory."""
    reports_df = spark.read.text(folder, wholetext=True, recursiveFileLookup=True)
    return reports_df.selectExpr(
        "_metadata.file_path AS report_key", "value AS report_text"
    )


def parse_reports(reports_df: DataFrame) -> DataFrame:
    """Return one row per run and table with ``report_key``, ``table_name``, ``seconds`` and run metadata.

    Reports are deduplicated by text, keeping the smallest key, and those truncated before the settings
    section are dropped. If a table or setting appears more than once, the first occurrence is used.
    ``finished_at``, ``output_format`` and ``cores`` are null if they cannot be parsed; ``gpu`` is never null.
    """
    text = F.col("report_text")
    runs_df = (
        reports_df.withColumn("report_text", F.concat(F.lit("\n"), text, F.lit("\n")))
        .filter(text.rlike(_full_line_pattern(_SETTINGS_HEADING)))
        # Reports share a common prefix. Grouping by hash first avoids most full-text comparisons during the sort.
        .groupBy(F.xxhash64(text), text)
        .agg(F.min("report_key").alias("key"))
    )

    timing_pattern = F.lit(_full_line_pattern(_TIMING_LINE_PATTERN))
    n_executors, executor_cores = (
        _extract_numeric_setting("spark.executor." + name, "[+-]?[0-9]+", "int")
        for name in ("instances", "cores")
    )
    parsed_df = runs_df.select(
        F.col("key").alias("report_key"),
        F.regexp_extract_all(text, timing_pattern, 1).alias("tables"),
        F.regexp_extract_all(text, timing_pattern, 2).alias("timings"),
        F.regexp_extract(text, _full_line_pattern(_FINISHED_LINE_PATTERN), 1)
        .try_cast("timestamp_ntz")
        .alias("finished_at"),
        F.nullif(
            F.regexp_extract(_extract_setting("spark.app.name"), r"(?s)\A.* - (.*)", 1),
            F.lit(""),
        ).alias("output_format"),
        (n_executors.cast("bigint") * executor_cores).alias("cores"),
        F.coalesce(
            _extract_numeric_setting(
                "spark.executor.resource.gpu.amount", _NUMBER_PATTERN, "double"
            )
            > 0,
            F.lit(False),
        ).alias("gpu"),
    )
    return parsed_df.withColumn(
        "table_name", F.explode(F.array_distinct("tables"))
    ).selectExpr(
        "report_key",
        "table_name",
        "CAST(element_at(timings, int(array_position(tables, table_name))) AS double) AS seconds",
        "finished_at",
        "output_format",
        "cores",
        "gpu",
    )


def _full_line_pattern(pattern: str) -> str:
    """Anchor a pattern to a full line of newline-padded text. A literal prefix matches much faster than ``^``."""
    return rf"(?d)\n{pattern}(?=\n)"


def _extract_setting(name: str) -> Column:
    return F.regexp_extract(
        "report_text",
        _full_line_pattern(_SETTING_LINE_PATTERN.format(name=re.escape(name))),
        1,
    )


def _extract_numeric_setting(name: str, value_pattern: str, data_type: str) -> Column:
    return F.regexp_substr(
        _extract_setting(name), F.lit(rf"\A{value_pattern}\z")
    ).try_cast(data_type)
