"""Jobs that analyze historical load reports to help plan future loads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loadbay.operators.layout import PASSTHROUGH_LAYOUT
from loadbay.operators.timings import fit_load_times, gpu_speedups, stalled_timings
from loadbay.queries.extract import create_file_table, read_input
from loadbay.sources.reports import parse_reports


def report_history_import(spark: SparkSession, extract: str) -> DataFrame:
    """Parse the text reports into a history table with one row per run and table, and return its rows."""
    return create_file_table(
        parse_reports(read_input(spark, extract, "load_reports")),
        "load_history",
        PASSTHROUGH_LAYOUT,
    ).read()


def _setting_sql(config_key: str) -> str:
    return (
        rf"regexp_extract(report_text, '(?m)^\(''\Q{config_key}\E'', ''(.*)''\)$', 1)"
    )


TIMINGS_SQL = rf"""
    WITH texts AS (
        SELECT min(report_key) AS report_key, report_text, string_split(report_text, chr(10)) AS lines
        FROM load_reports GROUP BY report_text),
    runs AS (
        SELECT report_key, unnest(lines) AS line, generate_subscripts(lines, 1) AS line_no,
               TRY_CAST(regexp_extract(report_text,
                   '(?m)^Load Test Finished at: (\d{{4}}-\d\d-\d\d \d\d:\d\d:\d\d(\.\d{{6}})?)$', 1) AS TIMESTAMP)
                   AS finished_at,
               nullif(regexp_extract({_setting_sql("spark.app.name")}, '^.* - (.*)$', 1), '') AS output_format,
               TRY_CAST(regexp_extract({_setting_sql("spark.executor.instances")}, '^[+-]?\d+$') AS INTEGER)::BIGINT
                   * TRY_CAST(regexp_extract({_setting_sql("spark.executor.cores")}, '^[+-]?\d+$') AS INTEGER) AS cores,
               coalesce(TRY_CAST(regexp_extract({_setting_sql("spark.executor.resource.gpu.amount")}, '^\d+(\.\d+)?$')
                                 AS DOUBLE) > 0, false) AS gpu
        FROM texts WHERE list_contains(lines, 'Spark configuration follows:'))
    SELECT report_key, regexp_extract(line, '''(.*)''', 1) AS table_name,
           regexp_extract(line, '([0-9.]+)s$', 1)::DOUBLE AS seconds, finished_at, output_format, cores, gpu
    FROM runs WHERE regexp_full_match(line, 'Time to convert ''.*'' was \d+(\.\d+)?s')
    QUALIFY row_number() OVER (PARTITION BY report_key, table_name ORDER BY line_no) = 1"""


def load_time_comparison(spark: SparkSession, extract: str) -> DataFrame:
    """Compute the GPU speedup for each table, comparing runs with the same output format and cluster size."""
    return gpu_speedups(parse_reports(read_input(spark, extract, "load_reports")))


GPU_SPEEDUPS_SQL = f"""
    SELECT table_name, output_format, cores, count(*) FILTER (gpu) AS n_gpu, count(*) FILTER (NOT gpu) AS n_cpu,
           median(seconds) FILTER (gpu) AS gpu_seconds, median(seconds) FILTER (NOT gpu) AS cpu_seconds,
           cpu_seconds / nullif(gpu_seconds, 0) AS speedup
    FROM ({TIMINGS_SQL}) WHERE output_format IS NOT NULL AND cores IS NOT NULL
    GROUP BY table_name, output_format, cores"""


def stalled_load_check(spark: SparkSession, extract: str) -> DataFrame:
    """Find past table loads that took more than three times the median for a comparable cluster."""
    return stalled_timings(report_history_import(spark, extract))


STALLED_TIMINGS_SQL = f"""
    SELECT report_key, table_name, output_format, cores, gpu, seconds,
           median(seconds) OVER (PARTITION BY table_name, output_format, cores, gpu) AS usual_seconds,
           seconds / nullif(usual_seconds, 0) AS slowdown
    FROM ({TIMINGS_SQL}) WHERE output_format IS NOT NULL AND cores IS NOT NULL
    QUALIFY seconds > 3 * usual_seconds"""


def load_time_model(spark: SparkSession, extract: str) -> DataFrame:
    """Fit a regression of each table's load time on core count and GPU use, for cluster sizing."""
    return fit_load_times(parse_reports(read_input(spark, extract, "load_reports")))


LOAD_TIME_FITS_SQL = f"""
    WITH points AS (
        SELECT table_name, cores, ln(cores) AS x, gpu::INTEGER AS g, ln(seconds) AS y
        FROM ({TIMINGS_SQL}) WHERE seconds > 0 AND cores > 0),
    fits AS (
        SELECT table_name, var_pop(x) * var_pop(g) - covar_pop(x, g) ^ 2 AS determinant,
               (covar_pop(x, y) * var_pop(g) - covar_pop(g, y) * covar_pop(x, g)) / determinant AS cores_exponent,
               (covar_pop(g, y) * var_pop(x) - covar_pop(x, y) * covar_pop(x, g)) / determinant AS gpu_effect,
               avg(y) - cores_exponent * avg(x) - gpu_effect * avg(g) AS intercept
        FROM points GROUP BY table_name HAVING count(DISTINCT g) = 2 AND count(DISTINCT (cores, g)) > 2)
    SELECT table_name, count(*) AS n_runs, intercept, cores_exponent, gpu_effect,
           sqrt(avg((y - intercept - cores_exponent * x - gpu_effect * g) ^ 2)) AS rmse
    FROM points JOIN fits USING (table_name) GROUP BY ALL"""
