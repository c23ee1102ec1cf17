"""Analyze historical load timings, as returned by :func:`loadbay.sources.reports.parse_reports`."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadbay.operators.statistics import exact_median

_COMPARABLE_RUN_KEYS = ("table_name", "output_format", "cores")


def gpu_speedups(timings: DataFrame) -> DataFrame:
    """Compute median seconds with and without GPUs, and their ratio, per table, format and cluster size.

    Medians prevent occasional stalled runs from distorting the comparison.
    """
    medians_df = exact_median(
        timings.dropna(subset=list(_COMPARABLE_RUN_KEYS)),
        [*_COMPARABLE_RUN_KEYS, "gpu"],
        "seconds",
    )
    return (
        medians_df.groupBy(*_COMPARABLE_RUN_KEYS)
        .agg(
            F.expr("sum(IF(gpu, n, 0))").alias("n_gpu"),
            F.expr("sum(IF(gpu, 0, n))").alias("n_cpu"),
            F.expr("max(median) FILTER (WHERE gpu)").alias("gpu_seconds"),
            F.expr("max(median) FILTER (WHERE NOT gpu)").alias("cpu_seconds"),
        )
        .withColumn("speedup", F.try_divide("cpu_seconds", "gpu_seconds"))
    )


def stalled_timings(timings: DataFrame, factor: float = 3.0) -> DataFrame:
    """Return the timings that exceed ``factor`` times their baseline ``usual_seconds``, with the ``slowdown`` ratio.

    The baseline is the table's median across runs with the same format, cluster size and GPU setting.
    """
    group_by = [*_COMPARABLE_RUN_KEYS, "gpu"]
    baseline_df = exact_median(timings, group_by, "seconds").selectExpr(
        *group_by, "median AS usual_seconds"
    )
    return (
        timings.join(baseline_df, group_by)
        .filter(F.col("seconds") > F.col("usual_seconds") * factor)
        .select("report_key", *group_by, "seconds", "usual_seconds")
        .withColumn("slowdown", F.try_divide("seconds", "usual_seconds"))
    )


def fit_load_times(timings: DataFrame) -> DataFrame:
    """Fit ``ln(seconds) = intercept + cores_exponent * ln(cores) + gpu_effect * gpu`` per table by least squares.

    The model is two parallel lines, one for GPU runs and one for CPU runs. Their common slope is the
    pooled covariance over the pooled variance, and each passes through its group's means, so only a few
    moments per table are shuffled. A table is omitted unless its fit is unique, which requires both
    GPU and CPU runs, and at least two cluster sizes within one of those groups.
    """
    x = F.ln("cores")
    y = F.ln("seconds")
    n = F.count("*")
    moments_df = (
        timings.filter("seconds > 0 AND cores > 0")
        .groupBy("table_name", "gpu")
        .agg(
            n.alias("n_runs"),
            F.struct(F.avg(x).alias("x"), F.avg(y).alias("y")).alias("mean"),
            (F.var_pop(x) * n).alias("sxx"),
            (F.covar_pop(x, y) * n).alias("sxy"),
            (F.var_pop(y) * n).alias("syy"),
            (F.min("cores") < F.max("cores")).alias("sizes_vary"),
        )
    )
    pooled_df = moments_df.groupBy("table_name").agg(
        *[F.sum(name).alias(name) for name in ("n_runs", "sxx", "sxy", "syy")],
        F.expr("max(mean) FILTER (WHERE gpu)").alias("with_gpu"),
        F.expr("max(mean) FILTER (WHERE NOT gpu)").alias("without"),
        F.bool_or("sizes_vary").alias("sizes_vary"),
    )
    return (
        pooled_df.filter("sizes_vary AND with_gpu IS NOT NULL AND without IS NOT NULL")
        .withColumn("slope", F.try_divide("sxy", "sxx"))
        .selectExpr(
            "table_name",
            "n_runs",
            "without.y - slope * without.x AS intercept",
            "slope AS cores_exponent",
            "with_gpu.y - without.y - slope * (with_gpu.x - without.x) AS gpu_effect",
            "sqrt(greatest(syy - slope * sxy, 0) / n_runs) AS rmse",
        )
    )
