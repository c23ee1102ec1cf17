"""Supported formats, compression codecs and save modes."""

from __future__ import annotations

from collections.abc import Collection

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import SparkSession

from loadbay.errors import InvalidRequestError, MissingConnectorError

FILE_FORMATS = ("parquet", "orc", "avro", "json")
TABLE_FORMATS = ("iceberg", "delta")
INPUT_FORMATS = ("csv", *FILE_FORMATS, *TABLE_FORMATS, "catalog")
OUTPUT_FORMATS = (*FILE_FORMATS, *TABLE_FORMATS)

ERROR_IF_EXISTS_MODES = ("errorifexists", "error")
SAVE_MODES = (*ERROR_IF_EXISTS_MODES, "overwrite", "append", "ignore")

# Codec names accepted by Spark's writers. Some require a native library on the cluster.
CODECS = {
    "parquet": (
        "none",
        "uncompressed",
        "snappy",
        "gzip",
        "zstd",
        "lz4",
        "lz4_raw",
        "lzo",
        "brotli",
    ),
    "orc": ("none", "uncompressed", "snappy", "zlib", "zstd", "lz4", "lzo", "brotli"),
    "avro": ("uncompressed", "snappy", "deflate", "bzip2", "xz", "zstandard"),
    "json": (
        "none",
        "uncompressed",
        "snappy",
        "gzip",
        "deflate",
        "bzip2",
        "lz4",
        "zstd",
    ),
}

# Codec names accepted by Iceberg, per data file format.
ICEBERG_CODECS = {
    "parquet": ("uncompressed", "snappy", "gzip", "zstd", "lz4", "brotli"),
    "orc": ("none", "snappy", "zlib", "zstd", "lz4", "lzo"),
    "avro": ("uncompressed", "snappy", "gzip", "zstd"),
}

# Spark's text writers truncate timestamps to milliseconds by default. Its readers accept these formats.
MICROSECOND_TIMESTAMPS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}

# Data source name overrides. Avro ships with Spark, but its short name requires an extra package.
SOURCE_NAMES = {"avro": "org.apache.spark.sql.avro.AvroFileFormat"}
_CONNECTOR_PACKAGES = {
    "iceberg": "org.apache.iceberg:iceberg-spark-runtime",
    "delta": "io.delta:delta-spark",
}


def validate_choice(option_name: str, value: str, choices: Collection[str]) -> None:
    """Raise ``InvalidRequestError`` if ``value`` is not in ``choices``."""
    if value not in choices:
        raise InvalidRequestError(
            f"unknown {option_name} {value!r}; choose one of: {', '.join(choices)}"
        )


def validate_output_format(
    output_format: str, codec: str | None, iceberg_file_format: str = "parquet"
) -> None:
    """Raise ``InvalidRequestError`` if the output format is unknown or does not support the codec."""
    validate_choice("output format", output_format, OUTPUT_FORMATS)
    validate_choice("Iceberg data file format", iceberg_file_format, ICEBERG_CODECS)
    if codec is None:
        return
    if output_format == "iceberg":
        validate_choice(
            f"Iceberg {iceberg_file_format} codec",
            codec.lower(),
            ICEBERG_CODECS[iceberg_file_format],
        )
    else:
        data_file_format = "parquet" if output_format == "delta" else output_format
        validate_choice(
            f"{output_format} codec", codec.lower(), CODECS[data_file_format]
        )


def get_source_name(data_format: str) -> str:
    """Return the Spark data source name for a format."""
    return SOURCE_NAMES.get(data_format, data_format)


def get_write_options(data_format: str, codec: str | None) -> dict[str, str]:
    """Return writer options for lossless output, including the compression codec if one is given."""
    options = dict(MICROSECOND_TIMESTAMPS) if data_format in ("json", "csv") else {}
    if data_format == "json":
        # Otherwise an all-null column would be omitted from the files entirely.
        options["ignoreNullFields"] = "false"
    if codec is not None:
        options["compression"] = codec.lower()
    return options


def has_connector(spark: SparkSession, data_format: str) -> bool:
    """Return whether the format is available. A read without a path always fails, but source lookup happens first."""
    try:
        spark.read.format(get_source_name(data_format)).load()
    except (Py4JJavaError, PySparkException) as error:
        return "DATA_SOURCE_NOT_FOUND" not in str(error)
    return True


def require_connector(spark: SparkSession, data_format: str) -> None:
    """Fail fast if a table format's connector is missing. There is no fallback to another format."""
    if data_format in TABLE_FORMATS and not has_connector(spark, data_format):
        raise MissingConnectorError(
            f"the {data_format} connector is not on Spark's class path; "
            f"start Spark with the build of {_CONNECTOR_PACKAGES[data_format]} that matches its version"
        )
