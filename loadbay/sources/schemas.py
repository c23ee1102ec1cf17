"""Infer and merge schemas for tables whose files have added or dropped columns over time (schema evolution)."""

from __future__ import annotations

import json
from collections.abc import Iterator, Sequence
from contextlib import suppress

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StructType

from loadbay.errors import InvalidRequestError
from loadbay.formats import get_source_name
from loadbay.jvm import make_avro_schema_reader, estimate_input_bytes, count_input_files
from loadbay.storage import Storage, literal_path, load_folder

# Above this file count and below this average size, a distributed scan is faster than opening files on the driver.
_FEW_FILES = 32
_SMALL_FILE_BYTES = 1 << 20


def infer_merged_schema(
    spark: SparkSession, paths: Sequence[str], file_format: str
) -> StructType:
    """Merge the schemas of all files under ``paths`` by column name, excluding partition columns.

    Raises :class:`InvalidRequestError` if a column has conflicting types across files.
    """
    reader = spark.read.format(get_source_name(file_format)).options(
        mergeSchema=True, recursiveFileLookup=True
    )
    if file_format == "avro":
        return _merge_schemas(
            [
                reader.load(path).schema
                for path in _sample_avro_files_by_schema(spark, paths) or paths
            ]
        )
    try:
        return load_folder(spark, reader, list(paths)).schema
    except (Py4JJavaError, PySparkException) as error:
        if "CANNOT_MERGE" not in str(error):
            raise
        raise InvalidRequestError(
            f"the files of {paths[0]} disagree on the type of a column"
        ) from error


def _sample_avro_files_by_schema(
    spark: SparkSession, paths: Sequence[str]
) -> list[str]:
    """Return one sample file per distinct schema, since Spark's Avro reader cannot merge schemas itself.

    A scan cannot stop after a file's header, so headers are read directly. Falls back to a scan only if there
    are many small files or a header cannot be read.
    """
    segments_df = load_folder(
        spark,
        spark.read.format("text").options(lineSep="\0", recursiveFileLookup=True),
        list(paths),
    )
    if count_input_files(segments_df) <= max(
        _FEW_FILES, estimate_input_bytes(segments_df) // _SMALL_FILE_BYTES
    ):
        with suppress(Py4JJavaError, PySparkException):
            return _sample_files_from_headers(spark, segments_df.inputFiles())
    return _sample_files_from_scan(segments_df)


def _sample_files_from_headers(spark: SparkSession, files: Sequence[str]) -> list[str]:
    sample_by_schema = {}
    for file, schema in Storage(spark).read_headers(
        sorted(files), make_avro_schema_reader(spark)
    ):
        if schema:
            sample_by_schema.setdefault(_serialize_avro_fields(schema), file)
    return [
        literal_path(sample_by_schema[fields]) for fields in sorted(sample_by_schema)
    ]


def _serialize_avro_fields(schema: str) -> str:
    parsed_schema = json.loads(schema)
    fields = parsed_schema.get("fields") if isinstance(parsed_schema, dict) else None
    return json.dumps(fields, ensure_ascii=False, separators=(",", ":"))


def _sample_files_from_scan(segments_df: DataFrame) -> list[str]:
    """Return one sample file per distinct Avro schema using a text scan.

    The header stores the schema as JSON and ends at a zero byte, so the scan finds it in the file's first split.
    """
    schema = F.regexp_extract("value", r'(?s)avro\.schema.{1,5}?(\{\s*".*)', 1)
    headers_df = segments_df.filter(
        "_metadata.file_block_start = 0 AND contains(value, 'avro.schema')"
    ).select(
        "_metadata.file_path", F.get_json_object(schema, "$.fields").alias("fields")
    )
    samples = headers_df.groupBy("fields").agg(F.min("file_path")).collect()
    return [
        literal_path(path)
        for _, path in sorted(samples, key=lambda sample: sample[0] or "")
    ]


def _merge_schemas(schemas: Sequence[StructType]) -> StructType:
    fields_by_name = {}
    for field in (field for schema in schemas for field in schema):
        if fields_by_name.setdefault(field.name, field).dataType != field.dataType:
            raise InvalidRequestError(
                f"the files disagree on the type of a column: {field.name}"
            )
    return StructType(list(fields_by_name.values()))


def find_dropped_columns(
    stored: DataType, kept: DataType, prefix: str = ""
) -> Iterator[str]:
    """Yield the columns, including nested fields, that reading the ``stored`` type as ``kept`` would drop."""
    if isinstance(stored, ArrayType) and isinstance(kept, ArrayType):
        yield from find_dropped_columns(stored.elementType, kept.elementType, prefix)
    elif isinstance(stored, StructType) and isinstance(kept, StructType):
        for field in stored:
            if field.name in kept.names:
                yield from find_dropped_columns(
                    field.dataType, kept[field.name].dataType, f"{prefix}{field.name}."
                )
            else:
                yield prefix + field.name
