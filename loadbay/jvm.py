"""Wrappers for Spark Java APIs that PySpark does not expose. No other module accesses the JVM directly."""

from __future__ import annotations

from collections.abc import Callable

from py4j.java_gateway import JavaClass, JavaObject
from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def get_hadoop_conf(spark: SparkSession) -> JavaObject:
    """Return the Hadoop configuration used by the session's readers and writers."""
    return spark._jsparkSession.sessionState().newHadoopConf()


def get_hadoop_path_class(spark: SparkSession) -> JavaClass:
    return getattr(spark._jvm, "org.apache.hadoop.fs.Path")


def make_avro_schema_reader(spark: SparkSession) -> Callable[[JavaObject], str | None]:
    """Build a function that returns the JSON schema from an open file's Avro header, or None for non-Avro files."""
    file_stream_class = getattr(spark._jvm, "org.apache.avro.file.DataFileStream")
    datum_reader_class = getattr(
        spark._jvm, "org.apache.avro.generic.GenericDatumReader"
    )

    def read_schema(stream: JavaObject) -> str | None:
        try:
            return file_stream_class(stream, datum_reader_class()).getMetaString(
                "avro.schema"
            )
        except Py4JJavaError as error:
            if error.java_exception.getMessage() != "Not an Avro data file.":
                raise
            return None

    return read_schema


def estimate_input_bytes(df: DataFrame) -> int:
    """Estimate the total size of a DataFrame's input files and other sources without running a job.

    Sources without size statistics get Spark's very large default estimate.
    """
    leaf_nodes = df._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        int(str(leaf_nodes.apply(i).stats().sizeInBytes()))
        for i in range(leaf_nodes.size())
    )


def count_input_files(df: DataFrame) -> int:
    """Count a DataFrame's input files in the JVM, since PySpark would fetch their names one at a time."""
    return len(df._jdf.inputFiles())


def schema_of_json_lines(lines_df: DataFrame, corrupt_record_column: str) -> StructType:
    """Infer a schema with Spark's JSON reader from a DataFrame with a single string column.

    PySpark's reader only accepts strings as an RDD, which would send every line through a Python worker.
    """
    spark = lines_df.sparkSession
    string_dataset = getattr(lines_df._jdf, "as")(
        getattr(spark._jvm, "org.apache.spark.sql.Encoders").STRING()
    )
    reader = spark._jsparkSession.read().option(
        "columnNameOfCorruptRecord", corrupt_record_column
    )
    return DataFrame(reader.json(string_dataset), spark).schema
