"""Read JSON Lines with a declared or inferred schema."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from loadbay.frames import quoted
from loadbay.functions.delimited import is_blank
from loadbay.functions.json_lines import is_json_object
from loadbay.jvm import schema_of_json_lines

# When the schema is inferred, this column holds malformed JSON lines, as in Spark's built-in reader.
CORRUPT_RECORD_COLUMN = "_corrupt_record"


def read_json_lines(
    spark: SparkSession, path: str, schema: StructType | None = None
) -> DataFrame:
    """Read a directory of JSON Lines, inferring the schema from all lines if none is given.

    Blank lines are skipped. A field with a type mismatch becomes null without affecting other fields.
    A malformed line becomes an all-null row, whereas Spark's built-in reader may keep its leading
    fields and make a partial record look complete.
    """
    if schema is None:
        schema = infer_json_schema(spark, path)
    line = F.col("value")
    lines_df = spark.read.text(path).filter(~is_blank(line))
    partition_columns = lines_df.columns[1:]
    data_schema = StructType(
        [
            field
            for field in schema
            if field.name not in (CORRUPT_RECORD_COLUMN, *partition_columns)
        ]
    )

    def build_column(field: StructField) -> Column:
        if field.name == CORRUPT_RECORD_COLUMN:
            return F.when(F.col("_record").isNull(), line).alias(field.name)
        if field.name in partition_columns:
            return F.col(quoted(field.name)).cast(field.dataType)
        return F.col(f"_record.{quoted(field.name)}")

    record = F.from_json(F.when(is_json_object(line), line), data_schema)
    return lines_df.withColumn("_record", record).select(*map(build_column, schema))


def infer_json_schema(spark: SparkSession, path: str) -> StructType:
    """Infer a schema from every valid line in a directory, in one distributed pass without sampling.

    Spark treats empty strings as null during inference, so they would be lost in a column inferred as
    numeric. This pass therefore replaces empty strings with a placeholder. Malformed lines are replaced entirely.
    """
    line = F.col("value")
    lines_df = spark.read.text(path).filter(~is_blank(line))
    normalized_df = lines_df.select(
        F.when(
            is_json_object(line), F.regexp_replace(line, r'""(?!\s*:)', '"x"')
        ).otherwise("?")
    )
    inferred_schema = schema_of_json_lines(normalized_df, CORRUPT_RECORD_COLUMN)
    return StructType(
        [
            *inferred_schema,
            *[
                field
                for field in lines_df.schema[1:]
                if field.name not in inferred_schema.names
            ],
        ]
    )
