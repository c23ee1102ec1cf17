"""Data quality jobs that detect, repair or quarantine malformed raw text."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loadbay.operators.encoding import decode_lines, detect_file_encodings
from loadbay.operators.json_drift import profile_json_field_types
from loadbay.operators.layout import PASSTHROUGH_LAYOUT, repartition_across_cores
from loadbay.operators.resends import count_resent_records
from loadbay.operators.text_quality import count_parse_losses
from loadbay.operators.widening import infer_lossless_types
from loadbay.plans.screening import load_accepted_files, load_sound_records
from loadbay.queries.extract import (
    RAW_BASE_TABLES,
    RAW_REFRESH_TABLES,
    create_file_table,
    read_input,
)
from loadbay.queries.sql_parts import (
    IS_RECORD_SQL,
    records_sql,
    split_lines_sql,
    union_all_sql,
    value_sql,
    values_sql,
)
from loadbay.sources.delimited import parse_lines
from loadbay.sources.lines import restore_files
from loadbay.storage import new_work_path
from loadbay.tables import TableSpec


def normalize_encoding(spark: SparkSession, extract_path: str) -> DataFrame:
    """Rewrite mixed-encoding address files as UTF-8. Returns each decoded line and whether it was already UTF-8."""
    lines = decode_lines(
        read_input(spark, extract_path, "raw_address_bytes"), "line_bytes"
    )
    restore_files(lines, new_work_path(spark, "utf8_addresses"))
    return lines


DECODED_ADDRESS_LINES_SQL = """
    SELECT file_name, line_no, as_utf8 IS NOT NULL AS was_utf8,
           coalesce(as_utf8, array_to_string(
               [chr(('0x' || pair)::INTEGER) FOR pair IN regexp_extract_all(hex(line_bytes), '..')], '')) AS line
    FROM (SELECT *, try(decode(line_bytes)) AS as_utf8 FROM raw_address_bytes)"""


def encoding_census(spark: SparkSession, extract_path: str) -> DataFrame:
    """Report which address files are valid UTF-8 and which need transcoding for a UTF-8-only reader."""
    return detect_file_encodings(
        read_input(spark, extract_path, "raw_address_bytes"), "line_bytes"
    )


ENCODINGS_PER_FILE_SQL = f"""
    SELECT file_name, count(*) FILTER (is_ascii) AS n_ascii, count(*) FILTER (was_utf8 AND NOT is_ascii) AS n_utf8,
           count(*) FILTER (NOT was_utf8) AS n_invalid,
           CASE WHEN bool_and(is_ascii) THEN 'ascii' WHEN bool_and(was_utf8) THEN 'utf8'
                WHEN n_utf8 = 0 THEN 'legacy' ELSE 'mixed' END AS verdict
    FROM (SELECT *, regexp_full_match(line, '[[:ascii:]]*') AS is_ascii FROM ({DECODED_ADDRESS_LINES_SQL}))
    GROUP BY file_name"""


def load_mixed_encoding(spark: SparkSession, extract_path: str) -> DataFrame:
    """Load mixed-encoding address files, preserving accented characters, and return the loaded rows."""
    table = RAW_BASE_TABLES["customer_address"]
    lines = decode_lines(
        read_input(spark, extract_path, "raw_address_bytes"), "line_bytes"
    )
    return create_file_table(
        parse_lines(lines, table.schema), table.name, PASSTHROUGH_LAYOUT
    ).read()


DECODED_ADDRESSES_SQL = f"""
    SELECT {values_sql(RAW_BASE_TABLES["customer_address"])} FROM {split_lines_sql(f"({DECODED_ADDRESS_LINES_SQL})")}"""


def load_with_quarantine(spark: SparkSession, extract_path: str) -> DataFrame:
    """Load the base set's valid records and return the quarantine table of invalid records."""
    raw_lines = read_input(spark, extract_path, "raw_base_lines")
    result = load_sound_records(
        raw_lines,
        RAW_BASE_TABLES,
        new_work_path(spark, "tables"),
        new_work_path(spark, "quarantine"),
    )
    return result.findings


def _invalid_records_sql(table: TableSpec) -> str:
    invalid_field_cases = " ".join(
        f"WHEN fields[{position}] IS NOT NULL AND {value_sql(position, field)} IS NULL THEN '{field.name}'"
        for position, field in enumerate(table.schema, 1)
    )
    return f"""
        SELECT table_name, file_name, line_no, line,
               CASE WHEN len(pieces) <= {len(table.schema)} THEN 'short'
                    WHEN pieces[{len(table.schema) + 1}:] != [''] THEN 'long'
                    WHEN first_bad IS NOT NULL THEN 'bad_field' END AS fault,
               CASE WHEN fault = 'bad_field' THEN first_bad END AS column_name
        FROM (SELECT *, CASE {invalid_field_cases} END AS first_bad FROM {records_sql(table)})
        WHERE fault IS NOT NULL"""


INVALID_RECORDS_SQL = union_all_sql(map(_invalid_records_sql, RAW_BASE_TABLES))


def load_quality_gate(spark: SparkSession, extract_path: str) -> DataFrame:
    """Publish base set files with at most 5% invalid records and reject the rest. Returns the result per file."""
    raw_lines = read_input(spark, extract_path, "raw_base_lines")
    return load_accepted_files(
        raw_lines,
        RAW_BASE_TABLES,
        new_work_path(spark, "tables"),
        new_work_path(spark, "verdicts"),
    ).findings


FILE_QUALITY_RESULTS_SQL = f"""
    SELECT table_name, file_name, count(*) FILTER ({IS_RECORD_SQL}) AS n_records, count(fault) AS n_unsound,
           n_unsound * 20 <= n_records AS accepted, CASE WHEN accepted THEN n_records ELSE 0 END AS n_loaded
    FROM raw_base_lines LEFT JOIN ({INVALID_RECORDS_SQL}) USING (table_name, file_name, line_no, line)
    WHERE table_name IN {tuple(RAW_BASE_TABLES.names)} GROUP BY table_name, file_name"""


def parse_loss_report(spark: SparkSession, extract_path: str) -> DataFrame:
    """Count the values per base set column that a permissive load would leave empty, set to null, load or round."""
    return count_parse_losses(
        repartition_across_cores(read_input(spark, extract_path, "raw_base_lines")),
        RAW_BASE_TABLES,
    )


PARSE_LOSSES_SQL = union_all_sql(
    f"WITH records AS MATERIALIZED {records_sql(table)} "
    + union_all_sql(
        f"""SELECT '{table.name}' AS table_name, '{field.name}' AS column_name, count(*) - count(written) AS n_empty,
                   count(written) - count(loaded) AS n_bad, count(loaded) AS n_loaded,
                   count(loaded) FILTER (rtrim(split_part(written, '.', 2), '0')
                                         != rtrim(split_part(loaded::VARCHAR, '.', 2), '0')) AS n_rounded
            FROM (SELECT fields[{position}] AS written, {value_sql(position, field)} AS loaded FROM records)
            HAVING count(*) > 0"""
        for position, field in enumerate(table.schema, 1)
    )
    for table in RAW_BASE_TABLES
)


def widen_column_types(spark: SparkSession, extract_path: str) -> DataFrame:
    """Find base set columns whose numeric type is too narrow for their values, and suggest lossless types."""
    return infer_lossless_types(
        read_input(spark, extract_path, "raw_base_lines"), RAW_BASE_TABLES
    )


_DECLARED_FIELDS_SQL = union_all_sql(
    f"""SELECT table_name, unnest({table.schema.names}) AS column_name, unnest(fields) AS written,
               unnest({[field.dataType.simpleString() for field in table.schema]}) AS declared_type
        FROM {records_sql(table)}"""
    for table in RAW_BASE_TABLES
)
LOSSLESS_TYPES_SQL = rf"""
    WITH numbers AS (
        SELECT *, length(ltrim(split_part(written, '.', 1), '+-0')) AS digits,
               length(rtrim(split_part(written, '.', 2), '0')) AS places,
               CASE WHEN NOT contains(written, '.') THEN TRY_CAST(written AS BIGINT) END AS whole
        FROM ({_DECLARED_FIELDS_SQL}) WHERE regexp_full_match(written, '[+-]?[0-9]+(\.[0-9]+)?')),
    room(declared_type, max_digits, max_places) AS (
        VALUES ('int', 10, 0), ('bigint', 19, 0), ('decimal(7,2)', 5, 2), ('decimal(5,2)', 3, 2)),
    needs AS (
        SELECT table_name, column_name, declared_type, count(*) AS n_misfits, count(whole) AS n_whole,
               max(greatest(digits, max_digits)) AS digits, max(greatest(places, max_places)) AS places
        FROM numbers JOIN room USING (declared_type)
        WHERE digits > max_digits OR places > max_places OR (declared_type = 'bigint' AND whole IS NULL)
              OR (declared_type = 'int' AND TRY_CAST(whole AS INTEGER) IS NULL)
        GROUP BY ALL)
    SELECT table_name, column_name, declared_type,
           CASE WHEN declared_type = 'int' AND n_whole = n_misfits THEN 'bigint' WHEN digits + places > 38 THEN 'string'
                ELSE concat('decimal(', digits + places, ',', places, ')') END AS lossless_type, n_misfits
    FROM needs"""


def resent_file_check(spark: SparkSession, extract_path: str) -> DataFrame:
    """Count the records in each refresh file that duplicate records from an earlier file."""
    raw_lines = read_input(spark, extract_path, "raw_refresh_lines")
    return count_resent_records(
        raw_lines.filter(raw_lines.table_name.isin(RAW_REFRESH_TABLES.names))
    )


RESENT_RECORDS_SQL = f"""
    SELECT table_name, file_name, count(*) AS n_records, count(*) FILTER (file_name != first_file) AS n_resent
    FROM (SELECT *, first(file_name) OVER (PARTITION BY table_name, line ORDER BY arrived_at, file_name) AS first_file
          FROM raw_refresh_lines WHERE table_name IN {tuple(RAW_REFRESH_TABLES.names)} AND {IS_RECORD_SQL})
    GROUP BY table_name, file_name"""


def json_schema_drift(spark: SparkSession, extract_path: str) -> DataFrame:
    """Return the line count, file count and first file for each field and JSON type in the web sales files."""
    return profile_json_field_types(
        repartition_across_cores(read_input(spark, extract_path, "raw_web_sales_json"))
    )


JSON_FIELD_KINDS_SQL = """
    WITH objects AS MATERIALIZED (SELECT * FROM raw_web_sales_json WHERE json_valid(line))
    SELECT field_name,
           CASE json_type(line, '$."' || field_name || '"')
               WHEN 'BIGINT' THEN 'integer' WHEN 'UBIGINT' THEN 'integer' WHEN 'DOUBLE' THEN 'float'
               WHEN 'VARCHAR' THEN 'string' ELSE lower(json_type(line, '$."' || field_name || '"')) END AS kind,
           count(*) AS n_lines, count(DISTINCT file_name) AS n_files, min(file_name) AS first_file
    FROM (SELECT *, unnest(json_keys(line)) AS field_name FROM objects) GROUP BY ALL"""
