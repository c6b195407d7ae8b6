"""Read and write UTF-8 CSV files with a header row, in the dialect of the exam board's source systems.

Nulls and empty strings are written as empty fields, quotes inside a quoted field are doubled, whitespace is
preserved, and arrays are serialized as JSON. Fields may contain line breaks, so files are not splittable: deliver
a large extract as a directory of files. Records end in LF or CRLF, and files may be gzip-compressed.
"""

import csv
from collections.abc import Callable, Iterable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    IntegralType,
    MapType,
    StringType,
    StructField,
    StructType,
)

from hallwatch.sources.folders import group_files_by_header
from hallwatch.sources.schemas import Table

ROWS_PER_FILE = 2_000_000
ROWS_PER_COMPRESSED_FILE = 250_000

_DIALECT = {
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_STRICT_READ_OPTIONS = {"multiLine": True, "mode": "FAILFAST", "enforceSchema": False}
_GZIP_OPTIONS = {"compression": "gzip", "zlib.compress.level": "BEST_SPEED"}
_NESTED_TYPES = (ArrayType, MapType, StructType)


def write_csv(df: DataFrame, path: str, compressed: bool = False) -> None:
    """Write ``df`` to a new directory of CSV files. If the directory exists, fail without modifying it.

    Use ``compressed`` for large tables that a job reads back: it writes small gzip files that can be read in parallel.
    """
    json_columns = {
        field.name: F.to_json(field.name)
        for field in df.schema
        if isinstance(field.dataType, _NESTED_TYPES)
    }
    writer = df.withColumns(json_columns).write.options(
        **_DIALECT,
        emptyValue="",
        timestampNTZFormat="yyyy-MM-dd HH:mm:ss.SSSSSS",
        maxRecordsPerFile=ROWS_PER_FILE,
    )
    if compressed:
        writer = writer.options(
            **_GZIP_OPTIONS, maxRecordsPerFile=ROWS_PER_COMPRESSED_FILE
        )
    writer.csv(path, lineSep="\n")


def read_csv(spark: SparkSession, path: str, schema: str | StructType) -> DataFrame:
    """Read a CSV file or directory with ``schema``, failing on a mismatched header or malformed record."""
    return _read_grouped_by_header(
        spark, path, lambda header, files: _read(spark, header, files, schema)
    )


def read_csv_by_name(
    spark: SparkSession, path: str, table: Table, required_columns: Iterable[str] = ()
) -> DataFrame:
    """Read a table's columns by header name. Extra columns are dropped and missing optional columns are null."""

    def read_group(header: str, files: list[str]) -> DataFrame:
        header_columns = next(csv.reader([header])) or list(table.columns)
        if missing := [
            column for column in required_columns if column not in header_columns
        ]:
            raise ValueError(f"{files[0]} lacks the column {', '.join(missing)}.")
        source_table = Table(
            {column: table.columns.get(column, "string") for column in header_columns}
        )
        null_columns = {
            column: F.lit(None)
            for column in table.columns
            if column not in header_columns
        }
        return table.conform(
            _read(spark, header, files, source_table.ddl).withColumns(null_columns)
        )

    return _read_grouped_by_header(spark, path, read_group)


def _read_grouped_by_header(
    spark: SparkSession, path: str, read_fn: Callable[[str, list[str]], DataFrame]
) -> DataFrame:
    files_by_header = group_files_by_header(spark, path)
    if len(files_by_header) < 2:
        return read_fn(next(iter(files_by_header), ""), [path])
    return reduce(
        DataFrame.unionByName,
        (read_fn(header, files) for header, files in files_by_header.items()),
    )


def _read(
    spark: SparkSession, header: str, files: list[str], schema: str | StructType
) -> DataFrame:
    target_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    raw_fields = [
        StructField(field.name, StringType()) if _is_read_as_text(field) else field
        for field in target_schema
    ]
    # Set the line separator explicitly: with auto-detection, the parser also normalizes it inside quoted fields.
    line_sep = "\r\n" if header.endswith("\r\n") else "\n"
    raw_df = spark.read.csv(
        files,
        StructType(raw_fields),
        lineSep=line_sep,
        **_DIALECT,
        **_STRICT_READ_OPTIONS,
    )
    return raw_df.selectExpr(
        *(f"{_cast_column_sql(field)} AS `{field.name}`" for field in target_schema)
    )


def _is_read_as_text(field: StructField) -> bool:
    return isinstance(field.dataType, (IntegralType, *_NESTED_TYPES))


def _cast_column_sql(field: StructField) -> str:
    """Return a SQL expression for a column, cast to its declared type if it was read as a string."""
    column = f"`{field.name}`"
    data_type = field.dataType.simpleString()
    if not _is_read_as_text(field):
        return column
    if isinstance(field.dataType, _NESTED_TYPES):
        return f"from_json({column}, '{data_type}', map('mode', 'FAILFAST'))"
    # Tools that store nullable integers as floats write 7 as "7.0". Casting via double loses precision on 64-bit IDs.
    digits_sql = (
        f"if(contains({column}, '.'), regexp_replace({column}, '[.]0*$', ''), {column})"
    )
    error_sql = (
        f"raise_error('Column {field.name} holds no valid integer: ' || {column})"
    )
    return f"if({column} <> '', coalesce(try_cast({digits_sql} AS {data_type}), {error_sql}), NULL)"
