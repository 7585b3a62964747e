"""RFC 4180 CSV I/O: quotes inside quoted fields are doubled, and backslashes are literal."""

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, explode, from_csv, to_json, when
from pyspark.sql.types import ArrayType, MapType, StructField

from hazemill.columns import READING_COLUMNS
from hazemill.functions.numeric import nan_to_null
from hazemill.sources import schemas

_DIALECT = {
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
_FILE_OPTIONS = {**_DIALECT, "header": "true", "lineSep": "\n", "encoding": "UTF-8"}

# Multiline CSV files are not splittable across tasks, so cap the number of rows per file.
ROWS_PER_FILE = 1_000_000


def serialize_nested_columns(df: DataFrame) -> DataFrame:
    """Serialize array and map columns to JSON strings, since CSV does not support them."""

    def serialize_field(field: StructField) -> Column:
        is_nested = isinstance(field.dataType, ArrayType | MapType)
        return to_json(field.name).alias(field.name) if is_nested else col(field.name)

    return df.select(*map(serialize_field, df.schema))


def write_csv(df: DataFrame, path: str) -> None:
    """Write new CSV files with a header. Nulls become empty fields, and empty strings `""`."""
    df.write.options(**_FILE_OPTIONS, maxRecordsPerFile=ROWS_PER_FILE).csv(path)


def read_csv(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read files written by `write_csv` losslessly.

    Spark reads any string equal to `nullValue` as null, and the default is the empty string. A
    random sentinel that appears in no file keeps `""` distinct from an empty field.
    """
    reader = spark.read.schema(schema).options(**_FILE_OPTIONS)
    return reader.csv(path, multiLine=True, mode="FAILFAST", nullValue=uuid.uuid4().hex)


def read_csv_as_strings(spark: SparkSession, path: str) -> DataFrame:
    """Read external CSV files as string columns, taking column names from the header."""
    return spark.read.options(**_DIALECT).csv(path, header=True, enforceSchema=False)


def _optionally_quoted(pattern: str) -> str:
    return f'(?:{pattern}|"{pattern}")'


_TEXT_PATTERN = r'(?:"(?:[^"]++|"")*+"|(?!")[^,]*+)'
_ID_PATTERN = _optionally_quoted(r"[+-]?\d++")
_NUMBER_PATTERN = _optionally_quoted(
    r"(?:[+-]?(?:\d++(?:\.\d*+)?|\.\d++)(?:[eE][+-]?\d++)?|NaN)?"
)
_READING_RECORD_PATTERN = rf"\A{_TEXT_PATTERN},{_ID_PATTERN},{_TEXT_PATTERN},{_NUMBER_PATTERN},{_NUMBER_PATTERN},{_ID_PATTERN},{_NUMBER_PATTERN}\z"


def parse_reading_lines(lines_df: DataFrame) -> DataFrame:
    """Parse the string column `line`, adding `is_valid` and the seven typed reading columns.

    Empty lines and header lines are dropped wherever they occur. Invalid lines have nulls in all
    seven columns. Each line is validated against a regex first, because Spark's CSV parser
    tolerates unclosed quotes and accepts tokens such as `Infinity` as numbers.
    """
    line = col("line")
    record = from_csv(
        when(line.rlike(_READING_RECORD_PATTERN), line), schemas.READINGS, _DIALECT
    )
    has_valid_ids = (
        col("record.location_id").isNotNull() & col("record.sensor_id").isNotNull()
    )
    fields = [
        when(has_valid_ids, col("record")[name]).alias(name) for name in READING_COLUMNS
    ]
    return (
        lines_df.filter(~line.isin("", ",".join(READING_COLUMNS)))
        .withColumn("record", explode(array(record)))
        .select(*lines_df.columns, has_valid_ids.alias("is_valid"), *fields)
        .withColumns(
            {name: nan_to_null(col(name)) for name in ("latitude", "longitude", "pm25")}
        )
    )
