"""Batch and streaming readers for the input tables.

Each table is stored as `NAME.parquet` in an input directory, either as a single file or as a
directory of files. Batch jobs also accept `NAME.csv` with a header row.
"""

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, xxhash64
from pyspark.sql.types import StructType

from hazemill.errors import MissingInputError, require_columns
from hazemill.sources import csv, files, schemas


def resolve_table_path(
    spark: SparkSession,
    input_dir: str,
    table_name: str,
    formats: tuple[str, ...] = ("parquet", "csv"),
) -> str:
    """Return the path of an input table, or raise `MissingInputError` if it does not exist."""
    fs = files.FileSystemClient(spark, input_dir)
    candidate_paths = [
        files.join(input_dir, f"{table_name}.{suffix}") for suffix in formats
    ]
    path = next(filter(fs.exists, candidate_paths), None)
    if path is None:
        raise MissingInputError(
            f"The input table '{table_name}' is missing: nothing at {candidate_paths[0]}"
        )
    return path


def read_table(spark: SparkSession, input_dir: str, table_name: str) -> DataFrame:
    """Read an input table with its declared schema. CSV values that fail to cast become null."""
    path = resolve_table_path(spark, input_dir, table_name)
    if path.endswith(".csv"):
        raw_df = csv.read_csv_as_strings(spark, path)
        schema = _validate_stored_schema(raw_df, table_name)
        return raw_df.select(
            *(col(field.name).try_cast(field.dataType) for field in schema)
        )
    return spark.read.schema(_resolve_parquet_schema(spark, path, table_name)).parquet(
        path
    )


def stream_table(
    spark: SparkSession,
    input_dir: str,
    table_name: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read an input table as a Parquet file stream."""
    path = resolve_table_path(spark, input_dir, table_name, formats=("parquet",))
    reader = spark.readStream.schema(_resolve_parquet_schema(spark, path, table_name))
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # The file source accepts a single file only if its path is a glob pattern.
    return reader.parquet(files.join(input_dir, f"{{{table_name}.parquet}}"))


def _resolve_parquet_schema(
    spark: SparkSession, path: str, table_name: str
) -> StructType:
    """Return the read schema, treating a directory with no files yet as an empty table."""
    try:
        source_df = spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
            raise
        return StructType.fromDDL(schemas.TABLES[table_name])
    return _validate_stored_schema(source_df, table_name)


def _validate_stored_schema(source_df: DataFrame, table_name: str) -> StructType:
    """Return the declared fields in the source; raise `MissingColumnsError` if it lacks required ones.

    Spark would read a missing column as all nulls, and cleaning would then drop every row.
    """
    declared_schema = StructType.fromDDL(schemas.TABLES[table_name])
    optional_columns = schemas.OPTIONAL_COLUMNS.get(table_name, ())
    required_columns = [
        column for column in declared_schema.names if column not in optional_columns
    ]
    require_columns(source_df, required_columns, f"the table '{table_name}'")
    source_columns = set(source_df.columns)
    return StructType(
        [field for field in declared_schema if field.name in source_columns]
    )


def compute_content_fingerprint(df: DataFrame) -> str:
    """Return an order-independent fingerprint made of the row count and a checksum."""
    checksum = F.sum(xxhash64(*df.columns).cast("decimal(38,0)"))
    row_count, hash_sum = df.agg(count("*"), checksum).first()
    return f"{row_count}:{hash_sum or 0}"


def compute_table_fingerprint(
    spark: SparkSession, input_dir: str, table_name: str
) -> str:
    """Fingerprint a table's file paths, sizes and modification times without reading its data."""
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", True)
    files_df = reader.load(resolve_table_path(spark, input_dir, table_name))
    return compute_content_fingerprint(
        files_df.select("path", "length", "modificationTime")
    )


def create_empty_table(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame with the given schema that the optimizer knows to be empty."""
    null_columns = [
        lit(None).cast(field.dataType).alias(field.name) for field in schema
    ]
    return spark.range(0).select(*null_columns).limit(0)
