"""Read and write plain Parquet and CSV tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from habitmap.functions.numbers import named
from habitmap.schemas import TABLE_SCHEMAS


def table_path(folder: str, name: str) -> str:
    return f"{folder}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a login table with its declared schema, which avoids schema inference."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(folder, name))


def read_with_inferred_schema(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a table with the schema inferred from its files, for jobs that validate its columns."""
    return spark.read.parquet(table_path(folder, name))


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Overwrite a Parquet table and return it, read back from storage."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_csv(df: DataFrame, path: str) -> None:
    """Overwrite a folder of CSV files with headers. CSV has no arrays, so they are JSON-encoded."""
    json_cols = {
        field.name: F.to_json(named(field.name)) for field in _array_fields(df.schema)
    }
    df.withColumns(json_cols).write.mode("overwrite").csv(path, header=True)


def read_csv(
    spark: SparkSession, path: str, schema: StructType | str | None = None
) -> DataFrame:
    """Read well-formed CSV files that share a header. Without a schema, an extra pass infers one.

    Use `csv_exports` for exports with differing headers or malformed lines.
    """
    reader = spark.read.options(header=True, mode="FAILFAST", enforceSchema=False)
    if schema is None:
        return reader.csv(path, inferSchema=True)
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    array_fields = _array_fields(schema)
    csv_fields = [
        StructField(f.name, StringType()) if f in array_fields else f for f in schema
    ]
    parsed_cols = {f.name: F.from_json(named(f.name), f.dataType) for f in array_fields}
    return reader.schema(StructType(csv_fields)).csv(path).withColumns(parsed_cols)


def _array_fields(schema: StructType) -> list[StructField]:
    return [field for field in schema if isinstance(field.dataType, ArrayType)]
