"""Readers for the source tables, always with a declared schema.

A declared schema is checked against what is stored: a missing column or a
column of another type stops the job instead of turning into nulls.  Only
file footers (Parquet) or the header line (CSV) are read for the check.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from effectlab.sources.schemas import SOURCES


class SchemaMismatch(ValueError):
    """The stored table does not have the declared columns and types."""


def source_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def check_schema(stored: T.StructType, declared: T.StructType, table: str) -> None:
    found = {f.name: f.dataType for f in stored.fields}
    problems = []
    for field in declared.fields:
        if field.name not in found:
            problems.append(f"missing column {field.name}")
        elif found[field.name] != field.dataType:
            problems.append(
                f"column {field.name} is {found[field.name].simpleString()}, "
                f"declared {field.dataType.simpleString()}")
    if problems:
        raise SchemaMismatch(f"{table}: " + "; ".join(problems))


def read_parquet_table(spark: SparkSession, path: str, schema: T.StructType,
                       table: str = "table") -> DataFrame:
    """Read a Parquet table and project it onto the declared schema."""
    df = spark.read.parquet(path)
    check_schema(df.schema, schema, table)
    return df.select(*[f.name for f in schema.fields])


def read_source(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One of the five source tables, read from ``<data_dir>/<name>.parquet``."""
    return read_parquet_table(spark, source_path(data_dir, name), SOURCES[name], name)


def read_csv_table(spark: SparkSession, path: str, schema: T.StructType,
                   table: str = "table") -> DataFrame:
    """Read a CSV table with a header line and a declared schema.

    Empty fields and ``NA`` are missing values.  The header must name the
    declared columns (``enforceSchema=False`` makes Spark check it), and a
    value that does not parse as its declared type fails the read
    (``FAILFAST``) instead of silently becoming null.
    """
    return (spark.read
            .option("header", "true")
            .option("enforceSchema", "false")
            .option("mode", "FAILFAST")
            .option("nullValue", "NA")
            .option("emptyValue", None)
            .option("dateFormat", "yyyy-MM-dd")
            .schema(schema)
            .csv(path))
