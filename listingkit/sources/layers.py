"""Reading and writing layer tables as Parquet, with schema checks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from listingkit.plans.storage import path_exists
from listingkit.schemas import BRONZE_SCHEMA, SILVER_SCHEMA

SAVE_MODES = ("errorifexists", "error", "overwrite", "append", "ignore")


class SchemaMismatch(ValueError):
    """A stored table does not match the layer's declared schema."""


def _type_name(dtype: T.DataType) -> str:
    return dtype.simpleString()


def schema_report(spark: SparkSession, df: DataFrame, expected: T.StructType) -> DataFrame:
    """One row per declared column: position, name, expected and found type, ok.

    Names compare exactly; a missing column has a NULL found type.  Extra
    stored columns are not listed.  Timestamps with and without time zone
    count as the same type, since the layers store wall-clock times.
    """
    found = {f.name: f.dataType for f in df.schema.fields}
    rows = []
    for i, field in enumerate(expected.fields):
        exp = _type_name(field.dataType)
        got = found.get(field.name)
        got_name = _type_name(got) if got is not None else None
        ok = got is not None and (
            got_name == exp or {got_name, exp} <= {"timestamp", "timestamp_ntz"}
        )
        rows.append((i, field.name, exp, got_name, ok))
    schema = "position int, column_name string, expected_type string, found_type string, ok boolean"
    return spark.createDataFrame(rows, schema)


def check_schema(df: DataFrame, expected: T.StructType, layer: str) -> None:
    """Raise :class:`SchemaMismatch` when a declared column is missing or mistyped."""
    found = {f.name: f.dataType for f in df.schema.fields}
    problems = []
    for field in expected.fields:
        got = found.get(field.name)
        if got is None:
            problems.append(f"{field.name}: missing")
        elif _type_name(got) != _type_name(field.dataType) and {_type_name(got), _type_name(field.dataType)} != {
            "timestamp",
            "timestamp_ntz",
        }:
            problems.append(f"{field.name}: expected {_type_name(field.dataType)}, found {_type_name(got)}")
    if problems:
        raise SchemaMismatch(f"{layer} table does not match its schema: " + "; ".join(problems))


def conform(df: DataFrame, expected: T.StructType) -> DataFrame:
    """Project to the declared columns, in order, with the declared types."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in expected.fields])


def read_layer(spark: SparkSession, path: str, expected: T.StructType | None = None, layer: str = "layer") -> DataFrame:
    """Read a whole layer table from any Hadoop-compatible path.

    With ``expected`` the stored schema is checked and the result projected to
    the declared columns in declared order.
    """
    df = spark.read.parquet(path)
    if expected is None:
        return df
    check_schema(df, expected, layer)
    return conform(df, expected)


def read_bronze(spark: SparkSession, path: str) -> DataFrame:
    return read_layer(spark, path, BRONZE_SCHEMA, "bronze")


def read_silver(spark: SparkSession, path: str) -> DataFrame:
    return read_layer(spark, path, SILVER_SCHEMA, "silver")


def write_layer(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write a layer as unpartitioned Parquet.

    The default mode refuses an existing path (Spark raises
    ``PATH_ALREADY_EXISTS``); ``overwrite`` replaces its content.
    """
    if mode not in SAVE_MODES:
        raise ValueError(f"unknown save mode {mode!r}")
    df.write.mode(mode).parquet(path)


def check_targets(spark: SparkSession, paths: Sequence[str], mode: str) -> None:
    """Refuse existing paths before a job of several tables writes its first one."""
    taken = [path for path in paths if path_exists(spark, path)] if mode in ("errorifexists", "error") else []
    if taken:
        raise AnalysisException(f"[PATH_ALREADY_EXISTS] Nothing was written, as these exist: {', '.join(taken)}")


def write_and_read_back(spark: SparkSession, df: DataFrame, path: str, mode: str = "errorifexists") -> DataFrame:
    """Write a layer, then return the table as read back from ``path``."""
    write_layer(df, path, mode)
    return spark.read.parquet(path)
