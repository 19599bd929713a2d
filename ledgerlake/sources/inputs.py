"""Readers for the incoming files, always with a declared schema.

Each incoming table is one Parquet file (or folder) named after the table in
an input folder. Reading with the declared schema means a file whose columns
drifted fails loudly instead of silently changing types, and no pass is spent
inferring a schema. CSV input (the original file format of the retail feeds)
is read the same way, header checked against the schema.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.keys import number_in_order
from ..specs import INPUTS, TableSpec


def input_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_input(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read incoming table ``name`` from ``folder`` with its declared schema.

    Columns are cast to the declared types by name, so a file written with a
    compatible physical type (for example a wider integer) still reads.
    """
    spec = INPUTS[name]
    df = spark.read.parquet(input_path(folder, name))
    missing = [c for c in spec.columns if c not in df.columns]
    if missing:
        raise ValueError(f"{name}: input lacks columns {missing}")
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in spec.schema.fields])


def read_csv(spark: SparkSession, path: str, spec: TableSpec, columns: list[str] | None = None,
             null_value: str = "", multi_line: bool = False) -> DataFrame:
    """Read a headed CSV file with the spec's types; a malformed value fails the read.

    ``columns`` names the file's columns when they are a subset of the spec
    (files lack the generated key); the header must match them. An unquoted
    ``null_value`` field is NULL; an empty field is the empty string if the file
    has another mark for NULL, and NULL otherwise. ``multi_line`` allows quoted values spanning lines (such files
    are read one task per file).
    """
    from pyspark.sql import types as T

    names = columns or spec.columns
    schema = T.StructType([spec.schema[c] for c in names])
    return (spark.read.schema(schema)
            .option("header", True)
            .option("enforceSchema", False)
            .option("mode", "FAILFAST")
            .option("nullValue", null_value)
            .option("emptyValue", "")
            .option("multiLine", multi_line)
            .option("escape", '"')
            .csv(path))


def read_csv_lines(spark: SparkSession, path: str, name: str, columns: list[str] | None = None, null_value: str = "") -> DataFrame:
    """Read a headed CSV file of incoming table ``name`` that has no line_no: a row's position becomes it.

    Rows count from 1, as child files refer to them. ``columns`` names the
    file's columns where some of the table's are missing; those are NULL.
    """
    spec = INPUTS[name]
    rows = read_csv(spark, path, spec, columns or [c for c in spec.columns if c != "line_no"], null_value)
    # A task reads its piece of a file front to back, so these three put all rows in file order.
    placed = rows.withColumn("_at", F.struct("_metadata.file_path", "_metadata.file_block_start",
                                             F.monotonically_increasing_id()))
    numbered = number_in_order(placed, "_at", "line_no")
    return numbered.select([(F.col(f.name) if f.name in numbered.columns else F.lit(None)).cast(f.dataType).alias(f.name)
                            for f in spec.schema.fields])
