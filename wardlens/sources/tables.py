"""Load the portal's parquet tables by name, with their fixed schemas.

Every reader selects and casts columns by name, so extra or reordered columns
in the stored files do no harm, and a table that does not exist can be read as
an empty DataFrame where a job allows it.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wardlens.schemas import TABLES


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def table_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists on the file system Spark resolves it to."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def table_stamp(spark: SparkSession, data_dir: str, *names: str) -> str:
    """Identifies what the named tables of ``data_dir`` hold at present, by the size and time of their files."""
    jvm, parts = spark.sparkContext._jvm, [data_dir.rstrip("/")]
    for name in names:
        path = jvm.org.apache.hadoop.fs.Path(table_path(data_dir, name))
        fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        if fs.exists(path):
            parts += sorted(f"{f.getPath().getName()}:{f.getLen()}:{f.getModificationTime()}" for f in fs.listStatus(path))
    return hashlib.sha1("|".join(parts).encode()).hexdigest()[:16]


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select the schema's columns by name and cast each to its type; absent columns become null."""
    present = set(df.columns)
    cols = []
    for field in schema.fields:
        if field.name in present:
            cols.append(F.col(field.name).cast(field.dataType).alias(field.name))
        else:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
    return df.select(*cols)


def empty_table(spark: SparkSession, schema: T.StructType) -> DataFrame:
    return spark.createDataFrame([], schema)


def read_table(spark: SparkSession, data_dir: str, name: str, *, missing_ok: bool = False,
               schema: T.StructType | None = None) -> DataFrame:
    """Read table ``name`` from ``data_dir`` with its fixed schema."""
    schema = schema or TABLES[name]
    path = table_path(data_dir, name)
    if missing_ok and not table_exists(spark, path):
        return empty_table(spark, schema)
    return conform(spark.read.parquet(path), schema)
