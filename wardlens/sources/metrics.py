"""The saved model metrics record (JSON) and its report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wardlens.sources.tables import table_exists

METRICS_SCHEMA = T.StructType([
    T.StructField("accuracy", T.DoubleType()), T.StructField("precision", T.DoubleType()),
    T.StructField("recall", T.DoubleType()), T.StructField("f1", T.DoubleType()),
    T.StructField("roc_auc", T.DoubleType()),
    T.StructField("n_train", T.LongType()), T.StructField("n_test", T.LongType()),
    T.StructField("selected_model", T.StringType()), T.StructField("version", T.StringType()),
    T.StructField("timestamp", T.StringType()), T.StructField("has_risk_regressor", T.BooleanType()),
    T.StructField("features", T.ArrayType(T.StringType())),
    T.StructField("risk_regressor", T.StructType([T.StructField("mae", T.DoubleType()),
                                                  T.StructField("r2", T.DoubleType())])),
])


def read_metrics(spark: SparkSession, path: str) -> DataFrame | None:
    """The metrics record at ``path``, or None when it does not exist."""
    if not table_exists(spark, path):
        return None
    return spark.read.schema(METRICS_SCHEMA).option("multiLine", True).json(path)


def metrics_report(spark: SparkSession, path: str) -> DataFrame:
    """The five classifier scores in percent to one decimal; no rows when no record exists."""
    schema = T.StructType([T.StructField("metric", T.StringType()), T.StructField("percent", T.DoubleType()),
                           T.StructField("selected_model", T.StringType()),
                           T.StructField("version", T.StringType())])
    metrics = read_metrics(spark, path)
    if metrics is None:
        return spark.createDataFrame([], schema)
    names = ("accuracy", "precision", "recall", "f1", "roc_auc")
    return metrics.select(
        F.explode(F.array(*[F.struct(F.lit(n).alias("metric"), F.round(F.col(n) * 100.0, 1).alias("percent"))
                            for n in names])).alias("m"), "selected_model", "version"
    ).select("m.metric", "m.percent", "selected_model", "version")
