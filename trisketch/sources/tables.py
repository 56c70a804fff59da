"""Loading the stored Parquet tables of a data folder."""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession


def table_path(folder: str, name: str) -> str:
    return os.path.join(folder, f"{name}.parquet")


def load_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<folder>/<name>.parquet``."""
    return spark.read.parquet(table_path(folder, name))


def stored_table(spark: SparkSession, path: str, schema: str | None = None, root: str | None = None) -> DataFrame | None:
    """The Parquet table at ``path``, or None when nothing is stored there; any other failure is raised.

    ``root`` is the folder where partition folders start, if ``path`` names some of them.
    """
    reader = spark.read if schema is None else spark.read.schema(schema)
    reader = reader if root is None else reader.option("basePath", root)
    try:
        return reader.parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
