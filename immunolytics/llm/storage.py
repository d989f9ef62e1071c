"""Intermediate results and binary files on the cluster's shared storage."""

from __future__ import annotations

import re
import uuid

from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession

from immunolytics.session import checkpoint_dir


def saved(df: DataFrame) -> DataFrame:
    """``df`` computed once and read back from the shared checkpoint folder.

    Later steps don't repeat its work, and lost executors cost nothing but a
    new read. The folder is the session's ``spark.checkpoint.dir``.
    """
    context = df.sparkSession.sparkContext
    if not context.getCheckpointDir():
        context.setCheckpointDir(checkpoint_dir(df.sparkSession))
    return df.checkpoint()


def new_folder(spark: SparkSession, kind: str) -> str:
    """The address of a folder on shared storage that no other run uses."""
    return f"{checkpoint_dir(spark)}/{kind}-{uuid.uuid4().hex}"


def stored(df: DataFrame, kind: str) -> DataFrame:
    """``df`` computed once and read back from Parquet in a new folder: compressed, and only the columns that are used."""
    folder = new_folder(df.sparkSession, kind)
    df.write.parquet(folder)
    return df.sparkSession.read.parquet(folder)


def opened(address: str) -> tuple[fs.FileSystem, str]:
    """The file system of an address and the path in it; any store that Arrow knows will do."""
    return fs.FileSystem.from_uri(re.sub("^file:/+", "file:///", address))
