"""Tables that cut a long lineage: written once to the shared folder, then read back."""

from __future__ import annotations

import tempfile
import uuid

from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession


def shared_folder(spark: SparkSession) -> str:
    """The folder of ``spark.checkpoint.dir``; a local session without one gets a temporary folder."""
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        if not spark.sparkContext.master.startswith("local["):
            raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
        folder = tempfile.mkdtemp(prefix="tripflow-llm-")
        spark.conf.set("spark.checkpoint.dir", folder)
    return folder.rstrip("/")


def new_path(spark: SparkSession, name: str) -> str:
    """A path under the shared folder that no other run uses."""
    return f"{shared_folder(spark)}/llm/{name}-{uuid.uuid4().hex[:12]}"


def file_system(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system of a shared folder and the folder's path in it, inside tasks."""
    return fs.FileSystem.from_uri(uri) if "://" in uri or uri.startswith("file:") else (fs.LocalFileSystem(), uri)


def staged(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as a Parquet table and read back, so that lost executors never repeat its work.

    Spark then knows the table's bytes and broadcasts it in joins only below its own threshold.
    """
    path = new_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def discard(path: str) -> None:
    """Deletes a table that this run wrote under a ``new_path`` and needs no more."""
    system, folder = file_system(path)
    system.delete_dir(folder)
