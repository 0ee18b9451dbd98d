"""Distribute files to executors and store temporary tables in the application's shared folder."""

from __future__ import annotations

import hashlib
import io
import threading
import zipfile
from collections.abc import Iterator
from contextlib import closing, contextmanager
from functools import cache
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from marketlake.session import new_scratch_path, get_checkpoint_dir

_DISTRIBUTION_LOCK = threading.Lock()


def _locate(spark: SparkSession, location: str):
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def distribute(spark: SparkSession, content: bytes, suffix: str) -> str:
    """Distribute ``content`` to current and future executors and return its ``SparkFiles`` name.

    A ``.zip`` file is also added to the executors' import path.
    """
    name = f"marketlake-{hashlib.sha256(content).hexdigest()[:24]}{suffix}"
    location = f"{get_checkpoint_dir(spark)}/{name}"
    fs, path = _locate(spark, location)
    with _DISTRIBUTION_LOCK:
        if not fs.exists(path):
            with closing(fs.create(path)) as stream:
                stream.write(content)
            sc = spark.sparkContext
            (sc.addPyFile if suffix == ".zip" else sc.addFile)(location)
    return name


@cache
def _build_package_archive() -> bytes | None:
    package_dir = Path(__file__).parents[1]
    if not package_dir.is_dir():
        return None
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", strict_timestamps=False) as archive:
        for module in sorted(package_dir.rglob("*.py")):
            archive.write(module, module.relative_to(package_dir.parent))
    return buffer.getvalue()


def distribute_package(spark: SparkSession) -> None:
    """Make this package importable on Python workers, unless already submitted as an archive."""
    if archive := _build_package_archive():
        distribute(spark, archive, ".zip")


@contextmanager
def temporary_table(rows: DataFrame) -> Iterator[DataFrame]:
    """Yield a copy of ``rows`` backed by Parquet in a new shared folder that is deleted on exit.

    Unlike a checkpoint, it supports column pruning. Materialize any result used after the block.
    """
    spark = rows.sparkSession
    location = new_scratch_path(spark, "temporary")
    try:
        rows.write.parquet(location)
        yield spark.read.schema(rows.schema).parquet(location)
    finally:
        fs, path = _locate(spark, location)
        fs.delete(path, True)
