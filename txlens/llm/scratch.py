"""Intermediate tables in the shared folder that the session names for checkpoints."""

from __future__ import annotations

import atexit
import uuid

from py4j.protocol import Py4JError
from pyspark.sql import DataFrame, SparkSession

from txlens.session import checkpoint_dir

#: Rows go to Python in batches of about so many bytes: by count alone, thousands of long texts are held at once, several times over.
BATCH_BYTES = 4 << 20
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


class Scratch:
    """A new folder for one operator call; every executor can read it.

    Stored tables cut the lineage, so a lost executor repeats one step and
    not the whole job, and they let Spark split skewed joins, which it
    cannot do when a side is an aggregate.  A result may still read its
    tables lazily after the call, so the folder goes when the application
    ends; ``drop`` removes a table earlier, and a ``with`` block removes all
    its tables at its end.
    """

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self.root = f"{checkpoint_dir(spark).rstrip('/')}/corpus-{uuid.uuid4().hex}"
        self._paths: dict[int, str] = {}
        atexit.register(self._remove_all)

    def __enter__(self) -> Scratch:
        return self

    def __exit__(self, *_: object) -> None:
        self._paths.clear()
        self._remove(self.root)
        atexit.unregister(self._remove_all)

    def store(self, df: DataFrame) -> DataFrame:
        """Write ``df`` as Parquet and return the stored table."""
        path = f"{self.root}/{uuid.uuid4().hex}"
        before = self.spark.conf.get(_BATCH_SETTING)
        self.spark.conf.set(_BATCH_SETTING, BATCH_BYTES)
        try:
            df.write.parquet(path)
        finally:
            self.spark.conf.set(_BATCH_SETTING, before)
        stored = self.spark.read.schema(df.schema).parquet(path)
        self._paths[id(stored)] = path
        return stored

    def replace(self, old: DataFrame, new: DataFrame) -> DataFrame:
        """Store a table that is made from another one, and remove that one."""
        stored = self.store(new)
        self.drop(old)
        return stored

    def drop(self, *stored: DataFrame) -> None:
        """Remove tables of this folder that no later step reads."""
        for df in stored:
            self._remove(self._paths.pop(id(df)))

    def _remove(self, path: str) -> None:
        hadoop_path = self.spark._jvm.org.apache.hadoop.fs.Path(path)
        hadoop_path.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(hadoop_path, True)

    def _remove_all(self) -> None:
        try:
            self._remove(self.root)
        except (Py4JError, OSError, AttributeError):
            pass  # the JVM has gone before Python ends
