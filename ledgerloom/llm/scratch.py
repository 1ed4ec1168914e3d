"""Intermediate tables of one run, in the shared checkpoint folder.

Writing a table and reading it back cuts the lineage: when an executor is lost,
later steps only read the files again.
"""

from __future__ import annotations

import atexit

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.session import join_path, work_root


class Scratch:
    """A private folder of Parquet tables, removed when the process ends."""

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self.root = work_root(spark)
        self._count = 0
        atexit.register(self._delete, self.root)

    def write(self, df: DataFrame) -> DataFrame:
        """Write ``df`` once and return the written table."""
        self._count += 1
        path = join_path(self.root, f"table-{self._count:04d}")
        df.write.option("compression", "zstd").parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def drop(self, table: DataFrame) -> None:
        """Remove a table that :meth:`write` returned and nothing reads any more."""
        for name in {f.rsplit("/", 1)[0] for f in table.inputFiles()}:
            if "/table-" in name and self.root.rstrip("/").rsplit("/", 1)[-1] in name:
                self._delete(name)

    def _delete(self, path: str) -> None:
        try:
            jvm = self.spark.sparkContext._jvm
            target = jvm.org.apache.hadoop.fs.Path(path)
            target.getFileSystem(jvm.org.apache.hadoop.conf.Configuration()).delete(target, True)
        except Exception:  # the JVM may be gone at exit; the folder is then left to the cluster
            pass
