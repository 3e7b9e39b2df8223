"""Versioned Parquet tables with atomic publishing, and keyed upserts on top of them.

Plain Parquet has no MERGE, and a job must never overwrite the files it is reading. So every write
goes to a new version folder `v<N>`; Spark's output committer writes `_SUCCESS` only after all
tasks have committed, and readers take the highest version that has it. A half-written version is
therefore never visible, and a failed job leaves the previous version in place. One writer per
table is assumed. Old versions are kept; removing them is left to the operator of the warehouse.

Paths go through the Hadoop FileSystem of the session, so the same code works on a local disk, HDFS
or an object store.
"""

from __future__ import annotations

import re
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_VERSION = re.compile(r"^v(\d{6})$")


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def shared_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in `spark.checkpoint.dir`.

    Only a local session without that setting gets a folder of its own, so local runs and tests
    work; a cluster session must name a shared folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if root:
        return root.rstrip("/")
    existing = spark.sparkContext.getCheckpointDir()
    if existing:
        return existing.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    import tempfile

    root = tempfile.mkdtemp(prefix="panelindex-")
    spark.conf.set("spark.checkpoint.dir", root)
    spark.sparkContext.setCheckpointDir(root)
    return root


def new_run_dir(spark: SparkSession, label: str = "run") -> str:
    """A fresh folder under the shared root for the tables of one run."""
    return f"{shared_root(spark)}/panelindex-{label}-{uuid.uuid4().hex[:12]}"


class TableStore:
    """A folder of versioned tables: `<root>/<table>/v000001`, `v000002`, ..."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _versions(self, name: str) -> list[int]:
        fs, p = _fs(self.spark, f"{self.root}/{name}")
        if not fs.exists(p):
            return []
        out = []
        for st in fs.listStatus(p):
            m = _VERSION.match(st.getPath().getName())
            if m and fs.exists(st.getPath().suffix("/_SUCCESS")):
                out.append(int(m.group(1)))
        return sorted(out)

    def _next_version(self, name: str) -> int:
        fs, p = _fs(self.spark, f"{self.root}/{name}")
        highest = 0
        if fs.exists(p):
            for st in fs.listStatus(p):
                m = _VERSION.match(st.getPath().getName())
                if m:
                    highest = max(highest, int(m.group(1)))
        return highest + 1

    def current_path(self, name: str) -> str | None:
        versions = self._versions(name)
        return f"{self.root}/{name}/v{versions[-1]:06d}" if versions else None

    def exists(self, name: str) -> bool:
        return self.current_path(name) is not None

    def read(self, name: str) -> DataFrame | None:
        path = self.current_path(name)
        return self.spark.read.parquet(path) if path else None

    def publish(self, name: str, df: DataFrame, partition_by=None) -> DataFrame:
        """Write `df` as the next version and return a DataFrame over it once committed."""
        path = f"{self.root}/{name}/v{self._next_version(name):06d}"
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)
        return self.spark.read.parquet(path)

    def upsert(self, name: str, new: DataFrame, key, keep_first=()) -> DataFrame:
        """Insert or replace rows by key; other rows stay; `keep_first` columns keep their old value.

        Result = old rows whose key is not in `new`, plus all of `new`. A new row whose key existed
        takes the old row's `keep_first` values (such as a creation time). Applying the same rows
        twice gives the same table.
        """
        return self.publish(name, upsert_rows(self.read(name), new, key, keep_first))

    def replace(self, name: str, df: DataFrame) -> DataFrame:
        """Publish `df` as the whole new content of the table."""
        return self.publish(name, df)


def upsert_rows(old: DataFrame | None, new: DataFrame, key, keep_first=()) -> DataFrame:
    """The rows of an upsert by key, as a lazy DataFrame (see `TableStore.upsert`)."""
    key = list(key)
    if old is None:
        return new
    new = new.select(*old.columns) if set(new.columns) == set(old.columns) else new
    if keep_first:
        firsts = old.select(*key, *[F.col(c).alias(f"_old_{c}") for c in keep_first])
        new = new.join(firsts, key, "left").withColumns(
            {c: F.coalesce(F.col(f"_old_{c}"), F.col(c)) for c in keep_first}
        )
        new = new.drop(*[f"_old_{c}" for c in keep_first])
    kept = old.join(new.select(*key), key, "left_anti")
    return kept.select(*old.columns).unionByName(new.select(*old.columns))
