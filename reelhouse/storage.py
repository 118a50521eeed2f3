"""Where jobs keep the tables, checkpoints and models they write.

A cluster names one folder every executor can reach in ``spark.checkpoint.dir``.
Jobs write their output tables, streaming checkpoints and models below it, so
that lost executors never take state with them and lineage can be cut with
``DataFrame.checkpoint()``.  Only a session that runs on one machine (master
``local`` or ``local[N]``) may leave it unset; it then gets a temporary folder.
"""

from __future__ import annotations

import hashlib
import tempfile
import time
import uuid
from functools import reduce

from pyspark import StorageLevel
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def shared_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``; a temporary one for a local session without it."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        master = spark.sparkContext.master
        if master != "local" and not master.startswith("local["):
            raise RuntimeError("spark.checkpoint.dir is not set; point it at a folder shared by all executors")
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="reelhouse-"))
        root = spark.sparkContext.getCheckpointDir()
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint()`` write below the shared folder."""
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(f"{shared_root(spark)}/reelhouse/rdd-checkpoints")


def workspace(spark: SparkSession, source_root: str) -> str:
    """Folder for the tables derived from the catalog tables under ``source_root``.

    Each input folder gets its own workspace, so jobs over different catalogs
    never overwrite each other's tables.
    """
    tag = hashlib.sha1(source_root.rstrip("/").encode()).hexdigest()[:12]
    return f"{shared_root(spark)}/reelhouse/{tag}"


# ---------------------------------------------------------------- published tables

MANIFEST_SCHEMA = "table string, part string, run string, at string"


class Publication:
    """Tables that one run writes and readers then see together, or not at all.

    Each run writes below a folder of its own, so earlier results stay readable
    while it works.  :meth:`finish` adds one small file to the manifest, which names the
    run that every table is read from; until then nobody sees the new tables, and
    a run that fails changes nothing.  A table may consist of parts, such as the files it was
    loaded from, each with a current run of its own.
    """

    def __init__(self, spark: SparkSession, source_root: str) -> None:
        self.spark, self.root, self.run = spark, workspace(spark, source_root), uuid.uuid4().hex
        self.entries: list[DataFrame] = []

    def write(self, name: str, df: DataFrame, partition_by: tuple[str, ...] = (), parts: DataFrame | None = None) -> DataFrame:
        """Write this run's rows of table ``name`` and return them read back.

        ``parts`` holds the names of the parts that these rows replace; without it they replace the whole table.
        """
        path = f"{self.root}/tables/{name}/run={self.run}"
        df.write.partitionBy(*partition_by).parquet(path)
        part = self.spark.range(1).select(F.lit("").alias("part")) if parts is None else parts.toDF("part").distinct()
        self.entries.append(part.select(F.lit(name).alias("table"), "part", F.lit(self.run).alias("run")))
        return self.spark.read.schema(df.schema).parquet(path).select(*df.columns)

    def folder(self, name: str) -> str:
        """The folder for this run's files of ``name``, for results that are not Parquet tables; the caller writes them."""
        self.entries.append(self.spark.range(1).select(F.lit(name).alias("table"), F.lit("").alias("part"), F.lit(self.run).alias("run")))
        return f"{self.root}/tables/{name}/run={self.run}"

    def finish(self) -> None:
        """Switch readers to all tables of this run at once."""
        entries = reduce(DataFrame.unionByName, self.entries)
        entries.coalesce(1).write.parquet(f"{self.root}/manifest/at={time.time_ns():020d}-{self.run}")


def publish(spark: SparkSession, source_root: str, name: str, df: DataFrame, partition_by: tuple[str, ...] = ()) -> DataFrame:
    """Write ``df`` as the current table ``name`` and return it read back."""
    publication = Publication(spark, source_root)
    table = publication.write(name, df, partition_by)
    publication.finish()
    return table


def _current_runs(spark: SparkSession, root: str, name: str) -> DataFrame | None:
    """``(part, run)`` of a published table, or None if nothing has been published in this workspace."""
    try:
        manifest = spark.read.schema(MANIFEST_SCHEMA).parquet(f"{root}/manifest")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
    return manifest.where(F.col("table") == name).groupBy("part").agg(F.max_by("run", "at").alias("run"))


def table_path(spark: SparkSession, source_root: str, name: str) -> str:
    """The folder of the current table ``name`` derived from the catalog under ``source_root``."""
    root = workspace(spark, source_root)
    runs = _current_runs(spark, root, name)
    current = runs.first() if runs is not None else None
    if current is None:
        raise FileNotFoundError(f"no table {name} has been published for {source_root}")
    return f"{root}/tables/{name}/run={current.run}"


def published_or_none(spark: SparkSession, source_root: str, name: str) -> DataFrame | None:
    """The current table ``name``, or None before its first run."""
    try:
        return spark.read.parquet(table_path(spark, source_root, name))
    except FileNotFoundError:
        return None


def parted_table_folder(spark: SparkSession, source_root: str, name: str) -> str:
    """The fixed folder of a table that is published in parts; see :func:`read_parted_table`."""
    return f"{workspace(spark, source_root)}/tables/{name}"


def read_parted_table(spark: SparkSession, folder: str, schema: T.StructType, part: str) -> DataFrame:
    """The current rows of the table in ``folder``, whose column ``part`` names the part a row belongs to."""
    root, name = folder.rsplit("/tables/", 1)
    runs = _current_runs(spark, root, name)
    if runs is None or runs.isEmpty():
        return spark.createDataFrame([], schema)
    rows = spark.read.schema(T.StructType([*schema.fields, T.StructField("run", T.StringType())])).parquet(folder)
    current = runs.alias("m")
    rows = rows.alias("t").join(current, (F.col("t.run") == F.col("m.run")) & (F.col(f"t.{part}") == F.col("m.part")), "left_semi")
    return rows.drop("run")


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and forget its lineage.

    Iterative jobs call this every round so that plans stay small and a lost
    executor recomputes one round, not the whole history.  The rows are cached
    while the checkpoint is written, so the plan runs once.
    """
    ensure_checkpoint_dir(df.sparkSession)
    cached = df.persist(StorageLevel.MEMORY_AND_DISK)
    out = cached.checkpoint(eager=True)
    cached.unpersist()
    return out


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new folder name below the shared folder for one intermediate table of one run."""
    return f"{shared_root(spark)}/reelhouse/scratch/{name}-{uuid.uuid4().hex}"


def written(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as a Parquet table of this run in the shared folder and read it back.

    Like a checkpoint this cuts lineage and survives lost executors, but it
    stays columnar: readers prune columns and push filters into the scan.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
