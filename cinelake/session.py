"""Session-level settings the pipelines rely on."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_work_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, from the session.

    Uses ``spark.checkpoint.dir`` (or a checkpoint folder already set on the
    context). Only when neither is set, a folder under the session's warehouse
    location is set as the checkpoint folder; on a cluster that must not be a
    folder of one machine.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_checkpoints"
        if not sc.master.startswith("local") and configured.startswith(("file:", "/")):
            raise ValueError("set spark.checkpoint.dir to a folder that all machines of the cluster share")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir().rstrip("/")


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A fresh folder name for one run under the shared work folder."""
    return f"{shared_work_dir(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def hadoop_path_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists on its file system (local, HDFS or object store)."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(p))


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Names in ``folder``; none if it doesn't exist."""
    if not hadoop_path_exists(spark, folder):
        return []
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    return [status.getPath().getName() for status in p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listStatus(p)]


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Store a small new file, which appears with its whole content or not at all."""
    jvm = spark.sparkContext._jvm
    final, draft = (jvm.org.apache.hadoop.fs.Path(p) for p in (path, f"{path}.{uuid.uuid4().hex}"))
    fs = final.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    out = fs.create(draft, False)
    out.write(bytearray(text.encode()))
    out.close()
    if fs.exists(final) or not fs.rename(draft, final):
        raise FileExistsError(path)


def read_text(spark: SparkSession, path: str) -> str:
    """A small file's content."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    source = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).open(p)
    try:
        return bytes(jvm.org.apache.hadoop.io.IOUtils.readFullyToByteArray(source)).decode()
    finally:
        source.close()


def materialize(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` now, in the session's shared checkpoint folder, cutting its lineage."""
    shared_work_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def stored(df: DataFrame, label: str) -> DataFrame:
    """``df`` written to a fresh folder and read again; unlike a checkpoint, it forgets how it was partitioned."""
    path = new_run_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
