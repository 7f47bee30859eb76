"""Session helpers: the shared folder that jobs write models and tables into."""

from __future__ import annotations

import hashlib
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

WORK_DIR_CONF = "spark.affinity.workDir"
_local_fallback: dict[str, str] = {}
_materialized: list[str] = []


def work_dir(spark: SparkSession) -> str:
    """Root folder for the models, predictions and tables that jobs write.

    Taken from ``spark.affinity.workDir`` if set, else from the cluster's
    ``spark.checkpoint.dir`` (a shared folder every executor can reach), else
    from the folder given to ``SparkContext.setCheckpointDir``.  Only in local
    mode, with none of them set, a fresh temporary folder is made once per
    process; on a cluster a missing setting is an error, because a machine-local
    folder would not survive the loss of an executor.
    """
    own = spark.conf.get(WORK_DIR_CONF, None)
    if own:
        return own.rstrip("/")
    shared = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if shared:
        return shared.rstrip("/") + "/affinity"
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir (or spark.affinity.workDir) to a shared folder"
        )
    if master not in _local_fallback:
        _local_fallback[master] = tempfile.mkdtemp(prefix="affinity-")
    return _local_fallback[master]


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make sure ``SparkContext`` has a checkpoint folder; returns it."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    folder = f"{work_dir(spark)}/checkpoints"
    sc.setCheckpointDir(folder)
    return folder


def job_dir(spark: SparkSession, job: str, *inputs: str) -> str:
    """Folder for one job's outputs, keyed by the job and its input paths.

    Keying by the inputs lets a rerun on the same data reuse (and overwrite)
    the same folder, so a restarted streaming job resumes from its checkpoint.
    """
    digest = hashlib.sha1("\0".join(inputs).encode("utf-8")).hexdigest()[:12]
    return f"{work_dir(spark)}/{job}/{digest}"


def materialize(df: DataFrame, compression: str = "lz4") -> DataFrame:
    """Compute ``df`` once into the shared work folder and read it back.

    Used where a plan refers to the same input many times: later stages read
    only the columns they need of the written Parquet copy instead of
    recomputing it, and a lost executor costs a re-read of that copy, not a
    replay of the whole lineage.  ``discard_materialized`` removes the copies.
    """
    spark = df.sparkSession
    folder = f"{work_dir(spark)}/tables/{uuid.uuid4().hex}"
    df.write.option("compression", compression).parquet(folder)
    _materialized.append(folder)
    return spark.read.schema(df.schema).parquet(folder)


def discard_materialized(spark: SparkSession) -> None:
    """Remove the copies that this process made; call it when no result needs them."""
    jvm, conf = spark._jvm, spark._jsc.hadoopConfiguration()
    while _materialized:
        path = jvm.org.apache.hadoop.fs.Path(_materialized.pop())
        path.getFileSystem(conf).delete(path, True)
