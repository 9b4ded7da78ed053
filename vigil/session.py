"""Session helpers: table loading and the shared working folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def load_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one Parquet table ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for checkpoints, models and written tables.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint folder);
    no other folder is ever substituted.
    """
    path = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    return path.rstrip("/")


def run_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh folder under the shared folder for one run of one job."""
    return f"{shared_dir(spark)}/vigil/{purpose}/{uuid.uuid4().hex}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Store ``df`` as a table in the shared folder and go on from there.

    Used between expensive stages (model fits, repeated scans), so that a lost
    executor costs a re-read, not the stages before.  Later steps read only the
    columns that they use.
    """
    return written(df, "steps")


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, in any store Spark reads; faults of the store are errors."""
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(target)


def written(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` as a table in a new folder under the shared folder, and read it back."""
    path = run_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
