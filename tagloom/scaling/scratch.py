"""Store intermediate results in the cluster's shared checkpoint directory so that they survive executor loss."""

import uuid

from pyspark.sql import DataFrame, SparkSession

_CREATED_SCRATCH_DIRS: set[str] = set()


def get_shared_dir(spark: SparkSession) -> str:
    """This application's folder under `spark.checkpoint.dir`, or in the session's warehouse where that is unset."""
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None)
        if not checkpoint_dir:
            if sc.master != "local" and not sc.master.startswith("local["):
                raise RuntimeError(
                    "Set spark.checkpoint.dir to a folder that every executor can reach."
                )
            checkpoint_dir = f"{spark.conf.get('spark.sql.warehouse.dir')}/checkpoints"
        sc.setCheckpointDir(checkpoint_dir)
    return sc.getCheckpointDir()


def new_scratch_dir(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch directory path on shared storage."""
    scratch_dir = f"{get_shared_dir(spark)}/{prefix}-{uuid.uuid4().hex}"
    _CREATED_SCRATCH_DIRS.add(scratch_dir)
    return scratch_dir


def delete_scratch(spark: SparkSession, path: str) -> None:
    """Delete a path inside a directory that this process got from `new_scratch_dir`. Any other path is rejected."""
    if ".." in path.split("/") or not any(
        path.startswith(f"{scratch_dir}/") for scratch_dir in _CREATED_SCRATCH_DIRS
    ):
        raise PermissionError(f"{path} is not in a scratch folder of this run.")
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(
        hadoop_path, True
    )


def checkpoint_df(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint the DataFrame to shared storage, truncating its lineage."""
    get_shared_dir(df.sparkSession)
    return df.checkpoint()


def stored(df: DataFrame, path: str | None = None) -> DataFrame:
    """Write `df` to Parquet and read it back. Unlike `checkpoint_df`, this enables column pruning and size statistics.

    `path` must not exist yet; it defaults to a new directory on shared storage.
    """
    spark = df.sparkSession
    path = path or new_scratch_dir(spark, "table")
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
