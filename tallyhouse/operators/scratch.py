"""Store intermediate results in the cluster's shared checkpoint directory so they survive executor loss."""

from __future__ import annotations

import atexit
import shutil
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"
# Writer options for rows with payloads and fingerprints, which the default codec compresses poorly.
COMPACT_PARQUET = {"compression": "zstd", "parquet.compression.codec.zstd.level": "1"}


def scratch_location(spark: SparkSession, prefix: str) -> str:
    """Return a unique path inside the session's checkpoint directory."""
    return f"{_get_checkpoint_dir(spark).rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame, **options: str) -> DataFrame:
    """Write rows to scratch space, with the Parquet writer's ``options``, and read them back.

    This truncates the lineage like ``checkpoint()``. Parquet also allows column pruning and gives
    Spark accurate size statistics when it decides whether to broadcast. The new directory
    is deleted when the application exits.
    """
    spark = rows.sparkSession
    location = scratch_location(spark, "rows")
    rows.write.options(**options).parquet(location)
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
    hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()).deleteOnExit(
        hadoop_path
    )
    return spark.read.schema(rows.schema).parquet(location)


def _get_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if configured_dir:
        return configured_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"Set {CHECKPOINT_SETTING} to a folder that all executors can reach"
        )
    temp_dir = tempfile.mkdtemp(prefix="tallyhouse-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    sc.setCheckpointDir(temp_dir)
    return temp_dir
