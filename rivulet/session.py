"""Session helpers: a tuned SparkSession and the shared work folder."""

from __future__ import annotations

import os
import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

# Settings every pipeline benefits from: adaptive execution re-plans joins and
# partition counts from runtime sizes and splits skewed join partitions.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}

# While a job runs whose intermediate tables go at its end: the folder that they share.
STEPS_DIR = "rivulet.steps.dir"


def build_session(master: str | None = None, app_name: str = "rivulet",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a SparkSession with the library's defaults."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def work_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    It is read from ``spark.checkpoint.dir``.  On a cluster the setting must be
    present (a machine-local folder would not be visible to other executors);
    only a local-mode session without the setting gets a fresh private folder.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if path:
        if spark.sparkContext.getCheckpointDir() is None:
            spark.sparkContext.setCheckpointDir(path.rstrip("/") + "/rdd-checkpoints")
        return path.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by all executors")
    path = tempfile.mkdtemp(prefix="rivulet-work-")
    spark.conf.set("spark.checkpoint.dir", path)
    spark.sparkContext.setCheckpointDir(os.path.join(path, "rdd-checkpoints"))
    return path


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unique sub-folder of the work folder for one run of a job."""
    import uuid

    return f"{spark.conf.get(STEPS_DIR, None) or work_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    """Session settings that hold while the block runs."""
    before = {key: spark.conf.get(key, None) for key in values}
    try:
        for key, value in values.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in before.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def stored(frame: DataFrame, name: str) -> DataFrame:
    """Write an intermediate table to the shared work folder and read it back.

    This cuts the lineage, survives lost executors and gives later joins a known size.
    """
    folder = fresh_dir(frame.sparkSession, name)
    frame.write.parquet(folder)
    return frame.sparkSession.read.schema(frame.schema).parquet(folder)


def only_result(spark: SparkSession, name: str, make: Callable[[], DataFrame]) -> DataFrame:
    """Store the table that ``make`` returns, and free the disk that its steps took.

    Tables that ``make`` writes to the work folder are removed once the result is
    stored, and the shuffle files of each of its writes as soon as that write is over.
    """
    folder, steps = fresh_dir(spark, name), fresh_dir(spark, f"{name}-steps")
    try:
        with settings(spark, {STEPS_DIR: steps, "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}):
            frame = make()
            frame.write.parquet(folder)
    finally:
        made = spark._jvm.org.apache.hadoop.fs.Path(steps)
        made.getFileSystem(spark._jsc.hadoopConfiguration()).delete(made, True)
    return spark.read.schema(frame.schema).parquet(folder)


def scale_conf(input_bytes: int, cores: int, *, target_partition_bytes: int = 256 * 1024 ** 2,
               max_partition_bytes: int = 256 * 1024 ** 2, max_waves: int = 20) -> dict[str, str]:
    """Settings sized for an input of ``input_bytes`` on ``cores`` executor cores.

    Shuffle partitions start at about one per ``target_partition_bytes`` of
    input, at least two and at most ``max_waves`` waves of tasks (beyond that
    the number of shuffle blocks, maps x reducers, costs more than it saves);
    adaptive execution then coalesces small partitions and splits skewed ones
    at run time, aiming at the same advisory size.  Files are read in splits
    of at most ``max_partition_bytes`` so every scan task fits in memory.
    """
    wanted = -(-input_bytes // target_partition_bytes)
    partitions = min(max(2 * cores, wanted), max_waves * cores)
    return {
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(target_partition_bytes),
        "spark.sql.adaptive.coalescePartitions.minPartitionNum": str(cores),
        "spark.sql.files.maxPartitionBytes": str(max_partition_bytes),
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": str(2 * target_partition_bytes),
    }
