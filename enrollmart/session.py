"""Session helpers: the shared checkpoint folder and run-scoped scratch folders.

Jobs cut long lineages by checkpointing and by writing intermediate tables.
Both go under the folder the cluster names in ``spark.checkpoint.dir``, a
shared file system that survives the loss of an executor.  Only a
``local[...]`` session without that setting gets a fresh folder of its own
under the system temporary folder; on a cluster the setting is required.
"""

from __future__ import annotations

import tempfile
import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession

# Independent tables written side by side, so small jobs share the cluster's cores.
CONCURRENT_WRITES = 8


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder before running this job")
        root = tempfile.mkdtemp(prefix="run-")
        spark.sparkContext.setCheckpointDir(root)
        root = spark.sparkContext.getCheckpointDir()
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make ``DataFrame.checkpoint`` use the shared folder; return it."""
    root = checkpoint_root(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root


def scratch_dir(spark: SparkSession, purpose: str) -> str:
    """A new folder path under the shared root, unique to this call."""
    return f"{checkpoint_root(spark)}/enrollmart/{purpose}-{uuid.uuid4().hex[:12]}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists, in any store that Spark can read."""
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(target)


def write_side_by_side(targets: dict[str, DataFrame], fmt: str = "parquet") -> None:
    """Write each DataFrame to its path (replacing it), several jobs at a time; raise the first failure."""
    with ThreadPoolExecutor(max_workers=CONCURRENT_WRITES) as pool:
        futures = [pool.submit(df.write.mode("overwrite").format(fmt).save, path) for path, df in targets.items()]
        for future in futures:
            future.result()
