"""Session helpers: building a session, finding shared scratch space, spreading small inputs.

Jobs that write datasets or cut lineage put their files under the folder the cluster names in
``spark.checkpoint.dir``. That folder is shared by every executor, so the written data survives
the loss of an executor. Only when the setting is absent (a laptop, a unit test) do we create a
folder of our own and register it as the checkpoint folder.
"""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

DEFAULT_CONF = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    # Repeated object keys are legal JSON; the last value wins, as in most JSON readers.
    "spark.sql.variant.allowDuplicateKeys": "true",
}


def build_session(master: str | None = None, app_name: str = "narrata",
                  shuffle_partitions: int | None = None,
                  extra_conf: dict | None = None) -> SparkSession:
    """Return a session with the settings the jobs expect.

    On a cluster, call with ``master=None`` and let the launcher decide. ``shuffle_partitions``
    should be sized so one shuffle partition holds roughly 100-200 MB of input.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(DEFAULT_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    if master and master.startswith("local"):
        # In local mode the driver JVM also runs every task.
        conf.setdefault("spark.driver.memory", "8g")
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder; created only in local mode, when the session names none.

    On a cluster a machine-local folder would leave every executor with its own part of the data,
    so a session without a shared folder is refused there.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or _context_checkpoint_dir(spark)
    if not root:
        master = spark.conf.get("spark.master", "")
        if not re.fullmatch(r"local(\[[^]]*\])?", master):
            raise ValueError(f"set spark.checkpoint.dir to a folder that all executors share; "
                             f"the session's master is {master or 'unknown'} and it names none")
        root = tempfile.mkdtemp(prefix="narrata-checkpoint-")
        spark.sparkContext.setCheckpointDir(root)
        spark.conf.set("spark.checkpoint.dir", root)
    return root.rstrip("/")


def _context_checkpoint_dir(spark: SparkSession) -> str | None:
    try:
        return spark.sparkContext.getCheckpointDir()
    except Exception:  # a remote (Connect) session has no local SparkContext
        return None


#: Folders that this process made under the checkpoint folder; only these may be removed again.
_written: set[str] = set()


def written(df: DataFrame, name: str) -> DataFrame:
    """The rows as a table written to shared scratch space.

    Cuts the lineage: what is read again survives the loss of executors and isn't computed twice.
    """
    path = scratch_path(df.sparkSession, name)
    _written.add(path)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def discard(df: DataFrame) -> None:
    """Remove the table behind a frame that ``written`` returned, once nothing reads it any more."""
    spark = df.sparkSession
    for path in {file.rpartition("/")[0] for file in df.inputFiles()}:
        own = next((p for p in _written if path.rstrip("/").endswith(re.sub(r"^\w+:/*", "/", p))), None)
        if own:
            target = spark._jvm.org.apache.hadoop.fs.Path(own)
            target.getFileSystem(spark._jsc.hadoopConfiguration()).delete(target, True)
            _written.discard(own)


def compile_wide_rows(spark: SparkSession) -> None:
    """Have Spark split the code of wide projections into methods that the JVM compiles.

    The JVM only interprets methods above 8,000 bytes, which makes long texts from many columns slow.
    """
    spark.conf.set("spark.sql.codegen.hugeMethodLimit", "8000")


def small_batches(spark: SparkSession) -> None:
    """Have Spark hand rows to Python a few megabytes at a time.

    By default a batch holds 10,000 rows. With whole texts in them, such batches fill much of the memory
    outside the JVM's heap, once on either side.
    """
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(4 << 20))


def num_partitions(df: DataFrame) -> int | None:
    """Partitions of the planned scan, or None where the session cannot tell (Spark Connect)."""
    try:
        return df.rdd.getNumPartitions()
    except Exception:
        return None


def parallelism(spark: SparkSession) -> int:
    try:
        return spark.sparkContext.defaultParallelism
    except Exception:
        return int(spark.conf.get("spark.sql.shuffle.partitions", "200"))


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder path under the shared checkpoint folder (not created here)."""
    return f"{checkpoint_root(spark)}/narrata/{name}-{uuid.uuid4().hex[:12]}"


def spread(df: DataFrame, *keys: str, min_partitions: int | None = None) -> DataFrame:
    """Hash-partition a scan that arrived in fewer partitions than the cluster has cores.

    Large inputs are split by the file reader and pass through untouched (no shuffle). A small
    file with a single row group arrives as one partition; without this, one core would do all
    of the per-row text work. Partitioning on a key keeps the split deterministic, so a retried
    task after an executor loss sees exactly the same rows.
    """
    target = min_partitions or parallelism(df.sparkSession)
    current = num_partitions(df)
    if current is None or current >= target:
        return df
    return df.repartition(target, *keys) if keys else df.repartition(target)
