"""Session helpers: a tuned local session for tests and a checkpoint folder lookup."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Settings the operators rely on.  Wall-clock times are stored without a
# zone, so the session zone only matters for load stamps; UTC keeps them
# reproducible.  AQE re-plans joins and coalesces small shuffle partitions.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(app_name: str = "txlens", master: str | None = None, **conf: str) -> SparkSession:
    """Return a session with the library's default settings, overridable by ``conf``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    Reads ``spark.checkpoint.dir`` from the session and registers it with the
    SparkContext when the context has none yet.  Raises when the setting is
    missing: lineage must be cut in storage every executor can reach, so the
    library never falls back to a machine-local folder.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by all executors"
        )
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def shuffle_partitions(spark: SparkSession) -> int:
    """The session's shuffle partition count, used to size range partitioning."""
    return int(spark.conf.get("spark.sql.shuffle.partitions", "200"))


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` once as Parquet under the checkpoint folder and return the stored table.

    This cuts lineage like ``checkpoint()`` but costs one pass instead of
    two, and later readers get column pruning and filter pushdown.  Each
    call writes a new folder, so concurrent jobs never overwrite each other.
    """
    import uuid

    path = f"{checkpoint_dir(df.sparkSession).rstrip('/')}/txlens-tables/{label}-{uuid.uuid4().hex}"
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)
