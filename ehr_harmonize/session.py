"""Spark session defaults and the shared working folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings that suit these pipelines at any size: adaptive execution re-plans joins from runtime
# sizes (broadcasting only sides measured under the threshold), splits skewed join partitions and
# coalesces small shuffle outputs. Checkpoint files, which exported tables are stored in, are
# removed once nothing references them, so a long session does not fill the shared folder.
DEFAULT_CONF = {
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256MB",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "64MB",
    "spark.sql.autoBroadcastJoinThreshold": "64MB",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.inferTimestampNTZ.enabled": "true",
    "spark.ui.enabled": "false",
}


def get_session(app_name: str = "ehr_harmonize", master: str | None = None,
                conf: dict[str, str] | None = None,
                shuffle_partitions: int | None = None) -> SparkSession:
    """Return a session with the defaults above; explicit ``conf`` entries win.

    Adaptive execution merges small shuffle partitions but never splits a stage into more, so
    ``shuffle_partitions`` should be sized for the largest shuffle: about its bytes divided by
    256 MB (tens of thousands for tables of tens of terabytes). Smaller stages are then coalesced
    towards 256 MB partitions.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    sizing = {"spark.sql.shuffle.partitions": str(shuffle_partitions)} if shuffle_partitions else {}
    for key, value in {**DEFAULT_CONF, **sizing, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession, *parts: str) -> str:
    """A folder under the cluster's shared checkpoint location, for stored tables and exports.

    The location is ``spark.checkpoint.dir`` (or the context's checkpoint folder). Only a local
    session without one gets a fresh temporary folder; a cluster session without one is an error,
    because a machine-local folder is not visible to other executors.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
        root = tempfile.mkdtemp(prefix="ehr-harmonize-")
        spark.sparkContext.setCheckpointDir(root)
    elif not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return "/".join([root.rstrip("/"), "ehr_harmonize", *parts])


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint()`` usable, using the same rules as :func:`shared_dir`."""
    shared_dir(spark)


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once into the shared checkpoint folder and return the stored rows.

    A job that writes an export and also returns its table reads both from this copy, so the
    joins, shuffles and windows behind the table run once. The copy also cuts the lineage: a lost
    executor re-reads stored blocks instead of recomputing the pipeline.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def store(df: DataFrame) -> DataFrame:
    """Write ``df`` once as Parquet in the shared folder and return a reader of the stored rows.

    Unlike :func:`materialize` the copy is columnar and compressed, so later steps read only the
    columns they need; the order of its rows is not kept.
    """
    spark = df.sparkSession
    path = shared_dir(spark, "stored", uuid.uuid4().hex)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
