"""Session helpers: building a session and finding the shared working folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def build_session(
    master: str | None = "local[*]", shuffle_partitions: int = 8, app: str = "parlex", driver_memory: str = "16g"
) -> SparkSession:
    """A session tuned for word statistics: AQE on, UI off, UTC clock.

    Pass ``master=None`` under ``spark-submit`` so the cluster's master (and
    its memory settings) are used.
    """
    builder = SparkSession.builder.appName(app)
    for key, value in session_settings(master, shuffle_partitions, driver_memory).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def session_settings(master: str | None, shuffle_partitions: int, driver_memory: str) -> dict[str, str]:
    """What ``build_session`` sets. Without a master, everything that sizes the job is left to the cluster."""
    settings = {"spark.sql.session.timeZone": "UTC", "spark.sql.execution.arrow.pyspark.enabled": "true"}
    if master is not None:
        settings |= {
            "spark.master": master,
            "spark.driver.memory": driver_memory,
            "spark.sql.shuffle.partitions": str(shuffle_partitions),
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
        }
    return settings


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Jobs write checkpoints, state and intermediate tables below it, so that a
    lost executor never takes data with it. In local mode, when no folder is
    configured, a fresh temporary folder is created and registered; on a
    cluster a missing setting is an error, since a machine-local folder would
    not be visible to other executors.
    """
    existing = spark.sparkContext.getCheckpointDir()
    if existing:
        return existing.rstrip("/")
    conf = spark.conf.get("spark.checkpoint.dir", None)
    if conf:
        spark.sparkContext.setCheckpointDir(conf)
        return spark.sparkContext.getCheckpointDir().rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    folder = tempfile.mkdtemp(prefix="parlex-")
    spark.sparkContext.setCheckpointDir(folder)
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` as a reliable checkpoint under the shared folder and read it from there.

    Used for intermediates that several later steps read, and for the state
    of iterative jobs, so lineage stays short and a lost executor costs only
    the step that was running.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint()


class FixedPlans:
    """Turn adaptive re-planning off for a while and restore it afterwards.

    Every round of an iterative loop runs the same small plan; re-optimizing each
    stage at run time costs more than the round itself. Only a fixed plan
    tells how its rows are dealt out, too.
    """

    def __init__(self, spark: SparkSession):
        self.spark = spark

    def __enter__(self):
        self.saved = self.spark.conf.get("spark.sql.adaptive.enabled")
        self.spark.conf.set("spark.sql.adaptive.enabled", "false")

    def __exit__(self, *exc):
        self.spark.conf.set("spark.sql.adaptive.enabled", self.saved)
        return False


def materialize_by(df: DataFrame, *keys: str, distinct: bool = False) -> DataFrame:
    """Like :func:`materialize`, with rows of equal ``keys`` stored together.

    Joins and groups by these keys then read the rows where they lie, without a shuffle.
    """
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    df = df.repartition(parts, *keys)
    with FixedPlans(df.sparkSession):
        return materialize((df.distinct() if distinct else df).sortWithinPartitions(*keys))


def work_path(spark: SparkSession, name: str) -> str:
    """A new, unused path below the shared folder for one run of a job."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex}"
