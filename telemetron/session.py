"""Session helpers: recommended settings and the checkpoint folder."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import SparkSession

#: Settings the operators are tuned for.  AQE re-plans joins against small derived
#: tables as broadcast joins once their real size is known and splits skewed
#: partitions; the session zone is UTC because every timestamp in telemetry is UTC.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": str(32 * 1024 * 1024),
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.parquet.aggregatePushdown": "true",
    "spark.sql.variant.allowDuplicateKeys": "true",  # an event that repeats a key is still an event
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(app_name: str = "telemetron", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Return a session with :data:`RECOMMENDED_CONF` plus ``conf`` applied.

    Memory settings such as ``spark.driver.memory`` only take effect when this call
    starts the JVM.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    Reads ``spark.checkpoint.dir`` from the session.  Only a local session may fall back
    to a fresh temporary folder; on a cluster the setting must name shared storage.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.sparkContext.getCheckpointDir()
    if configured:
        spark.sparkContext.setCheckpointDir(configured)
        return configured
    master = spark.sparkContext.master or ""
    if not master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir is not set; point it at shared storage")
    folder = tempfile.mkdtemp(prefix="telemetron-ckpt-")
    spark.conf.set("spark.checkpoint.dir", folder)
    spark.sparkContext.setCheckpointDir(folder)
    return folder


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique sub-folder of the checkpoint folder for intermediate output."""
    base = checkpoint_dir(spark)
    local = base[len("file:"):] if base.startswith("file:") else base
    if "://" not in base:
        os.makedirs(local, exist_ok=True)
        return tempfile.mkdtemp(prefix=f"{name}-", dir=local)
    import uuid
    return f"{base.rstrip('/')}/{name}-{uuid.uuid4().hex}"


def ensure_python_workers_import(spark: SparkSession) -> None:
    """Let local-mode Python workers import this package from where the driver found it.

    Operators that run Python in tasks (batch cutting, bulk delivery, streaming state)
    pickle their functions by reference.  On a cluster the package is installed on the
    executors (or shipped with ``--py-files``); a local session only needs the package's
    parent folder on the workers' ``PYTHONPATH``.
    """
    if not (spark.sparkContext.master or "").startswith("local"):
        return
    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    env = spark.sparkContext.environment
    paths = [p for p in env.get("PYTHONPATH", "").split(os.pathsep) if p]
    if root not in paths:
        env["PYTHONPATH"] = os.pathsep.join(paths + [root])
