"""Session settings and the shared working folder that jobs write into.

Jobs that materialise results (sinks, checkpoints, stream state) need a folder
that the driver and every executor can reach.  On a cluster that is the folder
named by ``spark.checkpoint.dir``; it is read from the session and never
invented.  Only a local session without that setting (tests, a laptop) gets a
private folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid
import warnings

from pyspark.sql import SparkSession

# Settings the jobs are designed around: adaptive execution re-plans joins from
# real sizes, splits skewed join partitions and coalesces small shuffle
# partitions; dates are compared in UTC.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
}


def build_session(master: str | None = None, app_name: str = "tidewater",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the recommended settings.

    ``conf`` entries override the defaults.  The web UI is off unless asked for.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = dict(RECOMMENDED_CONF)
    settings["spark.ui.enabled"] = "false"
    settings.update(conf or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """Return the cluster-wide folder for checkpoints and job outputs.

    Uses ``spark.checkpoint.dir`` when the session names it, otherwise the
    checkpoint folder already set on the context.  A local session with
    neither gets a fresh private folder; a cluster session without one is an
    error, because a machine-local folder is not visible to executors.
    """
    try:
        sc = spark.sparkContext
    except (AttributeError, NotImplementedError):
        sc = None
    if sc is None:
        # A remote (Connect) session: only its configuration is visible.
        configured = spark.conf.get("spark.checkpoint.dir", None)
        if configured:
            return configured.rstrip("/")
        if str(spark.conf.get("spark.master", "")).startswith("local"):
            return tempfile.mkdtemp(prefix="tidewater-")
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by the cluster")
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    current = sc.getCheckpointDir()
    if configured:
        if current is None:
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    if current is not None:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by the cluster")
    folder = tempfile.mkdtemp(prefix="tidewater-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir().rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh, not yet existing folder for one run of ``job`` under the shared folder."""
    return f"{shared_dir(spark)}/runs/{job}-{uuid.uuid4().hex}"


def warn_without_skew_splitting(spark: SparkSession, job: str) -> bool:
    """Warn when adaptive skew-join splitting is off; returns whether it is on.

    Results are the same either way, but a heavily used key then stays in a
    single task of the join.
    """
    enabled = (spark.conf.get("spark.sql.adaptive.enabled", "true").lower() == "true"
               and spark.conf.get("spark.sql.adaptive.skewJoin.enabled", "true").lower() == "true")
    if not enabled:
        warnings.warn(f"{job}: adaptive skew-join splitting is off; a heavily quoted identifier "
                      "will be joined in a single task", RuntimeWarning, stacklevel=2)
    return enabled
