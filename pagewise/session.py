"""Session helpers: a local session for tools and tests, and the shared folder.

Jobs that cut lineage or save tables write under the folder the cluster names
in ``spark.checkpoint.dir``.  That setting is read from the session; only a
local session without it gets a fresh folder of its own.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"
BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"

# Folders made for local sessions that had no checkpoint setting, per application.
_LOCAL_DIRS: dict[str, str] = {}


def local_session(cores: int = 8, shuffle_partitions: int = 8, app: str = "pagewise") -> SparkSession:
    """A local session with the settings the jobs expect (UTC, AQE, no UI)."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.driver.memory", "8g")
    )
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and saved tables.

    On a cluster this must be set (``spark.checkpoint.dir``); a local session
    without it gets a new folder under the system temp dir.
    """
    sc = spark.sparkContext
    value = spark.conf.get(CHECKPOINT_KEY, None) or sc.getConf().get(CHECKPOINT_KEY, None)
    if not value:
        value = _LOCAL_DIRS.get(sc.applicationId)
    if not value:
        if not sc.master.startswith("local"):
            raise RuntimeError(f"{CHECKPOINT_KEY} must name a shared folder on a cluster")
        value = tempfile.mkdtemp(prefix="pagewise-")
        _LOCAL_DIRS[sc.applicationId] = value
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(value)
    return value.rstrip("/")


def run_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the shared folder for one run of a job."""
    path = f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"
    if "://" not in path or path.startswith("file:"):
        os.makedirs(path.replace("file:", ""), exist_ok=True)
    return path


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` reliably (checkpoint in the shared folder)."""
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def hand_over_few_files(spark: SparkSession) -> None:
    """Give Python workers whole files in batches of about 4 MB, unless the session sets a bound of its own.

    Spark's default is 64 MB, of which each worker of each task holds several copies.
    """
    if spark.conf.get(BATCH_BYTES_KEY, None) is None:
        spark.conf.set(BATCH_BYTES_KEY, "4m")


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in Python workers (once per application).

    The package is zipped on the driver and added with ``addPyFile``, which
    Spark copies to every executor.
    """
    sc = spark.sparkContext
    if sc.applicationId in _SHIPPED:
        return
    import zipfile

    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    shared = shared_dir(spark)
    if "://" in shared and not shared.startswith("file:"):
        # Spark copies the archive from the driver to every executor.
        out_dir = tempfile.mkdtemp(prefix="pagewise-py-")
    else:
        out_dir = os.path.join(shared.replace("file:", ""), f"py-{uuid.uuid4().hex[:12]}")
        os.makedirs(out_dir, exist_ok=True)
    archive = os.path.join(out_dir, "pagewise.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for base, _dirs, files in os.walk(pkg_dir):
            for f in files:
                if f.endswith(".py") or f.endswith(".sql"):
                    full = os.path.join(base, f)
                    zf.write(full, os.path.join("pagewise", os.path.relpath(full, pkg_dir)))
    sc.addPyFile(archive)
    _SHIPPED.add(sc.applicationId)
