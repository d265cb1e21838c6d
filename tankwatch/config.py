"""Report parameters and shared-storage locations.

The dashboard is evaluated at one instant, ``as_of``, passed to every job that
compares times. The default is the reporting instant of the bundled fleet
tables; a live deployment passes the current time instead.
"""

from __future__ import annotations

import datetime as dt
import tempfile
import uuid

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

DEFAULT_AS_OF = "2026-03-14 23:59:59"

# Gauges report the wall-clock time of this zone.
FLEET_ZONE = "America/New_York"

# A store whose oldest latest reading is older than this is stale.
STALE_AFTER_MINUTES = 17

# Readings are grouped into buckets of this many minutes, aligned to the hour.
BUCKET_MINUTES = 15

# The alarm code that is frequent noise and never shown.
IGNORED_ALARM_CODES = (7112,)

# Manifold members that share their manifold's product name carry no threshold
# of their own: at these stores, a tank whose name contains one of the tokens
# gets warning level 0.
MANIFOLD_EXEMPTIONS = {"Northway 25": ("1", "2")}

# Fallbacks for tank limits that are missing or unparsable.
LIMIT_DEFAULTS = {"high": 0.0, "low": 0.0, "delivery_limit": 0.0, "water_level_limit": 3.0}

# The published document the document-fed dashboard reads.
SNAPSHOT_TITLE = "Inventory snapshot - district 1"


def timestamp_text(value: str | dt.datetime) -> str:
    """Render a wall-clock time as ``yyyy-MM-dd HH:mm:ss[.ffffff]``."""
    if isinstance(value, dt.datetime):
        return value.isoformat(sep=" ")
    return str(value)


def ntz(value: str | dt.datetime) -> Column:
    """A zone-less timestamp literal, independent of the session time zone."""
    return F.lit(timestamp_text(value)).cast("timestamp_ntz")


def work_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints and job outputs.

    It is read from the session (``spark.checkpoint.dir``, or the folder set
    with ``setCheckpointDir``). Jobs that checkpoint or publish files need it.
    """
    root = None
    try:
        root = spark.sparkContext.getCheckpointDir()
    except Exception:
        root = None
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
    if not root and spark.sparkContext.master.startswith("local"):
        # A single-machine session has no shared storage to name; its own disk is shared by
        # every task, so a fresh folder there serves as the checkpoint folder.
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="tankwatch-"))
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder all executors share"
        )
    return root.rstrip("/")


def fresh_path(spark: SparkSession, name: str) -> str:
    """A new, unused output location under the shared work folder."""
    return f"{work_root(spark)}/tankwatch/{name}-{uuid.uuid4().hex}"
