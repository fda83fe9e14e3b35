"""Shared storage for job outputs, state and lineage cuts.

Jobs that write files (landed copies, published tables, stream checkpoints)
need a folder every executor can reach.  The cluster names it in
``spark.checkpoint.dir``; this module reads that setting and only picks a
folder of its own when the session runs in local mode and none was given.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

_LOCAL_ROOTS: dict[str, str] = {}


def _configured_root(spark: SparkSession) -> str | None:
    return spark.sparkContext.getConf().get("spark.checkpoint.dir", None) or None


def shared_root(spark: SparkSession) -> str:
    """Return the shared folder for this session's outputs and state.

    Uses ``spark.checkpoint.dir`` when the cluster sets it.  A local-mode
    session without it gets a fresh folder, which also becomes the checkpoint
    directory so that ``DataFrame.checkpoint()`` works.  On a cluster without
    the setting this raises rather than fall back to a machine-local folder.
    """
    root = _configured_root(spark)
    if root:
        return root.rstrip("/")
    sc = spark.sparkContext
    key = sc.applicationId
    if key not in _LOCAL_ROOTS:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
        _LOCAL_ROOTS[key] = tempfile.mkdtemp(prefix="lakedock-")
        sc.setCheckpointDir(_LOCAL_ROOTS[key] + "/checkpoints")
    return _LOCAL_ROOTS[key]


def scratch_folder(spark: SparkSession, name: str) -> str:
    """A new, empty folder under the shared root, unique to this call."""
    return f"{shared_root(spark)}/lakedock/{name}-{uuid.uuid4().hex[:12]}"


def lasting_folder(spark: SparkSession, name: str) -> str:
    """The folder of that name under the shared root, the same one for every run."""
    return f"{shared_root(spark)}/lakedock/{name}"


def table_path(base_dir: str, name: str) -> str:
    """Path of a table stored as ``<base_dir>/<name>.parquet``."""
    return f"{base_dir.rstrip('/')}/{name}.parquet"
