"""Where jobs write tables, stream checkpoints and lineage cuts.

Everything lands under the shared folder the cluster names in
`spark.checkpoint.dir`.  Only a local-mode session without that setting gets a
fresh local folder (there the local disk is the whole cluster).
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

_LOCAL_ROOTS: dict[int, str] = {}


def shared_root(spark: SparkSession) -> str:
    root = spark.conf.get("spark.checkpoint.dir", None)
    sc = spark.sparkContext
    if not root:
        root = sc.getCheckpointDir()
    if not root:
        master = sc.master or ""
        if not master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        key = id(sc)
        if key not in _LOCAL_ROOTS:
            _LOCAL_ROOTS[key] = tempfile.mkdtemp(prefix="rillet-")
        root = _LOCAL_ROOTS[key]
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root.rstrip("/") + "/rdd")
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of a job; never reused."""
    return f"{shared_root(spark)}/rillet/{name}-{uuid.uuid4().hex[:12]}"


def materialize(df):
    """Compute `df` once and keep it in the shared checkpoint folder.

    Used where a job reads the same intermediate rows more than once; it cuts
    the lineage so the scan, normalization and shuffles above it never rerun.
    """
    shared_root(df.sparkSession)
    return df.checkpoint(eager=True)
