"""Session defaults and the shared work folder.

Jobs that write tables or cut lineage use one folder: the folder the cluster
names in ``spark.checkpoint.dir``. It is read from the session; only a local
session without that setting gets a fresh folder of its own.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: adaptive execution re-plans joins at runtime
# (broadcast only when the measured side is small, split skewed partitions),
# and timestamps are read in UTC. The web UI stays off unless asked for.
SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def get_session(master: str | None = None, app_name: str = "linkwise", **conf: str) -> SparkSession:
    """Return a session with the library's defaults applied on top of ``conf``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**SESSION_DEFAULTS, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint folder).
    A local session without one gets a new folder; a cluster session without
    one is an error, since a machine-local folder would not survive the loss
    of that machine.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if current:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(current)
        return sc.getCheckpointDir() or current
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running linkwise jobs")
    path = tempfile.mkdtemp(prefix="linkwise-ckpt-")
    spark.conf.set("spark.checkpoint.dir", path)
    sc.setCheckpointDir(path)
    return sc.getCheckpointDir() or path


def workspace_dir(spark: SparkSession, *parts: str) -> str:
    """Folder for tables written by jobs: ``<checkpoint dir>/linkwise-tables/<parts>``."""
    root = spark.conf.get("linkwise.tables.dir", None)
    if not root:
        root = _join(_strip_scheme_child(checkpoint_dir(spark)), "linkwise-tables")
    return _join(root, *parts) if parts else root


def new_run_id() -> str:
    return uuid.uuid4().hex[:12]


def _strip_scheme_child(path: str) -> str:
    # SparkContext appends a random child folder to the checkpoint dir; tables
    # live beside it, under the folder the session was given.
    parent = path.rstrip("/")
    head, tail = parent.rsplit("/", 1) if "/" in parent else (parent, "")
    if len(tail) == 36 and tail.count("-") == 4:
        return head
    return parent


def _join(root: str, *parts: str) -> str:
    if "://" in root:
        return "/".join([root.rstrip("/"), *[p.strip("/") for p in parts]])
    return os.path.join(root, *parts)
