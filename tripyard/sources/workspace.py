"""Shared work folder for jobs that must store intermediate layers.

Jobs that store Bronze, Silver or Gold and hand the result back write under the
cluster's shared folder, the one named by ``spark.checkpoint.dir``, so every
executor (and a restarted driver) sees the same files. The setting is read from
the session; only when it is unset (a local session, as in tests) is a private
folder created and registered as the checkpoint directory.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

_CHECKPOINT_KEY = "spark.checkpoint.dir"


def shared_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder, registering one if unset."""
    sc = spark.sparkContext
    root = sc.getConf().get(_CHECKPOINT_KEY, None) or spark.conf.get(_CHECKPOINT_KEY, None)
    if not root:
        root = sc.getCheckpointDir()
    if not root and not sc.master.startswith("local"):
        raise ValueError(f"set {_CHECKPOINT_KEY} to a folder that the driver and all executors share")
    if not root:
        root = tempfile.mkdtemp(prefix="tripyard-checkpoints-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def new_run_name(label: str) -> str:
    """A name for one run's database or folder, which no other run uses."""
    return f"tripyard_{label}_{uuid.uuid4().hex[:12]}"


def new_run_folder(spark: SparkSession, label: str) -> str:
    """A fresh, unique folder path under the shared root for one run."""
    return f"{shared_root(spark)}/tripyard-{label}-{uuid.uuid4().hex[:12]}"


def join_path(root: str, *parts: str) -> str:
    """Join path elements for local paths and URIs alike."""
    if "://" in root or root.startswith("file:"):
        return "/".join([root.rstrip("/"), *parts])
    return os.path.join(root, *parts)
