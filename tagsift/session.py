"""Session helpers: building a session and finding the shared work folder."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# JVM option letting HotSpot compile large generated methods.  Without it, set
# spark.sql.codegen.hugeMethodLimit=8000 so such stages fall back instead.
JIT_OPTION = "-XX:-DontCompileHugeMethods"

# Session setting naming the folder where jobs keep their stores and outputs.
ROOT_SETTING = "spark.tagsift.root"


def build_session(master: str | None = None, app_name: str = "tagsift", **conf: str) -> SparkSession:
    """A session with adaptive execution on and the UI off; extra settings as keyword pairs."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    defaults = {
        "spark.ui.enabled": "false",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        # Stemming compiles to whole-stage methods above 8000 bytes of
        # bytecode, which HotSpot leaves uncompiled unless told otherwise.
        "spark.driver.extraJavaOptions": JIT_OPTION,
        "spark.executor.extraJavaOptions": JIT_OPTION,
    }
    for k, v in {**defaults, **{k.replace("__", "."): v for k, v in conf.items()}}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder the cluster names, else one in the session's warehouse."""
    sc = spark.sparkContext
    found = (sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
             or spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/tagsift-checkpoints")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(found)
    return found


def work_root(spark: SparkSession) -> str:
    """Folder for stores and job outputs: ``spark.tagsift.root``, else under the checkpoint folder."""
    root = spark.conf.get(ROOT_SETTING, None)
    if root:
        return root.rstrip("/")
    return checkpoint_dir(spark).rstrip("/") + "/tagsift"


def new_run_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of a job, under :func:`work_root`."""
    return f"{work_root(spark)}/{name}/run-{uuid.uuid4().hex}"
