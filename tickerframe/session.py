"""Session-level helpers: where jobs write their tables and checkpoints.

On a cluster the shared folder is the one named by ``spark.checkpoint.dir`` (or a folder
given explicitly through ``tickerframe.output.dir``). Only a local-mode session with neither
setting gets a fresh folder of its own, so tests and laptops work without configuration.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

OUTPUT_CONF = "tickerframe.output.dir"


def _conf(spark: SparkSession, key: str) -> str | None:
    try:
        value = spark.conf.get(key, None)
    except Exception:
        value = None
    return value or None


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session, set up only where it is unset in local mode."""
    root = _conf(spark, "spark.checkpoint.dir")
    if root is None:
        sc = spark.sparkContext
        root = sc.getCheckpointDir() if hasattr(sc, "getCheckpointDir") else None
    if root is None:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir must name a shared folder on a cluster"
            )
        root = tempfile.mkdtemp(prefix="tickerframe-ckpt-")
        spark.sparkContext.setCheckpointDir(root)
        spark.conf.set("spark.checkpoint.dir", root)
    return root.rstrip("/")


def output_root(spark: SparkSession) -> str:
    """Folder under which jobs that must persist a table write it."""
    root = _conf(spark, OUTPUT_CONF)
    if root is None:
        root = checkpoint_root(spark) + "/tickerframe-tables"
        spark.conf.set(OUTPUT_CONF, root)
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder for one run of ``name`` under the output root."""
    return f"{output_root(spark)}/{name}/run-{uuid.uuid4().hex[:12]}"


def checkpointed(df):
    """Eagerly checkpoint ``df`` into the session's shared checkpoint folder (cuts lineage)."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def written(df, name: str):
    """Write ``df`` as Parquet to a fresh folder under the output root and read it back.

    Cuts lineage like :func:`checkpointed`, but the copy is columnar: later reads prune
    columns and push filters into the scan, which an RDD checkpoint cannot do.
    """
    spark = df.sparkSession
    path = new_run_dir(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def source_output(spark: SparkSession, name: str, source: str) -> str:
    """A stable folder for the output of job ``name`` over the landed tables at ``source``.

    Reruns over the same source find their table, load log or stream checkpoint again;
    different sources never share one.
    """
    import hashlib

    tag = hashlib.sha1(source.rstrip("/").encode("utf-8")).hexdigest()[:12]
    return f"{output_root(spark)}/{name}/src-{tag}"
