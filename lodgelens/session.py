"""Session helpers: where jobs keep their written tables and checkpoints."""

from __future__ import annotations

import hashlib
import os
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared folder the cluster names in ``spark.checkpoint.dir``.

    On a cluster this must be set to shared storage by whoever runs the job.
    Only a local-mode session without the setting gets a fresh folder of its
    own, so tests and single-machine runs work out of the box.
    """
    root = spark.sparkContext.getCheckpointDir()
    if root:
        return root
    root = spark.conf.get(CHECKPOINT_CONF, None)
    if root:
        spark.sparkContext.setCheckpointDir(root)
        return spark.sparkContext.getCheckpointDir() or root
    master = spark.sparkContext.master or ""
    if not master.startswith("local"):
        raise RuntimeError(
            f"{CHECKPOINT_CONF} is not set; point it at shared storage that every "
            "executor can reach before running jobs that write tables"
        )
    root = tempfile.mkdtemp(prefix="lodgelens-")
    spark.sparkContext.setCheckpointDir(root)
    return spark.sparkContext.getCheckpointDir() or root


def run_folder(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the checkpoint root for one job run."""
    base = checkpoint_root(spark).rstrip("/")
    return f"{base}/{name}-{uuid.uuid4().hex[:12]}"


def table_folder(spark: SparkSession, root: str, job: str) -> str:
    """The fixed folder where ``job`` keeps its tables for the inputs under ``root``.

    A later run of the job finds and replaces the tables of the one before,
    also from another application that names the same ``spark.checkpoint.dir``.
    """
    base = spark.conf.get(CHECKPOINT_CONF, None) or checkpoint_root(spark)
    return f"{base.rstrip('/')}/tables/{hashlib.sha256(root.rstrip('/').encode()).hexdigest()[:12]}/{job}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, asking Hadoop so any file system works."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(conf).exists(p)


def fingerprint(spark: SparkSession, paths: list[str]) -> str:
    """Identity of the files under ``paths``: names, sizes and modification times.

    Listing is metadata only; any change to an input file changes the result.
    """
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    parts = []
    for path in paths:
        p = jvm.org.apache.hadoop.fs.Path(path)
        fs = p.getFileSystem(conf)
        if not fs.exists(p):
            parts.append(f"{path}:absent")
            continue
        files = fs.listFiles(p, True)
        while files.hasNext():
            st = files.next()
            parts.append(f"{st.getPath().toString()}:{st.getLen()}:{st.getModificationTime()}")
    return hashlib.sha256("\n".join(sorted(parts)).encode()).hexdigest()[:16]


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by Python workers on every executor.

    Operators that run Python on executors (``mapInPandas`` and friends)
    call this once per application; the package is zipped and distributed
    through Spark's own file distribution, like ``--py-files``.
    """
    sc = spark.sparkContext
    if getattr(sc, "_lodgelens_shipped", False):
        return
    import zipfile

    import lodgelens

    pkg_dir = os.path.dirname(os.path.abspath(lodgelens.__file__))
    dest = tempfile.mkdtemp(prefix="lodgelens-pyfiles-")
    archive = os.path.join(dest, "lodgelens.zip")
    with zipfile.ZipFile(archive, "w") as z:
        for base, _, files in os.walk(pkg_dir):
            for f in files:
                if f.endswith(".py"):
                    full = os.path.join(base, f)
                    z.write(full, os.path.relpath(full, os.path.dirname(pkg_dir)))
    sc.addPyFile(archive)
    sc._lodgelens_shipped = True
