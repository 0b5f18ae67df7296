"""Session helpers: recommended settings and the shared folder for written tables."""

from __future__ import annotations

import time
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

# Settings the jobs are written for. AQE re-plans joins at run time: a join
# side whose measured shuffle output is under the broadcast threshold becomes a
# broadcast hash join, anything larger stays a sort-merge join. Skewed shuffle
# partitions are split by the skew-join rule.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.parquet.inferTimestampNTZ.enabled": "true",
}


def build_session(master: str = "local[*]", app: str = "hearthstat", extra: dict | None = None) -> SparkSession:
    """Create (or get) a session with the recommended settings."""
    builder = SparkSession.builder.master(master).appName(app)
    for key, value in {**RECOMMENDED_CONF, **(extra or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written tables.

    This is the folder the cluster names in ``spark.checkpoint.dir`` (or one set
    with ``SparkContext.setCheckpointDir``). Jobs write their tables below it so
    that every executor can read them and lineage can be cut by re-reading. It may
    be a plain path, such as a mount that the driver and all executors have.
    """
    sc = spark.sparkContext
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if sc.master.startswith("local"):
        # A single-machine session with no shared folder named: use a fresh one.
        import tempfile

        sc.setCheckpointDir(tempfile.mkdtemp(prefix="hearthstat-"))
        return sc.getCheckpointDir().rstrip("/")
    raise RuntimeError("spark.checkpoint.dir is not set; name a shared folder for checkpoints and tables")


def table_path(spark: SparkSession, name: str) -> str:
    """Location of a named output table in the shared folder."""
    return f"{shared_dir(spark)}/tables/{name}"


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None, mode: str = "overwrite") -> None:
    """Write a table as parquet; ``partition_by`` columns become folders, each written by one task."""
    writer = (df.repartition(*partition_by) if partition_by else df).write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def new_version() -> str:
    """A fresh version label; labels sort in the order they were made."""
    return f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def save_and_reload(spark: SparkSession, df: DataFrame, name: str, partition_by: list[str] | None = None) -> DataFrame:
    """Save ``df`` as a new version of table ``name`` in the shared folder and return it read back.

    Each save goes to its own ``version=<label>`` folder under the table, so a
    DataFrame returned by an earlier save keeps reading intact files when the
    table is saved again. Readers of the table take its newest version
    (``read_saved``). Reading the written files back cuts the lineage, so later
    steps neither recompute the plan nor lose it when an executor goes away.
    """
    path = f"{table_path(spark, name)}/version={new_version()}"
    write_table(df, path, partition_by)
    return spark.read.parquet(path)


def read_saved(spark: SparkSession, name: str) -> DataFrame:
    """The newest complete saved version of table ``name``.

    Versions are found by globbing their ``_SUCCESS`` markers with the Hadoop
    FileSystem of the table folder (one small listing on the driver; a marker
    exists only once a save has finished), so neither data files nor
    unfinished saves are listed.
    """
    base = table_path(spark, name)
    sc = spark.sparkContext
    hadoop_path = sc._jvm.org.apache.hadoop.fs.Path
    fs = hadoop_path(base).getFileSystem(sc._jsc.hadoopConfiguration())
    found = fs.globStatus(hadoop_path(f"{base}/version=*/_SUCCESS")) or []
    versions = [st.getPath().getParent().getName().split("=", 1)[1] for st in found]
    if not versions:
        raise FileNotFoundError(f"table {name} has no saved version under {base}")
    return spark.read.parquet(f"{base}/version={max(versions)}")


def saved_or_built(spark: SparkSession, name: str, build: Callable[[], DataFrame]) -> DataFrame:
    """The newest saved version of table ``name``; built and saved first if there is none."""
    try:
        return read_saved(spark, name)
    except FileNotFoundError:
        return save_and_reload(spark, build(), name)


def run_scoped_path(spark: SparkSession, name: str) -> str:
    """A fresh folder in the shared folder for one run of a job."""
    return f"{shared_dir(spark)}/runs/{name.replace('/', '-')}-{uuid.uuid4().hex[:12]}"


def materialize(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """Write an intermediate result to a fresh folder of this run and read it back.

    This cuts lineage (a lost executor re-reads the files instead of
    recomputing the plan) and lets several branches reuse one computation.
    Every call gets its own folder, so a later step can never overwrite files
    that an earlier, still-lazy DataFrame reads.
    """
    path = run_scoped_path(spark, name)
    df.write.parquet(path)
    return spark.read.parquet(path)


def read_if_exists(spark: SparkSession, path: str, schema) -> DataFrame | None:
    """Read a parquet table written by an earlier run, or None when there is none."""
    try:
        return spark.read.schema(schema).parquet(path)
    except Exception as err:  # the path does not exist yet
        if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err):
            return None
        raise


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by Python workers, once per application.

    Jobs that run Python inside tasks (grouped pandas fits, scoring, p-values)
    call this first. The package is zipped into the shared folder and added
    with ``addPyFile``. When the shared folder is not a local path, the package
    is expected to be installed on the executors (or passed with --py-files).
    """
    sc = spark.sparkContext
    app = sc.applicationId
    if app in _SHIPPED:
        return
    base = shared_dir(spark)
    if "://" in base and not base.startswith("file:"):
        _SHIPPED.add(app)
        return
    import os
    import zipfile

    root = os.path.dirname(os.path.abspath(__file__))
    folder = base.replace("file://", "", 1).replace("file:", "", 1) + "/runs"
    os.makedirs(folder, exist_ok=True)
    target = f"{folder}/hearthstat-{uuid.uuid4().hex[:12]}.zip"
    with zipfile.ZipFile(target, "w", zipfile.ZIP_DEFLATED) as zf:
        for dirpath, _dirs, files in os.walk(root):
            for name in files:
                if name.endswith(".py"):
                    full = os.path.join(dirpath, name)
                    zf.write(full, os.path.join("hearthstat", os.path.relpath(full, root)))
    sc.addPyFile(target)
    _SHIPPED.add(app)
