"""Parquet tables that a run stores and later runs read back.

Every writer is safe to rerun after a stop: whole tables are replaced,
per-run tables are partitioned by their run key and replaced partition by
partition (dynamic overwrite), and model versions are claimed with an
exclusive marker file before they are written, so a rerun finds and keeps
the version it was first given. Paths come from the caller; use
:func:`workspace` for a folder under the cluster's shared checkpoint
directory.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType


def workspace(spark: SparkSession, *parts: str) -> str:
    """A folder under the shared directory named by ``spark.checkpoint.dir``.

    The setting is read from the session; it must point at storage that
    every executor can reach (HDFS, object store, shared volume). Without
    it the session's warehouse directory is used.
    """
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        try:
            base = spark.sparkContext.getCheckpointDir()
        except Exception:
            base = None
    if not base:
        # The warehouse is the other shared location a session names.
        base = spark.conf.get("spark.sql.warehouse.dir", None)
    if not base:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at shared storage")
    return "/".join([base.rstrip("/"), "seriesflow", *parts])


# --- Hadoop file system helpers (driver side, metadata only) -------------

def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs_and_path(spark, path)
    return bool(fs.exists(hpath))


def is_folder(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs_and_path(spark, path)
    return bool(fs.getFileStatus(hpath).isDirectory())


def is_complete(spark: SparkSession, path: str) -> bool:
    """True when a Spark write to ``path`` committed (``_SUCCESS`` exists)."""
    return path_exists(spark, path.rstrip("/") + "/_SUCCESS")


def list_children(spark: SparkSession, path: str) -> list[str]:
    fs, hpath = _fs_and_path(spark, path)
    if not fs.exists(hpath):
        return []
    return [s.getPath().getName() for s in fs.listStatus(hpath)]


def _create_exclusive(spark: SparkSession, path: str, text: str) -> bool:
    """Create a small file only if it does not exist; False if it did.

    The store must refuse to create a file that exists, as HDFS and local
    disks do. Other errors, such as a full or read-only store, are raised.
    """
    fs, hpath = _fs_and_path(spark, path)
    try:
        out = fs.create(hpath, False)
    except Exception:
        if fs.exists(hpath):
            return False
        raise
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()
    return True


def _read_text(spark: SparkSession, path: str) -> str:
    fs, hpath = _fs_and_path(spark, path)
    stream = fs.open(hpath)
    try:
        reader = spark.sparkContext._jvm.java.io.BufferedReader(
            spark.sparkContext._jvm.java.io.InputStreamReader(stream, "UTF-8"))
        line = reader.readLine()
        return line or ""
    finally:
        stream.close()


def fingerprint(spark: SparkSession, path: str) -> str:
    """A name for the present state of a file or folder, from the names, sizes
    and modification times of its files."""
    fs, hpath = _fs_and_path(spark, path)
    files, found = fs.listFiles(hpath, True), []
    while files.hasNext():
        status = files.next()
        found.append((status.getPath().toString(), status.getLen(), status.getModificationTime()))
    return hashlib.sha256(repr(sorted(found)).encode()).hexdigest()[:20]


# --- whole tables -------------------------------------------------------

@contextmanager
def _setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    before = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, before)


def unsorted_partitions(spark: SparkSession, number: int) -> AbstractContextManager[None]:
    """Let a task write up to ``number`` partitions side by side, so that Spark
    need not sort its rows by partition first."""
    return _setting(spark, "spark.sql.maxConcurrentOutputFileWriters", str(number))


def _bytes(size: str) -> int:
    """The number of bytes in a setting such as 16m or 134217728b."""
    number, unit = re.fullmatch(r"(\d+)\s*([kmgtp]?)i?b?", size.strip().lower()).groups()
    return int(number) * 1024 ** " kmgtp".index(unit or " ")


def small_reads(spark: SparkSession, size: int = 8 * 1024 * 1024) -> AbstractContextManager[None]:
    """Let a task read at most ``size`` bytes of files, or one small file. A
    table of few, well compressed columns has millions of rows in them, which an
    aggregate or a sort in the reading task holds in memory."""
    name = "spark.sql.files.maxPartitionBytes"
    return _setting(spark, name, str(min(size, _bytes(spark.conf.get(name)))))


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None, rows_per_file: int = 0) -> None:
    """Replace the table at ``path``, with at most ``rows_per_file`` rows in a
    file unless that is 0."""
    writer = df.write.mode("overwrite").option("maxRecordsPerFile", rows_per_file)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def cached_table(spark: SparkSession, path: str, build: Callable[[], DataFrame],
                 cache: bool = True) -> DataFrame:
    """Reuse the snapshot at ``path`` when caching is on and it is complete.

    Otherwise build it, replace the stored copy and read it back, so later
    stages start from the stored table instead of the lineage.
    """
    if not (cache and is_complete(spark, path)):
        write_table(build(), path)
    return spark.read.parquet(path)


# --- split dataset ------------------------------------------------------

def write_splits(df: DataFrame, path: str) -> None:
    """Store a dataset partitioned by its ``split`` column, replacing it."""
    with unsorted_partitions(df.sparkSession, 2):
        write_table(df, path, partition_by=["split"])


def read_splits(spark: SparkSession, path: str, split: str | None = None) -> DataFrame:
    """Read a stored dataset; with ``split`` only that partition is scanned."""
    df = spark.read.parquet(path)
    if split is not None:
        df = df.where(F.col("split") == split)
    return df


# --- per-run tables -----------------------------------------------------

def replace_partitions(df: DataFrame, path: str, partition_by: list[str]) -> None:
    """Append ``df`` to a partitioned table, replacing only its partitions.

    A rerun of the same run key overwrites that run's partition instead of
    adding copies; partitions of other runs are untouched.
    """
    (df.write.mode("overwrite")
       .option("partitionOverwriteMode", "dynamic")
       .partitionBy(*partition_by)
       .parquet(path))


def log_metrics(metrics: DataFrame, path: str, experiment: str, run_id: str,
                keys: list[str], names: dict[str, str] | None = None) -> DataFrame:
    """Append a run's metrics in long form, one row per key and metric.

    ``names`` maps metric columns to the names they are recorded under.
    The table is partitioned by run_id; rerunning a run_id replaces it.
    """
    names = names or {"mae": "mean-absolute-error", "mse": "mean-squared-error", "r2": "r2-score"}
    stack = ", ".join(f"'{label}', `{col}`" for col, label in names.items())
    long = metrics.select(
        F.lit(experiment).alias("experiment"),
        F.lit(run_id).alias("run_id"),
        *keys,
        F.expr(f"stack({len(names)}, {stack}) as (metric, value)"),
    )
    replace_partitions(long, path, ["run_id"])
    return long


def read_run(spark: SparkSession, path: str, run_id: str) -> DataFrame:
    """One run's rows of a table partitioned by run_id, which stays text
    even where every id looks like a number."""
    fields = [StructField(f.name, StringType()) if f.name == "run_id" else f for f in spark.read.parquet(path).schema]
    return spark.read.schema(StructType(fields)).parquet(path).where(F.col("run_id") == run_id)


# --- model registry -----------------------------------------------------

_VERSION_DIR = re.compile(r"^version=(\d+)$")


def _model_dir(path: str, name: str) -> str:
    return f"{path.rstrip('/')}/name={name}"


def model_versions(spark: SparkSession, path: str, name: str) -> list[int]:
    """Versions stored under ``name`` whose write completed."""
    base = _model_dir(path, name)
    out = []
    for child in list_children(spark, base):
        m = _VERSION_DIR.match(child)
        if m and is_complete(spark, f"{base}/{child}"):
            out.append(int(m.group(1)))
    return sorted(out)


def _claims(spark: SparkSession, path: str, name: str) -> dict[int, str]:
    base = f"{path.rstrip('/')}/_claims/name={name}"
    out = {}
    for child in list_children(spark, base):
        m = _VERSION_DIR.match(child)
        if m:
            out[int(m.group(1))] = _read_text(spark, f"{base}/{child}")
    return out


def _claim_version(spark: SparkSession, path: str, name: str, run_id: str) -> int:
    """The version of model ``name`` that belongs to ``run_id``: the one it was
    first given, or 1 + the largest one claimed so far."""
    claims = _claims(spark, path, name)
    mine = sorted(v for v, owner in claims.items() if owner == run_id)
    if mine:
        return mine[0]
    version = max(claims, default=0) + 1
    while not _create_exclusive(spark, f"{path.rstrip('/')}/_claims/name={name}/version={version}", run_id):
        version += 1
    return version


def register_model(spark: SparkSession, coefficients: DataFrame, path: str, name: str,
                   run_id: str) -> int:
    """Store per-series coefficients as a new version of model ``name``.

    The version is claimed with an exclusive marker holding the run_id
    before any data is written, so two writers never share a version and
    a rerun of the same run_id finds its version again: a complete one is
    returned as it is, an incomplete one is rewritten. A complete version
    is never overwritten.
    """
    version = _claim_version(spark, path, name, run_id)
    target = f"{_model_dir(path, name)}/version={version}"
    if not is_complete(spark, target):
        coefficients.withColumn("run_id", F.lit(run_id)).write.mode("overwrite").parquet(target)
    return version


def register_models(spark: SparkSession, coefficients: DataFrame, path: str, name: str, run_col: str) -> dict[str, int]:
    """Store the models of several runs at once, each as a version of its own.

    ``run_col`` holds the run ids; returns the version of each. The rules are
    those of :func:`register_model`, but one Spark job writes all versions.
    """
    runs = sorted(r[0] for r in coefficients.select(run_col).distinct().collect())
    versions = {run: _claim_version(spark, path, name, run) for run in runs}
    folders = {run: f"{_model_dir(path, name)}/version={version}" for run, version in versions.items()}
    new = [run for run in runs if not is_complete(spark, folders[run])]
    if new:
        table = F.broadcast(spark.createDataFrame([(run, versions[run]) for run in new], "run_id string, version int"))
        replace_partitions(coefficients.withColumnRenamed(run_col, "run_id").join(table, "run_id"), _model_dir(path, name), ["version"])
        for run in new:
            _create_exclusive(spark, f"{folders[run]}/_SUCCESS", "")
    return versions


def read_model(spark: SparkSession, path: str, name: str, version: int | None = None) -> DataFrame:
    """Read one version of a model (the latest complete one by default).

    Only that version's folder is scanned; ``name`` and ``version`` come
    back as columns.
    """
    if version is None:
        versions = model_versions(spark, path, name)
        if not versions:
            raise ValueError(f"no stored version of model {name!r}")
        version = versions[-1]
    target = f"{_model_dir(path, name)}/version={version}"
    return (spark.read.option("basePath", path).parquet(target)
            .withColumn("name", F.col("name").cast("string"))
            .withColumn("version", F.col("version").cast("int")))


# --- tables written in batches ---------------------------------------------
# Each batch has a partition of its own, which a repeated batch replaces. What
# counts now follows from the rows of all batches when the table is read.

def write_batch(df: DataFrame, path: str, batch: str | int) -> None:
    """Write one batch of the table at ``path``; no other batch is touched."""
    df.write.mode("overwrite").parquet(f"{path.rstrip('/')}/batch={batch}")


def read_batches(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The rows of all batches with their ``batch``, none before the first one."""
    whole = f"{schema}, batch string"
    if not path_exists(spark, path):
        return spark.createDataFrame([], whole)
    return spark.read.schema(whole).parquet(path)
