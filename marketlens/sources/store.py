"""Write-once table storage with commit markers, on any Hadoop file system.

Nothing is deleted or overwritten in place. A table version is written to a
fresh attempt folder; only after the write succeeds is a small marker
written that names it. Readers follow markers, so a reader never sees a
half-written table, a rerun never mixes rows of two runs, and an attempt
that died part way is simply never referenced. Markers are one-row JSON
folders written with Spark itself, so the store needs no file-system calls.
"""

from __future__ import annotations

import uuid
from datetime import datetime, timezone

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

MARKER_SCHEMA = "key string, path string, format string, written_at string"


def _markers_path(root: str, group: str) -> str:
    return f"{root.rstrip('/')}/_markers/{group}"


def _latest_markers(spark: SparkSession, root: str, group: str) -> dict[str, tuple[str, str, str]]:
    """Committed keys of a marker group: key -> (path, format, time of the commit)."""
    try:
        rows = (spark.read.schema(MARKER_SCHEMA).option("recursiveFileLookup", "true")
                .json(_markers_path(root, group)).collect())
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return {}
    latest: dict[str, tuple[str, str, str]] = {}
    for r in rows:
        if r["key"] is None:
            continue
        if r["key"] not in latest or r["written_at"] > latest[r["key"]][2]:
            latest[r["key"]] = (r["path"], r["format"], r["written_at"])
    return latest


def read_markers(spark: SparkSession, root: str, group: str) -> dict[str, tuple[str, str]]:
    """Committed keys of a marker group: key -> (path, format).

    A key committed twice (a retried write) resolves to its latest marker.
    The marker listing is one row per committed table, so it is small.
    """
    return {k: (p, f) for k, (p, f, _) in _latest_markers(spark, root, group).items()}


def write_marker(spark: SparkSession, root: str, group: str, key: str, path: str,
                 fmt: str) -> None:
    stamp = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    marker = spark.createDataFrame([(key, path, fmt, stamp)], MARKER_SCHEMA)
    target = f"{_markers_path(root, group)}/{_safe(key)}-{uuid.uuid4().hex[:12]}"
    marker.coalesce(1).write.mode("errorifexists").json(target)


def _safe(key: str) -> str:
    return "".join(ch if ch.isalnum() or ch in "-_." else "_" for ch in key)


def write_once(df: DataFrame, root: str, group: str, key: str, fmt: str = "parquet",
               options: dict[str, str] | None = None,
               partition_by: list[str] | None = None, skip_if_committed: bool = True,
               committed: dict[str, tuple[str, str]] | None = None) -> str:
    """Write ``df`` as a new version of ``key`` in ``group`` and commit it.

    With ``skip_if_committed`` a key that already has a marker is left as it
    is, which makes a restarted job resume instead of writing twice.
    ``committed`` is an already-read marker listing of the group.
    """
    spark = df.sparkSession
    if skip_if_committed:
        done = committed if committed is not None else read_markers(spark, root, group)
        if key in done:
            return done[key][0]
    attempt = uuid.uuid4().hex[:12]
    # Folders named like partition columns let one scan read several keys and skip partitions of each.
    folder = f"_key={_safe(key)}/_attempt={attempt}" if partition_by else f"{_safe(key)}/attempt-{attempt}"
    path = f"{root.rstrip('/')}/{group}/{folder}"
    writer = df.write.mode("errorifexists").format(fmt)
    if fmt == "parquet":
        # Hexadecimal ids take half the space that they take with the default codec.
        writer = writer.option("compression", "zstd")
    for k, v in (options or {}).items():
        writer = writer.option(k, v)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)
    write_marker(spark, root, group, key, path, fmt)
    if committed is not None:
        committed[key] = (path, fmt)
    return path


def _read_path(spark: SparkSession, path: str, fmt: str, schema=None,
               options: dict[str, str] | None = None) -> DataFrame:
    reader = spark.read.format(fmt)
    if schema is not None:
        reader = reader.schema(schema)
    for k, v in (options or {}).items():
        reader = reader.option(k, v)
    return reader.load(path)


def read_committed(spark: SparkSession, root: str, group: str, key: str,
                   schema=None, options: dict[str, str] | None = None) -> DataFrame:
    """Read the committed version of ``key`` in ``group``."""
    done = read_markers(spark, root, group)
    if key not in done:
        raise FileNotFoundError(f"no committed table {key!r} in {root}/{group}")
    path, fmt = done[key]
    return _read_path(spark, path, fmt, schema, options)


def read_partitioned(spark: SparkSession, root: str, group: str, schema: StructType,
                     committed: dict[str, tuple[str, str]] | None = None) -> DataFrame:
    """All committed tables of ``group``, written with the same ``partition_by``, as one table.

    ``committed`` is an already-read marker listing of the group.
    """
    done = committed if committed is not None else read_markers(spark, root, group)
    paths = [path for path, _ in done.values()]
    if not paths:
        return spark.createDataFrame([], schema)
    reader = spark.read.schema(schema).option("basePath", f"{root.rstrip('/')}/{group}")
    return reader.parquet(*paths).select(*schema.fieldNames())


class RunPublisher:
    """Publishes the tables of one run and makes them current together.

    Tables are written under the run's own group; ``commit`` then records the
    run in the ``runs`` group. ``read`` resolves a table name through the
    latest committed run, so readers switch from one complete run to the
    next in one step.
    """

    def __init__(self, spark: SparkSession, root: str, run_id: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.run_id = run_id
        self.group = f"run-{run_id}"
        # Tables an earlier attempt of this run already committed.
        self.done = read_markers(spark, self.root, self.group)

    def write(self, name: str, df: DataFrame, fmt: str = "parquet",
              options: dict[str, str] | None = None) -> DataFrame:
        """Write ``name`` once for this run and return it read back."""
        path = write_once(df, self.root, self.group, name, fmt, options,
                          committed=self.done)
        return _read_path(self.spark, path, fmt,
                          schema=df.schema if fmt != "parquet" else None, options=options)

    def commit(self) -> None:
        if self.run_id not in read_markers(self.spark, self.root, "runs"):
            write_marker(self.spark, self.root, "runs", self.run_id, self.group, "run")


def latest_run(spark: SparkSession, root: str) -> str | None:
    """The run that was committed last, whatever its id."""
    runs = _latest_markers(spark, root, "runs")
    return max(runs, key=lambda run: runs[run][2]) if runs else None


def read_published(spark: SparkSession, root: str, name: str, schema=None,
                   options: dict[str, str] | None = None, run: str | None = None) -> DataFrame:
    """A table of the run with this id, or else of the latest committed run under ``root``."""
    run = run or latest_run(spark, root)
    if run is None:
        raise FileNotFoundError(f"no committed run under {root}")
    return read_committed(spark, root, f"run-{run}", name, schema, options)

