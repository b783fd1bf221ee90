"""Where refresh jobs write, and the three ways they write.

* ``overwrite_table``: full refresh of a report table.
* ``restate_days``: idempotent replacement of a set of days in a table
  partitioned by a date column.  New days are written first (dynamic
  partition overwrite); only then are days of the range that no longer have
  rows emptied, so a stop half-way never loses a day that has data.
* ``append_table``: add a run's rows to a history table.

Tables are Parquet folders.  The shared root of all written tables is taken
from the session: ``spark.checkpoint.dir`` (the cluster's shared folder for
lineage cuts) unless the caller passes a folder.  Only when the session has
no such setting (a local test session) does ``work_root`` create a private
temporary folder and register it as the checkpoint directory.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import tempfile
import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


#: Rows of a day that go into one file.
FILE_ROWS = 1_000_000
#: Bytes of compressed input for each shuffle partition; rows take several times as much in memory.
PARTITION_BYTES = 16 << 20


def _checkpoint_setting(spark: SparkSession) -> str | None:
    conf = spark.conf.get("spark.checkpoint.dir", None)
    if conf:
        return conf
    return spark.sparkContext.getCheckpointDir()


def work_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written tables of this session."""
    found = _checkpoint_setting(spark)
    if found:
        return found
    master = spark.sparkContext.master
    if not master.startswith("local") or master.startswith("local-cluster"):
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    local = tempfile.mkdtemp(prefix="shelfwise-")
    spark.sparkContext.setCheckpointDir(local)
    return spark.sparkContext.getCheckpointDir() or local


def new_run_folder(spark: SparkSession, label: str) -> str:
    """A fresh folder, unique to this call, under the session's work root."""
    return f"{work_root(spark).rstrip('/')}/{label}-{uuid.uuid4().hex[:12]}"


def output_folder(spark: SparkSession, folder: str, label: str) -> str:
    """Where jobs over the export in ``folder`` keep the table ``label``; their next run replaces or resumes it."""
    export = hashlib.sha256(folder.rstrip("/").encode()).hexdigest()[:12]
    return f"{work_root(spark).rstrip('/')}/published/{export}/{label}"


def _hadoop(spark: SparkSession, path: str):
    """The file system of ``path`` and the path as it knows it."""
    found = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return found.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), found


def source_state(spark: SparkSession, *paths: str) -> str:
    """A digest of the names, sizes and times of all files in ``paths``."""
    files = []
    for path in paths:
        system, root = _hadoop(spark, path)
        listed = system.listFiles(root, True)
        while listed.hasNext():
            file = listed.next()
            files.append(f"{file.getPath()} {file.getLen()} {file.getModificationTime()}")
    return hashlib.sha256("\n".join(sorted(files)).encode()).hexdigest()


def write_note(spark: SparkSession, path: str, text: str) -> None:
    """Replace the small text file at ``path``."""
    system, file = _hadoop(spark, path)
    out = system.create(file, True)
    out.write(bytearray(text.encode()))
    out.close()


def read_note(spark: SparkSession, path: str) -> str | None:
    system, file = _hadoop(spark, path)
    if not system.exists(file):
        return None
    stream = system.open(file)
    text = bytes(stream.readAllBytes()).decode()
    stream.close()
    return text


@contextmanager
def resumable_run(spark: SparkSession, folder: str, path: str) -> Iterator[str]:
    """The name of the run that builds ``path`` from the export in ``folder``.

    A run that stopped half-way goes on if the export still has the same files.  After a finished
    run, or with other files, a new one starts.  Runs are recorded in ``<path>_runs``.
    """
    record, state = f"{path.rstrip('/')}_runs", source_state(spark, folder)
    schema = "run string, state string, finished boolean, at timestamp"

    def note(run: str, finished: bool) -> None:
        append_table(spark.createDataFrame([(run, state, finished, dt.datetime.now(dt.timezone.utc))], schema), record)

    runs = read_table_or_none(spark, record)
    last = None if runs is None else runs.orderBy(F.desc("at")).first()
    if last is not None and not last["finished"] and last["state"] == state:
        run = last["run"]
    else:
        run = uuid.uuid4().hex[:12]
        note(run, False)
    yield run
    note(run, True)


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the checkpoint directory (survives executor loss)."""
    work_root(df.sparkSession)
    return df.checkpoint(eager=True)


def staged(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to a new shared folder and read it back.

    Later steps then start from the written files: they survive the loss of any
    executor, and the steps before are not computed again.
    """
    path = new_run_folder(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def overwrite_table(df: DataFrame, path: str, partition_by: Iterable[str] = ()) -> None:
    """Replace the whole table at ``path`` with ``df``."""
    w = df.write.mode("overwrite")
    cols = list(partition_by)
    if cols:
        w = w.partitionBy(*cols)
    w.parquet(path)


def append_table(df: DataFrame, path: str) -> None:
    df.write.mode("append").parquet(path)


def table_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def read_table_or_none(spark: SparkSession, path: str) -> DataFrame | None:
    return spark.read.parquet(path) if table_exists(spark, path) else None


def days_in_table(spark: SparkSession, path: str, column: str = "sale_date") -> set[dt.date]:
    """The days that the table at ``path`` has partitions for; one entry per calendar day."""
    jvm = spark.sparkContext._jvm
    root = jvm.org.apache.hadoop.fs.Path(path)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    names = [s.getPath().getName() for s in fs.listStatus(root) if s.isDirectory()] if fs.exists(root) else []
    days = [name.removeprefix(f"{column}=") for name in names if name.startswith(f"{column}=")]
    return {dt.date.fromisoformat(day) for day in days if day[:1].isdigit()}


def restate_days(
    df: DataFrame,
    path: str,
    days: Iterable[dt.date],
    column: str = "sale_date",
) -> None:
    """Make the day-partitioned table at ``path`` hold exactly ``df`` on ``days``.

    ``df`` must only hold rows dated in ``days``.  Days outside ``days`` are
    left untouched.  Days that had rows and receive none are overwritten with
    an empty partition after the new rows are in place; running it twice gives
    the same table.  Rows are computed once, and a large day is split over
    several tasks.
    """
    wanted = set(days)
    if wanted:
        # Computed once, for both the write and the list of its days.
        replace_days(cut_lineage(df), path, wanted, column)


def replace_days(
    df: DataFrame, path: str, days: Iterable[dt.date], column: str = "sale_date", rows: dict[dt.date, int] | None = None
) -> None:
    """``restate_days`` for rows that are cheap to read twice, such as those of a written table.

    ``rows`` has the number of rows of each day that has any; where not given, they are counted.
    """
    spark = df.sparkSession
    if rows is None:
        rows = {r[column]: r["count"] for r in df.groupBy(column).count().collect()}  # one row per calendar day
    # Days are spread over all tasks, and large ones over several.
    pieces = -(-max(rows.values(), default=1) // FILE_ROWS)
    tasks = max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-sum(rows.values()) // FILE_ROWS))
    piece = F.pmod(F.xxhash64(*df.columns), F.lit(pieces)) if pieces > 1 else F.lit(0)
    emptied = (days_in_table(spark, path, column) & set(days)) - set(rows)
    (
        df.repartition(tasks, column, piece)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(column)
        .parquet(path)
    )
    for day in sorted(emptied):
        df.drop(column).limit(0).write.mode("overwrite").parquet(f"{path}/{column}={day}")


def day_range(start: dt.date, end: dt.date) -> list[dt.date]:
    return [start + dt.timedelta(days=i) for i in range((end - start).days + 1)]


@contextmanager
def partitions_for(*tables: DataFrame) -> Iterator[None]:
    """Within it, shuffles have a partition for each ``PARTITION_BYTES`` of the files of ``tables``, and no fewer than before.

    A fixed number would let the rows of one task, and the memory it needs, grow with the input.
    """
    spark, setting = tables[0].sparkSession, "spark.sql.shuffle.partitions"
    jvm, size = spark.sparkContext._jvm, 0
    for file in {file for table in tables for file in table.inputFiles()}:
        system, path = _hadoop(spark, jvm.org.apache.hadoop.fs.Path(jvm.java.net.URI(file)).toString())
        size += system.getFileStatus(path).getLen()
    before = spark.conf.get(setting)
    spark.conf.set(setting, str(max(int(before), -(-size // PARTITION_BYTES))))
    try:
        yield
    finally:
        spark.conf.set(setting, before)


@contextmanager
def listing_on_driver(spark: SparkSession, folders: int = 10_000) -> Iterator[None]:
    """List the folders of a table without a Spark job, which takes longer for a few thousand days."""
    setting = "spark.sql.sources.parallelPartitionDiscovery.threshold"
    before = spark.conf.get(setting)
    spark.conf.set(setting, str(folders))
    try:
        yield
    finally:
        spark.conf.set(setting, before)


def read_partitioned(spark: SparkSession, path: str, column: str = "sale_date") -> DataFrame:
    """Read a day-partitioned table with its date column typed as a date."""
    df = spark.read.option("basePath", path).parquet(path)
    return df.withColumn(column, F.col(column).cast("date"))
