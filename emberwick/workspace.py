"""Storage for intermediate tables and reports, and helpers for moving small results to and from the driver."""

import logging
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

log = logging.getLogger(__name__)

_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def get_workspace_root(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``, which every executor can reach.

    Only a local session may leave it unset, and then gets a temporary folder.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="emberwick-"))
    return sc.getCheckpointDir()


def new_workspace_path(spark: SparkSession, prefix: str) -> str:
    """Generate a unique path in the shared workspace."""
    return f"{get_workspace_root(spark)}/{prefix}-{uuid.uuid4().hex}"


def _file_system(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths that match a glob pattern on any file system Spark can read."""
    file_system, hadoop_path = _file_system(spark, pattern)
    return sorted(
        status.getPath().toString()
        for status in file_system.globStatus(hadoop_path) or []
    )


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` fully qualified with the scheme and host that Spark would use for it."""
    file_system, hadoop_path = _file_system(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def create_scratch_dir(spark: SparkSession) -> str:
    """Create an empty directory in the shared workspace that is deleted when the application exits."""
    path = new_workspace_path(spark, "scratch")
    file_system, hadoop_path = _file_system(spark, path)
    file_system.mkdirs(hadoop_path)
    file_system.deleteOnExit(hadoop_path)
    return path


@contextmanager
def temporary_folder(spark: SparkSession) -> Iterator[str]:
    """Yield a directory from :func:`create_scratch_dir` and delete it when the context exits."""
    path = create_scratch_dir(spark)
    try:
        yield path
    finally:
        file_system, hadoop_path = _file_system(spark, path)
        file_system.delete(hadoop_path, True)


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Temporarily make Spark delete shuffle files when a query ends, instead of waiting for garbage collection."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_KEY)
    spark.conf.set(_SHUFFLE_CLEANUP_KEY, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_KEY, previous_value)


def _write_scratch(
    df: DataFrame, partition_by: Sequence[str] = ()
) -> tuple[str, DataFrame]:
    spark = df.sparkSession
    path = new_workspace_path(spark, "scratch")
    df.write.partitionBy(*partition_by).parquet(path)
    file_system, hadoop_path = _file_system(spark, path)
    file_system.deleteOnExit(hadoop_path)
    return path, spark.read.schema(df.schema).parquet(path)


def store(df: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
    """Materialize ``df`` as a scratch table in the shared workspace and return the table.

    This truncates the lineage in a way that survives executor loss. It also gives the planner the
    actual size, so a join broadcasts the table only if it is small and otherwise shuffles it, with
    adaptive query execution splitting skewed partitions. The table is deleted when the application exits.
    """
    return _write_scratch(df, partition_by)[1]


class RollingTable:
    """A scratch table that is rewritten repeatedly during iterative training. Only the latest version is retained."""

    def __init__(self):
        self._own_folder: str | None = None

    def store(self, df: DataFrame) -> DataFrame:
        """Materialize ``df`` like :func:`store`, then delete the previous version written by this instance."""
        path, table = _write_scratch(df)
        self.clear(df.sparkSession)
        self._own_folder = path
        return table

    def clear(self, spark: SparkSession) -> None:
        """Delete the latest version written by this instance, if any."""
        if self._own_folder:
            file_system, hadoop_path = _file_system(spark, self._own_folder)
            file_system.delete(hadoop_path, True)
        self._own_folder = None


def run_in_parallel[Item, Result](
    spark: SparkSession, func: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run the Spark jobs of ``func(item)`` concurrently for all items, and return the results in input order."""
    with ThreadPoolExecutor(max_workers=8) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), item) for item in items
        ]
        return [future.result() for future in futures]


def write_output_tables(out_dir: str | None, **tables: DataFrame) -> None:
    """Write each table as Parquet to ``out_dir/<name>``. Existing tables are never overwritten."""
    spark = next(iter(tables.values())).sparkSession
    target_dir = out_dir or new_workspace_path(spark, "reports")
    run_in_parallel(
        spark, lambda name: tables[name].write.parquet(f"{target_dir}/{name}"), tables
    )
    log.info("wrote %s to %s", ", ".join(tables), target_dir)


def collect_if_small(df: DataFrame, limit: int) -> list[Row] | None:
    """Collect ``df`` if it has at most ``limit`` rows, otherwise return None."""
    rows = df.take(limit + 1)
    return rows if len(rows) <= limit else None


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from a few rows computed on the driver, such as coefficients or a loss history."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )
