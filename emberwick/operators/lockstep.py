"""Synchronous communication between the tasks of a single barrier stage.

An iterative fit with hundreds of short passes spends most of its time launching Spark jobs. Running it in one barrier
stage needs only one job. Spark's ``allGather`` sleeps for a second on every call, so tasks exchange small values
through files in the shared directory instead.
"""

import os
import pickle
import time
from collections.abc import Callable, Iterable, Iterator
from pathlib import Path
from urllib.parse import urlsplit

import pyarrow as pa
from pyspark import BarrierTaskContext
from pyspark.sql import DataFrame, SparkSession

from emberwick.functions.arrays import serialize_arrays
from emberwick.workspace import qualify_path, create_scratch_dir, get_workspace_root

# Every task reads every other task's messages, so I/O grows quadratically with the number of tasks.
MAX_TASKS = 32

_SHORTEST_PAUSE = 5e-5
_LONGEST_PAUSE = 5e-3
_PATIENCE_SECONDS = 300


def available_tasks(spark: SparkSession) -> int:
    """Return the number of barrier tasks that can run concurrently, capped at ``MAX_TASKS``.

    Returns 0 if dynamic allocation is enabled or the shared directory is not mounted locally: on a remote file system
    or an object store, exchanging a file is as slow as launching a job.
    """
    sc = spark.sparkContext
    dynamic_allocation = (
        sc.getConf().get("spark.dynamicAllocation.enabled", "false").lower() == "true"
    )
    if (
        dynamic_allocation
        or urlsplit(qualify_path(spark, get_workspace_root(spark))).scheme != "file"
    ):
        return 0
    jvm_sc = sc._jsc.sc()
    return min(
        jvm_sc.maxNumConcurrentTasks(
            jvm_sc.resourceProfileManager().defaultResourceProfile()
        ),
        MAX_TASKS,
    )


class BarrierCommunicator:
    """File-based collective operations for one task of a barrier stage."""

    def __init__(self, shared_dir: str, rank: int, size: int):
        self._folder = Path(shared_dir)
        self._rank = rank
        self._size = size
        self._step = 0

    def _letter(self, step: int, rank: int) -> Path:
        return self._folder / f"{step}-{rank}"

    def _await(self, paths: list[Path]) -> None:
        start_time = time.monotonic()
        filenames = {path.name for path in paths}
        # Unlike checking for a single file, listing the directory invalidates a network mount's cache.
        while not filenames.issubset(os.listdir(self._folder)):
            if (elapsed := time.monotonic() - start_time) > _PATIENCE_SECONDS:
                raise TimeoutError(f"a task has not reached step {self._step}")
            time.sleep(min(max(_SHORTEST_PAUSE, elapsed / 16), _LONGEST_PAUSE))

    def _post(self, value) -> None:
        path = self._letter(self._step, self._rank)
        tmp_path = path.with_suffix(".draft")
        tmp_path.write_bytes(serialize_arrays(value))
        tmp_path.rename(path)

    def _read(self, ranks: Iterable[int]) -> list:
        paths = [self._letter(self._step, rank) for rank in ranks]
        self._await(paths)
        return [pickle.loads(path.read_bytes()) for path in paths]

    def _advance(self) -> None:
        if self._step:
            # Safe to delete: every task has written its message for this step, so it has finished the previous one.
            self._letter(self._step - 1, self._rank).unlink()
        self._step += 1

    def exchange[Value](self, value: Value) -> list[Value]:
        """All-gather: publish a value, block until every task has done so, and return all values in rank order."""
        self._post(value)
        values = self._read(range(self._size))
        self._advance()
        return values

    def relay[Value](
        self, initial: Value, update_fn: Callable[[Value], Value]
    ) -> Value:
        """Apply each task's ``update_fn`` to an accumulator in rank order and return the final value on every task.

        Each task reads at most two values regardless of the number of tasks, so this is suitable for large values.
        """
        self._post(
            update_fn(self._read([self._rank - 1])[0] if self._rank else initial)
        )
        (value,) = self._read([self._size - 1])
        self._advance()
        return value


def run_barrier_stage[Result](
    df: DataFrame,
    id_col: str,
    num_tasks: int,
    func: Callable[[Iterator[pa.RecordBatch], BarrierCommunicator], Result],
) -> Result:
    """Repartition by the integer column ``id_col``, run ``func`` on ``num_tasks`` tasks and return rank 0's result.

    All tasks run concurrently and must call :meth:`BarrierCommunicator.exchange` the same number of times.
    """
    spark = df.sparkSession
    shared_dir = qualify_path(spark, create_scratch_dir(spark)).removeprefix("file:")

    def run_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rank = BarrierTaskContext.get().partitionId()
        result = func(batches, BarrierCommunicator(shared_dir, rank, num_tasks))
        if rank == 0:
            yield pa.record_batch({"result": [serialize_arrays(result)]})

    (row,) = (
        df.repartitionById(num_tasks, id_col)
        .mapInArrow(run_task, "result binary", barrier=True)
        .collect()
    )
    return pickle.loads(row.result)
