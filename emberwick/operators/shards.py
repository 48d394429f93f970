"""Training data cached on the executors as NumPy arrays, for iterative model fitting."""

import logging
import math
import pickle
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import reduce
from typing import Protocol

import numpy as np
import pyarrow as pa
from py4j.protocol import Py4JJavaError
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emberwick.functions.arrays import serialize_arrays, to_numpy, unpack
from emberwick.functions.columns import constant, keyed_hash, named
from emberwick.operators.lockstep import (
    BarrierCommunicator,
    available_tasks,
    run_barrier_stage,
)
from emberwick.workspace import RollingTable, store

log = logging.getLogger(__name__)

Shard = dict[str, np.ndarray]
Sums = tuple[np.ndarray, ...]

SHARD_BYTES = 64 * 2**20

_PACKED = "shard int, arrays binary"
_SHUFFLE_SEED = 7919
# Partial sums reduced by one task or the driver: the maximum if they fit in SHARD_BYTES, otherwise the minimum.
_MIN_FAN_IN, _MAX_FAN_IN = 8, 1024
# Above this many bytes, partial sums are reduced on an executor so that the driver collects only their total.
_COLLECTED_BYTES = 2**19
# Checkpoint after this many updates. Until then, updates are only cached and are replayed to recover a lost shard.
_MAX_PENDING = 10
# A barrier task can hold the first number of shards at any size, or more if their total size fits in the second number of full shards.
_FEW_SHARDS_PER_TASK, _FULL_SHARDS_PER_TASK = 4, 8


class ShardExecutor(Protocol):
    """Interface that fitting algorithms use to aggregate and update sharded training data."""

    def total(self, compute_partial: Callable[[int, Shard], Sums]) -> Sums:
        """Return the element-wise sum of ``compute_partial(shard_id, shard)`` over all shards."""

    def update(self, transform: Callable[[Shard], Shard]) -> None:
        """Add or replace arrays in each shard with those returned by ``transform``."""


def shard_count(rows: int, row_bytes: float) -> int:
    """Choose the number of shards from the data size alone, so a fit is reproducible on any cluster.

    Shard count and shard size grow at the same rate until a shard reaches ``SHARD_BYTES``.
    """
    balanced_count = 2 ** int(math.log(max(rows / 256, 1), 4))
    return max(balanced_count, math.ceil(rows * row_bytes / SHARD_BYTES))


def _pack_shard(number: int, arrays) -> pa.RecordBatch:
    return pa.record_batch(
        {"shard": pa.array([number], pa.int32()), "arrays": [serialize_arrays(arrays)]}
    )


def _unpack_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, Shard]]:
    for batch in batches:
        yield from zip(
            batch["shard"].to_pylist(), map(unpack, batch["arrays"]), strict=True
        )


def _table_to_shard(table: pa.Table) -> Shard:
    return {name: to_numpy(table[name]) for name in table.column_names}


def _apply_transforms(
    shard: Shard, transforms: Iterable[Callable[[Shard], Shard]]
) -> Shard:
    return reduce(
        lambda arrays, transform: arrays | transform(arrays), transforms, shard
    )


def _add_sums(total: Sums, part: Sums) -> Sums:
    return tuple(a + b for a, b in zip(total, part, strict=True))


def _sum_partials(partials: Iterable[tuple[int, Sums]]) -> Sums:
    """Sum in shard order, so that floating-point results do not depend on task completion order."""
    return reduce(
        _add_sums, [sums for _, sums in sorted(partials, key=lambda pair: pair[0])]
    )


def _size(sums: Sums) -> int:
    return sum(np.asarray(array).nbytes for array in sums)


def _choose_fan_in(last_partial_bytes: int | None, count: int) -> int:
    """Choose the reduction fan-in based on the size of the previous pass's sums."""
    fits_in_memory = (
        last_partial_bytes is not None
        and min(count, _MAX_FAN_IN) * last_partial_bytes < SHARD_BYTES
    )
    return _MAX_FAN_IN if fits_in_memory else _MIN_FAN_IN


def _reduction_order(count: int) -> dict[int, int]:
    """Map each shard ID to the number of subtrees it completes, in the reduction order of the minimum fan-in tree."""
    paths = [(shard_id,) for shard_id in range(count)]
    while count > _MIN_FAN_IN:
        count = math.ceil(count / _MIN_FAN_IN)
        paths = sorted((path[0] % count, *path) for path in paths)
    last_shard_by_subtree = {
        path[:depth]: path[-1] for path in paths for depth in range(1, len(path))
    }
    completed_subtrees = Counter(last_shard_by_subtree.values())
    return {path[-1]: completed_subtrees[path[-1]] for path in paths}


def _assign_shards_to_tasks(count: int, num_cores: int) -> list[int]:
    """Return each shard's task ID, assigning one task per leaf-level group of the minimum fan-in reduction tree.

    Groups that would leave over a quarter of the cores idle in the final task wave get one task per shard instead.
    """
    num_groups = math.ceil(count / _MIN_FAN_IN)
    shard_ids = np.arange(count)
    max_unsplit_groups = (num_groups + num_cores // 4) // num_cores * num_cores
    return np.unique(
        np.where(
            shard_ids % num_groups < max_unsplit_groups,
            shard_ids % num_groups,
            shard_ids,
        ),
        return_inverse=True,
    )[1].tolist()


def _sum_task_partials(partials: Iterable[tuple[int, Sums]]) -> list[tuple[int, Sums]]:
    """Combine a task's partial sums, keyed by its lowest shard ID to keep their position in the reduction tree."""
    local_partials = dict(partials)
    return (
        [(min(local_partials), _sum_partials(local_partials.items()))]
        if local_partials
        else []
    )


class _InMemoryShards:
    """The shards held in memory by one barrier task: a contiguous slice of :func:`_reduction_order`.

    Every task gets totals that are bitwise identical to those of :meth:`Shards.total`. Large partial sums stay local;
    only one running sum per tree level is passed to the next task.
    """

    def __init__(
        self,
        batches: Iterator[pa.RecordBatch],
        communicator: BarrierCommunicator,
        order: dict[int, int],
    ):
        self._peers = communicator
        self._shards = dict(_unpack_shards(batches))
        self._order = order
        self._last_size: int | None = None

    def total(self, compute_partial: Callable[[int, Shard], Sums]) -> Sums:
        local_partials = [
            (shard_id, compute_partial(shard_id, self._shards[shard_id]))
            for shard_id in self._order
            if shard_id in self._shards
        ]

        def accumulate(sums_by_level: dict[int, Sums]) -> dict[int, Sums]:
            for shard_id, partial in local_partials:
                for level in range(self._order[shard_id] + 1):
                    partial = (
                        _add_sums(sums_by_level.pop(level), partial)
                        if level in sums_by_level
                        else partial
                    )
                sums_by_level[self._order[shard_id]] = partial
            return sums_by_level

        if len(self._order) <= _choose_fan_in(self._last_size, len(self._order)):
            sums = _sum_partials(
                partial
                for task_partials in self._peers.exchange(local_partials)
                for partial in task_partials
            )
        else:
            (sums,) = self._peers.relay({}, accumulate).values()
        self._last_size = _size(sums)
        return sums

    def update(self, transform: Callable[[Shard], Shard]) -> None:
        self._shards = {
            shard_id: _apply_transforms(shard, [transform])
            for shard_id, shard in self._shards.items()
        }


class Shards:
    """A materialized, cached table with one row per shard, each holding a random subset of the input as arrays.

    Rows are partitioned and sorted by a hash of ``key``, so the shards do not depend on the input's partitioning.
    After an executor failure, lost shards are reloaded from shared storage. Each shard holds one array per
    column, or the output of ``prepare`` for those columns. Use as a context manager to release
    the cache and delete the table on exit.

    A fit makes hundreds of passes, each with a different closure. They run on the table's RDD because planning
    a new query for each would take longer than the pass itself.
    """

    def __init__(
        self,
        df: DataFrame,
        key: Sequence[str],
        columns: Sequence[str],
        count: int,
        prepare: Callable[[pa.Table], Shard] = _table_to_shard,
    ):
        def pack_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            if batch_list := list(batches):
                table = pa.Table.from_batches(batch_list)
                yield _pack_shard(
                    table["_shard"][0].as_py(), prepare(table.select(columns))
                )

        key_hash = keyed_hash(_SHUFFLE_SEED, *map(named, key))
        self.count = count
        self._pending: list[Callable[[Shard], Shard]] = []
        self._superseded: list[RDD] = []
        self._written = RollingTable()
        packed_df = (
            df.select(
                *map(named, columns),
                key_hash.alias("_draw"),
                F.pmod(key_hash, count).cast("int").alias("_shard"),
            )
            .repartitionById(count, "_shard")
            .sortWithinPartitions("_draw")
            .mapInArrow(pack_partition, _PACKED)
        )
        self._last_size: int | None = None
        self._hold(packed_df)

    def _hold(self, packed_df: DataFrame) -> None:
        self._table = self._written.store(packed_df)
        shards_rdd = self._table.rdd.map(
            lambda row: (row.shard, pickle.loads(row.arrays))
        )
        self._cached = shards_rdd.persist(StorageLevel.MEMORY_AND_DISK)

    def _release(self, *extra_rdds: RDD) -> None:
        for rdd in (*self._superseded, *extra_rdds):
            rdd.unpersist()
        self._superseded = []

    def close(self) -> None:
        """Unpersist the cached RDDs and delete the materialized table."""
        self._release(self._cached)
        self._written.clear(self._table.sparkSession)

    def __enter__(self) -> "Shards":
        return self

    def __exit__(self, *_) -> None:
        self.close()

    def flat_map(
        self, func: Callable[[int, Shard], Iterable[pa.RecordBatch]], schema: str
    ) -> DataFrame:
        """Apply ``func(shard_id, shard)`` to every shard and return the resulting rows as a DataFrame."""
        pending_transforms = tuple(self._pending)

        def map_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for shard_id, shard in _unpack_shards(batches):
                yield from func(shard_id, _apply_transforms(shard, pending_transforms))

        return self._table.mapInArrow(map_partition, schema)

    def _bundle(self) -> None:
        task_by_shard = _assign_shards_to_tasks(
            self.count, self._cached.context.defaultParallelism
        )
        if (num_tasks := max(task_by_shard) + 1) < self.count:
            self._superseded.append(self._cached)
            self._cached = self._cached.partitionBy(
                num_tasks, task_by_shard.__getitem__
            ).persist(StorageLevel.MEMORY_AND_DISK)

    def total(self, compute_partial: Callable[[int, Shard], Sums]) -> Sums:
        """Return the element-wise sum of ``compute_partial(shard_id, shard)`` over all shards, using a tree reduction.

        After a pass produces large sums, shards are repartitioned by :func:`_assign_shards_to_tasks` for map-side combining.
        """
        num_partials, fan_in = self.count, _choose_fan_in(self._last_size, self.count)
        has_large_partials = self._last_size is not None and fan_in == _MIN_FAN_IN
        if has_large_partials and not self._cached.partitioner:
            self._bundle()
        partials = self._cached.map(lambda pair: (pair[0], compute_partial(*pair)))
        if has_large_partials and self._cached.partitioner:
            partials = partials.mapPartitions(_sum_task_partials)
        while (
            num_partials > fan_in
            or (num_partials - 1) * (self._last_size or 0) > _COLLECTED_BYTES
        ):
            num_partials = math.ceil(num_partials / fan_in)
            partials = partials.groupBy(
                lambda part, num_groups=num_partials: part[0] % num_groups, num_partials
            ).mapValues(_sum_partials)
        sums = _sum_partials(partials.collect())
        self._release()
        self._last_size = _size(sums)
        return sums

    def update(self, transform: Callable[[Shard], Shard]) -> None:
        """Add or replace arrays in each shard with those returned by ``transform``."""
        self._pending.append(transform)
        if len(self._pending) == _MAX_PENDING:
            self._release(self._cached)
            self._hold(
                self.flat_map(
                    lambda number, shard: [_pack_shard(number, shard)], _PACKED
                )
            )
            self._pending = []
        else:
            self._superseded.append(self._cached)
            updated_rdd = self._cached.mapValues(
                lambda shard: _apply_transforms(shard, [transform])
            )
            self._cached = updated_rdd.persist(StorageLevel.MEMORY_AND_DISK)

    def _fit_in(self, num_tasks: int) -> bool:
        if not num_tasks or self.count > _MAX_FAN_IN:
            return False
        if self.count <= num_tasks * _FEW_SHARDS_PER_TASK:
            return True
        total_bytes = self._table.agg(F.sum(F.octet_length("arrays"))).first()[0] or 0
        return total_bytes <= num_tasks * _FULL_SHARDS_PER_TASK * SHARD_BYTES

    def run[Result](self, fit: Callable[[ShardExecutor], Result]) -> Result:
        """Run ``fit`` on these shards, which must not have been updated. ``fit`` should return plain data.

        If all shards fit in concurrently running tasks, each task runs ``fit`` on its local shards in a single barrier
        stage and exchanges sums with the others. Otherwise, or if that stage loses an executor, ``fit`` runs on the
        driver with one Spark job per pass. Both modes give the same result.
        """
        num_tasks = min(available_tasks(self._table.sparkSession), self.count)
        if self._fit_in(num_tasks):
            order = _reduction_order(self.count)
            task_by_shard = constant(
                (np.argsort(list(order)) * num_tasks // self.count).tolist(),
                "array<int>",
            )
            assigned_df = self._table.withColumn("task", task_by_shard[F.col("shard")])
            try:
                return run_barrier_stage(
                    assigned_df,
                    "task",
                    num_tasks,
                    lambda *task_args: fit(_InMemoryShards(*task_args, order)),
                )
            except Py4JJavaError as error:
                if "barrier" not in str(error.java_exception.getMessage()).lower():
                    raise
                log.warning(
                    "the barrier stage failed; fitting again with a job per pass"
                )
        return fit(self)


class Tally:
    """A small, bounded table of counts collected to the driver, with the same fitting interface as :class:`Shards`.

    When a model has few distinct inputs, their counts are sufficient statistics for fitting it.
    Spark aggregates them once, and later iterations need no further passes over the data.
    """

    MAX_ROWS = 2**16

    def __init__(self, counts_df: DataFrame, key: str):
        table = counts_df.orderBy(key).limit(self.MAX_ROWS + 1).toArrow()
        if table.num_rows > self.MAX_ROWS:
            raise ValueError(f"a tally holds at most {self.MAX_ROWS} rows")
        self._shard = _table_to_shard(table)

    def __enter__(self) -> "Tally":
        return self

    def __exit__(self, *_) -> None:
        self._shard = {}

    def total(self, compute_partial: Callable[[int, Shard], Sums]) -> Sums:
        """Apply ``compute_partial`` to the counts as a single shard."""
        return compute_partial(0, self._shard)

    def update(self, transform: Callable[[Shard], Shard]) -> None:
        """Add or replace arrays with those returned by ``transform``."""
        self._shard |= transform(self._shard)


def open_counts(
    counts_df: DataFrame, key: str, max_rows: int, row_bytes: int
) -> Shards | Tally:
    """Load grouped counts as a :class:`Tally` if the upper bound ``max_rows`` is small enough, else as :class:`Shards`."""
    if max_rows <= Tally.MAX_ROWS:
        return Tally(counts_df, key)
    counts_df = store(counts_df)
    return Shards(
        counts_df, [key], counts_df.columns, shard_count(counts_df.count(), row_bytes)
    )
