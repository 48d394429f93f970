"""Logistic regression on raw term counts: summed log loss plus half the squared L2 norm, intercept unpenalised.

Frequent terms are so strongly correlated that plain L-BFGS, as in MLlib, needs about a thousand passes
over the texts to converge. Here each pass also accumulates the Hessian block of the most frequent terms, and
L-BFGS uses its inverse as a preconditioner. That converges in about twenty passes.

Every training term has its own weight. Weights for a bounded number of common terms are sent to every task. The rest
stay in a distributed table and are joined to the texts; L-BFGS only needs their dot products (Chen, Wang and Zhou,
2014). The common/rare cutoff affects the cost of a pass, but not the result. If there are no rare terms, all passes
run in a single barrier stage when the cluster supports it.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emberwick.functions.arrays import serialize_arrays, lookup_indices, sigmoid, unpack
from emberwick.functions.columns import named
from emberwick.functions.text import run_length_encode, hash_terms, terms
from emberwick.operators.shards import ShardExecutor, Shard, Shards, Sums, shard_count
from emberwick.workspace import RollingTable, create_small_df, store

COMMON_TERMS = 2**20
MAX_PASSES = 300

_DENSE_WEIGHTS = 512
_ROWS_PER_BLOCK = 2048
_TERMS_PER_PARTITION = 2**16
_LBFGS_HISTORY_SIZE = 20
# Stop when the expected decrease in summed loss is below the absolute tolerance or within the loss's rounding error.
_TOLERANCE, _RELATIVE_TOLERANCE = 1e-6, 1e-13


@dataclass(frozen=True)
class TermRegression:
    """A fitted model, held as a materialised table of ``term`` and ``weight``. The intercept has a null term."""

    table: DataFrame

    def transform(self, df: DataFrame, text_col: str) -> DataFrame:
        """Add the ``probability`` of class 1. Out-of-vocabulary terms are ignored and null text is treated as empty."""
        intercept = self.table.filter(F.col("term").isNull()).first().weight
        keyed_df = df.withColumn("_text", F.md5(F.coalesce(named(text_col), F.lit(""))))
        distinct_df = keyed_df.select("_text", named(text_col)).distinct()
        sorted_terms_df = distinct_df.select(
            "_text", F.sort_array(terms(named(text_col))).alias("terms")
        )
        counts_df = sorted_terms_df.select(
            "_text", F.inline(run_length_encode(F.col("terms")))
        )
        # Sum as decimals so that the result does not depend on row order.
        term_score = (F.col("weight") * F.col("occurrences")).cast("decimal(28,15)")
        sums_df = (
            counts_df.join(self.table, "term")
            .groupBy("_text")
            .agg(F.sum(term_score).cast("double").alias("_sum"))
        )
        probability = 1 / (1 + F.exp(-intercept - F.coalesce("_sum", F.lit(0.0))))
        return (
            keyed_df.join(store(sums_df), "_text", "left")
            .withColumn("probability", probability)
            .drop("_text", "_sum")
        )

    def save(self, path: str) -> None:
        """Save the vocabulary and weights as a Parquet table in a new directory."""
        self.table.write.parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "TermRegression":
        """Load a model written by :meth:`save`."""
        return cls(spark.read.parquet(path))


@dataclass(frozen=True)
class _Weights:
    """L-BFGS state for a subset of the weights: values, gradient, Hessian diagonal and dense block, and history.

    ``moves`` and ``changes`` hold the recent weight differences (s) and gradient differences (y). A step is
    represented by ``coeffs``: one coefficient for each s vector, each y vector, and the current gradient.
    """

    values: np.ndarray
    gradient: np.ndarray
    diagonal: np.ndarray
    block: np.ndarray
    moves: np.ndarray
    changes: np.ndarray

    @classmethod
    def zero(cls, size: int) -> "_Weights":
        return cls(
            np.zeros(size),
            np.zeros(size),
            np.ones(size),
            np.eye(0),
            np.zeros((0, size)),
            np.zeros((0, size)),
        )

    def _solved(self, vectors: np.ndarray) -> np.ndarray:
        dense, rest = np.split(vectors, [len(self.block)], axis=-1)
        return np.hstack(
            [
                np.linalg.solve(self.block, dense.T).T,
                rest / self.diagonal[len(self.block) :],
            ]
        )

    def products(self) -> np.ndarray:
        """Return this subset's contribution to the dot products that determine the next step."""
        gradient_basis = np.vstack([self.changes, self.gradient])
        return np.vstack(
            [
                self.moves @ gradient_basis.T,
                self._solved(gradient_basis) @ gradient_basis.T,
            ]
        )

    def after(self, coeffs: np.ndarray) -> np.ndarray:
        """Return the weight values after a step."""
        s_coeffs, y_coeffs = np.split(coeffs[:-1], 2)
        return (
            self.values
            + s_coeffs @ self.moves
            + self._solved(y_coeffs @ self.changes + coeffs[-1] * self.gradient)
        )

    def advanced(
        self, coeffs: np.ndarray, penalty, gradient, diagonal, block: np.ndarray
    ) -> "_Weights":
        """Return the state after a step, given the unpenalised derivatives at the new weights."""
        values = self.after(coeffs)
        gradient = gradient + penalty * values
        # The block is summed in single precision; a small diagonal jitter keeps it positive definite.
        block = block + np.diag((penalty + 1e-6 * diagonal + 1e-12)[: len(block)])
        history_window = slice(-_LBFGS_HISTORY_SIZE, None) if coeffs.any() else slice(0)
        s_history = np.vstack([self.moves, values - self.values])[history_window]
        y_history = np.vstack([self.changes, gradient - self.gradient])[history_window]
        return _Weights(
            values, gradient, diagonal + penalty, block, s_history, y_history
        )


def _lbfgs_direction(products: np.ndarray) -> tuple[np.ndarray, float]:
    """Run the L-BFGS two-loop recursion on dot products and return the step coefficients and expected loss decrease."""
    history_size = len(products) // 2
    s_coeffs = np.zeros(history_size)
    gradient_coeffs = np.append(np.zeros(history_size), -1.0)
    for i in reversed(range(history_size)):
        gradient_coeffs[i] = -products[i] @ gradient_coeffs / products[i, i]
    alphas = -gradient_coeffs
    if history_size:
        gradient_coeffs *= (
            products[history_size - 1, history_size - 1] / products[-2, -2]
        )
    for i in range(history_size):
        s_coeffs[i] = (
            alphas[i]
            - np.append(s_coeffs, gradient_coeffs) @ products[:, i] / products[i, i]
        )
    coeffs = np.append(s_coeffs, gradient_coeffs)
    return coeffs, -coeffs @ products[:, -1]


def _build_sparse_counts(common: np.ndarray, texts: pa.Table) -> Shard:
    """Build a COO count matrix sorted by ``row`` and ``slot``. Slot 0 is the intercept; the common terms follow."""
    hashes = texts["terms"].combine_chunks()
    width = 1 + len(common)
    row = hashes.value_parent_indices().to_numpy()
    slot = 1 + lookup_indices(common, hashes.flatten().to_numpy())
    intercept_indices = np.arange(len(texts)) * width
    flat_indices, count = np.unique(
        np.append(intercept_indices, (row * width + slot)[slot > 0]), return_counts=True
    )
    row, slot = np.divmod(flat_indices, width)
    per_text = {name: texts[name].to_numpy() for name in ("key", "label", "offset")}
    return per_text | {
        "row": row.astype(np.int32),
        "slot": slot.astype(np.int32),
        "count": count.astype(np.float32),
    }


def _compute_log_odds(weights: np.ndarray, shard: Shard) -> np.ndarray:
    return shard["offset"] + np.bincount(
        shard["row"], shard["count"] * weights[shard["slot"]]
    )


def _compute_loss_sums(weights: np.ndarray, _: int, shard: Shard) -> Sums:
    row, slot, count, label = (
        shard[name] for name in ("row", "slot", "count", "label")
    )
    log_odds = _compute_log_odds(weights, shard)
    prob = sigmoid(log_odds)
    scaled_counts = count * np.sqrt(prob * (1 - prob))[row]

    num_dense = min(_DENSE_WEIGHTS, len(weights))
    hessian_block = np.zeros((num_dense, num_dense))
    dense_idx = np.flatnonzero(slot < num_dense)
    for idx in np.split(
        dense_idx,
        np.searchsorted(
            row[dense_idx], range(_ROWS_PER_BLOCK, len(label), _ROWS_PER_BLOCK)
        ),
    ):
        chunk = np.zeros((min(_ROWS_PER_BLOCK, len(label)), num_dense), np.float32)
        chunk[row[idx] % _ROWS_PER_BLOCK, slot[idx]] = scaled_counts[idx]
        hessian_block += chunk.T @ chunk
    return (
        (np.logaddexp(0, log_odds) - label * log_odds).sum(),
        np.bincount(slot, count * (prob - label)[row], len(weights)),
        np.bincount(slot, scaled_counts**2, len(weights)),
        hessian_block[np.triu_indices(num_dense)],
    )


def _symmetric_from_upper(upper: np.ndarray) -> np.ndarray:
    """Rebuild a symmetric matrix from its upper triangle in row-major order."""
    size = math.isqrt(2 * len(upper))
    matrix = np.empty((size, size))
    indices = np.triu_indices(size)
    matrix[indices] = matrix.T[indices] = upper
    return matrix


def _compute_text_gradients(
    weights: np.ndarray, _: int, shard: Shard
) -> Iterator[pa.RecordBatch]:
    prob = sigmoid(_compute_log_odds(weights, shard))
    yield pa.record_batch(
        {
            "key": shard["key"],
            "slope": prob - shard["label"],
            "curvature": prob * (1 - prob),
        }
    )


class _RareTermWeights:
    """Rare-term weights, kept on the executors in a partitioned table, and the counts of those terms per text."""

    def __init__(self, texts: DataFrame, vocab_df: DataFrame, num_partitions: int):
        rare_terms_df = vocab_df.select(F.col("hash").alias("term"))
        sorted_df = texts.select("key", F.sort_array("terms").alias("terms"))
        self._counts = store(
            sorted_df.select("key", F.inline(run_length_encode(F.col("terms")))).join(
                rare_terms_df, "term"
            )
        )
        self._part = F.pmod("term", F.lit(num_partitions)).alias("part")
        self._versions = RollingTable()
        self._table = create_small_df(
            texts.sparkSession, [], "part bigint, products array<double>, arrays binary"
        )
        self._trial = RollingTable()

    def weights_after(self, coeffs: np.ndarray) -> DataFrame:
        """Return each ``term`` hash with its ``weight`` after a step."""

        def apply_step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for hashes, *state in (
                unpack(blob) for batch in batches for blob in batch["arrays"]
            ):
                yield pa.record_batch(
                    {"term": hashes, "weight": _Weights(*state).after(coeffs)}
                )

        return self._trial.store(
            self._table.select("arrays").mapInArrow(
                apply_step, "term bigint, weight double"
            )
        )

    def offsets(self, weights: DataFrame) -> DataFrame:
        """Return the contribution of the given weights to each text's log odds."""
        joined_df = self._counts.join(weights, "term")
        return joined_df.groupBy("key").agg(
            F.sum(F.col("weight") * F.col("occurrences")).alias("offset")
        )

    def advance(self, coeffs: np.ndarray, gradients_df: DataFrame) -> np.ndarray:
        """Apply a step, given per-text derivatives at the new weights, and sum the dot products over all partitions."""

        def update_partition(
            key: tuple[pa.Scalar, ...], saved_state: pa.Table, sums: pa.Table
        ) -> pa.Table:
            sums = sums.sort_by("term")
            previous = (
                _Weights(*unpack(saved_state["arrays"][0])[1:])
                if len(saved_state)
                else _Weights.zero(len(sums))
            )
            state = previous.advanced(
                coeffs,
                1.0,
                sums["gradient"].to_numpy(),
                sums["diagonal"].to_numpy(),
                np.eye(0),
            )
            blob = serialize_arrays((sums["term"].to_numpy(), *vars(state).values()))
            return pa.table(
                {
                    "part": [key[0].as_py()],
                    "products": [state.products().ravel()],
                    "arrays": [blob],
                }
            )

        count = F.col("occurrences").cast("double")
        aggs = F.sum(count * F.col("slope")), F.sum(count * count * F.col("curvature"))
        sums_df = (
            self._counts.join(gradients_df, "key")
            .groupBy("term")
            .agg(*aggs)
            .toDF("term", "gradient", "diagonal")
        )
        cogrouped = self._table.groupBy("part").cogroup(
            sums_df.select("*", self._part).groupBy("part")
        )
        self._table = self._versions.store(
            cogrouped.applyInArrow(update_partition, self._table.schema)
        )
        products_df = (
            self._table.select(F.posexplode("products")).groupBy("pos").sum("col")
        )
        return np.array([total for _, total in sorted(products_df.collect())])


class _CommonTermFit:
    """L-BFGS optimiser over the sharded training texts, fitting the intercept and ``common`` term weights."""

    def __init__(self, shards: ShardExecutor, common: int):
        self.shards = shards
        self.weights = _Weights.zero(1 + common)
        self._penalty = np.append(0.0, np.ones(common))

    def _attempt(self, coeffs: np.ndarray) -> Sums:
        """Return the loss after a trial step and its derivatives with respect to the common weights."""
        values = self.weights.after(coeffs)
        loss, gradient, diagonal, upper = self.shards.total(
            partial(_compute_loss_sums, values)
        )
        return (
            loss + self._penalty @ values**2 / 2,
            gradient,
            diagonal,
            _symmetric_from_upper(upper),
        )

    def _accept(self, coeffs: np.ndarray, derivatives: list[np.ndarray]) -> np.ndarray:
        self.weights = self.weights.advanced(coeffs, self._penalty, *derivatives)
        return self.weights.products()

    def minimise(self, max_passes: int) -> np.ndarray:
        """Run L-BFGS with backtracking line search until convergence, and return the coefficients of a zero step."""
        loss, *derivatives = self._attempt(np.zeros(1))
        coeffs, expected_decrease = _lbfgs_direction(
            self._accept(np.zeros(1), derivatives)
        )
        for _ in range(max_passes):
            if expected_decrease < _TOLERANCE + _RELATIVE_TOLERANCE * loss:
                return np.zeros_like(coeffs)
            trial_loss, *derivatives = self._attempt(coeffs)
            if loss - trial_loss < 1e-4 * expected_decrease:
                coeffs = 0.3 * coeffs
                expected_decrease = 0.3 * expected_decrease
            else:
                loss, (coeffs, expected_decrease) = trial_loss, _lbfgs_direction(
                    self._accept(coeffs, derivatives)
                )
        raise RuntimeError(f"the weights did not settle in {max_passes} passes")


def _build_text_shards(common: np.ndarray, count: int, texts: DataFrame) -> Shards:
    return Shards(
        texts,
        ["key"],
        ["key", "terms", "label", "offset"],
        count,
        partial(_build_sparse_counts, common),
    )


class _FitWithRareTerms(_CommonTermFit):
    """An optimiser that applies the rare-term weights as a per-text offset, so each step rebuilds the shards."""

    def __init__(
        self,
        texts: DataFrame,
        shards: int,
        common: np.ndarray,
        rare_weights: _RareTermWeights,
    ):
        self._texts = texts
        self._rare = rare_weights
        self._open = partial(_build_text_shards, common, shards)
        super().__init__(
            self._open(texts.withColumn("offset", F.lit(0.0))), len(common)
        )

    def _attempt(self, coeffs: np.ndarray) -> Sums:
        squared_norm = 0.0
        if coeffs.any():
            weights = self._rare.weights_after(coeffs)
            squared_norm = weights.agg(F.sum(F.pow("weight", 2))).first()[0]
            self.shards.close()
            self.shards = self._open(
                self._texts.join(self._rare.offsets(weights), "key", "left").fillna(
                    0.0, "offset"
                )
            )
        loss, *derivatives = super()._attempt(coeffs)
        return loss + squared_norm / 2, *derivatives

    def _accept(self, coeffs: np.ndarray, derivatives: list[np.ndarray]) -> np.ndarray:
        products = super()._accept(coeffs, derivatives)
        schema = (
            f"key {dict(self._texts.dtypes)['key']}, slope double, curvature double"
        )
        gradients_df = self.shards.flat_map(
            partial(_compute_text_gradients, self.weights.values), schema
        )
        return products + self._rare.advance(coeffs, gradients_df).reshape(
            products.shape
        )


def _fit_common_weights(
    common: int, max_passes: int, shards: ShardExecutor
) -> np.ndarray:
    optimizer = _CommonTermFit(shards, common)
    optimizer.minimise(max_passes)
    return optimizer.weights.values


def fit_term_regression(
    df: DataFrame,
    key_col: str,
    text_col: str,
    label_col: str,
    common_terms: int = COMMON_TERMS,
    max_passes: int = MAX_PASSES,
) -> TermRegression:
    """Fit the model to a 0/1 label. ``key_col`` must be unique. Raises RuntimeError if the fit does not converge."""
    spark = df.sparkSession
    texts = store(
        df.select(
            named(key_col).alias("key"),
            terms(named(text_col)).alias("terms"),
            named(label_col).alias("label"),
        )
    )
    num_rows, mean_terms = texts.agg(F.count("*"), F.avg(F.size("terms"))).first()
    if not num_rows:
        return TermRegression(
            create_small_df(spark, [(None, 0.0)], "term string, weight double")
        )

    doc_freq_df = (
        texts.select(F.explode(F.array_distinct("terms")).alias("term"))
        .groupBy("term")
        .count()
    )
    vocab_df = store(doc_freq_df.withColumn("hash", F.xxhash64("term")))
    vocab_size, total_doc_freq = vocab_df.agg(F.count("*"), F.sum("count")).first()
    # Fewer than common_terms terms can exceed total_doc_freq / common_terms, which bounds the common vocabulary.
    is_common = F.col("count") > (
        total_doc_freq / common_terms if vocab_size > common_terms else 0
    )
    common = (
        vocab_df.filter(is_common)
        .toArrow()
        .sort_by([("count", "descending"), ("term", "ascending")])
    )
    hashed_df = texts.withColumn("terms", hash_terms(F.col("terms")))
    num_partitions = (vocab_size - len(common)) / _TERMS_PER_PARTITION
    rare_weights = (
        _RareTermWeights(
            hashed_df, vocab_df.filter(~is_common), math.ceil(num_partitions)
        )
        if num_partitions
        else None
    )

    num_shards = shard_count(num_rows, 12 * (mean_terms + 2))
    common_hashes = common["hash"].to_numpy()
    if rare_weights:
        optimizer = _FitWithRareTerms(
            hashed_df, num_shards, common_hashes, rare_weights
        )
        try:
            zero_step, common_weights = (
                optimizer.minimise(max_passes),
                optimizer.weights.values,
            )
        finally:
            optimizer.shards.close()
    else:
        with _build_text_shards(
            common_hashes, num_shards, hashed_df.withColumn("offset", F.lit(0.0))
        ) as shards:
            common_weights = shards.run(
                partial(_fit_common_weights, len(common), max_passes)
            )
    term_names = pa.chunked_array([pa.nulls(1, pa.string()), *common["term"].chunks])
    weights_df = spark.createDataFrame(
        pa.table({"term": term_names, "weight": common_weights}).combine_chunks()
    )
    if rare_weights:
        rare_weights_df = rare_weights.weights_after(zero_step).withColumnRenamed(
            "term", "hash"
        )
        weights_df = weights_df.union(
            vocab_df.join(rare_weights_df, "hash").select("term", "weight")
        )
    return TermRegression(store(weights_df))
