"""Column expressions for numeric arrays."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from emberwick.functions.columns import is_finite


def array_sum(values: Column) -> Column:
    """Sum the array elements in double precision."""
    return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)


def l2_norm(vector: Column) -> Column:
    """Compute the Euclidean (L2) norm."""
    return F.sqrt(array_sum(F.transform(vector, lambda x: x.cast("double") * x)))


def is_finite_vector(vector: Column, dim: int) -> Column:
    """Return true for arrays of exactly ``dim`` elements, all non-null and finite."""
    is_complete = (F.size(vector) == dim) & (F.size(F.array_compact(vector)) == dim)
    return is_complete & is_finite(F.array_min(vector)) & is_finite(F.array_max(vector))


def is_nonzero_vector(vector: Column) -> Column:
    """Return true if any element is nonzero."""
    return (F.array_min(vector) != 0) | (F.array_max(vector) != 0)


def argmax(scores: Column) -> Column:
    """Return the zero-based index of the highest score, taking the first in case of ties."""
    return (F.array_position(scores, F.array_max(scores)) - 1).cast("int")


def max_softmax_probability(scores: Column) -> Column:
    """Compute the softmax probability of the highest score."""
    max_scores = F.array_repeat(F.array_max(scores), F.size(scores))
    return 1 / array_sum(
        F.zip_with(
            scores, max_scores, lambda score, max_score: F.exp(score - max_score)
        )
    )


def binary_cross_entropy_sum(
    targets: Column, predictions: Column, eps: float = 1e-12
) -> Column:
    """Sum the element-wise binary cross-entropy of two arrays with values in [0, 1]."""

    def loss(target: Column, prob: Column) -> Column:
        prob = prob.cast("double")
        log_pos, log_neg = (F.log(F.greatest(p, F.lit(eps))) for p in (prob, 1 - prob))
        return -(target * log_pos + (1 - target) * log_neg)

    return array_sum(F.zip_with(targets, predictions, loss))


def gaussian_kl_divergence(mean: Column, log_variance: Column) -> Column:
    """Compute the Kullback-Leibler divergence of a diagonal Gaussian from the standard normal."""
    return -0.5 * array_sum(
        F.zip_with(mean, log_variance, lambda m, v: 1 + v - m * m - F.exp(v))
    )
