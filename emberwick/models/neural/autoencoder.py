"""A variational autoencoder (Kingma and Welling, 2014) for arrays of values in [0, 1]."""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from emberwick.functions.arrays import sigmoid
from emberwick.functions.columns import keyed_uniform, named
from emberwick.functions.vectors import gaussian_kl_divergence, binary_cross_entropy_sum
from emberwick.models.neural.layers import Dense, Stack, Weights
from emberwick.models.neural.optimizers import Adam, Optimizer
from emberwick.models.neural.training import Schedule, Trained, steady, train
from emberwick.models.storage import load_model, save_model
from emberwick.operators.inference import batch_predict
from emberwick.operators.metrics import running_loss

DEFAULT_SCHEDULE = Schedule(epochs=10, batch_size=32, patience=None)

_ROWS_PER_BATCH = 512


class VariationalNetwork:
    """An encoder that outputs latent means and log variances, paired with a symmetric decoder."""

    measures = ("total_loss", "recon_loss", "kl_loss")

    def __init__(self, width: int, hidden: int, latent: int):
        self.latent = latent
        self.encoder = Stack(Dense(width, hidden, "relu"), Dense(hidden, 2 * latent))
        self.decoder = Stack(Dense(latent, hidden, "relu"), Dense(hidden, width))

    def initial(self, rng: np.random.Generator) -> Weights:
        return [*self.encoder.initial(rng), *self.decoder.initial(rng)]

    def predict(self, weights: Weights, x: np.ndarray) -> np.ndarray:
        """Return the latent means concatenated with the log variances."""
        return self.encoder.forward(weights, x)[0]

    def decode(self, weights: Weights, z: np.ndarray) -> np.ndarray:
        return sigmoid(
            self.decoder.forward(weights[self.encoder.arrays :], z)[0]
        ).astype(np.float32)

    def assess(
        self, weights: Weights, x: np.ndarray, _: np.ndarray, rng: np.random.Generator
    ):
        encoded, encoder_backward = self.encoder.forward(weights, x)
        mean, log_variance = np.split(encoded, 2, axis=1)
        variance = np.exp(log_variance)
        noise = np.sqrt(variance) * rng.standard_normal(mean.shape, dtype=np.float32)
        logits, decoder_backward = self.decoder.forward(
            weights[self.encoder.arrays :], mean + noise
        )
        recon_loss = (
            np.maximum(logits, 0) + np.log1p(np.exp(-np.abs(logits))) - x * logits
        ).sum()
        kl_loss = -0.5 * (1 + log_variance - mean * mean - variance).sum()

        def compute_gradients() -> Weights:
            d_z, decoder_grads = decoder_backward((sigmoid(logits) - x) / len(x))
            d_mean = d_z + mean / len(x)
            d_log_variance = 0.5 * (d_z * noise + (variance - 1) / len(x))
            return [
                *encoder_backward(np.hstack([d_mean, d_log_variance]))[1],
                *decoder_grads,
            ]

        return (recon_loss + kl_loss, recon_loss, kl_loss), compute_gradients


def vae_loss(
    df: DataFrame,
    values_col: str,
    reconstruction_col: str,
    mean_col: str,
    logvar_col: str,
) -> DataFrame:
    """Add ``recon_loss`` (binary cross-entropy summed over the array elements) and ``kl_loss``."""
    return df.withColumns(
        {
            "recon_loss": binary_cross_entropy_sum(
                named(values_col), named(reconstruction_col)
            ),
            "kl_loss": gaussian_kl_divergence(named(mean_col), named(logvar_col)),
        }
    )


def _standard_normal(seed: int, key: Column, axis: int) -> Column:
    """Return a deterministic standard normal sample using the Box-Muller transform."""
    u1, u2 = (keyed_uniform(seed, key, F.lit(axis), F.lit(i)) for i in (0, 1))
    return F.sqrt(-2 * F.log1p(-u1)) * F.cos(2 * np.pi * u2)


@dataclass(frozen=True)
class Autoencoder:
    """A trained variational autoencoder."""

    trained: Trained

    def reconstruct(self, df: DataFrame, values_col: str) -> DataFrame:
        """Add the latent ``mu`` and ``logvar``, the ``reconstruction`` decoded from ``mu``, and both losses."""
        network = self.trained.network
        weights = self.trained.weights

        def predict(x: np.ndarray):
            mean, log_variance = np.split(
                steady(network.predict(weights, x)), 2, axis=1
            )
            return mean, log_variance, network.decode(weights, mean)

        schema = "mu array<double>, logvar array<double>, reconstruction array<float>"
        reconstructed_df = batch_predict(
            df, [values_col], lambda: predict, schema, df.columns, _ROWS_PER_BATCH
        )
        return vae_loss(reconstructed_df, values_col, "reconstruction", "mu", "logvar")

    def generate(self, num_samples: int, seed: int = 42) -> DataFrame:
        """Generate rows with a ``sample_no``, a standard normal ``latent`` vector and its decoded ``values``."""
        network = self.trained.network
        weights = self.trained.weights
        z_df = (
            SparkSession.active()
            .range(num_samples)
            .select(
                F.col("id").alias("sample_no"),
                F.array(
                    *[
                        _standard_normal(seed, F.col("id"), axis)
                        for axis in range(network.latent)
                    ]
                ).alias("latent"),
            )
        )

        def decode(z: np.ndarray) -> np.ndarray:
            return network.decode(weights, z)

        return batch_predict(
            z_df,
            ["latent"],
            lambda: decode,
            "values array<float>",
            z_df.columns,
            _ROWS_PER_BATCH,
        )

    def training_log(self) -> DataFrame:
        """Return the total, reconstruction and KL loss per batch, with their running means within each epoch."""
        return running_loss(self.trained.batch_history, VariationalNetwork.measures)

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the encoder and decoder weights to a new directory."""
        trained = self.trained
        save_model(
            spark,
            path,
            trained.weights,
            latent=trained.network.latent,
            train_rows=trained.train_rows,
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Autoencoder":
        """Load a model written by :meth:`save`. The training log is not restored."""
        weights, metadata = load_model(spark, path)
        return cls(
            Trained(
                VariationalNetwork(*weights[0].shape, metadata["latent"]),
                weights,
                metadata["train_rows"],
            )
        )


def vae_fit(
    df: DataFrame,
    key_col: str,
    values_col: str,
    width: int,
    hidden: int = 400,
    latent: int = 2,
    optimizer: Optimizer = Adam(0.001),
    schedule: Schedule = DEFAULT_SCHEDULE,
) -> Autoencoder:
    """Train a VAE on all rows of an array column of length ``width``, minimising reconstruction plus KL loss."""
    train_df = df.select(
        named(key_col).alias("key"),
        F.lit("train").alias("split"),
        named(values_col).alias("x"),
        F.array().cast("array<float>").alias("y"),
    )
    network = VariationalNetwork(width, hidden, latent)
    return Autoencoder(
        train(train_df, ["key"], network, optimizer, schedule, log_batches=True)
    )
