"""Model training. Rows stay on the executors; only bounded-size aggregates and weights are collected."""
