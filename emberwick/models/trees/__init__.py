"""Tree ensembles for binary classification with 0/1 labels.

Rows that are indistinguishable to a model are pre-aggregated into counts before training. Boosting groups rows by
their quantile bins, and forests group them by their exact feature values.
"""
