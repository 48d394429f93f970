"""Extract the main text of web pages using gradient-boosted trees over DOM nodes and a tree-structured decoder.

The model predicts the log odds that each node contains main text. Thresholding nodes independently could keep a
paragraph inside a dropped sidebar. The decoder instead selects the most likely set of nodes that includes the parent
of every selected node, so a high-confidence container overrides a low-confidence child, and vice versa.
"""

from collections.abc import Iterator
from dataclasses import astuple, dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from emberwick.functions.arrays import to_arrow, to_numpy
from emberwick.functions.columns import keyed_uniform
from emberwick.llm.columns import text_or_empty
from emberwick.llm.dom import Dom, one_line
from emberwick.llm.dom_features import build_feature_matrix, is_boilerplate
from emberwick.llm.monotone_trees import BoostingParams, FlatForest, fit_forest
from emberwick.llm.page_layouts import laid_out_page
from emberwick.llm.texts import (
    python_values,
    splitmix64,
    rebatch_by_text_size,
    with_arrow_columns,
)
from emberwick.models.storage import load_model, save_model

DEFAULT_BOOSTING_PARAMS = BoostingParams(trees=40, depth=5, learning_rate=0.3)

_SLICE_BYTES = 2**20
_NODE_BATCH_SIZE = 2**11
_SAMPLE_SEED = 13
_EXAMPLES_SCHEMA = "draw double, node bigint, label boolean, features array<float>"


def select_best_subtree(parents: np.ndarray, log_odds: np.ndarray) -> np.ndarray:
    """Return a mask of the node set with the highest total log odds that includes the roots and every member's parent.

    Nodes must come after their parents, and a root is its own parent. Subtrees with exactly zero gain are dropped.
    """
    gains = log_odds.tolist()
    edges = list(enumerate(parents.tolist()))
    for node, parent in reversed(edges):
        if parent != node and gains[node] > 0:
            gains[parent] += gains[node]
    is_selected = [True] * len(gains)
    for node, parent in edges:
        is_selected[node] = parent == node or (is_selected[parent] and gains[node] > 0)
    return np.array(is_selected, bool)


def _label_leaves_from_markup(dom: Dom) -> tuple[np.ndarray, np.ndarray]:
    """Return main-text labels derived from the markup, and a mask of the pages where they are reliable.

    Labels are reliable on pages with exactly one ``article``, provided it has a title.
    """
    boilerplate = is_boilerplate(dom)
    is_article = dom.is_kind("article") & (dom.above(boilerplate) == 0)
    is_titled = is_article & (dom.below(dom.is_kind("title")) > 0)
    is_main = (
        (dom.above(is_article) > 0)
        & (dom.above(boilerplate & ~dom.is_for("header")) == 0)
        & dom.is_kind("text")
    )
    return is_main, (dom.below(is_article)[dom.roots] == 1) & (
        dom.below(is_titled)[dom.roots] == 1
    )


def _label_nodes(
    dom: Dom, main_texts: list[str | None]
) -> tuple[np.ndarray, np.ndarray]:
    """Return two node masks: whether the node contains main text, and whether its page has usable labels.

    A block matches a line of the reference text either in full or without its inline boilerplate, such as hidden icons.
    """
    is_main, is_reliable = _label_leaves_from_markup(dom)
    reference_lines = [
        None if text is None else set(map(one_line, text.split("\n")))
        for text in main_texts
    ]
    has_reference = np.array([lines is not None for lines in reference_lines])[
        dom.pages
    ]
    in_inline_boilerplate = dom.above(dom.is_kind("inline") & is_boilerplate(dom)) > 0
    is_main &= ~has_reference
    for leaves, line in chain(
        dom.blocks(has_reference), dom.blocks(has_reference & ~in_inline_boilerplate)
    ):
        is_main[leaves] |= line in reference_lines[dom.pages[leaves[0]]]
    return dom.below(is_main) > 0, is_reliable[dom.pages] | has_reference


def _build_training_examples(pages_df: DataFrame, nodes_per_page: int) -> pa.Table:
    """Collect features and labels for up to ``nodes_per_page`` random nodes per page, sorted by ``draw`` and ``node``."""

    def sample_nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_text_size(batches, _SLICE_BYTES):
            dom = Dom(python_values(batch["text"]))
            labels, is_labelled = _label_nodes(dom, python_values(batch["main_text"]))
            sample_keys = batch["draw"].to_numpy()[dom.pages]
            node_offsets = dom.numbers - dom.roots[dom.pages]
            is_usable = is_labelled & (dom.depths > 0) & (dom.below(dom.characters) > 0)
            shuffled = np.lexsort(
                (
                    splitmix64(sample_keys.view(np.int64) + node_offsets),
                    ~is_usable,
                    dom.pages,
                )
            )
            rows = shuffled[(node_offsets < nodes_per_page) & is_usable[shuffled]]
            columns = {
                "draw": sample_keys[rows],
                "node": node_offsets[rows],
                "label": labels[rows],
            }
            yield pa.record_batch(
                columns
                | {
                    "features": to_arrow(
                        build_feature_matrix(dom)[rows], pa.list_(pa.float32())
                    )
                }
            )

    return (
        pages_df.mapInArrow(sample_nodes, _EXAMPLES_SCHEMA)
        .toArrow()
        .sort_by([("draw", "ascending"), ("node", "ascending")])
    )


def _valid_utf8_html() -> Column:
    return F.make_valid_utf8(text_or_empty("html"))


def _sample_pages(pages_df: DataFrame, max_pages: int) -> DataFrame:
    """Sample up to ``max_pages`` distinct pages.

    A hash threshold is computed first, to avoid shuffling the full set of pages and their duplicates.
    """
    main_text_col = (
        F.col("main_text") if "main_text" in pages_df.columns else F.lit(None)
    )
    texts_df = pages_df.select(
        _valid_utf8_html().alias("text"),
        main_text_col.cast("string").alias("main_text"),
    )
    hashed_df = texts_df.withColumn(
        "draw", keyed_uniform(_SAMPLE_SEED, "text", "main_text")
    )
    # Prioritize labelled pages over unlabelled ones.
    hashed_df = hashed_df.withColumn(
        "draw", F.col("draw") + F.col("main_text").isNull().cast("int")
    )
    (threshold,) = (
        hashed_df.select("draw")
        .distinct()
        .orderBy("draw")
        .limit(max_pages)
        .agg(F.max("draw"))
        .first()
    )
    return hashed_df.filter(F.col("draw") <= F.lit(threshold)).distinct()


def _generate_synthetic_pages(spark: SparkSession, num_pages: int) -> DataFrame:
    def generate_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            html, main_text = zip(
                *map(laid_out_page, batch["id"].to_pylist()), strict=True
            )
            yield pa.record_batch(
                {
                    "text": html,
                    "main_text": main_text,
                    "draw": -1.0 - batch["id"].to_numpy(),
                }
            )

    return spark.range(num_pages).mapInArrow(
        generate_pages, "text string, main_text string, draw double"
    )


@dataclass(frozen=True)
class MainTextExtractor:
    """A fitted main-text extraction model. Its size, tens of kilobytes, is determined by the boosting parameters."""

    forest: FlatForest

    @classmethod
    def fit(
        cls,
        pages_df: DataFrame,
        max_pages: int = 300,
        num_synthetic_pages: int = 1500,
        nodes_per_page: int = 16,
        trees: BoostingParams = DEFAULT_BOOSTING_PARAMS,
    ) -> "MainTextExtractor":
        """Train on up to ``max_pages`` distinct ``html`` rows plus ``num_synthetic_pages`` pages with common layouts.

        A page's labels come from its ``main_text`` (one line per block) if that column exists and is not null.
        Otherwise they come from its markup if it has exactly one ``article`` and that has a title; other pages are
        skipped. The trees are fitted on the driver, using at most ``nodes_per_page`` nodes per page. If the input is
        empty, only the synthetic pages are used. Raises ValueError if there are no training examples.
        """
        training_df = _sample_pages(pages_df, max_pages).unionByName(
            _generate_synthetic_pages(pages_df.sparkSession, num_synthetic_pages)
        )
        examples = _build_training_examples(training_df, nodes_per_page)
        if not len(examples):
            raise ValueError(
                "no page has a main text or marks its article; allow some layouts"
            )
        features = to_numpy(examples["features"])
        labels = to_numpy(examples["label"])
        return cls(
            fit_forest(features, labels.astype(float), [0] * features.shape[1], trees)
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model to a new directory for reuse on later crawls."""
        *arrays, depth, prior = astuple(self.forest)
        save_model(spark, path, arrays, depth=depth, prior=prior)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "MainTextExtractor":
        """Load an extractor written by :meth:`save`."""
        arrays, params = load_model(spark, path)
        return cls(FlatForest(*arrays, **params))

    def log_odds(self, dom: Dom) -> np.ndarray:
        """Predict the log odds that each node contains main text. Nodes without text get a neutral, near-zero score."""
        features = build_feature_matrix(dom)
        batches = np.split(
            features, range(_NODE_BATCH_SIZE, len(features), _NODE_BATCH_SIZE)
        )
        probs = np.concatenate(list(map(self.forest.probabilities, batches))).clip(
            1e-9, 1 - 1e-9
        )
        return np.where(
            dom.below(dom.characters) > 0, np.log(probs / (1 - probs)), 1e-9
        )

    def texts(self, pages: list[str]) -> list[str]:
        """Extract the main text of each page in a batch."""
        dom = Dom(pages)
        return dom.page_texts(select_best_subtree(dom.parents, self.log_odds(dom)))

    def extract(self, pages_df: DataFrame) -> DataFrame:
        """Add a ``text`` column with each ``html`` page's article, including its title, with boilerplate removed.

        Character references are decoded, whitespace within a block is collapsed to single spaces, and blocks are
        trimmed and joined with newlines in document order. A single ``br`` counts as whitespace, and two in a row end
        a block. Pages are parsed in full, however long, deeply nested or malformed. Pages that are null, empty or have
        no article produce an empty string. Duplicate rows are preserved, empty input gives empty output, and an
        existing ``text`` column is replaced. Does not trigger a shuffle.
        """
        return with_arrow_columns(
            pages_df,
            lambda html: {"text": self.texts(python_values(html))},
            "text string",
            _valid_utf8_html(),
            limit=_SLICE_BYTES,
        )
