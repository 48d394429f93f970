"""Per-node DOM features for gradient-boosted trees. No feature uses the words of the text, so all are language-agnostic."""

import numpy as np

from emberwick.llm.dom import KINDS, Dom
from emberwick.llm.element_purposes import PURPOSES

BOILERPLATE_PURPOSES = [purpose for purpose in PURPOSES if purpose != "content"]


def _safe_ratio(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    return numerator / np.maximum(denominator, 1)


def is_boilerplate(dom: Dom) -> np.ndarray:
    """Return a mask of the nodes whose markup identifies them as boilerplate, such as menus and ads.

    Wrappers around the ``main`` element or around a title with body text are excluded, even if they are forms or have
    a class such as ``has-sidebar``.
    """
    is_heading = dom.is_kind("title", "heading")
    body_chars = dom.below((dom.characters - dom.linked) * (dom.above(is_heading) == 0))
    is_titled = (
        (dom.below(dom.is_kind("title")) > 0)
        & (body_chars > 0)
        & ~dom.is_for("header", "hidden", "notice")
    )
    return (
        dom.is_for(*BOILERPLATE_PURPOSES)
        & ~is_titled
        & (dom.below(dom.is_kind("main")) == 0)
    )


def _density_features(
    dom: Dom, char_counts: np.ndarray, link_density: np.ndarray
) -> dict[str, np.ndarray]:
    leaf_counts = dom.below(dom.is_kind("text"))
    return {
        "characters": char_counts,
        "link_density": link_density,
        "leaves": leaf_counts,
        "characters_per_leaf": _safe_ratio(char_counts, leaf_counts),
        "characters_per_node": _safe_ratio(char_counts, dom.ends - dom.numbers),
        "punctuation_density": _safe_ratio(dom.below(dom.punctuation), char_counts),
    }


def _sibling_features(
    dom: Dom, char_counts: np.ndarray, link_density: np.ndarray
) -> dict[str, np.ndarray]:
    is_child = dom.depths > 0
    last_index = len(dom.numbers) - 1
    has_next = is_child & (dom.ends < dom.ends[dom.parents])
    next_sibling = np.where(has_next, np.minimum(dom.ends, last_index), -1)
    prev_sibling = np.full(last_index + 1, -1)
    prev_sibling[next_sibling[has_next]] = dom.numbers[has_next]
    parent_kind_key = dom.parents * len(KINDS) + dom.kinds
    adjacent_features = {
        f"{side}_{name}": np.where(sibling >= 0, values[sibling], -1)
        for side, sibling in (("previous", prev_sibling), ("next", next_sibling))
        for name, values in (
            ("characters", char_counts),
            ("link_density", link_density),
        )
    }
    return adjacent_features | {
        "siblings": np.bincount(dom.parents, is_child)[dom.parents],
        "siblings_of_its_kind": np.bincount(parent_kind_key)[parent_kind_key],
        "share_of_parent": _safe_ratio(char_counts, char_counts[dom.parents]),
        "parent_link_density": link_density[dom.parents],
    }


def _landmark_features(
    dom: Dom, name: str, landmark: np.ndarray, prose_share: np.ndarray
) -> dict[str, np.ndarray]:
    """Compute each node's position relative to a landmark node of its page.

    The features cover the distances to their lowest common ancestor (LCA) and that ancestor's share of the prose.
    """
    lca = dom.nearest((dom.numbers <= landmark) & (landmark < dom.ends))
    container_depth = dom.above(dom.is_kind("box", "article", "main"))
    # Wrappers that add no text do not count towards the distance.
    char_counts = dom.below(dom.characters)
    branch_depth = dom.above(char_counts < char_counts[dom.parents])
    return {
        f"holds_{name}": lca == dom.numbers,
        f"before_{name}": dom.ends <= landmark,
        f"forks_above_{name}": branch_depth[landmark] - branch_depth[lca],
        f"boxes_apart_from_{name}": container_depth - container_depth[lca],
        f"prose_shared_with_{name}": prose_share[lca],
    }


def extract_node_features(dom: Dom) -> dict[str, np.ndarray]:
    """Compute each node's kind, attribute token, subtree density, depth, sibling and landmark features."""
    root = dom.roots[dom.pages]
    char_counts = dom.below(dom.characters)
    boilerplate = is_boilerplate(dom)
    link_density = _safe_ratio(dom.below(dom.linked), char_counts)
    boilerplate_depth = dom.above(boilerplate)
    node_prose_chars = (dom.characters - dom.linked) * (boilerplate_depth == 0)
    subtree_prose_chars = dom.below(node_prose_chars)
    prose_share = _safe_ratio(subtree_prose_chars, subtree_prose_chars[root])

    # Two landmarks: the core is the container whose own paragraphs have the most prose, and the headline is the
    # heading most likely to be the title.
    container = dom.nearest(
        dom.is_kind("box", "article", "main")
        | (dom.is_kind("item") & (dom.ends - dom.numbers > 4))
    )
    core = dom.best(np.bincount(container, node_prose_chars, len(container)))
    is_title = dom.is_kind("title")
    article_depth = dom.above(dom.is_kind("article") & (boilerplate_depth == 0))
    content_depth = dom.above(dom.is_for("content") & (boilerplate_depth == 0))
    only_header_above = dom.above(boilerplate & ~dom.is_for("header")) == 0
    is_eligible = (boilerplate_depth == 0) | (only_header_above & (content_depth > 0))
    score = (
        8 * is_eligible
        + 4 * (link_density < 0.5)
        + 2 * is_title
        + 1
        + _safe_ratio(char_counts, char_counts + 1)
    )
    headline = dom.best(score * dom.is_kind("title", "heading"))

    # Heading link density identifies teasers, whose headings link to the full article.
    heading_depth = dom.above(dom.is_kind("title", "heading"))
    heading_link_density = _safe_ratio(
        dom.below(dom.linked * heading_depth), dom.below(dom.characters * heading_depth)
    )
    heading_container = dom.nearest(
        (dom.below(heading_depth) > 0) & (heading_depth == 0)
    )

    nearest_boilerplate = dom.nearest(boilerplate)
    return {
        **{f"is_{kind}": dom.is_kind(kind) for kind in KINDS},
        **{
            f"within_{purpose}": dom.above(boilerplate & dom.is_for(purpose))
            for purpose in BOILERPLATE_PURPOSES
        },
        "within_furniture": boilerplate_depth,
        "within_other_than_header": ~only_header_above,
        "within_content": content_depth,
        "within_article": article_depth,
        "within_main": dom.above(dom.is_kind("main")),
        "within_heading": heading_depth,
        "heading_link_density": heading_link_density[heading_container],
        "outside_the_articles": (dom.below(article_depth)[root] > 0)
        & (dom.below(article_depth) == 0),
        "content_levels_below_core": content_depth - content_depth[core],
        "furniture_share": _safe_ratio(
            char_counts[nearest_boilerplate], char_counts[root]
        )
        * (nearest_boilerplate != root),
        "box_link_density": link_density[container],
        "box_leaves": dom.below(dom.is_kind("text"))[container],
        "depth": dom.depths,
        "position": _safe_ratio(dom.numbers - root, dom.ends[root] - root),
        "prose_share": prose_share,
        **_density_features(dom, char_counts, link_density),
        **_sibling_features(dom, char_counts, link_density),
        **_landmark_features(dom, "core", core, prose_share),
        **_landmark_features(
            dom,
            "headline",
            np.where(is_eligible[headline] & (headline != root), headline, core),
            prose_share,
        ),
    }


def build_feature_matrix(dom: Dom) -> np.ndarray:
    """Return the output of :func:`extract_node_features` as a matrix with one row per node."""
    return np.array(list(extract_node_features(dom).values()), np.float32).T.copy()
