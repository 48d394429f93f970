"""Loaders for small rule-based stub models, which the inference jobs use unless the caller supplies a real model.

The stubs are deterministic and need no weight files or network access, so they suit dry runs and load tests.
Each one demonstrates the calling convention for its model type. Their output says nothing about model quality.
"""

import hashlib
import random
from collections import Counter, defaultdict
from collections.abc import Callable, Sequence
from functools import lru_cache
from itertools import pairwise

import numpy as np
import regex

from emberwick.functions.arrays import l2_normalize_rows
from emberwick.functions.text import TERM_PATTERN

# Lexicons for the stub sentiment model.
NEGATIVE_WORDS = ("awful", "useless", "dreadful", "tiresome")
POSITIVE_WORDS = ("great", "helpful", "lovely", "splendid")

_LETTERS_PATTERN = regex.compile(r"\p{L}+")
_ALPHANUMERIC_PATTERN = regex.compile(r"([\p{L}\p{N}]+)")
_COMPILED_TERM_PATTERN = regex.compile(TERM_PATTERN)


def linear_scorer(width: int = 64, num_classes: int = 10) -> Callable:
    """Return a linear model that computes class scores using fixed integer weights from -5 to 5."""
    weights = (
        np.outer(np.arange(1, num_classes + 1), np.arange(1, width + 1)) % 11 - 5.0
    )
    return lambda vectors: (vectors[:, None, :] * weights).sum(axis=2)


def word_list_sentiment() -> Callable:
    """Return a sentiment model that counts the negative and positive lexicon words in each text."""

    def score_text(text: str) -> list[int]:
        word_counts = Counter(_LETTERS_PATTERN.findall(text.lower()))
        return [
            sum(word_counts[word] for word in lexicon)
            for lexicon in (NEGATIVE_WORDS, POSITIVE_WORDS)
        ]

    return lambda texts: [score_text(text) for text in texts]


def capitals_tagger() -> Callable:
    """Return a BIO tagger for capitalised words: ORG if long, otherwise PER, with a B- prefix if all uppercase."""

    def tag_token(token: str) -> str:
        if not "A" <= token[0] <= "Z":
            return "O"
        return ("B-" if token.isascii() and token.isupper() else "I-") + (
            "ORG" if len(token) >= 7 else "PER"
        )

    def predict(texts: Sequence[str]):
        tokenized = [_LETTERS_PATTERN.findall(text) for text in texts]
        tags = [[tag_token(token) for token in tokens] for tokens in tokenized]
        return (
            tokenized,
            tags,
            [
                [len(token) / (len(token) + 1) for token in tokens]
                for tokens in tokenized
            ],
        )

    return predict


def overlap_reader() -> Callable:
    """Return an extractive QA model that scores tokens by length, with start scores of 0 unless in the question."""

    def score_tokens(question: str, context: str):
        question_tokens = set(_ALPHANUMERIC_PATTERN.findall(question))
        # The segments alternate between separators and tokens.
        segments = _ALPHANUMERIC_PATTERN.split(context)
        lengths = np.fromiter(map(len, segments), int, len(segments))
        in_question = np.fromiter(
            map(question_tokens.__contains__, segments[1::2]), bool
        )
        return (
            np.cumsum(lengths)[:-1].reshape(-1, 2),
            lengths[1::2] * in_question,
            lengths[1::2],
        )

    return lambda questions, contexts: list(map(score_tokens, questions, contexts))


def hashing_encoder(width: int = 384) -> Callable:
    """Return an encoder that embeds text as L2-normalised, MD5-hashed term counts. It is lexical, not semantic."""

    @lru_cache(maxsize=2**18)
    def hash_term(term: str) -> int:
        return (
            int(hashlib.md5(term.encode(), usedforsecurity=False).hexdigest()[:8], 16)
            % width
        )

    def count_terms(text: str) -> np.ndarray:
        return np.bincount(
            np.fromiter(
                map(hash_term, _COMPILED_TERM_PATTERN.findall(text.lower())), int
            ),
            minlength=width,
        )

    return lambda texts: l2_normalize_rows(
        np.stack([count_terms(text) for text in texts])
    )


def word_chain_writer() -> Callable:
    """Return a text generator that samples from a bigram Markov chain built from the prompt itself."""

    def complete(prompt: str, max_new_tokens: int, temperature: float) -> str:
        words, rng = prompt.split(), random.Random(prompt)
        transitions = defaultdict(Counter)
        for word, next_word in pairwise(words):
            transitions[word][next_word] += 1
        generated, candidates = [], Counter(words)
        while candidates and len(generated) < max_new_tokens:
            weights = [
                (n / max(candidates.values())) ** (1 / max(temperature, 1e-3))
                for n in candidates.values()
            ]
            generated += rng.choices(list(candidates), weights)
            candidates = transitions[generated[-1]]
        return " ".join(generated)

    return lambda prompts, **kwargs: [complete(prompt, **kwargs) for prompt in prompts]


def texture_backbone(stride: int = 7) -> Callable:
    """Return a feature extractor: per-channel mean, standard deviation, quantiles and mean absolute gradients."""

    def extract_features(tensor: np.ndarray) -> np.ndarray:
        channels = tensor[:, stride // 2 :: stride, stride // 2 :: stride]
        mean_gradients = [
            np.abs(np.diff(channels, axis=axis)).mean(axis=(1, 2)) for axis in (1, 2)
        ]
        quantiles = np.quantile(channels, [0.05, 0.5, 0.95], axis=(1, 2))
        return np.concatenate(
            [
                channels.mean(axis=(1, 2)),
                channels.std(axis=(1, 2)),
                *quantiles,
                *mean_gradients,
            ]
        )

    return lambda tensors: np.stack([extract_features(tensor) for tensor in tensors])
