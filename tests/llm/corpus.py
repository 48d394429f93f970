"""Small test corpora. All texts here are synthetic."""

import random
import re
from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession

from emberwick.llm.jobs import BYTE_TOKENIZER, WORD_TOKENIZER
from emberwick.llm.subwords import resolve_tokenizer_path
from emberwick.workspace import create_small_df
from tests.support import read_parquet_rows

Rows = list[tuple[int | None, str | None]]


def byte_tokenizer() -> str:
    return resolve_tokenizer_path(BYTE_TOKENIZER)


def word_tokenizer() -> str:
    return resolve_tokenizer_path(WORD_TOKENIZER)


def generate_text(seed: int, words: int, vocab_size: int = 5000) -> str:
    """Generate sentences of random words."""
    rng = random.Random(seed)
    syllables = ["ka", "lo", "mir", "te", "sun", "pa", "ve", "or", "né", "di"]
    sampled_words = [
        "".join(syllables[int(digit)] for digit in str(rng.randrange(vocab_size)))
        for _ in range(words)
    ]
    return "".join(
        word + rng.choice([" "] * 14 + [", ", ". ", ".\n"]) for word in sampled_words
    ).strip()


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "  Two   WORDS\n",
    "It's 2024: they'll pay $5.50!!  <|endoftext|>next <|startoftext|>\n\n\n  end ",
    "ÉCOLE École école İstanbul ΑΣ.Β Straße é a b  c\x1cd \x85 e　 f",
    "日本語のテキストには空白がありません。" * 3,
    "😀 👩‍👩‍👧 a\x00b �",
    "echo " * 80,
    "line\nline\n \n \nline\r\nline",
]


def make_edge_case_rows() -> Rows:
    """Build rows with edge-case texts, a very long text, duplicate texts and rows, and null, negative or reused IDs."""
    shared_text = generate_text(1, 60)
    return [
        *enumerate(EDGE_CASE_TEXTS, 100),
        (-5, generate_text(2, 9000) + " " + shared_text),
        (2**40, shared_text),
        (7, generate_text(3, 70)),
        (7, generate_text(3, 70)),
        (7, generate_text(4, 70)),
        (8, generate_text(3, 70)),
        (None, generate_text(4, 70)),
        (None, generate_text(5, 70)),
        (None, None),
    ]


def make_trailing_whitespace_rows() -> Rows:
    """Build texts whose trailing tokens would change if they were concatenated with the next text before tokenizing."""
    endings = [
        "\n\n",
        "\n\n\n",
        "  ",
        " \n",
        "\n ",
        "\t\n\n",
        "\r\n\r\n",
        " \t  ",
        " ",
        "",
    ]
    return list(
        enumerate(
            f"{start}Hello world.{end}"
            for start in ("", " ", "\n")
            for end in endings * 2
        )
    )


def documents(spark: SparkSession, rows: Rows) -> DataFrame:
    return create_small_df(spark, rows, "doc_id bigint, text string")


def read_sample_rows(data_dir: str) -> Rows:
    return [
        (row["doc_id"], row["text"])
        for row in read_parquet_rows(data_dir, "documents.parquet")
    ]


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lowercase_ascii(text: str | None) -> str:
    return re.sub("[A-Z]+", lambda match: match[0].lower(), text or "")


def digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()
