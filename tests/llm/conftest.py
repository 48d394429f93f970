"""Fixture for a data directory that combines the small sample tables with edge-case rows."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.llm.corpus import make_edge_case_rows, generate_text


@pytest.fixture(scope="session")
def corpus_dir(small_dir, tmp_path_factory):
    # All extra rows are synthetic.
    extra_rows = {
        "documents": [
            {"doc_id": doc_id, "text": text} for doc_id, text in make_edge_case_rows()
        ],
        "labels": [
            {"doc_id": None, "quality": 1},
            {"doc_id": 7},
            {"doc_id": 100, "quality": 0, "toxic": 0},
        ],
        "benchmark": [
            {"item_id": 900, "text": None},
            {"item_id": 901, "text": "?!"},
            {"item_id": 1000, "text": "two, words"},
            {"item_id": 99, "text": generate_text(1, 60)},
            {"item_id": 1001, "text": generate_text(1, 12)},
        ],
        "pages": [
            {"page_id": page_id, "url": url}
            for page_id, url in [
                (None, None),
                (1, "no scheme/en/1"),
                (1, "HTTP://Example.NET/en/a?b=://c#d"),
                (1, "HTTP://Example.NET/en/a?b=://c#d"),
                (2, "http://example.net"),
                (3, "http://badexample.net/en/"),
                (4, "http://net/"),
                (5, "http://internet/"),
                (6, "http://example.net:80/x"),
                (7, "://É.org/fr/\nx"),
                (8, "http://example.com?/de/"),
                (9, "http://example.com/DE/" + "/".join(f"p{i}" for i in range(5000))),
            ]
        ],
    }
    data_dir = tmp_path_factory.mktemp("corpus")
    for name, rows in extra_rows.items():
        sample = pq.read_table(f"{small_dir}/{name}.parquet")
        combined = pa.concat_tables([sample, pa.Table.from_pylist(rows, sample.schema)])
        pq.write_table(combined, data_dir / f"{name}.parquet")
    return str(data_dir)
