from __future__ import annotations

import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import tiktoken

from examsieve.llm import bpe
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    write_data_folder,
    make_document_table,
    generate_prose,
)


@pytest.fixture(scope="session")
def corpus(data_root) -> pa.Table:
    """Return the sf0.01 documents, followed by edge cases and synthetic near-duplicates."""
    base_docs = pq.read_table(data_root / "sf0.01" / "documents.parquet").cast(
        DOCUMENTS_SCHEMA
    )
    extra_texts = [
        *EDGE_CASE_TEXTS,
        *(generate_prose(3000 + 4 * n, seed=5) for n in range(8)),
    ]
    ids = [10**6 + n for n in range(len(extra_texts))]
    nulls = [None] * len(extra_texts)
    extra_docs = make_document_table(extra_texts, doc_id=ids, lang=nulls, source=nulls)
    return pa.concat_tables([base_docs, extra_docs])


@pytest.fixture(scope="session")
def texts(corpus) -> dict[int, str]:
    """Map each ``doc_id`` in the corpus to its text, replacing nulls with empty strings."""
    return {row["doc_id"]: row["text"] or "" for row in corpus.to_pylist()}


@pytest.fixture(scope="session")
def corpus_dir(corpus, data_root, tmp_path_factory) -> str:
    labels = pq.read_table(data_root / "sf0.01" / "labels.parquet")
    return write_data_folder(
        tmp_path_factory.mktemp("corpus"), documents=corpus, labels=labels
    )


@pytest.fixture(scope="session")
def ranks() -> dict[bytes, int]:
    return bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], bpe.RANKS_FILE))


@pytest.fixture(scope="session")
def library_encode(ranks):
    """Return tiktoken's encode function for use as an independent reference."""
    options = {
        "pat_str": bpe.SPLIT_PATTERN,
        "mergeable_ranks": ranks,
        "special_tokens": {},
    }
    return tiktoken.Encoding("check", **options).encode_ordinary
