"""Fixtures for the corpus operator tests. TOKENIZER_DIR must point to the directory of vocabulary files."""

from __future__ import annotations

import os
from pathlib import Path

import pyarrow.parquet as pq
import pytest


@pytest.fixture(scope="session")
def tokenizer_dir() -> Path:
    return Path(os.environ["TOKENIZER_DIR"])


@pytest.fixture(scope="session")
def sample_documents(medium_data) -> list[dict]:
    return (
        pq.read_table(f"{medium_data}/documents.parquet").sort_by("doc_id").to_pylist()
    )
