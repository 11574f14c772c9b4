"""Shared fixtures for the corpus tests."""

import pytest

from marketlens.llm.tables import DOCUMENTS
from marketlens.sources.folder import read_table


@pytest.fixture(scope="session")
def sample_dir(data_root) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def sample_texts(spark, sample_dir) -> list[tuple[int, str]]:
    return [
        (row.doc_id, row.text)
        for row in read_table(spark, sample_dir, DOCUMENTS).collect()
    ]
