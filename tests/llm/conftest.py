"""Fixtures for the sample corpus."""

import pandas as pd
import pytest


@pytest.fixture(scope="session")
def corpus(sample_tables) -> str:
    return str(sample_tables / "sf0.001")


@pytest.fixture(scope="session")
def corpus_texts(corpus) -> dict[int, str]:
    documents = pd.read_parquet(f"{corpus}/documents.parquet")
    return dict(sorted(zip(documents.doc_id.tolist(), documents.text)))
