"""Fixtures for the corpus tests."""

import random

import pytest


@pytest.fixture
def dice() -> random.Random:
    return random.Random(7)


@pytest.fixture(scope="session")
def corpus_dir(data_root) -> str:
    """Return the sample corpus path, preferring the variant with nulls and duplicate rows if it exists."""
    return str(data_root / ("odd" if (data_root / "odd").exists() else "sf0.01"))
