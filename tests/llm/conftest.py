from pathlib import Path

import pytest


@pytest.fixture(scope="session")
def corpus(sample_data: Path) -> str:
    return str(sample_data / "sf0.01")


@pytest.fixture(scope="session")
def small_corpus(sample_data: Path) -> str:
    return str(sample_data / "sf0.001")
