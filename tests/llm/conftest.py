from pathlib import Path

import pytest


@pytest.fixture(scope="session")
def sample(data_root) -> Path:
    """Return the directory of the 1,000-document sample dataset."""
    return data_root / "sf0.01"
