import os

import pytest


@pytest.fixture(scope="session", autouse=True)
def shared_folder(spark):
    """Operators cut lineage in the session's checkpoint folder; the root fixture sets one."""
    assert spark.sparkContext.getCheckpointDir()


@pytest.fixture(scope="session")
def tokenizers() -> str:
    return os.environ["TOKENIZER_DIR"]
