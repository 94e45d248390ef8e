import os
import random
from pathlib import Path

import pytest

from tests.llm.corpus import DOCS_SCHEMA, with_conflicting_columns


@pytest.fixture
def rng():
    return random.Random(1)


@pytest.fixture
def documents(frame):
    """Return a factory for multi-partition (ID, text) DataFrames.

    Extra columns are added whose names collide with the operators' internal columns.
    """
    return lambda rows, schema=DOCS_SCHEMA: with_conflicting_columns(
        frame(schema, rows)
    ).repartition(3)


@pytest.fixture(scope="session")
def tokenizer_dir() -> Path:
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR does not name a folder of vocabularies")
    return Path(os.environ["TOKENIZER_DIR"])
