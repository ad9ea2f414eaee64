"""Fixtures for the corpus tests."""

import os
from pathlib import Path

import pytest

from civiclake.llm.queries import default_piece_model


@pytest.fixture(scope="session")
def piece_model() -> Path:
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR does not name the folder of the tokenizer files")
    return default_piece_model()
