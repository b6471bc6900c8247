"""Fixtures of the text operators' tests."""

from __future__ import annotations

import os

import pytest



@pytest.fixture(scope="session")
def vocabulary() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
