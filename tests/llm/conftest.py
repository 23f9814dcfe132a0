"""Shared DataFrame and tokenizer fixtures for the text operator tests."""

from __future__ import annotations

import os

import pytest

from assayline.llm.queries import TOKENIZER
from assayline.llm.vocabulary import resolve_tokenizer_path
from tests.llm.corpora import DOCS_SCHEMA, make_edge_case_rows, with_conflicting_columns


@pytest.fixture
def odd_docs(frame):
    return with_conflicting_columns(frame(make_edge_case_rows(), DOCS_SCHEMA))


@pytest.fixture
def no_docs(frame):
    return frame([], DOCS_SCHEMA)


@pytest.fixture
def tokenizer_dir():
    return os.environ.get("TOKENIZER_DIR") or pytest.skip("TOKENIZER_DIR is not set")


@pytest.fixture(params=[TOKENIZER, "byte_bpe_50k.json"])
def tokenizer_file(request, tokenizer_dir):
    return resolve_tokenizer_path(request.param, tokenizer_dir)
