"""Dataset fixtures for the corpus job tests."""

from __future__ import annotations

import pytest

from tests.llm import odd_corpus
from tests.support import DataFolder


@pytest.fixture(scope="session")
def odd_folder(tmp_path_factory) -> DataFolder:
    return DataFolder.of(tmp_path_factory.mktemp("odd_corpus"), odd_corpus.build())


@pytest.fixture(scope="session")
def empty_folder(tmp_path_factory) -> DataFolder:
    tables = {name: table.slice(0, 0) for name, table in odd_corpus.build().items()}
    return DataFolder.of(tmp_path_factory.mktemp("empty_corpus"), tables)


@pytest.fixture(
    params=["shop", "odd_folder", "odd_folder, as if large", "empty_folder"]
)
def corpus(request) -> DataFolder:
    """Parametrize a test over all corpus datasets."""
    fixture_name, _, large_suffix = request.param.partition(",")
    if large_suffix:
        request.getfixturevalue("as_if_large")
    return request.getfixturevalue(fixture_name)
