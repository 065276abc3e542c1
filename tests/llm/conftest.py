"""Shared fixtures that provide folders of corpus tables."""

import pytest

from tests.llm.made_up import write_corpus


@pytest.fixture(scope="session")
def awkward_corpus(tmp_path_factory):
    return write_corpus(tmp_path_factory.mktemp("awkward-corpus"))


@pytest.fixture(scope="session")
def empty_corpus(tmp_path_factory):
    return write_corpus(tmp_path_factory.mktemp("empty-corpus"), filled=False)
