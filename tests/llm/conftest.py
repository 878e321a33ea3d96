"""Fixtures that provide directories of corpus tables."""

import pytest

from tests.llm import samples


@pytest.fixture(scope="session")
def odd_corpus(tmp_path_factory) -> str:
    tables = (
        samples.make_edge_case_documents(),
        samples.make_edge_case_benchmark(),
        samples.make_edge_case_pages(),
    )
    return samples.write_corpus(tmp_path_factory.mktemp("odd_corpus"), *tables)


@pytest.fixture(scope="session")
def empty_corpus(tmp_path_factory) -> str:
    return samples.write_corpus(tmp_path_factory.mktemp("empty_corpus"))


@pytest.fixture(params=["small_dir", "odd_corpus", "empty_corpus"])
def corpus(request) -> str:
    return request.getfixturevalue(request.param)
