import pytest

from tests.llm import awkward_corpus


@pytest.fixture(scope="session")
def awkward_corpus_dir(tmp_path_factory) -> str:
    """Write a corpus with null/duplicate IDs, null/empty/long texts, ties and colliding columns."""
    return awkward_corpus.write(tmp_path_factory.mktemp("corpus"))


@pytest.fixture(scope="session")
def empty_corpus_dir(tmp_path_factory) -> str:
    return awkward_corpus.write(tmp_path_factory.mktemp("no-corpus"), empty=True)
