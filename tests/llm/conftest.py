"""Fixtures for the corpus operator tests."""

import pytest

from tests.llm.corpora import Document, make_edge_case_documents, read_texts


@pytest.fixture(params=["sample", "odd", "blank", "empty"])
def documents(request) -> list[Document]:
    """Parametrize tests over the sample corpus, edge cases, null or empty texts, and no rows."""
    if request.param == "sample":
        return read_texts(request.getfixturevalue("sample_dir"))
    return {
        "odd": make_edge_case_documents(),
        "blank": [(1, None), (None, "")],
        "empty": [],
    }[request.param]
