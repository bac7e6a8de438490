from typing import NamedTuple

import pytest

from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    Document,
    read_documents,
    write_documents,
)


class Corpus(NamedTuple):
    folder: str
    documents: list[Document]


@pytest.fixture(scope="session", params=["sample", "odd", "empty"])
def corpus(request, spark, data_dirs, tmp_path_factory) -> Corpus:
    """Provide a data folder and its documents for the sample, edge-case and empty corpora."""
    if request.param == "sample":
        return Corpus(data_dirs["medium"], read_documents(data_dirs["medium"]))
    documents = EDGE_CASE_DOCUMENTS if request.param == "odd" else []
    return Corpus(
        write_documents(spark, documents, tmp_path_factory.mktemp("corpus")), documents
    )
