import pytest

from riskframe.llm.documents import select_keyed_texts
from riskframe.llm.staging import stage
from tests.llm.corpus import EDGE_CASE_ROWS, SCHEMA


@pytest.fixture(scope="session")
def documents(table):
    """Return a factory that stages ``corpus.make_document`` rows as a multi-file table."""
    return lambda rows: stage(table(SCHEMA, rows).repartition(3), "documents")


@pytest.fixture(scope="session")
def awkward(documents):
    return documents(EDGE_CASE_ROWS)


@pytest.fixture(scope="session")
def no_documents(documents):
    return documents([])


@pytest.fixture(scope="session")
def awkward_in_order(awkward):
    """Return the edge-case ``(doc_id, text)`` pairs sorted by ID (nulls last), then by text hash."""
    rows = (
        select_keyed_texts(awkward)
        .select("key.doc_id", "key.text_hash", "text")
        .collect()
    )
    rows.sort(key=lambda row: (row.doc_id is None, row.doc_id or 0, row.text_hash))
    return [(row.doc_id, row.text) for row in rows]
