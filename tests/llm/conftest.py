import pytest

from tests.llm.texts import DOCUMENTS_SCHEMA

# Names that the operators use for their internal helper columns.
CONFLICTING_COLUMN_NAMES = (
    "doc",
    "row",
    "key",
    "size",
    "digest",
    "line",
    "words",
    "kept",
    "score",
    "a.b",
)


@pytest.fixture(autouse=True)
def few_partitions(settings):
    settings({"spark.sql.shuffle.partitions": "3"})


@pytest.fixture
def documents(frame):
    """Return a factory that builds documents from (doc_id, text[, lang[, source]]) tuples.

    Extra columns are added to test for name collisions with the operators' helper columns.
    """

    def build_documents(*rows):
        extra_schema = ", ".join(
            f"`{name}` string" for name in CONFLICTING_COLUMN_NAMES
        )
        padded_rows = (
            (*row, *[None] * (5 - len(row)), *CONFLICTING_COLUMN_NAMES) for row in rows
        )
        return frame(f"{DOCUMENTS_SCHEMA}, {extra_schema}", *padded_rows).coalesce(3)

    return build_documents
