import duckdb
import pytest
from pyspark.sql.functions import length

from tablecraft.llm import jobs, jobs_sql
from tablecraft.llm.exact_dedup import find_exact_duplicate_groups, sha256
from tests.helpers import assert_rows_equal
from tests.llm.texts import generate_text


@pytest.mark.parametrize(
    "digest", [sha256, length], ids=["sha256", "colliding digests"]
)
def test_groups_only_identical_texts(documents, digest):
    long_text = generate_text(1, 100_000)
    rows = [(doc_id, "hot" if doc_id % 2 else "Hot") for doc_id in range(100, 300)]
    rows += [
        (1, None),
        (2, ""),
        (3, " "),
        (4, "a"),
        (4, "a"),
        (4, "b"),
        (None, "a"),
        (None, "c"),
    ]
    rows += [(5, f"{long_text}a"), (6, f"{long_text}b"), (7, f"{long_text}a")]

    def build_expected_row(doc_id, text):
        member_ids = [
            other_id
            for other_id, other_text in rows
            if (other_text or "") == (text or "")
        ]
        canonical_id = max(
            (member_id for member_id in member_ids if member_id is not None),
            default=None,
        )
        return doc_id, canonical_id, len(member_ids), doc_id == canonical_id

    result_df = find_exact_duplicate_groups(documents(*rows), digest).drop(
        "doc", "digest"
    )
    assert_rows_equal(result_df, [build_expected_row(*row) for row in rows])


def test_job_matches_reference_sql(spark, data_root):
    data_dir = data_root / "sf0.01"
    connection = duckdb.connect()
    connection.execute(f"CREATE VIEW documents AS FROM '{data_dir}/documents.parquet'")
    expected = connection.execute(jobs_sql.GROUP_EXACT_COPIES).fetchall()
    assert_rows_equal(jobs.group_exact_copies(spark, str(data_dir)), expected)


def test_empty_input_returns_no_groups(documents):
    assert find_exact_duplicate_groups(documents()).isEmpty()
