from collections import Counter

import pytest

import corpus_pipeline
from tablecraft.session import truncate_lineage
from tests.llm.texts import generate_text, split_words


def test_each_stage_processes_previous_stage_output(spark, documents):
    long_text = generate_text(0, 30_000)
    languages = ["en", "de"] * 20
    clean_rows = [
        (n, generate_text(n, 50 + n, lang), lang, f"s{n % 4}")
        for n, lang in enumerate(languages)
    ]
    edge_case_rows = [
        (100, None),
        (101, ""),
        (102, "это другой язык"),
        (None, generate_text(-1, 77, "de")),
    ]
    duplicate_rows = [
        (103, *clean_rows[5][1:]),
        clean_rows[6],
        (104, long_text, None, None),
        (105, f"{long_text} more"),
    ]
    docs_df = input_df = documents(*clean_rows, *edge_case_rows, *duplicate_rows)
    ids_by_stage = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = truncate_lineage(stage(spark, docs_df, "unused"))
        assert docs_df.dtypes == input_df.dtypes
        ids_by_stage.append(Counter(row.doc_id for row in docs_df.collect()))
    assert ids_by_stage[0] == Counter([*range(40), 6, None, 103, 104, 105])
    assert ids_by_stage[1] == ids_by_stage[0] - Counter([5, 6])
    assert ids_by_stage[2] == ids_by_stage[1] - Counter([105])
    assert ids_by_stage[3].keys() <= ids_by_stage[2].keys() and set(
        ids_by_stage[3].values()
    ) <= {1, 2}

    mixed_rows = docs_df.collect()
    assert all(row.n_chars == len(row.text) for row in mixed_rows)
    sequences = corpus_pipeline.pack_sequences(spark, docs_df, "unused").collect()
    packed_word_counts = Counter(
        word for row in sequences for text in row.texts for word in split_words(text)
    )
    assert packed_word_counts == Counter(
        word for row in mixed_rows for word in split_words(row.text)
    )
    assert all(row.n_words <= 2048 for row in sequences)


@pytest.mark.parametrize(
    ("stage", "rows"), list(zip(dict(corpus_pipeline.STAGES).values(), [3, 2, 2, 5, 2]))
)
def test_each_stage_handles_edge_cases_and_empty_input(spark, documents, stage, rows):
    edge_cases_df = documents(
        (None, None), (1, ""), *[(2, "a b", "en")] * 2, (None, "a b")
    )
    assert stage(spark, edge_cases_df, "unused").count() == rows
    assert stage(spark, documents(), "unused").isEmpty()


def test_pipeline_packs_sequences_near_capacity(spark, data_root):
    sequences_df = corpus_pipeline.run(spark, str(data_root / "sf0.001"))
    assert sequences_df.selectExpr("avg(n_words)").first()[0] > 0.95 * 2048
