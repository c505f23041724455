"""Tests for language identification. All URLs and pages are synthetic."""

import pytest
from pyspark.sql.functions import col, trim

from tablecraft.llm import jobs, pages
from tablecraft.llm.language_id import identify_languages, filter_by_language
from tablecraft.llm.language_model import TrigramModel
from tests.helpers import assert_rows_equal
from tests.llm.texts import SYLLABLES, generate_text


@pytest.fixture
def model(documents):
    labelled_rows = [
        (n, generate_text(n, 300, lang), lang)
        for n, lang in enumerate([*SYLLABLES] * 3)
    ]
    return TrigramModel.fit(
        documents(*labelled_rows, (None, None, "en"), (99, "no label"))
    )


def test_falls_back_to_metadata_when_text_is_ambiguous(frame, model):
    rows = [(0, generate_text(n, 40, "fr"), "a.shop.example", "en") for n in range(60)]
    rows += [(0, generate_text(n, 40, "de"), "b.shop.example", None) for n in range(15)]
    rows += [(0, generate_text(n, 40), f"site{n}.example", None) for n in range(200)]
    cases = [
        ("fr", None, "a.shop.example", None),
        ("de", "", "B.shop.example", None),
        ("fr", "123", "new.shop.example", None),
        ("en", None, "unseen.example", None),
        ("de", None, "unseen.example.at", None),
        ("de", None, None, "DE-ch"),
        ("fr", None, "a.shop.example", "en"),
        ("en", None, None, None),
        ("en", generate_text(1, 20), "a.shop.example", "fr"),
        (
            "de",
            f"{generate_text(1, 5, 'de')} {generate_text(2, 7)}",
            "b.shop.example",
            "de",
        ),
        ("und", "это совсем другой язык " * 8, "a.shop.example", "fr"),
        (
            "de",
            f"{generate_text(1, 12_000)} {generate_text(2, 50_000, 'de')}",
            None,
            None,
        ),
    ]
    rows += [(n, *case[1:]) for n, case in enumerate(cases, start=1)]
    input_df = frame("doc_id int, text string, context string, own string", *rows)
    result_df = identify_languages(input_df, model, host="context", declared="own")
    assert result_df.count() == len(rows)
    expected = [(n, case[0]) for n, case in enumerate(cases, start=1)]
    assert_rows_equal(result_df.filter("key > 0").select("key", "language"), expected)


def test_filter_drops_rejected_documents_and_preserves_the_rest(documents, model):
    accepted_rows = [
        (1, generate_text(1, 30)),
        (1, generate_text(1, 30)),
        (None, generate_text(2, 30, "de").upper(), "fr", "web"),
    ]
    rejected_rows = [
        (2, None),
        (3, ""),
        (4, "1 + 1"),
        (1, "完全不同的语言"),
        (5, generate_text(5, 30, "fr")),
    ]
    result_df = filter_by_language(
        documents(*accepted_rows, *rejected_rows), model, ["en", "de"]
    )
    assert_rows_equal(result_df, documents(*accepted_rows).collect())


def test_identifies_language_of_held_out_documents(spark, data_root):
    docs_df = jobs.read_table(spark, str(data_root / "sf0.01"), "documents")
    model = TrigramModel.fit(docs_df.filter("doc_id % 2 = 0"), texts_per_language=40)
    result_df = identify_languages(
        docs_df.filter("doc_id % 2 = 1"), model, key="lang", host="source"
    )
    assert result_df.selectExpr("avg(int(key = language))").first()[0] > 0.97


def test_extracts_host_declared_language_and_visible_text(frame):
    rows = [
        (
            "http://me@A.example:8",
            "<html xml:lang='fr-CA'><script>'</p>'</script>&eacute;t&#233;",
        ),
        (
            "//b.example?q",
            '<meta content="de" http-equiv="Content-Language"><nav>x</nav>a < b<!--',
        ),
        ("no address", f"<p lang=es>c&#{'9' * 5000};<style>never closed"),
        (None, None),
    ]
    url, html = col("url"), col("html")
    result_df = frame("url string, html string", *rows).select(
        pages.extract_host(url),
        pages.extract_declared_language(html),
        trim(pages.extract_visible_text(html)),
    )
    expected = [
        ("A.example", "fr-CA", "été"),
        ("b.example", "de", "a < b"),
        (None, None, "c"),
    ]
    assert_rows_equal(result_df, [*expected, (None, None, None)])


def test_language_is_undetermined_without_training_labels(documents):
    model = TrigramModel.fit(documents())
    assert identify_languages(documents(), model).isEmpty()
    assert identify_languages(documents((1, "text")), model).first().language == "und"


def test_filter_retains_texts_in_unlabelled_corpus(documents):
    accepted_rows = [(1, generate_text(1, 30)), (None, "другой язык")]
    docs_df = documents(*accepted_rows, (2, None), (3, "1 + 1"))
    assert_rows_equal(
        filter_by_language(docs_df, TrigramModel.fit(docs_df)),
        documents(*accepted_rows).collect(),
    )


def test_duplicate_training_texts_do_not_change_model(documents):
    labelled_rows = [
        (n, generate_text(n, 50, lang), lang) for n, lang in enumerate([*SYLLABLES] * 2)
    ]
    duplicate_rows = [(n, *labelled_rows[0][1:]) for n in range(10, 500)]
    baseline_model, model_with_duplicates = (
        TrigramModel.fit(documents(*labelled_rows, *extra_rows))
        for extra_rows in ([], duplicate_rows)
    )
    assert (baseline_model.log_ratios == model_with_duplicates.log_ratios).all()
