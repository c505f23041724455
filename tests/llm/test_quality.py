import numpy as np

from tablecraft.llm import jobs
from tablecraft.llm.quality import fit_quality_rules, score_quality
from tablecraft.llm.rule_ensemble import RuleEnsemble
from tests.helpers import assert_rows_equal, get_executed_plan
from tests.llm.texts import generate_text

LABELS_SCHEMA = "doc_id bigint, label int"


def test_sparse_ensemble_learns_conjunction_and_spark_scores_match_numpy(frame):
    rng = np.random.default_rng(0)
    features = dict(zip(["x", "y", "noise"], rng.random((3, 4000))))
    true_labels = (features["x"] > 0.4) & (features["y"] <= 0.7)
    ensemble = RuleEnsemble.fit(
        features, (true_labels ^ (rng.random(4000) < 0.05)).astype(float)
    )
    assert 0 < len(ensemble.weights) < 30

    log_odds = ensemble.intercept + sum(
        weight
        * np.all(
            [condition.holds(features[condition.statistic]) for condition in rule],
            axis=0,
        )
        for rule, weight in ensemble.weights.items()
    )
    features_df = frame("x double, y double, noise double", *zip(*features.values()))
    scores = np.ravel(features_df.select(ensemble.probability()).collect())
    assert np.allclose(scores, 1 / (1 + np.exp(-log_odds)))
    assert np.mean((scores > 0.5) == true_labels) > 0.98


def test_classifier_beats_majority_baseline_on_held_out_documents(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    predictions_df = jobs.classify_quality(spark, data_dir).filter("held_out")
    accuracy, baseline_accuracy = (
        predictions_df.join(jobs.read_table(spark, data_dir, "labels"), "doc_id")
        .selectExpr("avg(int(predicted = quality))", "avg(quality)")
        .first()
    )
    assert 1 - accuracy < (1 - baseline_accuracy) / 2


def test_edge_case_scores_depend_only_on_full_text(documents, frame):
    # Synthetic low-quality examples: upper-case text with exclamation marks.
    low_quality_texts = {
        n: generate_text(n, 50).upper().replace(" ", "!! ") for n in range(40)
    }
    rows = [
        *low_quality_texts.items(),
        *((n, generate_text(n, 50)) for n in range(40, 120)),
    ]
    labels = [(n, int(n not in low_quality_texts)) for n in range(120)] + [
        (None, 1),
        (3, None),
        (5, 0),
        (50, 7),
    ]
    mixed_quality_text = (
        f"{generate_text(1, 2000)} {' '.join([*low_quality_texts.values()] * 30)}"
    )
    edge_case_rows = [
        (200, None),
        (201, ""),
        (None, low_quality_texts[0]),
        (0, low_quality_texts[0]),
        (202, mixed_quality_text),
    ]
    docs_df = documents(*rows, *edge_case_rows)
    result_df = score_quality(
        docs_df, fit_quality_rules(docs_df, frame(LABELS_SCHEMA, *labels))
    )
    scores = dict(result_df.collect())
    assert result_df.count() == len(rows) + len(edge_case_rows)
    assert 0 <= scores[200] == scores[201] <= 1
    assert scores[None] == scores[0] < 0.3 < scores[50]
    assert scores[202] < scores[50]
    assert not any(
        node in get_executed_plan(result_df) for node in ("Python", "Exchange")
    )


def test_score_defaults_to_one_half_without_training_data(documents, frame):
    ensemble = fit_quality_rules(documents(), frame(LABELS_SCHEMA))
    assert_rows_equal(score_quality(documents((1, "text")), ensemble), [(1, 0.5)])
    assert score_quality(documents(), ensemble).isEmpty()
