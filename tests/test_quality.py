from datetime import date, timedelta
from functools import partial

import numpy as np
import pytest

from tablecraft import DataTest, run_tests
from tablecraft.errors import SettingError
from tablecraft.operators.diff import diff_summary, find_differing_rows, estimate_diff
from tablecraft.operators.learned import (
    fit_amount_models,
    fit_volume_models,
    score_amounts,
    score_volumes,
)
from tablecraft.operators.profile import profile_keys
from tablecraft.operators.quality import count_nulls, repeated_keys
from tablecraft.operators.type_hints import fit_type_hints, predict_types
from tests.helpers import assert_rows_equal


@pytest.mark.parametrize(
    ("options", "expected"),
    [
        ({}, (3, 1, 1)),
        ({"limit": 2}, (2, 1, None)),
        ({"limit": 0}, (0, None, None)),
        ({"where": "id >= 3"}, (1, 1, None)),
        ({"where": "id > 9", "measure": "sum(amt)"}, (None, None, None)),
        ({"measure": "min(amt)", "error_if": "< -2"}, (-3, None, 1)),
        ({"error_if": None}, (3, 1, None)),
    ],
)
def test_data_test_verdict_respects_options(frame, options, expected):
    df = frame("id int, amt int", (1, -1), (2, -2), (3, -3), (4, 5), (None, None))
    data_test = DataTest(
        "negative", "amt < 0", **{"warn_if": "> 0", "error_if": "> 2", **options}
    )
    assert_rows_equal(data_test.verdict(df), [expected])


def test_suite_continues_after_error_and_stores_failures(workspace, frame):
    find_duplicate_ids = partial(repeated_keys, keys=["id"])
    suite = [DataTest("broken", "typo > 0"), DataTest("unique", find_duplicate_ids)]
    target = workspace.target("t")
    report_df = run_tests(
        frame("id int", (1,), (1,), (None,), (None,)), suite, store_beside=target
    )
    assert_rows_equal(
        report_df.selectExpr("* EXCEPT (error)", "contains(error, 'typo')"),
        [("broken", None, None, 1, True), ("unique", 1, 1, 1, None)],
    )
    assert_rows_equal(target.beside("unique").read(), [(1, 2)])


def test_count_nulls_on_empty_table(frame):
    assert_rows_equal(count_nulls(frame("a int"), ["a"]), [("a", 0, 0)])


def test_only_multiset_diff_detects_duplicates(frame):
    df_a = frame("x int", (1,), (1,), (2,), (None,))
    df_b = frame("X int", (1,), (2,), (2,), (None,))
    modes = ["distinct", "multiset"]
    assert_rows_equal(
        diff_summary(df_a, df_b, modes=modes), [("distinct", 0, 0), ("multiset", 0, 2)]
    )
    assert_rows_equal(
        diff_summary(df_a.limit(0), df_b, modes=modes),
        [("distinct", -4, 3), ("multiset", -4, 4)],
    )
    assert_rows_equal(diff_summary(df_a.limit(0), df_b.limit(0)), [("distinct", 0, 0)])
    assert_rows_equal(find_differing_rows(df_a, df_b), [(1, 2, 1), (2, 1, 2)])
    with pytest.raises(SettingError):
        diff_summary(df_a, df_b, modes=["fuzzy"])


@pytest.mark.parametrize("changed", [0, 300, 10_000, 400_000])
def test_diff_estimate_is_within_tolerance_when_sketches_are_full(spark, changed):
    row_count = 1_000_000
    estimate = estimate_diff(
        spark.range(row_count), spark.range(changed, row_count + changed, 1, 3)
    ).first()
    tolerance = max(0.1 * 2 * changed, 0.001 * 2 * row_count) if changed else 0
    assert (estimate.rows_a, estimate.rows_b) == (row_count, row_count)
    assert abs(estimate.mismatched_estimate - 2 * changed) <= tolerance


def test_distinct_estimates_are_within_tolerance_when_sketches_are_full(spark):
    df = spark.range(500_000).selectExpr(
        "id", "nullif(id % 90000, 0) AS k", "int(NULL) AS none"
    )
    estimates = {
        row[0]: row[3]
        for row in profile_keys(df, [["id"], ["k"], ["k", "none"]]).collect()
    }
    assert estimates == pytest.approx(
        {"id": 500_000, "k": 89_999, "k,none": 0}, rel=0.02
    )


def test_small_or_zero_variance_groups_use_pooled_model(frame):
    schema = "k int, amount double"
    varied_rows = [(1, float(-i)) for i in range(30)]
    other_rows = (
        [(2, 5.0)] * 40
        + [(3, 1.0), (3, 9.0), (1, None)]
        + [(None, a) for _, a in varied_rows]
    )
    models = fit_amount_models(frame(schema, *varied_rows, *other_rows), "k", "amount")
    test_df = frame(schema, *((key, 1e9) for key in (1, 2, 3, 4, None)), (1, None))
    scored_rows = score_amounts(test_df, models, "k", "amount").collect()
    assert len(scored_rows) == 5
    for row in scored_rows:
        log_amounts = np.log1p(
            [
                abs(a)
                for _, a in varied_rows + other_rows * (row.k != 1)
                if a is not None
            ]
        )
        assert (row.pooled, row.should_error) == (row.k != 1, 1)
        assert row.score == pytest.approx(
            (np.log1p(1e9) - log_amounts.mean()) / log_amounts.std(ddof=1)
        )


@pytest.mark.parametrize("training", [[], [(1, 5.0)], [(1, 5.0)] * 50])
def test_undefined_score_is_null(frame, training):
    models = fit_amount_models(frame("k int, amount double", *training), "k", "amount")
    scored_df = score_amounts(
        frame("k int, amount double", (1, 9.0)), models, "k", "amount"
    )
    assert_rows_equal(scored_df.select("score", "should_warn"), [(None, None)])


def test_volume_model_matches_least_squares(frame):
    days = [date(2023, 1, 1) + timedelta(offset) for offset in range(70)]
    counts = np.random.default_rng(5).integers(0, 9, len(days))
    events = [("a", day) for day, count in zip(days, counts) for _ in range(count)]
    events = frame(
        "k string, day date", *events, ("rare", days[0]), (None, days[0]), ("a", None)
    )
    design_matrix = np.column_stack([np.arange(70), np.eye(7)[np.arange(70) % 7]])
    fitted = design_matrix @ np.linalg.lstsq(design_matrix[:60], counts[:60])[0]

    models = fit_volume_models(events, "k", "day", days[0], days[59])
    scored_rows = (
        score_volumes(events, models, "k", "day", days[60], days[69])
        .orderBy("day")
        .collect()
    )
    assert [row.actual for row in scored_rows] == list(counts[60:])
    assert [row.expected for row in scored_rows] == pytest.approx(fitted[60:])
    assert scored_rows[0].spread == pytest.approx(
        np.sqrt(np.mean((counts - fitted)[:60] ** 2))
    )


def test_type_hints_fall_back_from_name_to_suffix_to_most_common_type(frame):
    suffix_rows = [("DUE_DT", "DATE"), ("PAY_DT", "DATE"), ("ODD_DT", "CHAR")]
    tied_rows = [("TIE", "B"), ("tie ", "A")]
    train_df = frame(
        "name string, kind string", *suffix_rows, *tied_rows, *[("N", "INT")] * 3
    )
    test_df = frame("name string", (" odd_dt",), ("NEW_DT",), ("TIE",), ("OTHER",))
    predictions_df = predict_types(
        test_df, fit_type_hints(train_df, "name", "kind"), "name"
    )
    assert_rows_equal(
        predictions_df.drop("name"),
        [("CHAR", "CHAR"), ("DATE", "INT"), ("A", "A"), ("INT", "INT")],
    )
    untrained_predictions_df = predict_types(
        test_df, fit_type_hints(train_df.limit(0), "name", "kind"), "name"
    )
    assert_rows_equal(untrained_predictions_df.select("predicted_type"), [(None,)] * 4)
