"""Test the CLI, and empty-input handling for jobs that have no fixed expected result."""

import pytest

from tastemill.cli import main
from tastemill.jobs import evaluation, factors, profiling
from tastemill.streaming import live_factors


def test_results_are_printed_by_default(spark, small_dir, capsys):
    main(["matrix_profile", small_dir])
    assert "cooccurrences" in capsys.readouterr().out


@pytest.mark.parametrize(
    ("job", "row_count"),
    [
        (evaluation.compare_models_unseen, 1),
        (evaluation.evaluate_als, 0),
        (factors.als_fold_in, 0),
        (factors.als_retrain_recommend, 0),
        (factors.als_train, 0),
        (factors.als_warm_start, 0),
        (factors.approx_factor_top_n, 0),
        (factors.csv_to_factor_model, 0),
        (factors.promote_als_model, 2),
        (factors.user_taste_segments, 0),
        (live_factors.stream_als_update, 0),
        (profiling.approx_song_listeners, 0),
    ],
)
def test_jobs_handle_empty_tables(spark, empty_dir, job, row_count):
    assert len(job(spark, empty_dir).collect()) == row_count
