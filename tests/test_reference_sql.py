"""Spark results against independent DuckDB statements of the same quantities.

Each statement is defined beside the code it checks.  They run on the
smallest sized tables and on the small tables with nulls and repeats.
"""

from __future__ import annotations

import pytest

from rowcompare import assert_same_rows
from effectlab.plans import effects_report as er
from effectlab.plans import working_set as wsm
from effectlab.plans import preparation, profiles, quality, splits

CASES = {
    "working_set": (splits.build_working_set_rows, wsm.WORKING_SET_SQL),
    "mean_baseline": (er.mean_baseline, er.MEAN_BASELINE_SQL),
    "group_effect": (er.group_effect, er.GROUP_EFFECT_SQL),
    "shrunk_effect": (er.shrunk_effect, er.SHRUNK_EFFECT_SQL),
    "effects_fit": (er.effects_fit, er.EFFECTS_FIT_SQL),
    "effects_predict": (er.effects_predict, er.EFFECTS_PREDICT_SQL),
    "rmse": (er.rmse_of_predictions, er.RMSE_SQL),
    "effect_lookup": (er.effect_lookup, er.EFFECT_LOOKUP_SQL),
    "fill_mean": (er.fill_mean, er.FILL_MEAN_SQL),
    "fill_zero": (er.fill_zero, er.FILL_ZERO_SQL),
    "effects_ladder": (er.effects_ladder, er.EFFECTS_LADDER_SQL),
    "rounded_key_effects": (er.rounded_key_effects, er.ROUNDED_KEY_EFFECTS_SQL),
    "unseen_key_counts": (er.unseen_key_counts, er.UNSEEN_KEY_COUNTS_SQL),
    "cohort_effect": (er.cohort_effect, er.COHORT_EFFECT_SQL),
    "regularized_fit": (er.regularized_fit, er.REGULARIZED_FIT_SQL),
    "penalty_sweep": (er.penalty_sweep, er.PENALTY_SWEEP_SQL),
    "best_penalty": (er.best_penalty, er.BEST_PENALTY_SQL),
    "final_validation": (er.final_validation, er.FINAL_VALIDATION_SQL),
    "final_validation_refit": (er.final_validation_refit, er.FINAL_VALIDATION_REFIT_SQL),
    "tune_and_validate": (er.tune_and_validate, er.TUNE_AND_VALIDATE_SQL),
    "split_sizes": (profiles.split_sizes, profiles.SPLIT_SIZES_SQL),
    "target_moments": (profiles.target_moments, profiles.TARGET_MOMENTS_SQL),
    "win_loss_tally": (profiles.win_loss_tally, profiles.WIN_LOSS_TALLY_SQL),
    "season_home_win_rate": (profiles.season_home_win_rate, profiles.SEASON_HOME_WIN_RATE_SQL),
    "cohort_filter": (profiles.cohort_filter, profiles.COHORT_FILTER_SQL),
    "high_scorers": (profiles.high_scorers, profiles.HIGH_SCORERS_SQL),
    "distinct_counts": (profiles.distinct_counts, profiles.DISTINCT_COUNTS_SQL),
    "paired_spreads": (preparation.paired_spreads, preparation.PAIRED_SPREADS_SQL),
    "drop_incomplete": (preparation.drop_incomplete, preparation.DROP_INCOMPLETE_SQL),
    "detail_join": (preparation.detail_join, preparation.DETAIL_JOIN_SQL),
    "orphan_details": (quality.orphan_details, quality.ORPHAN_DETAILS_SQL),
    "null_audit": (preparation.null_audit, preparation.NULL_AUDIT_SQL),
    "null_counts": (preparation.null_counts, preparation.NULL_COUNTS_SQL),
    "side_profile": (profiles.side_profile, profiles.SIDE_PROFILE_SQL),
    "hot_shooting": (profiles.hot_shooting, profiles.HOT_SHOOTING_SQL),
    "test_train_game_overlap": (profiles.test_train_game_overlap, profiles.TEST_TRAIN_GAME_OVERLAP_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_smallest_tables(spark, sf001, name):
    fn, sql = CASES[name]
    assert_same_rows(fn(spark, sf001), sql, sf001)


@pytest.mark.parametrize("name", ["working_set", "effects_fit", "effects_ladder", "penalty_sweep",
                                  "unseen_key_counts", "tune_and_validate", "split_sizes",
                                  "win_loss_tally", "cohort_filter", "paired_spreads", "drop_incomplete",
                                  "detail_join", "distinct_counts", "orphan_details", "null_audit", "null_counts", "hot_shooting",
                                  "test_train_game_overlap"])
def test_tables_with_nulls_and_repeats(spark, odd, name):
    fn, sql = CASES[name]
    assert_same_rows(fn(spark, odd), sql, odd)
