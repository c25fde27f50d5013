"""Compare every job that can be expressed in SQL with its reference query."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from halfstar.plans import (
    catalogue,
    catalogue_sql,
    charts,
    charts_sql,
    evaluation,
    evaluation_sql,
    exploration,
    exploration_sql,
    fitting,
    fitting_sql,
    ingest,
    ingest_sql,
    profile,
    profile_sql,
    serving,
    serving_sql,
    splits,
    splits_sql,
    streams,
    streams_sql,
    study,
    study_sql,
    tuning,
    tuning_sql,
    upkeep,
    upkeep_sql,
)
from tests.support import NO_BROADCAST, assert_matches_sql, session_settings

SQL_BY_JOB = {
    study.model_leaderboard: study_sql.LEADERBOARD,
    study.final_model_summary: study_sql.IN_SAMPLE_SUMMARY,
    study.holdout_rmse: study_sql.HOLDOUT_ERROR,
    exploration.exploration_report: exploration_sql.HEADLINE_FIGURES,
    ingest.ingest_ratings: ingest_sql.TYPED_RATINGS,
    ingest.ingest_movies: ingest_sql.TYPED_MOVIES,
    ingest.build_rating_facts: ingest_sql.RATING_FACTS,
    ingest.stage_rating_files: ingest_sql.FILE_SUMMARIES,
    ingest.quarantine_rating_lines: ingest_sql.REJECTED_LINES,
    upkeep.integrity_checks: upkeep_sql.VIOLATION_COUNTS,
    upkeep.dense_rating_core: upkeep_sql.DENSE_CORE,
    upkeep.bucket_ratings: upkeep_sql.RATINGS_WITH_MOVIE_MEANS,
    upkeep.classify_feed_events: upkeep_sql.EVENT_NOVELTY,
    upkeep.append_new_ratings: upkeep_sql.APPENDED_RATINGS,
    upkeep.upsert_latest_ratings: upkeep_sql.MERGED_RATINGS,
    upkeep.rating_change_feed: upkeep_sql.CHANGED_RATINGS,
    upkeep.backfill_latest_ratings: upkeep_sql.BACKFILLED_RATINGS,
    catalogue.parse_title_year: catalogue_sql.NAMES_AND_YEARS,
    catalogue.movie_genre_rows: catalogue_sql.GENRE_ROWS,
    catalogue.rating_features: catalogue_sql.RATING_FEATURES,
    profile.dataset_overview: profile_sql.OVERVIEW,
    profile.null_profile: profile_sql.NULL_COUNTS,
    profile.rating_value_shares: profile_sql.VALUE_SHARES,
    profile.star_kind_shares: profile_sql.STAR_SHARES,
    profile.top_titles: profile_sql.TOP_TITLES,
    profile.most_active_users: profile_sql.MOST_ACTIVE_USERS,
    profile.low_activity_counts: profile_sql.LOW_ACTIVITY,
    profile.movie_rating_stats: profile_sql.MOVIE_STATS,
    profile.user_rating_stats: profile_sql.USER_STATS,
    profile.frequent_user_means: profile_sql.FREQUENT_USER_MEANS,
    profile.genre_stats: profile_sql.GENRE_STATS,
    profile.release_year_stats: profile_sql.RELEASE_YEAR_STATS,
    profile.review_week_stats: profile_sql.REVIEW_WEEK_STATS,
    charts.rating_histogram: charts_sql.RATING_HISTOGRAM,
    charts.movie_mean_histogram: charts_sql.MOVIE_MEAN_HISTOGRAM,
    charts.user_mean_histogram: charts_sql.USER_MEAN_HISTOGRAM,
    charts.user_activity_histogram: charts_sql.USER_ACTIVITY_HISTOGRAM,
    charts.movie_effect_histogram: charts_sql.MOVIE_EFFECT_HISTOGRAM,
    charts.release_year_trend: charts_sql.RELEASE_YEAR_TREND,
    charts.release_year_residuals: charts_sql.RELEASE_YEAR_RESIDUALS,
    splits.stratified_sample: splits_sql.STRATIFIED_SAMPLE,
    splits.split_holdout: splits_sql.DEV_AND_HOLDOUT,
    splits.split_nested: splits_sql.TRAIN_TEST_AND_HOLDOUT,
    splits.split_audit: splits_sql.SPLIT_COVERAGE,
    splits.repair_feed_holdout: splits_sql.FEED_TEST_SET,
    fitting.movie_effects: fitting_sql.MOVIE_EFFECTS,
    fitting.user_effects: fitting_sql.USER_EFFECTS,
    fitting.fit_bias_model: fitting_sql.UNSHRUNK_EFFECTS,
    fitting.fit_regularized_model: fitting_sql.SHRUNK_EFFECTS,
    tuning.lambda_sweep: tuning_sql.ERROR_BY_LAMBDA,
    tuning.compare_shrinkage_rules: tuning_sql.BEST_LAMBDA_BY_RULE,
    tuning.cross_validate_lambda: tuning_sql.CROSS_VALIDATED_ERRORS,
    evaluation.baseline_rmse: evaluation_sql.NAIVE_ERRORS,
    evaluation.model_ladder: evaluation_sql.ERRORS_BY_STEP,
    evaluation.predict_test_ratings: evaluation_sql.TEST_PREDICTIONS,
    evaluation.error_by_genre: evaluation_sql.ERRORS_BY_GENRE,
    evaluation.error_by_support: evaluation_sql.ERRORS_BY_SUPPORT,
    evaluation.prediction_calibration: evaluation_sql.CALIBRATION,
    evaluation.backtest_latest_weeks: evaluation_sql.ERRORS_ON_LATEST_WEEKS,
    evaluation.evaluate_on_feed: evaluation_sql.ERRORS_ON_FEED,
    serving.score_request_batch: serving_sql.REQUEST_PREDICTIONS,
    serving.explain_predictions: serving_sql.PREDICTION_PARTS,
    serving.recommend_unrated_movies: serving_sql.RECOMMENDATIONS,
    serving.top_movies_per_genre: serving_sql.GENRE_CHARTS,
    streams.stream_ingest_ratings: ingest_sql.VALID_TYPED_RATINGS,
    streams.stream_rating_features: streams_sql.EVENT_FEATURES,
    streams.stream_latest_ratings: streams_sql.LATEST_RATINGS,
    streams.stream_weekly_ratings: streams_sql.WEEKLY_RATINGS,
    streams.stream_top_titles: streams_sql.FEED_TOP_TITLES,
    streams.stream_movie_effects: streams_sql.CURRENT_MOVIE_EFFECTS,
    streams.stream_user_effects: streams_sql.CURRENT_USER_EFFECTS,
    streams.stream_score_requests: streams_sql.SCORED_REQUESTS,
    streams.stream_rmse_monitor: streams_sql.DAILY_ERRORS,
}


@pytest.fixture(scope="module", params=["sample_dir", "awkward_dir"])
def comparisons(request, spark):
    """Run the selected comparisons concurrently, since they mostly wait on tables this small.

    Broadcast joins are disabled for the edge-case tables so their hot keys exercise salted joins.
    """
    data_dir = request.getfixturevalue(request.param)
    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]

    def compare_with_sql(job):
        assert_matches_sql(job(spark, data_dir), SQL_BY_JOB[job], data_dir)

    settings = NO_BROADCAST if request.param == "awkward_dir" else {}
    with session_settings(spark, settings), ThreadPoolExecutor(4) as pool:
        jobs = [case["job"] for case in cases if case["comparisons"] == request.param]
        yield {job: pool.submit(compare_with_sql, job) for job in jobs}
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("job", SQL_BY_JOB, ids=lambda job: job.__name__)
def test_job_matches_reference_sql(comparisons, job):
    comparisons[job].result()
