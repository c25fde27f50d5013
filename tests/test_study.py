"""Tests comparing the study run on zip archives with SQL over independently extracted lines."""

from pathlib import Path

import pandas as pd
import pytest

from halfstar.models.bias import ALL_TERMS, STUDY_DAMPED_TERMS
from halfstar.plans import (
    charts_sql,
    common_sql,
    comparison,
    exploration_sql,
    ingest_sql,
    profile_sql,
    splits_sql,
    study,
    study_sql,
    tuning_sql,
)
from halfstar.sources.archives import MEMBERS, RATINGS_MEMBER
from halfstar.sources.tables import RATING_SCHEMA
from tests.brute_force import predict, root_mean_square, unzip_in_memory
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    get_file_mtimes,
    rows_of,
    run_sql,
    table_rows,
    write_tables,
    make_zip_bytes,
)
from tests.test_splits import reference_split

EXPLORATION_TABLES = {
    "null_counts": profile_sql.NULL_COUNTS,
    "top_titles": profile_sql.TOP_TITLES,
    "genres": profile_sql.GENRE_STATS,
    "release_years": profile_sql.RELEASE_YEAR_STATS,
    "release_year_trend": charts_sql.RELEASE_YEAR_TREND,
    "rating_histogram": charts_sql.RATING_HISTOGRAM,
    "movie_mean_histogram": charts_sql.MOVIE_MEAN_HISTOGRAM,
    "user_mean_histogram": charts_sql.USER_MEAN_HISTOGRAM,
    "user_activity_histogram": charts_sql.USER_ACTIVITY_HISTOGRAM,
}


def write_typed_tables(facts: list[tuple], output_dir: Path) -> str:
    movies = {(row[1], *row[4:6]) for row in facts if row[1] is not None}
    return write_tables(output_dir, ratings=[row[:4] for row in facts], movies=movies)


def write_unpacked_tables(data_dir: str, output_dir: Path) -> str:
    """Extract the archives and write their contents as ``ratings`` and ``movies`` tables."""
    extracted = [
        unzip_in_memory(row[2]) or {} for row in table_rows(data_dir, "rating_archives")
    ]
    rating_lines, movie_lines = (
        [(0, member, line) for members in extracted for line in members.get(member, [])]
        for member in MEMBERS
    )
    lines_dir = write_tables(
        output_dir / "lines", rating_lines=rating_lines, movie_lines=movie_lines
    )
    return write_typed_tables(
        rows_of(run_sql(ingest_sql.RATING_FACTS, lines_dir)), output_dir / "typed"
    )


def test_export_split_matches_typed_ratings_split(spark, any_dir, tmp_path):
    sql = f"""
        SELECT user_id, movie_id, rating, ts, title, genres, split
        FROM ({splits_sql.DEV_AND_HOLDOUT}) LEFT JOIN movies USING (movie_id)"""
    typed_dir = write_unpacked_tables(any_dir, tmp_path)
    assert_matches_sql(study.prepare_dev_holdout(spark, any_dir), sql, typed_dir)


def test_interrupted_study_resumes_with_correct_results(
    spark, any_dir, tmp_path, output, monkeypatch
):
    def interrupt(*_):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(study, "score_grid", interrupt)
        study.run_full_study(spark, any_dir, output.path)
    assert {"train", "test", "holdout", "quarantine"} <= set(output.names())
    mtimes_before = get_file_mtimes(output.path)

    typed_dir = write_unpacked_tables(any_dir, tmp_path)
    in_sample = next(
        row
        for row in rows_of(run_sql(study_sql.IN_SAMPLE_SUMMARY, typed_dir))
        if row[3]
    )
    ((best_lambda, _, _, _, holdout_rmse, _),) = rows_of(
        run_sql(study_sql.HOLDOUT_ERROR, typed_dir)
    )
    expected = [
        (step, method, best_lambda if step == 6 else None, *errors)
        for step, method, *errors in rows_of(run_sql(study_sql.LEADERBOARD, typed_dir))
    ]
    expected.append((7, *in_sample))
    expected.append(
        (
            8,
            "Hold-out RMSE",
            best_lambda,
            round(holdout_rmse, 5),
            round(holdout_rmse - 0.8649, 5),
        )
    )
    assert_same_rows(study.run_full_study(spark, any_dir, output.path), expected)
    assert mtimes_before.items() <= get_file_mtimes(output.path).items()

    dev_dir = write_typed_tables(rows_of(output.read("dev")), tmp_path / "dev")
    for name, sql in EXPLORATION_TABLES.items():
        assert_matches_sql(output.read(f"exploration/{name}"), sql, dev_dir)
    assert_matches_sql(
        output.read("exploration/figures"), exploration_sql.HEADLINE_FIGURES, typed_dir
    )
    curve = rows_of(run_sql(tuning_sql.ERROR_BY_LAMBDA, typed_dir))
    assert_same_rows(output.read("tuning_curve"), curve)
    assert_same_rows(
        output.read("chosen_lambda"), [row for row in curve if row[1] == best_lambda]
    )
    train_dir = write_tables(
        tmp_path / "train", ratings=rows_of(output.read("train", RATING_SCHEMA))
    )
    histogram_df = output.read("movie_effect_histogram")
    assert_matches_sql(histogram_df, charts_sql.MOVIE_EFFECT_HISTOGRAM, train_dir)
    n_frequent = sum(
        row.n_users for row in output.read("frequent_user_histogram").collect()
    )
    assert n_frequent == len(run_sql(profile_sql.FREQUENT_USER_MEANS, train_dir))

    mtimes_before = get_file_mtimes(output.path)
    assert_same_rows(study.run_full_study(spark, any_dir, output.path), expected)
    assert get_file_mtimes(output.path) == mtimes_before


def test_resume_fails_when_input_archives_change(spark, tmp_path, output):
    downloads_dir = tmp_path / "downloads"
    downloads_dir.mkdir()
    (downloads_dir / "first.zip").write_bytes(b"")
    assert study.prepare_exports(spark, str(downloads_dir), output.path).isEmpty()
    (downloads_dir / "second.zip").write_bytes(b"")
    with pytest.raises(ValueError, match="holds the outputs of"):
        study.prepare_exports(spark, str(downloads_dir), output.path)


def split_by_sorting(pdf: pd.DataFrame, spec) -> tuple[pd.DataFrame, pd.DataFrame]:
    rating_cols = list(pdf.columns[:4])
    marked_rows = reference_split(list(pdf[rating_cols].itertuples(index=False)), spec)
    marked = pdf.drop_duplicates().merge(
        pd.DataFrame(marked_rows, columns=[*rating_cols, "no", "drawn"])
    )
    unsampled = marked[~marked.drawn]
    is_held_out = (
        marked.drawn
        & marked.user_id.isin(unsampled.user_id)
        & marked.movie_id.isin(unsampled.movie_id)
    )
    return marked.loc[~is_held_out, pdf.columns], marked.loc[is_held_out, pdf.columns]


def reference_comparison(typed_dir: str, settings) -> tuple:
    def compute_rmse(
        train_pdf: pd.DataFrame, eval_pdf: pd.DataFrame, penalty: float, damped
    ) -> float:
        predicted = predict(
            train_pdf, eval_pdf, dict.fromkeys(ALL_TERMS, penalty), damped
        )
        return root_mean_square(predicted - eval_pdf.rating)

    sql = f"WITH {common_sql.VALID_RATINGS_CTE}, {common_sql.ATTRIBUTES_CTE} {common_sql.with_model_keys_sql('valid')}"
    dev, holdout = split_by_sorting(
        run_sql(sql, typed_dir).to_pandas(), settings.holdout
    )
    train, test = split_by_sorting(dev, settings.test)
    tuned_rmse, best_lambda = min(
        (compute_rmse(train, test, lam, STUDY_DAMPED_TERMS), lam)
        for lam in settings.lambdas
    )
    holdout_rmse = compute_rmse(dev, holdout, best_lambda, STUDY_DAMPED_TERMS)
    baseline_rmses = (
        root_mean_square(test.rating - baseline)
        for baseline in (2.5, train.rating.mean())
    )
    metrics = (
        *baseline_rmses,
        compute_rmse(train, test, 0, ()),
        best_lambda,
        tuned_rmse,
        holdout_rmse,
    )
    return (
        len(train),
        len(test),
        len(holdout),
        *metrics,
        holdout_rmse <= settings.objective,
    )


def test_each_comparison_run_uses_its_own_settings(spark, sample_dir, tmp_path, output):
    ratings = [row for row in table_rows(sample_dir, "ratings") if None not in row][
        :3_000
    ]
    standard_content, misnamed_content = (
        "".join("{}::{}::{}::{}\n".format(*row) for row in rows)
        for rows in (ratings[:2_500], ratings[2_500:])
    )
    archive = make_zip_bytes(
        {RATINGS_MEMBER: standard_content, "export/Ratings.DAT": misnamed_content}
    )
    data_dir = write_tables(
        tmp_path / "raw", rating_archives=[(1, "export.zip", archive)]
    )
    expected = {}
    for name, settings in comparison.STANDARD_RUNS.items():
        ingested = ratings if name == "recovered" else ratings[:2_500]
        expected[name] = reference_comparison(
            write_tables(tmp_path / name, ratings=ingested), settings
        )
    actual = comparison.compare_study_settings(spark, data_dir, output.path)
    assert_same_rows(actual, [(name, *metrics) for name, metrics in expected.items()])

    updated_configs = comparison.RunConfigs(default=comparison.STANDARD_RUNS["strict"])
    actual = comparison.compare_study_settings(
        spark, data_dir, output.path, updated_configs
    )
    assert_same_rows(actual, [("default", *expected["strict"])])


def test_stored_summary_flags_rmse_as_in_sample(spark, tmp_path, output):
    data_dir = write_tables(tmp_path, ratings=[(1, 1, 3.0, ts) for ts in range(20)])
    study.final_model_summary(spark, data_dir, output.path)
    summary_df = output.read("summary").select("method", "rmse", "in_sample")
    assert_same_rows(
        summary_df, [("Objective", 0.8649, False), ("Final RMSE", 0.0, True)]
    )
