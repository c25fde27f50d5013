"""Tests for the physical plan properties that determine how the jobs scale."""

import re

import pytest

from halfstar.plans import catalogue, estimates, fitting, profile, upkeep
from halfstar.sources.delimited import get_accepted_ratings, validate_rating_lines
from halfstar.sources.tables import read_table
from tests.support import get_physical_plan

SUMMARY_JOBS = [
    profile.dataset_overview,
    profile.null_profile,
    profile.rating_value_shares,
    profile.star_kind_shares,
    profile.top_titles,
    profile.most_active_users,
    profile.user_rating_stats,
    profile.genre_stats,
    profile.release_year_stats,
    profile.review_week_stats,
    upkeep.integrity_checks,
    fitting.movie_effects,
    estimates.approx_audience_by_genre,
    estimates.approx_weekly_audience,
    estimates.approx_popular_movies,
]


def get_executed_plan(df) -> str:
    df.collect()
    return get_physical_plan(df)


@pytest.mark.parametrize("job", SUMMARY_JOBS, ids=lambda job: job.__name__)
def test_summary_jobs_aggregate_before_shuffle_and_run_in_jvm(spark, sample_dir, job):
    plan = get_physical_plan(job(spark, sample_dir))
    assert not re.search("Python|MapInArrow|CartesianProduct|NestedLoop", plan)
    fragments_above_scans = plan.split("FileScan parquet")[:-1]
    columns_per_scan = re.findall(r"FileScan parquet \[(.*?)\]", plan)
    for fragment, columns in zip(fragments_above_scans, columns_per_scan, strict=True):
        if re.search("user_id|rating", columns):
            assert "Aggregate" in fragment.rpartition("Exchange")[2]


def test_scans_prune_unused_columns(spark, sample_dir):
    def get_read_schemas(job) -> set[str]:
        return set(
            re.findall(
                r"ReadSchema: struct<(.*?)>", get_physical_plan(job(spark, sample_dir))
            )
        )

    assert get_read_schemas(profile.star_kind_shares) == {"rating:double"}
    assert get_read_schemas(profile.top_titles) == {
        "movie_id:bigint",
        "movie_id:bigint,title:string",
    }
    assert get_read_schemas(catalogue.movie_genre_rows) == {
        "movie_id:bigint,genres:string"
    }


def test_validity_filter_is_pushed_down_to_scan(spark, sample_dir, capsys):
    profile.genre_stats(spark, sample_dir).explain("formatted")
    pushed_filters = " ".join(re.findall("PushedFilters: .*", capsys.readouterr().out))
    assert "IsNotNull(ts)" in pushed_filters
    assert (
        "GreaterThanOrEqual(rating,0.5), LessThanOrEqual(rating,5.0)" in pushed_filters
    )


@pytest.mark.parametrize(
    "job",
    [profile.rating_value_shares, profile.top_titles, profile.most_active_users],
    ids=lambda job: job.__name__,
)
def test_total_and_group_aggregates_reuse_exchange(spark, sample_dir, job):
    assert "ReusedExchange" in get_executed_plan(job(spark, sample_dir))


def test_filtering_parsed_lines_does_not_reparse(spark, sample_dir):
    lines_df = read_table(spark, sample_dir, "rating_lines")
    assert (
        get_physical_plan(get_accepted_ratings(validate_rating_lines(lines_df))).count(
            "split("
        )
        == 1
    )
