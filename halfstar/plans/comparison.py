"""Sensitivity analysis: run the study under several configurations and compare the results."""

import hashlib
import json
from collections.abc import Mapping
from fractions import Fraction
from functools import partial
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from halfstar.operators.sampling import SampleSpec
from halfstar.operators.splits import SPLIT_NAMES
from halfstar.plans.common import stored_table
from halfstar.plans.settings import StudySettings
from halfstar.plans.study import (
    HOLDOUT_METHOD,
    MODEL_METHODS,
    prepare_exports,
    write_results,
)
from halfstar.session import run_concurrently, create_local_df
from halfstar.sources.archives import RATINGS_MEMBER, MemberNames
from halfstar.sources.folder import OutputFolder
from halfstar.sources.listing import list_files
from halfstar.sources.replay import restore_archives
from halfstar.sources.workspace import resolve_output_folder

COMPARISON_SCHEMA = """
    run_name STRING, n_train BIGINT, n_test BIGINT, n_holdout BIGINT, constant_rmse DOUBLE,
    mean_rmse DOUBLE, plain_rmse DOUBLE, lambda_value DOUBLE, tuned_rmse DOUBLE,
    holdout_rmse DOUBLE, meets_objective BOOLEAN"""


class RunConfigs(dict[str, StudySettings]):
    """Study settings keyed by run name."""

    @classmethod
    def from_json(cls, text: str) -> Self:
        runs: Mapping[str, dict] = json.loads(text)
        return cls(
            {
                name: StudySettings.from_json(json.dumps(config))
                for name, config in runs.items()
            }
        )


STANDARD_RUNS = RunConfigs(
    default=StudySettings(),
    recovered=StudySettings(
        members=MemberNames(ratings=(RATINGS_MEMBER, "export/Ratings.DAT"))
    ),
    strict=StudySettings(
        holdout=SampleSpec(Fraction(1, 5), seed=2),
        test=SampleSpec(Fraction(1, 4), seed=2025),
        lambdas=tuple(step / 4 for step in range(81)),
        objective=0.8,
    ),
)


def compare_studies(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    runs: RunConfigs = STANDARD_RUNS,
) -> DataFrame:
    """Run the study on a folder of zipped exports once per configuration, and compare the RMSEs.

    Each run writes to its own folder under ``runs``, keyed by a hash of its settings and inputs,
    so it never resumes from stale output. The result table in ``comparisons`` is keyed likewise.
    """
    output = OutputFolder(spark, output_dir)
    fingerprint = list_files(spark, input_dir).fingerprint

    def run(name: str, settings: StudySettings) -> tuple:
        folder = output / f"runs/{name}-{_hash_inputs(fingerprint, settings)}"
        prepare_exports(spark, input_dir, folder.path, settings)
        results = {row.method: row for row in write_results(folder, settings).collect()}
        baselines = dict(
            folder.read("baselines").select("method", "test_rmse").collect()
        )
        unregularized, tuned, holdout = (
            results[method] for method in (*MODEL_METHODS[-2:], HOLDOUT_METHOD)
        )
        meets_objective = (
            None
            if holdout.exact_rmse is None
            else holdout.exact_rmse <= settings.objective
        )
        return (
            *(name, *(folder.read(split).count() for split in SPLIT_NAMES)),
            *(baselines["constant"], baselines["mean"], unregularized.exact_rmse),
            *(
                tuned.lambda_value,
                tuned.exact_rmse,
                holdout.exact_rmse,
                meets_objective,
            ),
        )

    def build_comparison() -> DataFrame:
        rows = run_concurrently(
            spark, [partial(run, *run_args) for run_args in runs.items()]
        )
        return create_local_df(spark, rows, COMPARISON_SCHEMA)

    return stored_table(
        output / "comparisons", _hash_inputs(fingerprint, runs), build_comparison
    )


def compare_study_settings(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    runs: RunConfigs = STANDARD_RUNS,
) -> DataFrame:
    """Compare study configurations on the archived downloads.

    The standard runs are the default settings, a run that also reads a misnamed ratings file in
    the archives, and a run with stricter settings.
    """
    output = resolve_output_folder(spark, output_dir)
    return compare_studies(spark, restore_archives(data_dir, output), output.path, runs)


def _hash_inputs(*inputs: object) -> str:
    return hashlib.sha256(repr(inputs).encode()).hexdigest()[:16]
