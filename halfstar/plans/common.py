"""Shared job steps and helpers for reusing persisted outputs."""

from collections.abc import Callable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from halfstar.models.bias import (
    ID_TERMS,
    STUDY_LAMBDA,
    BiasModel,
    Shrinkage,
    fit_effects,
)
from halfstar.models.factors import FactorModel
from halfstar.models.registry import ModelRegistry
from halfstar.operators.buckets import get_or_create_bucketed_table
from halfstar.operators.features import with_model_keys
from halfstar.operators.splits import SPLIT_NAMES, nested_split, filter_split
from halfstar.sources.files import compute_input_fingerprint
from halfstar.sources.folder import OutputFolder
from halfstar.sources.tables import read_table, read_valid_ratings, get_table_path
from halfstar.sources.workspace import resolve_output_folder, scratch_scope


def load_split_ratings(
    spark: SparkSession, data_dir: str, split_dir: str | None = None
) -> DataFrame:
    """Load the valid ratings, materialized by ``split``: 'train', 'test' or 'holdout'.

    Jobs with the same ``split_dir`` reuse the split written by the first job to run.
    """
    ratings = read_valid_ratings(spark, data_dir)
    if split_dir is not None:
        shared_output = resolve_output_folder(
            spark, split_dir, "split_nested", data_dir
        )
        return get_or_create_splits(
            shared_output, SPLIT_NAMES, lambda: nested_split(ratings)
        )
    with scratch_scope(spark) as materialize_result:
        return materialize_result(nested_split(ratings), "split")


def load_study_rows(
    spark: SparkSession,
    data_dir: str,
    split_dir: str | None = None,
    *,
    holdout: bool = False,
) -> DataFrame:
    """Materialize the train, test and optionally holdout ratings with their model keys."""
    with scratch_scope(spark) as materialize_result:
        if split_dir is None:
            split_ratings = nested_split(read_valid_ratings(spark, data_dir))
        else:
            split_ratings = load_split_ratings(spark, data_dir, split_dir)
        selected = (
            split_ratings if holdout else filter_split(split_ratings, "train", "test")
        )
        return materialize_result(
            with_model_keys(selected, read_table(spark, data_dir, "movies")), "split"
        )


def load_bucketed_ratings(
    spark: SparkSession, data_dir: str, buckets_dir: str | None
) -> DataFrame:
    """Load the valid ratings, bucketed by movie and stored with their hot movie and user keys.

    Jobs with the same ``buckets_dir`` reuse the table written by the first job to run.
    """
    fingerprint = compute_input_fingerprint(spark, get_table_path(data_dir, "ratings"))
    shared_output = resolve_output_folder(
        spark, buckets_dir, "bucket_ratings", data_dir, fingerprint
    )
    ratings = read_valid_ratings(spark, data_dir)
    return get_or_create_bucketed_table(
        ratings, "movie_id", ["user_id"], shared_output, "ratings_by_movie"
    )


def get_or_create_tables(
    output: OutputFolder,
    names: Sequence[str],
    compute: Callable[[], Sequence[DataFrame]],
) -> list[DataFrame]:
    """Read tables from the output folder, first computing and writing any that are missing.

    ``compute`` must be deterministic, since an interrupted run may have written only some tables.
    """
    if all(output.has_table(name) for name in names):
        return [output.read(name) for name in names]
    with scratch_scope(output.spark):
        return list(output.write_all(dict(zip(names, compute(), strict=True))).values())


def stored_table(
    output: OutputFolder, name: str, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Read one table from the output folder, first computing and writing it if it is missing."""
    return get_or_create_tables(output, [name], lambda: [compute()])[0]


def get_or_create_table_group(
    output: OutputFolder, name: str, compute: Callable[[], Mapping[str, DataFrame]]
) -> OutputFolder:
    """Return a subfolder of interdependent tables, publishing them atomically if it is missing."""
    if not (output / name).exists():
        with scratch_scope(output.spark), output.publishing(name) as staging:
            staging.write_all(compute())
    return output / name


def get_or_create_splits(
    output: OutputFolder, names: Sequence[str], compute: Callable[[], DataFrame]
) -> DataFrame:
    """Write each missing split as its own table, and return the union of the named splits."""
    if missing := [name for name in names if not output.has_table(name)]:
        with scratch_scope(output.spark):
            output.write_parts(compute(), "split", missing)
    first = output.read(names[0])
    return reduce(
        DataFrame.union, (output.read(name, first.schema) for name in names[1:]), first
    )


def get_or_fit_model[Model: (BiasModel, FactorModel)](
    output: OutputFolder,
    fit: Callable[[], Model],
    name: str = "model",
    model_cls: type[Model] = BiasModel,
) -> Model:
    """Load a model from the output folder, first fitting and saving it if it is missing."""
    if (output / name).exists():
        return model_cls.load(output, name)
    with scratch_scope(output.spark):
        return fit().save(output, name)


def get_or_fit_full_model(
    data_dir: str,
    output: OutputFolder,
    shrinkage: Shrinkage,
    buckets_dir: str | None = None,
) -> BiasModel:
    """Load or fit the five-effect model on all valid ratings, using ``buckets_dir`` if given."""

    def fit() -> BiasModel:
        if buckets_dir is None:
            ratings = read_valid_ratings(output.spark, data_dir)
        else:
            ratings = load_bucketed_ratings(output.spark, data_dir, buckets_dir)
        movies = read_table(output.spark, data_dir, "movies")
        return fit_effects(ratings, shrinkage, movies=movies)

    return get_or_fit_model(output, fit)


def serving_model(
    data_dir: str, output: OutputFolder, model_dir: str | None = None
) -> BiasModel:
    """Load the regularized serving model from ``model_dir`` if given; otherwise get or fit one."""
    if model_dir is not None:
        return ModelRegistry(OutputFolder(output.spark, model_dir)).load()
    return get_or_fit_full_model(data_dir, output, Shrinkage.mixed())


def fit_movie_user_model(ratings: DataFrame) -> BiasModel:
    """Fit regularized movie and user effects, whose residuals feed the latent factor models."""
    return fit_effects(ratings, Shrinkage(STUDY_LAMBDA), ID_TERMS)
