"""Command-line interface that exposes each job in :mod:`halfstar.plans` as a subcommand."""

import argparse
import inspect
from collections.abc import Callable, Sequence
from types import ModuleType

from pyspark.sql import DataFrame

from halfstar.plans import (
    catalogue,
    charts,
    comparison,
    estimates,
    evaluation,
    exploration,
    fitting,
    ingest,
    latent,
    profile,
    serving,
    splits,
    streams,
    study,
    tuning,
    upkeep,
)
from halfstar.session import build_session

JOB_MODULES = (
    study,
    comparison,
    ingest,
    upkeep,
    catalogue,
    profile,
    charts,
    exploration,
    estimates,
    splits,
    fitting,
    tuning,
    evaluation,
    serving,
    latent,
    streams,
)


def discover_jobs(
    modules: Sequence[ModuleType] = JOB_MODULES,
) -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in ``modules`` that take ``spark``, keyed by name."""
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and "spark" in inspect.signature(function).parameters
    }


def build_parser(
    modules: Sequence[ModuleType] = JOB_MODULES,
) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job, deriving its options from the job's signature."""
    parser = argparse.ArgumentParser(
        prog="halfstar", description="Run one job on Spark."
    )
    parser.add_argument(
        "--master", help="Spark master; by default that of spark-submit"
    )
    parser.add_argument("--conf", action="append", default=[], metavar="KEY=VALUE")
    parser.add_argument(
        "--rows", type=int, default=20, help="how many result rows to print"
    )
    parser.add_argument(
        "--save", metavar="PATH", help="also write the result to a new folder"
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in discover_jobs(modules).items():
        description = inspect.getdoc(job)
        summary = description.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, help=summary, description=description)
        for parameter in list(inspect.signature(job).parameters.values())[1:]:
            is_required = parameter.default is parameter.empty
            subparser.add_argument(
                f"--{parameter.name.replace('_', '-')}",
                type=_get_argument_type(parameter.annotation),
                required=is_required,
                default=None if is_required else parameter.default,
            )
    return parser


def _get_argument_type(annotation: object) -> Callable[[str], object]:
    """Return the argparse converter: ``int``, ``float``, the type's ``from_json``, or ``str``."""
    return (
        annotation
        if annotation in (int, float)
        else getattr(annotation, "from_json", str)
    )


def main(
    argv: Sequence[str] | None = None, modules: Sequence[ModuleType] = JOB_MODULES
) -> None:
    """Run one job and print the first rows of its result."""
    options = vars(build_parser(modules).parse_args(argv))
    master, conf, n_rows, save_path, job_name = map(
        options.pop, ("master", "conf", "rows", "save", "job")
    )
    spark = build_session(master, dict(entry.split("=", 1) for entry in conf))
    result_df = discover_jobs(modules)[job_name](spark, **options)
    if save_path:
        result_df.write.parquet(save_path)
        result_df = spark.read.parquet(save_path)
    result_df.show(n_rows, truncate=80)
