"""Command-line interface that exposes each job as a subcommand and its parameters as options."""

import argparse
import inspect
import logging
import pkgutil
from collections.abc import Mapping, Sequence
from importlib import import_module

from pyspark.sql import SparkSession

from linkweave import plans
from linkweave.plans.common import JOBS, Job
from linkweave.session import create_session
from linkweave.sources.scratch import scratch_scope


def get_all_jobs() -> dict[str, Job]:
    """Import all plan modules and return the registered jobs, keyed and sorted by name."""
    for module in pkgutil.iter_modules(plans.__path__, f"{plans.__name__}."):
        import_module(module.name)
    return dict(sorted(JOBS.items()))


def parse_args(
    argv: Sequence[str] | None = None, jobs: Mapping[str, Job] | None = None
) -> argparse.Namespace:
    """Parse command-line arguments for one of ``jobs``, which defaults to the link-graph jobs."""
    parser = argparse.ArgumentParser("linkweave", description="Run a job on Spark.")
    subparsers = parser.add_subparsers(metavar="JOB", required=True)
    for name, job in (jobs or get_all_jobs()).items():
        doc = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=doc.partition("\n")[0], description=doc
        )
        subparser.set_defaults(job=job)
        subparser.add_argument(
            "input_root", help="folder that holds the input datasets"
        )
        subparser.add_argument(
            "--save-to", help="write the result here as Parquet, not on screen"
        )
        for param in list(inspect.signature(job).parameters.values())[2:]:
            option = f"--{param.name.replace('_', '-')}"
            default = param.default
            if isinstance(default, bool):
                subparser.add_argument(option, action="store_true")
            else:
                arg_type = str if default is None else type(default)
                subparser.add_argument(
                    option, type=arg_type, default=default, help=f"default: {default}"
                )
    return parser.parse_args(argv)


def run(
    spark: SparkSession, job: Job, save_to: str | None, **job_kwargs: object
) -> None:
    """Run a job, then write its result as Parquet or show the first rows."""
    result_df = job(spark, **job_kwargs)
    if save_to:
        result_df.write.parquet(save_to)
    else:
        result_df.show(truncate=False)


def main(
    argv: Sequence[str] | None = None, jobs: Mapping[str, Job] | None = None
) -> None:
    args = parse_args(argv, jobs)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("linkweave").setLevel(logging.INFO)
    with create_session(f"linkweave {args.job.__name__}") as spark, scratch_scope(
        spark
    ):
        run(spark, **vars(args))
