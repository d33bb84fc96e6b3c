"""Command-line entry point: `python -m rowtide JOB` or `spark-submit rowtide/__main__.py JOB`."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import SparkSession

from rowtide.jobs import BATCH, STREAMING, Job, discover_jobs
from rowtide.settings import Settings, load_settings

# Omitted flags default to None so they don't override the settings file.
_FLAG_OPTIONS = {"action": "store_const", "const": True}


def main(argv: Sequence[str] | None = None) -> None:
    jobs = discover_jobs(BATCH, STREAMING)
    parser = _build_parser(jobs)
    args = parser.parse_args(argv)
    job = jobs[args.job]
    parameters = _coerce_list_parameters(job, dict(args.param))
    try:
        settings = _resolve_settings(args)
        inspect.signature(job).bind(None, settings, **parameters)
    except (OSError, TypeError, ValueError) as error:
        parser.error(f"{args.job}: {error}")
    logging.basicConfig(format="%(asctime)s %(name)s %(message)s")
    logging.getLogger("rowtide").setLevel(logging.INFO)
    builder = SparkSession.builder.appName(f"rowtide {args.job}")
    spark = builder.config("spark.ui.enabled", args.ui).getOrCreate()
    result = job(spark, settings, **parameters)
    if args.output:
        result.write.parquet(args.output)
    elif args.show:
        result.show(args.show, truncate=False)


def _build_parser(jobs: dict[str, Job]) -> argparse.ArgumentParser:
    common_parser = argparse.ArgumentParser(add_help=False)
    source_group = common_parser.add_mutually_exclusive_group(required=True)
    source_group.add_argument(
        "--config", help="TOML file with sources, store and credentials"
    )
    source_group.add_argument(
        "--data", help="folder with the snapshots and topics as Parquet"
    )
    common_parser.add_argument(
        "--store", help="shared folder for collections, feeds and checkpoints"
    )
    common_parser.add_argument(
        "--from-store",
        dest="read_from_store",
        help="report on the stored collections",
        **_FLAG_OPTIONS,
    )
    common_parser.add_argument(
        "--from-decoded",
        dest="read_decoded",
        help="read the decoded log, not the topics",
        **_FLAG_OPTIONS,
    )
    common_parser.add_argument(
        "--param",
        action="append",
        default=[],
        type=_parse_parameter,
        metavar="NAME=VALUE",
        help="text or JSON; repeatable",
    )
    common_parser.add_argument(
        "--output", help="new folder to write the result to as Parquet"
    )
    common_parser.add_argument(
        "--show",
        type=int,
        default=20,
        metavar="ROWS",
        help="rows to print without --output; or 0",
    )
    common_parser.add_argument(
        "--ui", action="store_true", help="serve Spark's web page while the job runs"
    )

    streaming_parser = argparse.ArgumentParser(add_help=False)
    mode_group = streaming_parser.add_mutually_exclusive_group()
    mode_group.add_argument(
        "--serve",
        dest="drain",
        action="store_const",
        const=False,
        help="keep streams running",
    )
    mode_group.add_argument("--drain", help="stop when all is read", **_FLAG_OPTIONS)
    mode_group.add_argument(
        "--peek", help="start no stream; return what is stored", **_FLAG_OPTIONS
    )
    streaming_jobs = discover_jobs(STREAMING)

    parser = argparse.ArgumentParser(
        prog="rowtide", description="Change replication and read-side jobs on Spark."
    )
    parser.set_defaults(drain=None, peek=None)
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, job in sorted(jobs.items()):
        description = inspect.getdoc(job)
        parameters = [
            p.replace(annotation=p.empty)
            for p in list(inspect.signature(job).parameters.values())[2:]
        ]
        subparsers.add_parser(
            name,
            parents=(
                [common_parser, streaming_parser]
                if name in streaming_jobs
                else [common_parser]
            ),
            help=description.splitlines()[0],
            description=description,
            epilog="parameters: " + (", ".join(map(str, parameters)) or "none"),
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
    return parser


def _parse_parameter(text: str) -> tuple[str, object]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"{text!r} is not NAME=VALUE")
    try:
        return name, json.loads(value)
    except json.JSONDecodeError:
        return name, value


def _coerce_list_parameters(
    job: Job, parameters: dict[str, object]
) -> dict[str, object]:
    """Wrap scalar values in a list for job parameters annotated as `Sequence`."""
    declared = inspect.signature(job).parameters.values()
    list_params = {
        parameter.name
        for parameter in declared
        if str(parameter.annotation).startswith("Sequence")
    }
    return {
        name: [value] if name in list_params and not isinstance(value, list) else value
        for name, value in parameters.items()
    }


def _resolve_settings(args: argparse.Namespace) -> Settings:
    settings = (
        load_settings(args.config) if args.config else Settings.for_folder(args.data)
    )
    overrides = {
        name: getattr(args, name)
        for name in ("store", "drain", "peek", "read_from_store", "read_decoded")
    }
    return replace(
        settings,
        **{name: value for name, value in overrides.items() if value is not None},
    )
