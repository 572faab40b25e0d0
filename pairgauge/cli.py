"""Command-line interface: ``python -m pairgauge JOB --data FOLDER --store-dir FOLDER``."""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import asdict, is_dataclass, replace

from pyspark.sql import SparkSession

from pairgauge.catalog import JOBS, Job, get_job_summary
from pairgauge.session import build_session
from pairgauge.sources.reader import Source
from pairgauge.sources.scratch import clean_up_scratch
from pairgauge.spec import LinkageSpec, parse_spec

logger = logging.getLogger(__name__)

# Option value parsers, keyed by parameter type. Lists and mappings are passed as JSON.
PARSERS = {str: str, str | None: str, int: int, float: float, LinkageSpec: parse_spec}


def _parse_key_value(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected KEY=VALUE, not {text!r}")
    return key, value


def _get_job_parameters(job: Job) -> list[inspect.Parameter]:
    """Return the job's parameters, excluding the leading session and data source."""
    return list(inspect.signature(job).parameters.values())[2:]


def _get_value_parser(parameter: inspect.Parameter) -> Callable[[str], object]:
    """Return a parameter's value parser. Config dataclasses take a JSON object of overrides."""
    if parameter.annotation not in PARSERS and is_dataclass(parameter.default):
        return lambda text: replace(parameter.default, **json.loads(text))
    return PARSERS.get(parameter.annotation, json.loads)


def _build_common_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(add_help=False)
    kv_kwargs = {
        "action": "append",
        "default": [],
        "type": _parse_key_value,
        "metavar": "KEY=VALUE",
    }
    parser.add_argument("--data", help="the folder of the input tables")
    parser.add_argument(
        "--format", default="parquet", help="their format (default: parquet)"
    )
    parser.add_argument(
        "--option", help="an option for reading them; may be repeated", **kv_kwargs
    )
    parser.add_argument(
        "--table", help="another path for one table; may be repeated", **kv_kwargs
    )
    parser.add_argument("--conf", help="a Spark setting; may be repeated", **kv_kwargs)
    parser.add_argument("--output", help="a new folder for the result as Parquet")
    parser.add_argument(
        "--show", type=int, default=20, help="rows to print without --output"
    )
    return parser


def build_parser(jobs: Mapping[str, Job] = JOBS) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job and one option per job parameter."""
    parser = argparse.ArgumentParser("pairgauge", description="Run one job on Spark.")
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    common_parser = _build_common_parser()
    for name, job in jobs.items():
        job_parser = subparsers.add_parser(
            name,
            parents=[common_parser],
            help=get_job_summary(job).replace("%", "%%"),
            description=inspect.getdoc(job).replace("``", ""),
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        for parameter in _get_job_parameters(job):
            job_parser.add_argument(
                f"--{parameter.name.replace('_', '-')}",
                type=_get_value_parser(parameter),
                default=parameter.default,
                help=f"default: {json.dumps(parameter.default, default=asdict)}",
            )
    return parser


def _run_job(spark: SparkSession, job: Job, args: argparse.Namespace) -> None:
    source = Source(args.data, args.format, dict(args.option), dict(args.table))
    job_kwargs = {
        param.name: getattr(args, param.name) for param in _get_job_parameters(job)
    }
    try:
        result_df = job(spark, source, **job_kwargs)
        if args.output:
            result_df.write.parquet(args.output)
        else:
            result_df.show(args.show, truncate=False)
    finally:
        clean_up_scratch(spark)


def main(argv: Sequence[str] | None = None, jobs: Mapping[str, Job] = JOBS) -> int:
    """Run the requested job and return the exit code: 0 on success, 1 on failure."""
    args = build_parser(jobs).parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("pairgauge").setLevel(logging.INFO)
    try:
        spark = build_session(f"pairgauge {args.job}", dict(args.conf))
        _run_job(spark, jobs[args.job], args)
    except Exception:
        logger.exception("Job %s failed.", args.job)
        return 1
    return 0
