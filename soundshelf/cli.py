"""Command-line interface: ``python -m soundshelf <job> <input folder> [options]``."""

import argparse
import inspect
import logging
from collections.abc import Sequence
from types import NoneType
from typing import get_args, get_origin

from soundshelf.jobs import JOBS, Jobs
from soundshelf.session import build_session


def build_parser(jobs: Jobs = JOBS) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job and one option per keyword-only parameter."""
    parser = argparse.ArgumentParser(
        prog="soundshelf", description="Run a job on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="job")
    for name, job in jobs.items():
        description = inspect.getdoc(job).replace("``", "")
        summary = description.partition("\n")[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, help=summary, description=description)
        subparser.add_argument("input_dir", help="the folder with the input tables")
        subparser.add_argument(
            "--result", help="a new folder to save the result in, as Parquet"
        )
        for parameter in inspect.signature(job).parameters.values():
            if parameter.kind is parameter.KEYWORD_ONLY:
                subparser.add_argument(
                    f"--{parameter.name.replace('_', '-')}",
                    **_get_option_kwargs(parameter),
                )
    return parser


def _get_option_kwargs(parameter: inspect.Parameter) -> dict:
    annotation = parameter.annotation
    kwargs = {"default": parameter.default, "help": "default: %(default)s"}
    if annotation is bool:
        return kwargs | {"action": "store_true"}
    if get_origin(annotation) is Sequence:
        kwargs["nargs"] = "+"
    if annotation == int | None:
        return kwargs | {"type": number_or_none}
    return kwargs | {
        "type": next(
            (arg for arg in get_args(annotation) if arg is not NoneType), annotation
        )
    }


def number_or_none(text: str) -> int | None:
    """Parse an integer limit, where ``none`` means unlimited."""
    return None if text.lower() == "none" else int(text)


def main(argv: Sequence[str] | None = None, jobs: Jobs = JOBS) -> None:
    """Run a job and either write its result to Parquet or show the first rows."""
    options = vars(build_parser(jobs).parse_args(argv))
    job_name, input_dir, result_dir = (
        options.pop(key) for key in ("job", "input_dir", "result")
    )
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("soundshelf").setLevel(logging.INFO)
    result_df = jobs[job_name](
        build_session(f"soundshelf {job_name}"), input_dir, **options
    )
    if result_dir is None:
        result_df.show(truncate=40)
    else:
        result_df.write.parquet(result_dir)
