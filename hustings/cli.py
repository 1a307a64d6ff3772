"""Command-line interface: ``hustings COMMAND INPUT_DIR [options]``.

Each command's options are derived from its function signature.
"""

from __future__ import annotations

import argparse
import inspect
import json
from collections.abc import Callable, Sequence
from datetime import date
from typing import Any

from pyspark.sql import DataFrame

from hustings.commands import COMMANDS
from hustings.operators.trees.sample import Binning
from hustings.plans.loading.database import RefusedInput
from hustings.plans.modelling.settings import narrowed
from hustings.session import build_session
from hustings.sources.service import HttpService
from hustings.streaming.runner import Pace

Command = Callable[..., DataFrame]

_OPTIONS: dict[str, dict[str, Any]] = {
    "output_dir": {
        "required": True,
        "help": "folder for the job's tables, reports and progress",
    },
    "model_dir": {"required": True, "help": "the output folder of a training run"},
    "collection_dir": {
        "help": "output folder of the collection runs whose posts are to count"
    },
    "legacy": {"help": "the older post files, if they are not in the input folder"},
    "spans": {"type": int, "help": "requests into which each target's time is cut"},
    "keep": {"type": int, "help": "how many of the newest loads to keep"},
    "strict": {
        "action": "store_true",
        "help": "fail instead of setting refused rows aside",
    },
    "roster": {"help": "the roster, if it is not in the input folder"},
    "targets": {"help": "the target list, if it is not in the input folder"},
    "pages": {"help": "the landed posts, if they are not in the input folder"},
    "archive": {"help": "the folder of JSON post files, if it is not the input folder"},
    "batch": {
        "type": int,
        "help": "handle only this batch of the roster, counted from 1",
    },
    "connections": {"type": int, "help": "parallel connections to the service"},
    "url": {
        "required": True,
        "help": "address of a timeline, with {account} for the account",
    },
    "token_file": {
        "required": True,
        "help": "file on the executors that holds the bearer token",
    },
    "size": {"type": int, "help": "account holders per batch"},
    "top": {"type": int, "help": "how many of the best to list per group"},
    "iterations": {"type": int, "help": "PageRank steps"},
    "test_year": {
        "type": int,
        "help": "the election to predict rather than learn from",
    },
    "age_day": {
        "type": date.fromisoformat,
        "help": "day on which ages are taken, as YYYY-MM-DD",
    },
    "seed": {"type": int, "help": "seed of the trees' random choices"},
    "grid": {
        "type": json.loads,
        "help": 'other choices to search, like {"max_depth": [3, 5]}',
    },
    "search_rows": {
        "type": int,
        "help": "most labelled rows on which a search fits trees",
    },
    "n_bins": {"type": int, "help": "most bins into which a feature is cut, up to 128"},
    "precision": {
        "type": int,
        "help": "binary digits to which the bins' limits are exact",
    },
    "depth": {"type": int, "help": "deepest level to show"},
    "files_per_batch": {"type": int, "help": "most files in one batch of the stream"},
    "interval": {
        "help": "keep running and look for new files this often, like '5 minutes'"
    },
}
# Parameters whose value is built from several options.
_COMPOSITE_OPTIONS = {"binning": Binning, "pace": Pace, "service": HttpService}


def _get_option_names(func: Callable) -> list[str]:
    names = []
    for name in inspect.signature(func).parameters:
        names += (
            _get_option_names(_COMPOSITE_OPTIONS[name])
            if name in _COMPOSITE_OPTIONS
            else [name]
        )
    return [name for name in names if name in _OPTIONS]


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="hustings", description="Campaign analytics on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for command in COMMANDS:
        description = inspect.getdoc(command).replace("``", "")
        subparser = subparsers.add_parser(
            command.__name__,
            help=description.splitlines()[0],
            description=description,
            argument_default=argparse.SUPPRESS,
        )
        subparser.set_defaults(command=command)
        subparser.add_argument("input_dir", help="folder that holds the inputs")
        for name in _get_option_names(command):
            subparser.add_argument(f"--{name.replace('_', '-')}", **_OPTIONS[name])
        subparser.add_argument(
            "--save", help="new folder to write the result to, as Parquet"
        )
    return parser


def _build_kwargs(func: Callable, cli_args: dict[str, Any]) -> dict[str, Any]:
    kwargs = {}
    for name, parameter in inspect.signature(func).parameters.items():
        if name in _COMPOSITE_OPTIONS:
            kwargs[name] = _COMPOSITE_OPTIONS[name](
                **_build_kwargs(_COMPOSITE_OPTIONS[name], cli_args)
            )
        elif name == "grid" and name in cli_args:
            kwargs[name] = narrowed(parameter.default, **cli_args[name])
        elif name in cli_args:
            kwargs[name] = cli_args[name]
    return kwargs


def main(argv: Sequence[str] | None = None) -> None:
    cli_args = vars(_build_parser().parse_args(argv))
    command: Command = cli_args["command"]
    kwargs = _build_kwargs(command, cli_args)
    try:
        result_df = command(build_session(f"hustings {command.__name__}"), **kwargs)
    except (FileNotFoundError, RefusedInput) as exc:
        raise SystemExit(f"hustings: {exc}") from exc
    if "save" in cli_args:
        result_df.write.parquet(cli_args["save"])
    else:
        result_df.show(truncate=60)
