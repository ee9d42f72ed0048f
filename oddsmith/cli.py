"""Command-line interface that exposes each query as a subcommand and its parameters as options."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
from collections.abc import Sequence
from datetime import date
from pathlib import Path

from oddsmith.models.boosting import BoostingSettings
from oddsmith.models.regularised.growth import TreeSettings
from oddsmith.plans.directory import get_all_queries
from oddsmith.runtime import build_session

# argparse settings by type annotation. Parameters that take code are not exposed as options.
_ARGPARSE_KWARGS_BY_TYPE = {
    "str": {"type": str},
    "int": {"type": int},
    "int | None": {
        "type": lambda text: None if text == "none" else int(text),
        "metavar": "N|none",
    },
    "float": {"type": float},
    "bool": {"action": argparse.BooleanOptionalAction},
    "date": {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"},
    "Sequence[date]": {
        "type": date.fromisoformat,
        "metavar": "YYYY-MM-DD",
        "nargs": "+",
    },
    "Sequence[int]": {"type": int, "metavar": "N", "nargs": "+"},
    "BoostingSettings": {
        "type": lambda text: BoostingSettings(**json.loads(text)),
        "metavar": "JSON",
    },
    "TreeSettings": {
        "type": lambda text: TreeSettings(**json.loads(text)),
        "metavar": "JSON",
    },
    "Mapping[str, Any]": {"type": json.loads, "metavar": "JSON"},
    "Mapping[str, str]": {
        "type": lambda path: json.loads(Path(path).read_text()),
        "metavar": "JSON_FILE",
    },
}


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser from the queries' signatures and docstrings."""
    parser = argparse.ArgumentParser(
        "oddsmith", description="Forecast-market analytics on Spark."
    )
    subparsers = parser.add_subparsers(dest="query", required=True, metavar="QUERY")
    for name, query in get_all_queries().items():
        doc = inspect.getdoc(query)
        command = subparsers.add_parser(name, help=doc.splitlines()[0], description=doc)
        command.add_argument("data_dir", help="the folder of the input tables")
        command.add_argument(
            "--save", metavar="NEW_FOLDER", help="write the result as Parquet"
        )
        command.add_argument(
            "--show", type=int, default=20, metavar="ROWS", help="rows to print"
        )
        for parameter in list(inspect.signature(query).parameters.values())[2:]:
            annotation = parameter.annotation
            kwargs = _ARGPARSE_KWARGS_BY_TYPE.get(
                annotation
            ) or _ARGPARSE_KWARGS_BY_TYPE.get(annotation.removesuffix(" | None"))
            if kwargs:
                option = "--" + parameter.name.replace("_", "-")
                help_text = (
                    None
                    if parameter.default is None
                    else f"default: {parameter.default}"
                )
                command.add_argument(
                    option, default=parameter.default, help=help_text, **kwargs
                )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one query and return the exit code, which is 1 if the result reports a failed stage."""
    options = vars(build_parser().parse_args(argv))
    name = options.pop("query")
    output_dir = options.pop("save")
    n_rows = options.pop("show")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("oddsmith").setLevel(logging.INFO)

    spark = build_session()
    result = get_all_queries()[name](spark, **options)
    if output_dir:
        result.write.parquet(output_dir)
        result = spark.read.schema(result.schema).parquet(output_dir)
    result.show(n_rows, truncate=40)
    return int(
        "status" in result.columns and not result.filter("status = 'failed'").isEmpty()
    )
