"""Command-line interface: ``python -m lakesift <command> --help``. Job parameters are exposed as options."""

import argparse
import inspect
import typing
from collections.abc import Callable, Mapping, Sequence
from types import UnionType

from pyspark.sql import DataFrame, SparkSession

from lakesift.jobs import (
    complaints,
    learning,
    profiling,
    semantic,
    streams,
    uploads,
    vocabulary,
)
from lakesift.plans.registry import QUERIES
from lakesift.session import build_session


def query(
    spark: SparkSession, name: str, data: str, output: str | None = None
) -> DataFrame:
    """Run a registered query on the standard tables in ``data``, optionally saving to a new ``output`` directory."""
    if name not in QUERIES:
        raise ValueError(
            f"Unknown query {name!r}; the command list-queries shows them all."
        )
    result = QUERIES[name](spark, data)
    if output is None:
        return result
    result.write.parquet(output)
    return spark.read.parquet(output)


COMMANDS = [
    profiling.profile_lake,
    profiling.list_pending,
    profiling.resume_profiling,
    profiling.profile_table,
    profiling.summarize_lake,
    profiling.export_profiles,
    profiling.validate_lake,
    profiling.extract_columns,
    uploads.ingest_uploads,
    uploads.store_column_profiles,
    uploads.merge_uploads,
    semantic.export_extracts,
    semantic.check_extracts,
    semantic.make_labeling_sheet,
    semantic.import_filled_sheet,
    semantic.profile_columns,
    semantic.try_added_rules,
    semantic.score_profiles,
    semantic.check_manual_labels,
    vocabulary.merge_lexicons,
    vocabulary.harvest_lexicon,
    vocabulary.extend_lexicon,
    vocabulary.bootstrap_lexicon,
    vocabulary.mine_keywords,
    vocabulary.discover_types,
    learning.learn_column_types,
    learning.apply_column_model,
    learning.learn_multi_labels,
    learning.learn_value_types,
    complaints.report_yearly_files,
    complaints.report_rolling_file,
    complaints.combine_raw_files,
    complaints.combine_years,
    complaints.track_distinct_values,
    complaints.cluster_neighbourhoods,
    streams.follow,
    query,
]


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command and show the first rows of its result."""
    options = vars(build_parser().parse_args(argv))
    job = options.pop("job")
    master = options.pop("master")
    n_rows = options.pop("show")
    if job is None:
        for name, query_func in QUERIES.items():
            print(f"{name}: {_docstring_summary(query_func)}")
        return
    result = job(build_session(master), **options)
    if n_rows:
        result.show(n_rows, truncate=40)


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job, generated from the job's signature and docstring."""
    parser = argparse.ArgumentParser(prog="lakesift")
    parser.add_argument(
        "--master", help="Spark master, such as local[8]; leave out under spark-submit"
    )
    parser.add_argument(
        "--show", type=int, default=20, help="how many rows of the result to print"
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for job in COMMANDS:
        subparser = subparsers.add_parser(
            job.__name__.replace("_", "-"),
            help=_docstring_summary(job),
            description=inspect.getdoc(job).replace("``", ""),
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        subparser.set_defaults(job=job)
        for parameter in list(inspect.signature(job).parameters.values())[1:]:
            subparser.add_argument(
                f"--{parameter.name.replace('_', '-')}", **_argument_kwargs(parameter)
            )
    subparsers.add_parser(
        "list-queries", help="List the ready-made queries."
    ).set_defaults(job=None)
    return parser


def _docstring_summary(func: Callable) -> str:
    return inspect.getdoc(func).splitlines()[0].replace("``", "")


class _StorePairs(argparse.Action):
    def __call__(self, parser, namespace, pairs, option_string=None):
        setattr(namespace, self.dest, dict(pairs))


def _argument_kwargs(parameter: inspect.Parameter) -> dict:
    annotation = parameter.annotation
    if annotation is bool:
        return {"action": "store_true"}
    if isinstance(annotation, UnionType):
        annotation = typing.get_args(annotation)[0]
    origin = typing.get_origin(annotation)
    converter = (typing.get_args(annotation) or [annotation])[0]
    common_kwargs = {
        "required": parameter.default is parameter.empty,
        "default": parameter.default,
    }
    if origin is not Mapping:
        return {
            "type": converter,
            "nargs": "+" if origin is Sequence else None,
            **common_kwargs,
        }

    def pair(text: str) -> tuple:
        key, value = text.split("=", 1)
        return converter(key), value

    return {
        "type": pair,
        "nargs": "+",
        "action": _StorePairs,
        "metavar": "KEY=VALUE",
        **common_kwargs,
    }
