"""The command line. It exits with 1 when a check fails and with 2 when it cannot do what was asked."""

from __future__ import annotations

import argparse
import inspect
import logging
import os
import sys
import traceback
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from marketstrata.jobs import all_jobs
from marketstrata.models.access import open_models
from marketstrata.plans.build import build, register_existing_models, count_model_rows
from marketstrata.plans.graph import MODELS
from marketstrata.plans.nightly import run_nightly
from marketstrata.quality.core_tests import get_core_tables, run_and_record
from marketstrata.quality.custom_tests import read_sql_tests
from marketstrata.quality.profiling import profile_row_counts
from marketstrata.session import create_session, tune_shuffle_partitions
from marketstrata.sources.declarations import SOURCES
from marketstrata.sources.landing import Landing, open_landing
from marketstrata.sources.raw_load import IncompleteDelivery, replace_raw_tables
from marketstrata.storage import files
from marketstrata.storage.scratch import materialize
from marketstrata.storage.warehouse import LAYERS, Warehouse
from marketstrata.streaming.files import load_arriving_files
from marketstrata.streaming.runner import Streams

Options = argparse.Namespace

# The options that only some jobs take, each with the reason why another job refuses it.
_JOB_OPTIONS = {
    "warehouse": "keeps nothing in a warehouse; use --output to keep its result",
    "cutoff": "learns nothing from the past and takes no --cutoff",
    "retrain": "stores no model that --reuse-model could load",
    "interval": "is no stream and cannot run --every so often",
    "tests": "takes no --tests; run_custom_tests does",
}

# Each format with its writer options. CSV is quoted as spreadsheets expect it, and keeps padded values as they are.
_OUTPUT_FORMATS = {
    "parquet": {},
    "csv": {
        "header": True,
        "escape": '"',
        "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False,
    },
}


def _get_spark_session(options: Options) -> SparkSession:
    # On one machine all tasks share this memory, and Spark's 1 GB is too little. Any Spark setting overrides it.
    os.environ.setdefault("SPARK_DRIVER_MEMORY", "4g")
    spark = create_session()
    folders = filter(
        None,
        (
            getattr(options, name, None)
            for name in ("landing", "raw", "data_dir", "warehouse")
        ),
    )
    tune_shuffle_partitions(spark, files.total_bytes(spark, next(folders)))
    return spark


def _warehouse(options: Options) -> Warehouse:
    namespaces = {layer: layer for layer in LAYERS}
    if unknown := sorted(dict(options.namespace).keys() - namespaces.keys()):
        raise ValueError(
            f"There are no layers named {unknown}; choose from {list(LAYERS)}"
        )
    return Warehouse(
        _get_spark_session(options),
        options.warehouse,
        namespaces | dict(options.namespace),
    )


def _open_landing(options: Options) -> Landing:
    prefixed = {
        source.name: options.prefix + source.file_name
        for source in SOURCES
        if options.prefix
    }
    return open_landing(
        _get_spark_session(options), options.landing, prefixed | dict(options.file)
    )


def _write_or_show(rows: DataFrame, options: Options) -> None:
    if options.output:
        rows.write.format(options.format).options(
            **_OUTPUT_FORMATS[options.format]
        ).save(options.output)
    else:
        rows.show(options.rows, truncate=60)


def _check(options: Options) -> bool:
    """Tell whether every drop in a landing folder is complete and readable, without loading it."""
    report = _open_landing(options).report()
    _write_or_show(report.orderBy("drop_ready", "drop_id", "file_name"), options)
    return not report.isEmpty() and report.filter("NOT drop_ready").isEmpty()


def _load(options: Options) -> None:
    """Replace the raw layer by the files in a landing folder."""
    warehouse = _warehouse(options)
    replace_raw_tables(
        warehouse, _open_landing(options).delivery(), strict=options.strict
    )
    _write_or_show(profile_row_counts(warehouse.spark, warehouse.root), options)


def _watch(options: Options) -> None:
    """Append the files that are new in a landing folder to the raw layer."""
    streams = Streams(_warehouse(options), options.interval)
    ledger = load_arriving_files(streams, _open_landing(options))
    streams.wait()
    _write_or_show(ledger.read(), options)


def _build(options: Options) -> None:
    """Build the staging, core and BI models."""
    warehouse = _warehouse(options)
    build(warehouse, options.raw, options.select, options.resume)
    _write_or_show(count_model_rows(warehouse, options.select), options)


def _test(options: Options) -> bool:
    """Run the data tests on the star schema."""
    warehouse = _warehouse(options)
    verdict = run_and_record(
        warehouse, get_core_tables(open_models(warehouse.spark, warehouse.root))
    )
    _write_or_show(
        verdict.results.orderBy("passed", "model", "column_name", "test"), options
    )
    return verdict.passed


def _nightly(options: Options) -> bool:
    """Load, build, test and reconcile, and show the dashboard's figures."""
    outcome = run_nightly(
        _warehouse(options), _open_landing(options).delivery(), options.strict
    )
    _write_or_show(outcome.figures, options)
    return outcome.tests_passed and outcome.totals_agree


def _sql(options: Options) -> None:
    """Run a SQL query over the warehouse, such as SELECT * FROM bi.bi_orders."""
    warehouse = _warehouse(options)
    register_existing_models(warehouse, options.raw)
    _write_or_show(warehouse.spark.sql(options.query), options)


def _run(options: Options) -> bool:
    """Run one job on a folder of Parquet inputs or on a warehouse."""
    job = all_jobs().get(options.job)
    if job is None:
        raise ValueError(
            f"There is no job named {options.job}; the command 'jobs' lists them"
        )
    arguments = {
        name: getattr(options, name)
        for name in _JOB_OPTIONS
        if getattr(options, name) is not None
    }
    if refused := [
        name for name in arguments if name not in inspect.signature(job).parameters
    ]:
        raise ValueError(f"{options.job} {_JOB_OPTIONS[refused[0]]}")
    if options.warehouse:
        arguments["warehouse"] = _warehouse(options)
    if options.tests:
        arguments["tests"] = read_sql_tests(options.tests)
    result = job(_get_spark_session(options), options.data_dir, **arguments)
    is_check = "passed" in result.columns
    if is_check:
        result = materialize(result)
    _write_or_show(result, options)
    return not is_check or result.filter("NOT passed").isEmpty()


def _jobs(options: Options) -> None:
    """List the jobs."""
    for name, job in all_jobs().items():
        print(f"{name:34}{inspect.getdoc(job).splitlines()[0]}")


def _lineage(options: Options) -> None:
    """Show what each model is and what it reads."""
    for model in MODELS.values():
        print(
            f"{model.layer}.{model.name} ({model.materialization}) <- {', '.join(model.inputs)}"
        )
        print(f"    {model.description}")


def _compact(options: Options) -> None:
    """Rewrite a table that has grown from many batches as one part, which makes it quicker to read."""
    _warehouse(options).table(options.layer, options.table).compact()


def _unused(options: Options) -> None:
    """List the superseded and abandoned folders of a warehouse, which may be deleted."""
    for folder in _warehouse(options).unused_parts():
        print(folder)


def _assignment(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected NAME=VALUE, not {text!r}")
    return name, value


def _build_parser() -> argparse.ArgumentParser:
    def options() -> argparse.ArgumentParser:
        return argparse.ArgumentParser(add_help=False)

    repeatable = {"type": _assignment, "action": "append", "default": []}
    output, naming, warehouse, landing, strict, raw, every = (
        options() for _ in range(7)
    )
    output.add_argument(
        "--output",
        help="write the whole result to this new folder instead of showing it",
    )
    output.add_argument(
        "--format",
        choices=_OUTPUT_FORMATS,
        default="parquet",
        help="of --output (default: parquet)",
    )
    output.add_argument(
        "--rows", type=int, default=50, help="how many rows to show (default: 50)"
    )
    naming.add_argument(
        "--namespace",
        metavar="LAYER=NAME",
        help="catalog namespace of a layer",
        **repeatable,
    )
    warehouse.add_argument(
        "--warehouse", required=True, help="root folder of the warehouse"
    )
    landing.add_argument("landing", help="folder with the delivered CSV files")
    landing.add_argument(
        "--file",
        metavar="SOURCE=NAME",
        help="another file name for a source",
        **repeatable,
    )
    landing.add_argument(
        "--prefix",
        help="what stands before the usual file names, as in PREFIXorders_dataset.csv",
    )
    strict.add_argument(
        "--strict",
        action="store_true",
        help="load nothing if a file is missing, empty or malformed",
    )
    raw.add_argument(
        "--raw", help="take the raw tables from this folder of Parquet inputs"
    )
    every.add_argument(
        "--every",
        dest="interval",
        help="keep a stream running at this interval, such as '5 minutes'",
    )

    parser = argparse.ArgumentParser(
        prog="marketstrata", description="A layered marketplace warehouse on Spark."
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def command(
        action: Callable[[Options], bool | None], *shared: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        name = action.__name__.lstrip("_")
        purpose = action.__doc__
        subparser = commands.add_parser(
            name, parents=shared, help=purpose, description=purpose
        )
        subparser.set_defaults(action=action)
        return subparser

    command(_check, landing, output)
    command(_load, landing, warehouse, naming, strict, output)
    command(_watch, landing, warehouse, naming, every, output)
    selective = command(_build, warehouse, naming, raw, output)
    selective.add_argument(
        "--select",
        nargs="+",
        choices=MODELS,
        default=list(MODELS),
        metavar="MODEL",
        help="only these and their inputs",
    )
    selective.add_argument(
        "--resume",
        action="store_true",
        help="keep the tables that the last, stopped build stored",
    )
    command(_test, warehouse, naming, output)
    command(_nightly, landing, warehouse, naming, strict, output)
    command(_sql, warehouse, naming, raw, output).add_argument("query")
    run = command(_run, naming, every, output)
    run.add_argument("job")
    run.add_argument(
        "data_dir", help="folder of <table>.parquet inputs, or the root of a warehouse"
    )
    run.add_argument(
        "--warehouse",
        help="where a job that stores tables keeps them (default: a trial warehouse)",
    )
    run.add_argument(
        "--cutoff",
        type=date.fromisoformat,
        help="the day before which a model learns, as YYYY-MM-DD",
    )
    run.add_argument(
        "--reuse-model",
        dest="retrain",
        action="store_false",
        default=None,
        help="score with the last stored model",
    )
    run.add_argument(
        "--tests",
        help="a folder of .sql files, each of which selects the rows that fail a test",
    )
    command(_jobs)
    command(_lineage)
    compact = command(_compact, warehouse, naming)
    compact.add_argument("layer", choices=LAYERS)
    compact.add_argument("table")
    command(_unused, warehouse, naming)
    return parser


def main(arguments: Sequence[str] | None = None) -> int:
    """Run one command and return the exit code."""
    options = _build_parser().parse_args(arguments)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("marketstrata").setLevel(logging.INFO)
    try:
        return 1 if options.action(options) is False else 0
    except (
        AnalysisException,
        FileNotFoundError,
        IncompleteDelivery,
        ValueError,
    ) as problem:
        print(f"marketstrata: {problem}", file=sys.stderr)
    except Exception:
        # Left to Python, a crash would exit with 1 and look like a failed check to the scheduler.
        traceback.print_exc()
    return 2
