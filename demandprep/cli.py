"""Command-line interface to prepare data, check, inspect or compare completed runs, and explore raw data."""

import argparse
import logging
from collections.abc import Callable, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from demandprep.errors import InputError, MissingOutputError
from demandprep.plans.acceptance import (
    acceptance_checks,
    inspect_outputs,
    preview_outputs,
)
from demandprep.plans.comparison import changed_features, compare_runs
from demandprep.plans.outputs import ExternalRun, OutputFolder
from demandprep.plans.preparation import ALL_STEPS, STEPS, Preparation
from demandprep.plans.report import write_exploration_report
from demandprep.session import build_session
from demandprep.settings import (
    CleanSettings,
    RunSettings,
    SampleSettings,
    SplitSettings,
)
from demandprep.sources.formats import write_and_reload
from demandprep.sources.inputs import CsvInputs, RawInputs, ParquetInputs
from demandprep.sources.storage import Location

SUCCEEDED, FAILED = 0, 1

log = logging.getLogger(__name__)


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit code: 1 for bad inputs or outputs, failed checks, or differing runs."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    try:
        return SUCCEEDED if options.command(build_session(), options) else FAILED
    except (InputError, MissingOutputError) as error:
        log.error("%s", error)
        return FAILED


def _prepare(spark: SparkSession, options: argparse.Namespace) -> bool:
    outputs = OutputFolder(spark, options.output)
    preparation = Preparation(
        _resolve_inputs(spark, options), outputs, _build_settings(spark, options)
    )
    result = preparation.run(options.step, options.resume)
    if options.step != ALL_STEPS:
        return result.succeeded
    return _show_summary(preparation.report(), verdict="valid")


def _check(spark: SparkSession, options: argparse.Namespace) -> bool:
    outputs = (
        ExternalRun(spark, *options.files)
        if options.files
        else OutputFolder(spark, options.output)
    )
    checks_df = acceptance_checks(
        _resolve_inputs(spark, options), outputs, _build_settings(spark, options)
    )
    return _show_summary(checks_df, verdict="passed")


def _inspect(spark: SparkSession, options: argparse.Namespace) -> bool:
    outputs = OutputFolder(spark, options.output)
    return all(
        map(_show_summary, [inspect_outputs(outputs), *preview_outputs(outputs)])
    )


def _compare(spark: SparkSession, options: argparse.Namespace) -> bool:
    old_run, new_run = (
        (
            ExternalRun(spark, *files)
            if files
            else OutputFolder(spark, folder).bare_files()
        )
        for folder, files in (
            (options.old, options.old_files),
            (options.new, options.new_files),
        )
    )
    report_dir = Location(spark, options.output)
    diff_df = write_and_reload(
        compare_runs(old_run, new_run), (report_dir / "differences").path
    )
    if options.rows:
        write_and_reload(
            changed_features(old_run, new_run), (report_dir / "changed_features").path
        )
    _show_summary(
        diff_df.groupBy("artifact", "changed_columns")
        .count()
        .orderBy("artifact", "changed_columns")
    )
    return diff_df.isEmpty()


def _explore(spark: SparkSession, options: argparse.Namespace) -> bool:
    report_dir = Location(spark, options.output) / "exploration"
    write_exploration_report(_resolve_inputs(spark, options), report_dir)
    log.info("the report's tables are in %s", report_dir.path)
    return True


def _show_summary(summary: DataFrame, verdict: str | None = None) -> bool:
    """Print a small summary DataFrame and return whether its ``verdict`` column, if given, is true in all rows."""
    summary_pdf = summary.toPandas()
    print(summary_pdf.to_string(index=False))
    return verdict is None or bool(summary_pdf[verdict].all())


def _resolve_inputs(
    spark: SparkSession, options: argparse.Namespace
) -> RawInputs | None:
    if options.csv:
        return CsvInputs(spark, *options.csv, line_breaks=options.line_breaks)
    return ParquetInputs(spark, options.tables) if options.tables else None


def _build_settings(spark: SparkSession, options: argparse.Namespace) -> RunSettings:
    split = SplitSettings.default()
    if options.split_settings:
        split = SplitSettings.from_json(
            Location(spark, options.split_settings).read_text()
        )
    fit_before = split.test_start if options.fit_before_test else None
    clean = CleanSettings(keep_zeros=options.keep_zeros, fit_before=fit_before)
    sample = SampleSettings()
    if options.sample_settings:
        sample = SampleSettings.from_json(
            Location(spark, options.sample_settings).read_text()
        )
    return RunSettings(
        clean,
        sample if options.seed is None else replace(sample, seed=options.seed),
        split,
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="demandprep", description="Prepare daily sales for forecasting."
    )
    subparsers = parser.add_subparsers(required=True)

    def add_command(
        name: str, handler: Callable[..., bool], summary: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        output_group = subparser.add_mutually_exclusive_group(required=True)
        output_group.add_argument("--output", help="the folder of the stored outputs")
        if handler is _check:
            metavars = ("FEATURES", "PROFILE", "SELECTION", "FOLDS")
            output_group.add_argument(
                "--files",
                nargs=4,
                metavar=metavars,
                help="or the outputs of another tool",
            )
        subparser.set_defaults(command=handler)
        return subparser

    prepare = add_command(
        "prepare", _prepare, "run all preparation steps, or one of them"
    )
    prepare.add_argument("--step", choices=STEPS, default=ALL_STEPS)
    prepare.add_argument(
        "--resume", action="store_true", help="keep what an earlier run finished"
    )
    _add_input_arguments(prepare, required=False)
    _add_settings_arguments(prepare)

    check = add_command("check", _check, "run the acceptance checks on a finished run")
    _add_input_arguments(check, required=True)
    _add_settings_arguments(check)

    compare = add_command(
        "compare",
        _compare,
        "store the feature and profile rows by which two runs differ",
    )
    compare.add_argument(
        "--rows",
        action="store_true",
        help="also store the values of changed feature rows",
    )
    for side in ("old", "new"):
        run_group = compare.add_mutually_exclusive_group(required=True)
        run_group.add_argument(
            f"--{side}", metavar="FOLDER", help=f"the outputs of the {side} run"
        )
        run_group.add_argument(
            f"--{side}-files",
            nargs=2,
            metavar=("FEATURES", "PROFILE"),
            help="or its files",
        )

    add_command(
        "inspect",
        _inspect,
        "list the columns and first rows of the stored features and profiles",
    )
    _add_input_arguments(
        add_command("explore", _explore, "store the exploration report"), required=True
    )
    return parser


def _add_input_arguments(parser: argparse.ArgumentParser, required: bool) -> None:
    input_group = parser.add_mutually_exclusive_group(required=required)
    input_group.add_argument(
        "--tables", metavar="FOLDER", help="the raw inputs as Parquet tables"
    )
    input_group.add_argument(
        "--csv", nargs=3, metavar=("SALES", "CALENDAR", "PRICES"), help="or as CSV"
    )
    parser.add_argument(
        "--line-breaks",
        action="store_true",
        help="labels in the CSV may hold line breaks",
    )


def _add_settings_arguments(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--split-settings", metavar="JSON", help="the test period, horizon and step"
    )
    parser.add_argument(
        "--sample-settings", metavar="JSON", help="the sample's size, seed and balance"
    )
    parser.add_argument(
        "--keep-zeros",
        action="store_true",
        help="never raise a zero to the lower fence",
    )
    parser.add_argument(
        "--fit-before-test", action="store_true", help="fit fences without test data"
    )
    parser.add_argument("--seed", type=int, help="another seed for the sample")
