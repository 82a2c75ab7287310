"""Command-line interface for cleaning, analyzing and profiling manually entered business data."""

from __future__ import annotations

import argparse
import importlib
import inspect
import logging
import sys
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from scrubline.incremental.balances import Books, DailyBalances
from scrubline.incremental.flags import FlagHistory
from scrubline.incremental.purchases import LatestPurchases
from scrubline.jobs.aliases import run_suggestions
from scrubline.jobs.analysis import run_analysis, run_shop_analysis
from scrubline.jobs.cleaning import run_cleaning
from scrubline.jobs.exchange import run_intake
from scrubline.jobs.review import run_review
from scrubline.jobs.stages import StagedRun, UnfinishedStageError
from scrubline.jobs.trail_check import check_audit_trail
from scrubline.operators.expectations import ExpectationError
from scrubline.session import build_session
from scrubline.sources import tables
from scrubline.sources.inputs import FILE_FORMATS, InputFolder
from scrubline.sources.outputs import OutputFolder
from scrubline.spreadsheet.edition import run_edition
from scrubline.streaming.arrivals import Inbox
from scrubline.streaming.movements import ItemFlowStream, QualityStream
from scrubline.streaming.orders import OrderStream

Query = Callable[[SparkSession, str], DataFrame]
OptionGroup = Callable[[argparse.ArgumentParser], None]

# Modules whose public functions take a session and a folder of raw tables.
QUERY_MODULES = (
    "jobs.queries",
    "jobs.audits",
    "rules.queries",
    "profiling.queries",
    "matching.queries",
    "ledger.queries",
    "reports.queries",
    "streaming.queries",
    "incremental.queries",
    "models.queries",
    "spreadsheet.queries",
)

# Readers for the main table persisted by each stream, merge or history job.
STORED_TABLES: dict[str, Query] = {
    "orders": lambda spark, folder: OrderStream(spark, folder).clean(),
    "item_flow": lambda spark, folder: ItemFlowStream(spark, folder).totals(),
    "movement_quality": lambda spark, folder: QualityStream(spark, folder).counts(),
    "purchases": lambda spark, folder: LatestPurchases(spark, folder).orders(),
    "balances": lambda spark, folder: DailyBalances(spark, folder).balances(),
    "flags": lambda spark, folder: FlagHistory(spark, folder).flags(),
    "flag_changes": lambda spark, folder: FlagHistory(spark, folder).changes(),
}

TABLE_GROUPS = {
    **{table.name: (table,) for table in tables.ALL_TABLES},
    "shop": tables.SHOP_TABLES,
    "supply_chain": tables.SUPPLY_CHAIN_TABLES,
    "all": tables.ALL_TABLES,
}


def get_named_queries() -> dict[str, Query]:
    """Return the queries available to ``scrubline query``, keyed by name."""
    modules = [importlib.import_module(f"scrubline.{name}") for name in QUERY_MODULES]
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("scrubline").setLevel(logging.INFO)
    try:
        options.run(options)
    except (
        ExpectationError,
        FileNotFoundError,
        UnfinishedStageError,
        ValueError,
    ) as error:
        print(f"scrubline: {error}", file=sys.stderr)
        return 1
    return 0


def _intake(options: argparse.Namespace) -> None:
    """Ingest CSV files as raw tables with row numbers, and quarantine records that do not match the header."""
    ingest_report = run_intake(
        *_resolve_folders(options), _get_selected_tables(options)
    )
    ingest_report.groupBy("table_name").pivot("outcome").count().fillna(0).orderBy(
        "table_name"
    ).show(truncate=False)


def _clean(options: argparse.Namespace) -> None:
    """Clean tables and write their clean rows, audit logs, flags and reports."""
    run_cleaning(
        *_resolve_folders(options), _get_selected_tables(options), options.strict
    )


def _review(options: argparse.Namespace) -> None:
    """Write the flagged rows of the raw tables to a single review list."""
    run_review(*_resolve_folders(options), _get_selected_tables(options))


def _history(options: argparse.Namespace) -> None:
    """Merge the raw tables' flags into the stored flag history as a single run."""
    inputs, outputs = _resolve_folders(options)
    applied = FlagHistory(inputs.spark, outputs.root.uri).apply(
        options.run_id, inputs, _get_selected_tables(options)
    )
    print(f"{options.run_id}: {'recorded' if applied else 'already recorded'}")


def _aliases(options: argparse.Namespace) -> None:
    """Write the values missing from the alias dictionaries, along with suggested entries."""
    run_suggestions(*_resolve_folders(options)).orderBy("cells", ascending=False).show(
        truncate=False
    )


def _trail(options: argparse.Namespace) -> None:
    """Compare stored clean tables with the raw tables, and write any changes missing from the audit logs."""
    inputs, reports = _resolve_folders(options)
    clean_folder = OutputFolder(inputs.spark, options.clean, options.clean_format)
    check_audit_trail(inputs, clean_folder, reports, _get_selected_tables(options))


def _spreadsheet(options: argparse.Namespace) -> None:
    """Clean tables using the spreadsheet edition's rules instead of the default rules."""
    run_edition(*_resolve_folders(options), _get_selected_tables(options))


def _stages(options: argparse.Namespace) -> None:
    """Run one stage of the supply chain job, or all remaining stages."""
    staged_run = StagedRun(*_resolve_folders(options), options.strict)
    if options.stage:
        staged_run.run_stage(tables.SUPPLY_CHAIN_TABLES[options.stage - 1])
    else:
        staged_run.run_remaining()


def _analyze(options: argparse.Namespace) -> None:
    """Write the supply chain or shop reports from a folder of clean tables."""
    if options.group == "shop":
        run_shop_analysis(*_resolve_folders(options)).filter("level = 'all'").show(
            vertical=True
        )
    else:
        run_analysis(*_resolve_folders(options)).show(vertical=True)


def _stream(options: argparse.Namespace) -> None:
    """Start or resume a stream over incoming Parquet files, reading master tables from the source folder."""
    inputs, outputs = _resolve_folders(options)
    table = tables.ORDERS if options.job == "orders" else tables.MOVEMENTS
    stream_source = Inbox(
        table, options.inbox, options.files_per_batch, options.interval
    )
    master_dfs = (
        inputs.raw(foreign_key.parent) for foreign_key in tables.get_foreign_keys(table)
    )
    if options.job == "orders":
        stream = OrderStream(inputs.spark, outputs.root.uri).start(
            stream_source, *master_dfs
        )
    elif options.job == "item_flow":
        stream = ItemFlowStream(inputs.spark, outputs.root.uri).start(
            stream_source, inputs.aliases
        )
    else:
        stream = QualityStream(inputs.spark, outputs.root.uri).start(
            stream_source, inputs.aliases, *master_dfs
        )
    stream.awaitTermination()


def _merge(options: argparse.Namespace) -> None:
    """Merge the source folder's purchase orders or stock movements into a stored table as a single delivery."""
    inputs, outputs = _resolve_folders(options)
    if options.job == "purchases":
        applied = LatestPurchases(inputs.spark, outputs.root.uri).apply(
            options.delivery, inputs.raw(tables.PURCHASES)
        )
    else:
        balances = DailyBalances(inputs.spark, outputs.root.uri)
        applied = balances.apply(
            options.delivery, inputs.raw(tables.MOVEMENTS), Books.of(inputs)
        )
    print(f"{options.delivery}: {'merged' if applied else 'already applied'}")


def _current(options: argparse.Namespace) -> None:
    """Show or export the latest snapshot of a stream, merge or history table in the source folder."""
    _output_result(
        STORED_TABLES[options.name](build_session(options.master), options.source),
        options,
    )


def _query(options: argparse.Namespace) -> None:
    """Show or write the result of a named query."""
    _output_result(
        get_named_queries()[options.name](
            build_session(options.master), options.source
        ),
        options,
    )


def _list(options: argparse.Namespace) -> None:
    """List the named queries."""
    for name, query in get_named_queries().items():
        print(f"{name}: {inspect.getdoc(query).splitlines()[0]}")


def _output_result(result: DataFrame, options: argparse.Namespace) -> None:
    if options.target:
        outputs = OutputFolder.beside(
            InputFolder(result.sparkSession, options.source),
            options.target,
            options.format,
        )
        outputs.write(options.name, result)
    else:
        result.show(options.rows, truncate=False)


def _get_selected_tables(options: argparse.Namespace) -> list[tables.Table]:
    return list(
        dict.fromkeys(table for name in options.tables for table in TABLE_GROUPS[name])
    )


def _resolve_folders(options: argparse.Namespace) -> tuple[InputFolder, OutputFolder]:
    inputs = InputFolder(
        build_session(options.master), options.source, dict(options.table)
    )
    return inputs, OutputFolder.beside(inputs, options.target, options.format)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="scrubline", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, handler: Callable[[argparse.Namespace], None], *groups: OptionGroup
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler, format="parquet")
        for add_options in groups:
            add_options(subparser)
        return subparser

    add_command("intake", _intake, _job_options, _format_option, _table_choice)
    add_command(
        "clean", _clean, _job_options, _format_option, _strict_option, _table_choice
    )
    add_command("review", _review, _job_options, _format_option, _table_choice)
    history_parser = add_command("history", _history, _job_options, _table_choice)
    history_parser.add_argument(
        "--run-id", required=True, help="a name under which the run is recorded once"
    )
    add_command("aliases", _aliases, _job_options, _format_option)
    trail_parser = add_command(
        "trail", _trail, _job_options, _format_option, _table_choice
    )
    trail_parser.add_argument(
        "--clean", required=True, help="folder that the clean command has written"
    )
    trail_parser.add_argument("--clean-format", choices=FILE_FORMATS, default="parquet")
    add_command(
        "spreadsheet", _spreadsheet, _job_options, _format_option, _table_choice
    )
    stages_parser = add_command(
        "stages", _stages, _job_options, _format_option, _strict_option
    )
    stages_parser.add_argument(
        "--stage", type=int, choices=range(1, len(tables.SUPPLY_CHAIN_TABLES) + 1)
    )
    analyze_parser = add_command("analyze", _analyze, _job_options, _format_option)
    analyze_parser.add_argument(
        "group", nargs="?", choices=["supply_chain", "shop"], default="supply_chain"
    )

    stream_parser = add_command("stream", _stream, _job_options)
    stream_parser.add_argument(
        "job", choices=["orders", "item_flow", "movement_quality"]
    )
    stream_parser.add_argument(
        "--inbox", required=True, help="folder in which the files arrive"
    )
    stream_parser.add_argument(
        "--interval", help="such as '1 minute'; without it, take what is there and end"
    )
    stream_parser.add_argument(
        "--files-per-batch", type=int, default=Inbox.files_per_batch
    )

    merge_parser = add_command("merge", _merge, _job_options)
    merge_parser.add_argument("job", choices=["purchases", "balances"])
    merge_parser.add_argument(
        "--delivery",
        required=True,
        help="a name under which the delivery is applied once",
    )

    add_command("current", _current, _result_options).add_argument(
        "name", choices=STORED_TABLES
    )
    add_command("query", _query, _result_options).add_argument(
        "name", choices=get_named_queries(), metavar="NAME"
    )
    add_command("list", _list)
    return parser


def _add_source_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("--source", required=True, help="folder to read from")
    parser.add_argument(
        "--master", help="Spark master; by default that of spark-submit, or local"
    )


def _job_options(parser: argparse.ArgumentParser) -> None:
    _add_source_options(parser)
    parser.add_argument("--target", required=True, help="folder for the outputs")
    parser.add_argument(
        "--table",
        nargs=2,
        metavar=("NAME", "PATH"),
        action="append",
        default=[],
        help="a table that lies elsewhere",
    )


def _result_options(parser: argparse.ArgumentParser) -> None:
    _add_source_options(parser)
    _format_option(parser)
    parser.add_argument(
        "--target",
        help="folder to write the result to; without it, its first rows are shown",
    )
    parser.add_argument("--rows", type=int, default=20, help="how many rows to show")


def _format_option(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--format",
        choices=FILE_FORMATS,
        help="of the output tables (default: %(default)s)",
    )


def _strict_option(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--strict", action="store_true", help="write nothing if a post-condition fails"
    )


def _table_choice(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("tables", nargs="+", choices=TABLE_GROUPS)
