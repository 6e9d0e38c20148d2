"""Review open sales orders and their delivery promises."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from orderwatch import schemas
from orderwatch.analytics import queries as analytics
from orderwatch.models import queries as models
from orderwatch.operators.focus import create_watchlist
from orderwatch.plans import queries as plans
from orderwatch.plans.branch_review import BranchReview
from orderwatch.plans.folder_review import DEFAULT_FILE_NAMES, FolderFiles, FolderReview
from orderwatch.plans.reports import write_history_workbook, write_latest_workbooks
from orderwatch.plans.review import review_orders, review_workbooks
from orderwatch.rules import DEFAULT_RULES, Rules
from orderwatch.session import start_session
from orderwatch.sources import queries as sources
from orderwatch.sources.parquet import DataFolder, read_table
from orderwatch.sources.sheets import ORDER_SHEET, STOCK_SHEET, SheetLayout
from orderwatch.sources.workbooks import read_history_folder, read_workbook_folder
from orderwatch.storage.formats import FORMATS
from orderwatch.storage.store import Store
from orderwatch.streaming import alerts, orders, stock, workbooks
from orderwatch.streaming import queries as streaming

_MAX_DISPLAY_ROWS = 50
STREAMING_JOBS = (
    "tracking",
    "live-report",
    "arrival-monitor",
    "availability-alerts",
    "slip-alerts",
    "latest-stock",
    "workbook-intake",
)

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: query
    for module in (plans, sources, analytics, streaming, models)
    for name, query in inspect.getmembers(module, inspect.isfunction)
    if query.__module__ == module.__name__ and not name.startswith("_")
}


def main(argv: Sequence[str] | None = None) -> None:
    options = _build_parser().parse_args(argv)
    options.run(options)


def _review(options: argparse.Namespace) -> None:
    spark = start_session()
    report_format = FORMATS[options.format]
    settings = (
        options.output,
        _watchlist(spark, options),
        options.history,
        _rules(options),
        report_format,
    )
    if options.command == "review":
        run_log = review_orders(
            spark,
            options.order_lines,
            options.stock,
            *settings,
            options.keep_order_book,
        )
    else:
        run_log = review_workbooks(
            spark, options.workbooks, *settings, _layouts(options)
        )
    if options.spreadsheets:
        for folder in write_latest_workbooks(Store(spark, options.output)):
            print(f"Spreadsheets: {folder}")
        if options.command == "review-workbooks":
            print(
                f"Spreadsheets: {write_history_workbook(Store(spark, options.output), options.history)}"
            )
    _show_newest_first(run_log)


def _review_branches(options: argparse.Namespace) -> None:
    spark = start_session()
    review = BranchReview(
        Store(spark, options.output), _rules(options), _layouts(options)
    )
    if options.histories:
        review.imported.take_in(read_history_folder(spark, options.histories))
    run_log = review.review(
        read_workbook_folder(spark, options.workbooks), _watchlist(spark, options)
    )
    if options.spreadsheets:
        print(f"Spreadsheets: {review.write_workbooks()}")
    _show_newest_first(run_log)


def _review_folders(options: argparse.Namespace) -> None:
    spark = start_session()
    file_names = FolderFiles(options.report_file, options.history_file)
    review = FolderReview(
        options.folder,
        Store(spark, options.output),
        _rules(options),
        _layouts(options),
        file_names,
    )
    _show_newest_first(review.review(_watchlist(spark, options)))


def _stream(options: argparse.Namespace) -> None:
    spark = start_session()
    folder = DataFolder(spark, options.data)
    rules = _rules(options)
    read_lines = partial(folder.stream, "order_lines")
    read_stock = partial(folder.read, "stock")
    kwargs = {"store": Store(spark, options.output), "every": options.every}
    match options.job:
        case "tracking":
            query = orders.start_tracking(
                read_lines(),
                read_stock,
                _watchlist(spark, options),
                rules=rules,
                **kwargs,
            )
        case "live-report":
            query = orders.start_live_report(
                read_lines(), read_stock, rules=rules, **kwargs
            )
        case "arrival-monitor":
            query = orders.start_arrival_monitor(read_lines(), **kwargs)
        case "availability-alerts":
            query = alerts.start_availability_alerts(
                read_lines(), folder.stream("stock"), rules=rules, **kwargs
            )
        case "slip-alerts":
            query = alerts.start_slip_alerts(read_lines(), rules=rules, **kwargs)
        case "latest-stock":
            query = stock.start_latest_stock(folder.stream("stock"), **kwargs)
        case "workbook-intake":
            files, (layout, _) = folder.stream("export_workbooks"), _layouts(options)
            query = workbooks.start_workbook_intake(files, layout=layout, **kwargs)
    query.awaitTermination()


def _query(options: argparse.Namespace) -> None:
    result = QUERIES[options.name](start_session(), options.data)
    if options.output:
        FORMATS[options.format].writer(result).save(options.output)
    else:
        result.show(_MAX_DISPLAY_ROWS)


def _list_queries(_options: argparse.Namespace) -> None:
    for name, query in QUERIES.items():
        print(f"{name}: {inspect.getdoc(query).splitlines()[0]}")


def _list_unused(options: argparse.Namespace) -> None:
    for folder in Store(start_session(), options.output).unused_folders():
        print(folder)


def _show_newest_first(run_log: DataFrame) -> None:
    run_log.orderBy(run_log.export_date.desc()).show(_MAX_DISPLAY_ROWS)


def _rules(options: argparse.Namespace) -> Rules:
    return Rules(**{name: getattr(options, name) for name in vars(DEFAULT_RULES)})


def _layouts(options: argparse.Namespace) -> tuple[SheetLayout, SheetLayout]:
    return (
        replace(
            ORDER_SHEET,
            sheet_name=options.order_sheet,
            header_row=options.order_header_row,
        ),
        replace(
            STOCK_SHEET,
            sheet_name=options.stock_sheet,
            header_row=options.stock_header_row,
        ),
    )


def _watchlist(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    watchlist = create_watchlist(spark, options.watch)
    if options.watchlist:
        watchlist = watchlist.union(
            read_table(spark, options.watchlist, schemas.WATCHLIST).select(
                watchlist.columns
            )
        )
    return watchlist


def _build_parser() -> argparse.ArgumentParser:
    common = argparse.ArgumentParser(add_help=False)
    add = common.add_argument
    add(
        "--output",
        required=True,
        help="folder for reports, history, quarantine and run log",
    )
    add("--watchlist", help="Parquet table of watched customers")
    add(
        "--watch",
        action="append",
        default=[],
        metavar="NAME",
        help="a watched customer; may be repeated",
    )
    add(
        "--category", default=DEFAULT_RULES.category, help="document category to review"
    )
    add(
        "--delivery-weekday",
        type=int,
        choices=range(1, 8),
        default=DEFAULT_RULES.delivery_weekday,
        help="1 is Monday",
    )
    add(
        "--horizon-days",
        type=int,
        default=DEFAULT_RULES.horizon_days,
        help="report items wanted this soon",
    )
    add(
        "--min-age-days",
        type=int,
        default=DEFAULT_RULES.min_age_days,
        help="report items at least this old",
    )
    add(
        "--today",
        type=date.fromisoformat,
        help="count from this day instead of each export's own",
    )
    add(
        "--days-after-export",
        type=int,
        default=0,
        help="count from so many days after each export's own date",
    )
    add(
        "--extras-tell-apart",
        action="store_true",
        help="tell lines apart by their extra columns",
    )

    sheets = argparse.ArgumentParser(add_help=False)
    for kind, layout in (("order", ORDER_SHEET), ("stock", STOCK_SHEET)):
        sheets.add_argument(
            f"--{kind}-sheet",
            default=layout.sheet_name,
            help=f"name of the {kind} sheet",
        )
        sheets.add_argument(
            f"--{kind}-header-row",
            type=int,
            default=layout.header_row,
            help="rows above its header",
        )

    single_sender = argparse.ArgumentParser(add_help=False, parents=[common])
    single_sender.add_argument(
        "--history",
        help="a wide history to start from, in the same form as the exports",
    )
    single_sender.add_argument(
        "--format",
        choices=FORMATS,
        default="parquet",
        help="format of the unconfirmed report",
    )
    single_sender.add_argument(
        "--spreadsheets",
        action="store_true",
        help="also write the latest reports as XLSX",
    )

    parser = argparse.ArgumentParser(prog="orderwatch", description=__doc__)
    commands = parser.add_subparsers(dest="command", required=True)

    command = commands.add_parser(
        "review", parents=[single_sender], help="review exports kept as Parquet tables"
    )
    command.add_argument("--order-lines", required=True)
    command.add_argument("--stock", required=True)
    command.add_argument(
        "--keep-order-book", action="store_true", help="also store the order book"
    )
    command.set_defaults(run=_review)

    command = commands.add_parser(
        "review-workbooks", parents=[single_sender, sheets], help="review XLSX exports"
    )
    command.add_argument(
        "--workbooks",
        required=True,
        help="folder of files with dd.MM.yyyy in their names",
    )
    command.set_defaults(run=_review)

    command = commands.add_parser(
        "review-branches",
        parents=[common, sheets],
        help="review branches' XLSX exports",
    )
    command.add_argument(
        "--workbooks",
        required=True,
        help="folder with one branch_id=<number> folder per branch",
    )
    command.add_argument(
        "--histories",
        help="folder of the branches' history workbooks, laid out in the same way",
    )
    command.add_argument(
        "--spreadsheets",
        action="store_true",
        help="also write each branch's history workbook",
    )
    command.set_defaults(run=_review_branches)

    command = commands.add_parser(
        "review-folders",
        parents=[common, sheets],
        help="keep reports beside the exports",
    )
    command.add_argument(
        "--folder",
        required=True,
        help="a sender's folder of XLSX exports, or one of such folders",
    )
    command.add_argument(
        "--report-file",
        default=DEFAULT_FILE_NAMES.report,
        help="name of the unconfirmed report",
    )
    command.add_argument(
        "--history-file",
        default=DEFAULT_FILE_NAMES.history,
        help="name of the history workbook",
    )
    command.set_defaults(run=_review_folders)

    command = commands.add_parser(
        "stream",
        parents=[common, sheets],
        help="keep a table up to date as files arrive",
    )
    command.add_argument("job", choices=STREAMING_JOBS)
    command.add_argument(
        "--data",
        required=True,
        help="folder with order_lines.parquet/, stock.parquet/ and so on",
    )
    command.add_argument(
        "--every",
        help="an interval such as '5 minutes'; without one, handle what has come and stop",
    )
    command.set_defaults(run=_stream)

    command = commands.add_parser(
        "query", help="run a ready-made query over a folder of input tables"
    )
    command.add_argument("name", choices=QUERIES, metavar="NAME")
    command.add_argument(
        "--data",
        required=True,
        help="folder with order_lines.parquet, stock.parquet and so on",
    )
    command.add_argument(
        "--output",
        help="a new folder for the result; without one, its first rows are shown",
    )
    command.add_argument("--format", choices=FORMATS, default="parquet")
    command.set_defaults(run=_query)

    command = commands.add_parser(
        "unused", help="list replaced results and stale files, which may be expired"
    )
    command.add_argument(
        "--output", required=True, help="the folder that a job keeps its results in"
    )
    command.set_defaults(run=_list_unused)

    commands.add_parser("list", help="list the ready-made queries").set_defaults(
        run=_list_queries
    )
    return parser
