"""Ship merchants' daily orders, track the labels and audit the cost."""

from __future__ import annotations

import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from dataclasses import fields
from datetime import date

from pyspark.sql import DataFrame

from parcelyard import schemas
from parcelyard.plans import reruns
from parcelyard.plans.broker_uploads import write_follow_up_uploads
from parcelyard.plans.cycle import FOLLOW_UP, report_file_problems, run_cycle
from parcelyard.plans.inputs import FileInputs
from parcelyard.plans.order_store import (
    load_sheets,
    sheet_table,
    stack_sheets,
    stacked_table,
)
from parcelyard.plans.shipping import ship
from parcelyard.plans.statements import BillingStore, write_statements
from parcelyard.plans.tracking import track
from parcelyard.profiles import PROFILES
from parcelyard.queries import all_queries
from parcelyard.session import build_session
from parcelyard.sources.sheets import MissingSheetsError
from parcelyard.streaming import labels, orders
from parcelyard.streaming.jobs import StreamJob, read_parquet_stream
from parcelyard.warehouse import Warehouse


def _read_order_stream(warehouse: Warehouse) -> DataFrame:
    return read_parquet_stream(
        warehouse.spark,
        f"{warehouse.folder}/order_lines.parquet",
        schemas.ORDER_LINES_SCHEMA,
    )


def _read_label_stream(warehouse: Warehouse) -> DataFrame:
    path = f"{warehouse.folder}/label_tracking.parquet"
    return read_parquet_stream(warehouse.spark, path, schemas.LABEL_TRACKING_SCHEMA)


def _read_special_stream(warehouse: Warehouse) -> DataFrame:
    path = f"{warehouse.folder}/special_tracking.parquet"
    return read_parquet_stream(warehouse.spark, path, schemas.SPECIAL_TRACKING_SCHEMA)


STREAMS: dict[str, Callable[[Warehouse, str], StreamJob]] = {
    "route-orders": lambda w, out: orders.route_orders(_read_order_stream(w), w, out),
    "duplicate-alerts": lambda w, out: orders.duplicate_alerts(
        _read_order_stream(w), out
    ),
    "sku-demand": lambda w, out: orders.sku_demand(_read_order_stream(w), w, out),
    "late-tracking": lambda w, out: labels.late_tracking(
        _read_label_stream(w), _read_special_stream(w), w, out
    ),
    "order-label-pairs": lambda w, out: labels.order_label_pairs(
        _read_order_stream(w), _read_label_stream(w), out
    ),
    "label-spend": lambda w, out: labels.label_spend(_read_label_stream(w), out),
    "manifest-progress": lambda w, out: labels.manifest_progress(
        _read_label_stream(w), w.manifests, out
    ),
}


def main(argv: Sequence[str] | None = None) -> None:
    parser = _build_parser()
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("parcelyard").setLevel(logging.INFO)
    try:
        args.run(args)
    except MissingSheetsError as error:
        parser.exit(1, f"{error}\n")


def _ship(args: Namespace) -> None:
    """Validate and route order sheets; write findings, uploads, manifests, pick lists and totals."""
    warehouse, _ = _files(args).orders(_open_warehouse(args), args.days, args.merchants)
    ship(
        warehouse,
        args.out,
        PROFILES[args.profile],
        args.days,
        args.merchants,
        not args.no_uploads,
    )


def _track(args: Namespace) -> None:
    """Join the brokers' tracking files to the orders and price each shipment."""
    warehouse, rejected_sheets = _files(args).orders(
        _open_warehouse(args), args.days, args.merchants
    )
    warehouse, file_problems = _files(args).replies(warehouse, args.days)
    track(warehouse, args.out, PROFILES[args.profile], args.days, args.merchants)
    report_file_problems(
        file_problems.unionByName(rejected_sheets),
        args.out,
        warehouse.only(args.days).order_lines,
    )


def _cycle(args: Namespace) -> None:
    """Run shipping, then run tracking against the resulting manifests."""
    selection = PROFILES[args.profile], args.days, args.merchants
    run_cycle(
        _open_warehouse(args), args.out, *selection, args.tracking_only, _files(args)
    ).coverage().show()


def _rebuy(args: Namespace) -> None:
    """Write follow-up uploads for failed labels to a cycle's output directory."""
    write_follow_up_uploads(_open_warehouse(args), f"{args.out}/{FOLLOW_UP}")


def _rebill(args: Namespace) -> None:
    """Update OUT/tracking and OUT/statements from the corrected sheets, and write OUT/adjustments."""
    print(
        "Billed again:",
        *BillingStore(build_session(), args.out).rebill(_open_warehouse(args))
        or ["nothing"],
    )


def _reship(args: Namespace) -> None:
    """Rerun shipping for days with corrected sheets."""
    _print_days(reruns.reship_corrected_days(_open_warehouse(args), args.out))


def _backfill(args: Namespace) -> None:
    """Backfill shipping for a date range, skipping completed days."""
    _print_days(
        reruns.backfill(_open_warehouse(args), args.out, args.first_day, args.last_day)
    )


def _statements(args: Namespace) -> None:
    """Write the merchants' weekly billing statements."""
    write_statements(_open_warehouse(args), args.out, args.weeks)


def _load_sheets(args: Namespace) -> None:
    """Load CSV order sheets into a table partitioned by day and merchant."""
    load_sheets(
        sheet_table(build_session(), args.out), args.sheets, args.days, args.merchants
    )


def _stack_sheets(args: Namespace) -> None:
    """Union Parquet order sheets, in the given merchant order, into a table partitioned by day."""
    stack_sheets(
        stacked_table(build_session(), args.out), args.sheets, args.merchants, args.days
    )


def _stream(args: Namespace) -> None:
    """Process files added to the table directories since the last run."""
    job = STREAMS[args.job](_open_warehouse(args), args.out)
    if args.follow:
        job.follow(args.follow).awaitTermination()
    else:
        job.catch_up()


def _query(args: Namespace) -> None:
    """Run a named query and show its first rows or write the full result."""
    result_df = all_queries()[args.name](build_session(), args.tables)
    if args.out:
        result_df.write.parquet(args.out)
    else:
        result_df.show(truncate=40)


def _list(_: Namespace) -> None:
    """List the named queries."""
    print(
        "".join(
            f"{name:30}{query.__doc__}\n"
            for name, query in sorted(all_queries().items())
        ),
        end="",
    )


def _open_warehouse(args: Namespace) -> Warehouse:
    warehouse = Warehouse(build_session(), args.tables)
    return warehouse.corrected() if getattr(args, "corrected", False) else warehouse


def _files(args: Namespace) -> FileInputs:
    return FileInputs(*(getattr(args, field.name) for field in fields(FileInputs)))


def _print_days(days: Sequence[date]) -> None:
    print("Shipped:", *days or ["nothing"])


def _build_parser() -> ArgumentParser:
    path_args, filter_args, revision_args = (
        ArgumentParser(add_help=False) for _ in range(3)
    )
    revision_args.add_argument(
        "--corrected",
        action="store_true",
        help="take each sheet in its highest revision",
    )
    daily_args = ArgumentParser(add_help=False, parents=[revision_args])
    path_args.add_argument("tables", help="folder of the warehouse's Parquet tables")
    path_args.add_argument("out", help="folder for the job's output")
    filter_args.add_argument(
        "--days", nargs="+", type=date.fromisoformat, help="default: all"
    )
    filter_args.add_argument("--merchants", nargs="+", help="default: all")
    daily_args.add_argument("--profile", choices=PROFILES, default="all")
    for field in fields(FileInputs):
        option = "--" + field.name.replace("_", "-")
        daily_args.add_argument(
            option, metavar="PATH", help="read these from here instead of the tables"
        )

    parser = ArgumentParser(prog="parcelyard", description=__doc__)
    subparsers = parser.add_subparsers(required=True)

    def add_command(
        name: str, handler: Callable[[Namespace], None], *parents: ArgumentParser
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, parents=parents, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        return subparser

    add_command("ship", _ship, path_args, filter_args, daily_args).add_argument(
        "--no-uploads", action="store_true"
    )
    add_command("track", _track, path_args, filter_args, daily_args)
    cycle_parser = add_command("cycle", _cycle, path_args, filter_args, daily_args)
    cycle_parser.add_argument("--tracking-only", action="store_true")
    for name, handler in (("reship", _reship), ("rebuy", _rebuy), ("rebill", _rebill)):
        add_command(name, handler, path_args)
    backfill_parser = add_command("backfill", _backfill, path_args)
    for name in ("first_day", "last_day"):
        backfill_parser.add_argument(name, type=date.fromisoformat)
    statements_parser = add_command("statements", _statements, path_args, revision_args)
    statements_parser.add_argument(
        "--weeks", nargs="+", type=date.fromisoformat, help="any day of each"
    )
    load_parser = add_command("load-sheets", _load_sheets, filter_args)
    load_parser.add_argument("sheets", help="folder of the days' folders of sheets")
    load_parser.add_argument("out", help="folder of the table")
    stack_parser = add_command("stack-sheets", _stack_sheets)
    stack_parser.add_argument(
        "sheets", help="folder of the sheets, by batch_date= and merchant="
    )
    stack_parser.add_argument("out", help="folder of the table")
    stack_parser.add_argument(
        "--merchants",
        nargs="+",
        required=True,
        help="in the order in which to stack them",
    )
    stack_parser.add_argument(
        "--days", nargs="+", type=date.fromisoformat, help="default: all"
    )
    stream_parser = add_command("stream", _stream, path_args)
    stream_parser.add_argument("job", choices=STREAMS)
    stream_parser.add_argument(
        "--follow", metavar="INTERVAL", help="keep running, such as '1 minute'"
    )
    query_parser = add_command("query", _query)
    query_parser.add_argument("tables")
    query_parser.add_argument("name", choices=all_queries(), metavar="name")
    query_parser.add_argument("--out", help="new folder for the result, as Parquet")
    add_command("list", _list)
    return parser
