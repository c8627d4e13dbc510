"""Commands that deduplicate, repair or audit a Parquet table.

Each command writes its tables to a new output folder, then writes and prints ``summary.json``. That
file is the success marker: an output without it is incomplete. The exit status is 0 on success, 1
on failure and 2 on a usage error.
"""

from __future__ import annotations

import argparse
import json
import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablegraph.errors import PlanError, TableGraphError
from tablegraph.functions.columns import require_columns
from tablegraph.llm.divergence import PAIR, TERM, audit_sources
from tablegraph.llm.edit_paths import EditCosts
from tablegraph.llm.recipes import drop_exact_duplicates, find_exact_duplicates
from tablegraph.llm.repair import (
    FAULTS,
    repair_conversations,
    repair_report,
    repaired_turns,
)
from tablegraph.scratch import ObservedWrite, materialize, scratch_scope
from tablegraph.session import build_session
from tablegraph.sources.tables import read_source
from tablegraph.storage import StoragePath

log = logging.getLogger(__name__)

SUMMARY_FILE = "summary.json"

# Maps each output name to the DataFrame to write and the aggregate metrics to report for it.
Outputs = dict[str, tuple[DataFrame, dict[str, Column]]]


def main(argv: Sequence[str] | None = None) -> int:
    args = _build_parser().parse_args(argv)
    try:
        print(_run(args))
    except TableGraphError as error:
        log.error("%s", error)
        return 1
    return 0


def _run(args: argparse.Namespace) -> str:
    spark = build_session()
    source = StoragePath(spark, args.table)
    output = StoragePath(spark, args.output)
    if not source.exists():
        raise PlanError(f"there is no table at {source}")
    if output.count("*") or output.overlaps(source):
        raise PlanError(f"{output} must be a new or empty folder outside the table")
    source_df = read_source(spark, source.escaped)
    columns = {name: getattr(args, name) for name in args.columns}
    require_columns(source_df, columns.values())
    summary = {}
    with scratch_scope():
        for name, (output_df, metrics) in args.command(
            source_df, columns, args
        ).items():
            write = ObservedWrite(output_df, **metrics)
            write.writer.parquet(str(output / name))
            summary[name] = {
                metric: value or 0 for metric, value in write.figures.items()
            }
    summary_json = json.dumps(summary)
    (output / SUMMARY_FILE).publish_text(summary_json)
    return summary_json


def _dedup(
    docs: DataFrame, columns: dict[str, str], args: argparse.Namespace
) -> Outputs:
    if not args.report:
        return {"documents": (drop_exact_duplicates(docs, **columns), {})}
    metrics = {"kept": F.count_if("kept"), "largest_group": F.max("group_size")}
    return {"report": (find_exact_duplicates(docs, **columns).drop("recipe"), metrics)}


def _repair(
    turns: DataFrame, columns: dict[str, str], args: argparse.Namespace
) -> Outputs:
    costs = EditCosts(*(getattr(args, f"{edit}_cost") for edit in EditCosts._fields))
    repairs = materialize(repair_conversations(turns, costs, **columns))
    metrics = {name: F.sum(name) for name in (*FAULTS, "illegal", "cost")}
    return {
        "turns": (repaired_turns(repairs), {}),
        "report": (repair_report(repairs), metrics),
    }


def _audit(
    docs: DataFrame, columns: dict[str, str], args: argparse.Namespace
) -> Outputs:
    findings = audit_sources(
        docs, min_documents=args.min_documents, k=args.terms, **columns
    )
    metrics = {f"{part}s": F.count_if(F.col("part") == part) for part in (PAIR, TERM)}
    return {"report": (findings, metrics)}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "tablegraph.llm", description="Prepare training data."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(name: str, handler, description: str, **columns: str):
        subparser = subparsers.add_parser(
            name, help=description, description=description
        )
        subparser.set_defaults(command=handler, columns=list(columns))
        add_argument = subparser.add_argument
        add_argument("table", help="a Parquet file or a folder of them")
        add_argument("output", help="a new or empty folder")
        for option, default in columns.items():
            add_argument(
                f"--{option.replace('_', '-')}", default=default, metavar="COLUMN"
            )
        return add_argument

    description = "keep one row of each group of equal texts"
    add_argument = add_command(
        "dedup", _dedup, description, doc_id="doc_id", text="text"
    )
    add_argument(
        "--report",
        action="store_true",
        help="write each row's group instead of the rows kept",
    )

    description = (
        "make the roles of every conversation alternate, with the cheapest edits"
    )
    column_names = ("conv_id", "turn", "role", "text")
    add_argument = add_command(
        "repair", _repair, description, **{name: name for name in column_names}
    )
    for edit, cost in EditCosts()._asdict().items():
        add_argument(f"--{edit}-cost", type=int, default=cost)

    description = "compare the words of each language's sources"
    add_argument = add_command(
        "audit", _audit, description, text="text", language="lang", source="source"
    )
    add_argument(
        "--min-documents",
        type=int,
        default=10,
        help="how many documents a term must occur in",
    )
    add_argument(
        "--terms",
        type=int,
        default=10,
        help="how many telling terms to give for a source",
    )
    return parser
