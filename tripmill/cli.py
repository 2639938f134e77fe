"""Command-line interface. Run ``python -m tripmill <command> --help`` for a command's options."""

import argparse
import logging
import sys
from collections.abc import Sequence

from tripmill import commands
from tripmill.catalog import QUERIES
from tripmill.operators.periods import ALL_MONTHS
from tripmill.session import build_session, scale_shuffle_partitions
from tripmill.storage.stored_table import TARGET_FILE_BYTES
from tripmill.streaming.jobs import STREAM_JOBS

_ARGUMENTS = {
    "--trips": {"dest": "trip_folder", "help": "folder of *.parquet trip deliveries"},
    "--zones": {"dest": "zone_csv", "help": "zone lookup, a CSV with header"},
    "--output": {"dest": "output_folder", "help": "folder for the result"},
    "--report": {"dest": "report_path", "help": "file for the JSON run report"},
    "--time-steps": {
        "action": "store_true",
        "help": "store and time each step by itself",
    },
    "--python-rules": {"action": "store_true", "help": "run the rules as Python code"},
    "--filter-first": {
        "action": "store_true",
        "help": "choose survivors among positive rows only",
    },
    "--keyed": {
        "dest": "keyed_reports",
        "help": "JSON report, folder of reports or Parquet table",
    },
    "--batch": {"dest": "batch_reports", "help": "the same for the batch job"},
    "--published": {
        "dest": "published_folder",
        "help": "folder of the published files",
    },
    "--year": {"type": int},
    "--months": {
        "type": int,
        "nargs": "+",
        "default": ALL_MONTHS,
        "help": "by default all",
    },
    "--prefix": {
        "default": "",
        "help": "what precedes tripdata_YYYY-MM.parquet in the names",
    },
    "--table": {"dest": "table_folder", "help": "folder of the stored table"},
    "--corrections": {"help": "Parquet file or folder of corrections"},
    "--quarantine": {
        "dest": "quarantine_folder",
        "help": "folder that unusable rows are added to",
    },
    "--edition": {
        "dest": "edition_csv",
        "help": "edited lookup: LocationID, Borough, Zone",
    },
    "--inbox": {"help": "folder in which *.parquet deliveries arrive"},
    "--progress": {
        "dest": "progress_folder",
        "help": "shared folder from which the job resumes",
    },
    "--interval": {
        "help": "such as '1 minute'; without it, work off the inbox and end"
    },
    "--max-bytes-per-batch": {
        "type": int,
        "help": "split a backlog into batches of this size",
    },
    "--tables": {"dest": "tables_dir", "help": "folder of the standard tables"},
    "--target-bytes": {
        "type": int,
        "default": TARGET_FILE_BYTES,
        "help": "file size to aim at",
    },
    "kind": {
        "choices": commands.INCREMENTAL_TABLES,
        "help": "the table's command or streaming job",
    },
    "job": {"choices": STREAM_JOBS},
    "writer": {"choices": commands.TABLE_READERS, "help": "what has written the table"},
    "name": {"choices": QUERIES, "metavar": "name", "help": "see the list command"},
}

# Maps each command to its (required, optional) arguments.
_COMMANDS = {
    commands.keyed: (
        "--trips --zones --output --report",
        "--time-steps --python-rules --filter-first",
    ),
    commands.batch: (
        "--trips --zones --output --report",
        "--time-steps --python-rules",
    ),
    commands.compare: ("--keyed --batch", "--output"),
    commands.land: ("--published --trips --year", "--months --prefix --zones"),
    commands.benchmark: ("--published --output --year", "--months --prefix --zones"),
    commands.check: ("--trips --zones", "--output"),
    commands.append: ("--trips --table", ""),
    commands.load: ("--trips --table", ""),
    commands.correct: ("--corrections --table --quarantine", "--trips"),
    commands.reissue: ("--trips --table", ""),
    commands.relabel: ("--zones --table", "--trips"),
    commands.repair: ("--trips --output --quarantine", ""),
    commands.quarantine: ("--trips --output", ""),
    commands.publish: ("--trips --output", ""),
    commands.zones: ("--zones --edition --output --quarantine", ""),
    commands.stream: (
        "job --inbox --output --progress",
        "--zones --interval --max-bytes-per-batch",
    ),
    commands.read: ("writer --table", "--output"),
    commands.compact: ("kind --table", "--target-bytes"),
    commands.unused: ("--table", ""),
    commands.query: ("name --tables", "--output"),
}


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser, with one subparser per command."""
    parser = argparse.ArgumentParser(
        "tripmill", description="Clean and analyse taxi trips."
    )
    parser.add_argument(
        "--master", help="Spark master URL; by default spark-submit's, or local"
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for command, (required, optional) in _COMMANDS.items():
        summary = command.__doc__
        subparser = subparsers.add_parser(
            command.__name__, help=summary, description=summary
        )
        subparser.set_defaults(command=command)
        for argument in required.split():
            subparser.add_argument(argument, **_ARGUMENTS[argument]).required = True
        for argument in optional.split():
            subparser.add_argument(argument, **_ARGUMENTS[argument])
    subparsers.add_parser("list", help="List the ready-made queries.").set_defaults(
        command=None
    )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command. Print an error and return 1 if its input is missing or invalid."""
    options = vars(build_parser().parse_args(argv))
    command = options.pop("command")
    master = options.pop("master")
    if command is None:
        for name, query in QUERIES.items():
            print(f"{name:28} {query.__doc__.splitlines()[0]}")
        return 0
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tripmill").setLevel(logging.INFO)
    spark = build_session(f"tripmill-{command.__name__}", master)
    input_paths = [
        options.get(name) for name in ("trip_folder", "tables_dir", "table_folder")
    ]
    try:
        with scale_shuffle_partitions(spark, *filter(None, input_paths)):
            command(spark, **options)
    except (FileNotFoundError, FileExistsError, ValueError) as error:
        print(f"tripmill: {error}", file=sys.stderr)
        return 1
    return 0
