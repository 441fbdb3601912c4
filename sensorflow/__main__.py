"""Command line: ``python -m sensorflow <module>.<job> --tables DIR [--out DIR] [--show N]``.

Runs one function of ``sensorflow.jobs`` over a folder of landed tables, for example
``reading_windows.tumbling_min``, and either shows rows or writes them to a new folder.
"""

from __future__ import annotations

import argparse
from importlib import import_module

from sensorflow.session import build_session


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="sensorflow")
    parser.add_argument("job", help="such as reading_windows.tumbling_min")
    parser.add_argument("--tables", required=True, help="folder of <table>.parquet")
    parser.add_argument("--out", help="write the result here as Parquet; the folder must not exist")
    parser.add_argument("--show", type=int, default=20)
    args = parser.parse_args(argv)
    module, _, name = args.job.partition(".")
    job = getattr(import_module(f"sensorflow.jobs.{module}"), name)
    result = job(build_session(f"sensorflow-{args.job}"), args.tables)
    if args.out:
        result.write.parquet(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
