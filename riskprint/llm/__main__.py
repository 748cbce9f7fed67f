"""The command line: save the result of a ready-made corpus query as Parquet."""

import argparse
import inspect

from riskprint.llm import queries
from riskprint.session import build_session
from riskprint.sources.tables import write_table


def main(argv: list[str] | None = None) -> None:
    queries_by_name = dict(
        inspect.getmembers(
            queries,
            lambda member: getattr(member, "__module__", "") == queries.__name__,
        )
    )
    parser = argparse.ArgumentParser(
        prog="python -m riskprint.llm", description=__doc__
    )
    parser.add_argument(
        "name", choices=queries_by_name, metavar="NAME", help="one of: %(choices)s"
    )
    parser.add_argument(
        "--data-dir", required=True, help="folder with the corpus tables"
    )
    parser.add_argument("--output", required=True, help="where the result is saved")
    args = parser.parse_args(argv)
    write_table(queries_by_name[args.name](build_session(), args.data_dir), args.output)


if __name__ == "__main__":
    main()
