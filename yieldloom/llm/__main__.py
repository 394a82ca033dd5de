"""``python -m yieldloom.llm QUERY --data FOLDER [--output FOLDER]``: run one corpus query."""

import argparse
from collections.abc import Sequence

from yieldloom.llm.queries import QUERIES
from yieldloom.session import build_session


def main(arguments: Sequence[str] | None = None) -> None:
    """Show the query's first rows, or write all of them to a new Parquet folder."""
    parser = argparse.ArgumentParser(
        prog="python -m yieldloom.llm", description=main.__doc__
    )
    parser.add_argument("query", choices=QUERIES)
    parser.add_argument("--data", required=True, help="the folder of tables")
    parser.add_argument("--output", help="a new folder for the result")
    args = parser.parse_args(arguments)
    result = QUERIES[args.query](build_session(), args.data)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show()


if __name__ == "__main__":
    main()
