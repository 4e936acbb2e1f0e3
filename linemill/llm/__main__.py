"""Run a corpus query on a data directory: ``python -m linemill.llm QUERY DATA_DIR OUTPUT``."""

import argparse

from linemill import files
from linemill.llm.queries import QUERIES
from linemill.settings import build_session
from linemill.sinks.outputs import write_table


def main() -> None:
    """Run the named query and write its result as Parquet, overwriting any existing output."""
    queries_by_name = {query.__name__: query for query in QUERIES}
    parser = argparse.ArgumentParser("linemill.llm")
    parser.add_argument("query", choices=queries_by_name)
    parser.add_argument("data_dir")
    parser.add_argument("output")
    args = parser.parse_args()
    spark = build_session()
    files.require_no_input_overlap(spark, args.output, args.data_dir)
    write_table(queries_by_name[args.query](spark, args.data_dir), args.output)


if __name__ == "__main__":
    main()
