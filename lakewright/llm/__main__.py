"""Run one corpus operator on a folder of tables and write its result as Parquet."""

from argparse import ArgumentParser, RawDescriptionHelpFormatter
from collections.abc import Sequence

from lakewright.llm import queries
from lakewright.session import build_session

QUERIES = (
    queries.token_counts,
    queries.packed_sequences,
    queries.warc_round_trip,
    queries.personal_data,
    queries.token_file_round_trip,
    queries.source_mix,
    queries.quality_verdicts,
    queries.url_verdicts,
    queries.near_duplicate_components,
    queries.nearest_vectors,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run the query specified in ``argv``."""
    queries_by_name = {query.__name__: query for query in QUERIES}
    parser = ArgumentParser(
        "lakewright.llm",
        description=__doc__,
        formatter_class=RawDescriptionHelpFormatter,
    )
    parser.epilog = "\n".join(
        f"{name}\n    {query.__doc__}" for name, query in queries_by_name.items()
    )
    parser.add_argument(
        "name", choices=queries_by_name, metavar="name", help="one of the queries below"
    )
    parser.add_argument(
        "--data-dir",
        required=True,
        help="folder that holds each input table as <name>.parquet",
    )
    parser.add_argument("--output", required=True, help="new folder for the result")
    args = parser.parse_args(argv)
    queries_by_name[args.name](
        build_session(f"lakewright {args.name}"), args.data_dir
    ).write.parquet(args.output)


if __name__ == "__main__":
    main()
