"""Run one corpus job on a folder of tables, and write its whole result as Parquet."""

from argparse import ArgumentParser
from collections.abc import Sequence

from pyspark.sql import SparkSession

from tallydesk.llm.queries import JOBS
from tallydesk.session import start_session


def main(argv: Sequence[str] | None = None) -> None:
    parser = ArgumentParser(prog="python -m tallydesk.llm", description=__doc__)
    subparsers = parser.add_subparsers(dest="job", metavar="job", required=True)
    for name, job in JOBS.items():
        job_parser = subparsers.add_parser(
            name, help=job.__doc__, description=job.__doc__
        )
        job_parser.add_argument(
            "corpus", help="the folder that holds documents.parquet"
        )
        job_parser.add_argument("output", help="a new folder for the result")
    args = parser.parse_args(argv)
    JOBS[args.job](
        SparkSession.getActiveSession() or start_session(), args.corpus
    ).write.parquet(args.output)


if __name__ == "__main__":
    main()
