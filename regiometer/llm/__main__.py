"""CLI entry point that runs a corpus job and writes the result as Parquet."""

import argparse
from collections.abc import Sequence

from regiometer.llm.jobs import JOBS
from regiometer.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        "regiometer.llm", description="Prepare a corpus for training."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="job")
    for name, job in JOBS.items():
        job_parser = subparsers.add_parser(name, help=job.__doc__.replace("%", "%%"))
        job_parser.add_argument("input_dir", help="the folder with the tables")
        job_parser.add_argument("output_dir", help="a new folder for the result")
    args = parser.parse_args(argv)
    JOBS[args.job](build_session(), args.input_dir).write.parquet(args.output_dir)


if __name__ == "__main__":
    main()
