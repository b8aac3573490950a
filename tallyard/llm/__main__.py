"""Run a corpus job on a directory containing `documents.parquet`."""

from __future__ import annotations

from argparse import ArgumentParser
from collections.abc import Sequence

from tallyard.registry import get_package_jobs
from tallyard.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    jobs = get_package_jobs("llm")
    parser = ArgumentParser(prog="tallyard.llm", description=__doc__)
    parser.add_argument("job", choices=jobs)
    parser.add_argument("data_dir")
    parser.add_argument(
        "--save",
        help="write the result to this new Parquet folder instead of showing it",
    )
    args = parser.parse_args(argv)
    result = jobs[args.job](build_session(), args.data_dir)
    if args.save:
        result.write.parquet(args.save)
    else:
        result.show(truncate=40)


if __name__ == "__main__":
    main()
