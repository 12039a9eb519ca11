"""Run a corpus job on the tables in a folder, and write its result as Parquet."""

import argparse
from collections.abc import Sequence

from starmill.llm.queries import JOBS
from starmill.session import build_session
from starmill.sources.files import temporary_scratch


def main(argv: Sequence[str] | None = None) -> None:
    """Run the job specified on the command line."""
    parser = argparse.ArgumentParser("starmill.llm", description=__doc__)
    parser.add_argument("job", choices=JOBS)
    parser.add_argument(
        "--source", required=True, help="the folder of the corpus tables"
    )
    parser.add_argument(
        "--output", required=True, help="a new folder that gets the result"
    )
    options = parser.parse_args(argv)

    spark = build_session(f"starmill {options.job}")
    with temporary_scratch(spark):
        JOBS[options.job](spark, options.source).write.parquet(options.output)


if __name__ == "__main__":
    main()
