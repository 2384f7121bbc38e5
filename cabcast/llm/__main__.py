"""Run one corpus job on a folder of input tables, and write its result as Parquet."""

import argparse
from collections.abc import Sequence

from cabcast.llm.jobs import JOBS
from cabcast.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    jobs = {job.__name__: job for job in JOBS}
    parser = argparse.ArgumentParser(
        prog="python -m cabcast.llm",
        description=__doc__,
        epilog="\n".join(f"{name:24} {job.__doc__}" for name, job in jobs.items()),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument("job", choices=jobs, metavar="job")
    parser.add_argument("data_dir")
    parser.add_argument("output", help="a folder that does not exist yet")
    options = parser.parse_args(argv)
    jobs[options.job](build_session(), options.data_dir).write.parquet(options.output)


if __name__ == "__main__":
    main()
