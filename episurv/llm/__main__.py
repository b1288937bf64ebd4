"""Run one corpus job: ``python -m episurv.llm JOB --input FOLDER [--save FOLDER]``."""

import argparse
import inspect
from collections.abc import Sequence

from episurv.llm import jobs
from episurv.session import build_session

JOBS = {
    name: job
    for name, job in inspect.getmembers(jobs, inspect.isfunction)
    if job.__module__ == jobs.__name__
    and not name.startswith("_")
    and "input_dir" in inspect.signature(job).parameters
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the requested job."""
    jobs_help = "\n".join(
        f"  {name:26}{inspect.getdoc(job).splitlines()[0]}"
        for name, job in JOBS.items()
    )
    parser = argparse.ArgumentParser(
        prog="python -m episurv.llm",
        epilog=f"jobs:\n{jobs_help}",
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument("job", choices=JOBS, metavar="JOB")
    parser.add_argument("--input", required=True, help="folder of the corpus tables")
    parser.add_argument(
        "--save",
        metavar="FOLDER",
        help="write the result to a new Parquet folder, not the screen",
    )
    parser.add_argument(
        "--index", metavar="FOLDER", help="where a search index is to be saved, or was"
    )
    args = parser.parse_args(argv)
    job = JOBS[args.job]
    job_kwargs = {"index_dir": args.index} if args.index else {}
    if job_kwargs.keys() - inspect.signature(job).parameters.keys():
        parser.error(f"{args.job} uses no search index")
    result = job(build_session(), args.input, **job_kwargs)
    if args.save:
        result.write.parquet(args.save)
    else:
        result.show(truncate=64)


if __name__ == "__main__":
    main()
