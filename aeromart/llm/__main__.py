"""Command-line interface for the corpus jobs: `python -m aeromart.llm JOB --data FOLDER --output FOLDER`."""

import argparse
import inspect
import os
from collections.abc import Sequence

from aeromart.llm import jobs
from aeromart.session import build_session

KEY_ENV_VAR = "AEROMART_SURROGATE_KEY"


def main(arguments: Sequence[str] | None = None) -> None:
    """Run one job. Its table goes to `result` in the output folder, and any archives or shards to `files`."""
    jobs_by_name = {job.__name__: job for job in jobs.JOBS}
    parser = argparse.ArgumentParser("aeromart.llm", description=main.__doc__)
    parser.add_argument("job", choices=jobs_by_name)
    parser.add_argument("--data", required=True, help="folder with the input tables")
    parser.add_argument("--output", required=True, help="new folder for the result")
    parser.add_argument("--master", help="Spark master, unless spark-submit sets it")
    options = parser.parse_args(arguments)

    job = jobs_by_name[options.job]
    available_kwargs = {
        "output_dir": f"{options.output}/files",
        "key": os.environ.get(KEY_ENV_VAR),
    }
    job_kwargs = {
        name: value
        for name, value in available_kwargs.items()
        if name in inspect.signature(job).parameters
    }
    job(build_session(options.master), options.data, **job_kwargs).write.parquet(
        f"{options.output}/result"
    )


if __name__ == "__main__":
    main()
