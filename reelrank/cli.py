"""CLI entry point: ``reelrank JOB DATA_DIR [options]`` runs one job and shows its first rows."""

import argparse
import inspect
import typing
from collections.abc import Sequence

from reelrank.jobs import JOBS, Jobs
from reelrank.session import build_session
from reelrank.sources.deliveries import import_csv_files

_IMPORT_JOB_NAME = "import_csv"


def build_parser(jobs: Jobs = JOBS) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job and one option per keyword parameter."""
    parser = argparse.ArgumentParser(prog="reelrank", description="Run one job.")
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    import_parser = subparsers.add_parser(
        _IMPORT_JOB_NAME, help="Make input tables from CSV files."
    )
    import_parser.add_argument(
        "csv_dir", help="folder of movies_metadata.csv and links_small.csv"
    )
    import_parser.add_argument("data_dir", help="folder for the new input tables")
    for name, job in jobs.items():
        doc = inspect.getdoc(job).replace("``", "")
        job_parser = subparsers.add_parser(
            name, help=doc.splitlines()[0], description=doc
        )
        job_parser.add_argument("data_dir", help="folder of the input tables")
        job_parser.add_argument(
            "--save", metavar="PATH", help="new folder to write the result to"
        )
        job_parser.add_argument(
            "--show", type=int, default=20, metavar="N", help="rows to print"
        )
        for parameter in list(inspect.signature(job).parameters.values())[2:]:
            # Without an explicit output directory, the job's tables would be deleted on exit.
            is_required = parameter.name == "output_dir"
            job_parser.add_argument(
                f"--{parameter.name.replace('_', '-')}",
                default=parameter.default,
                required=is_required,
                help=(
                    "folder for the stored tables"
                    if is_required
                    else "default: %(default)s"
                ),
                **_get_argparse_kwargs(parameter.annotation),
            )
    return parser


def main(argv: Sequence[str] | None = None, jobs: Jobs = JOBS) -> None:
    """Parse ``argv`` and run the selected job from ``jobs``."""
    options = vars(build_parser(jobs).parse_args(argv))
    name = options.pop("job")
    spark = build_session(f"reelrank {name}")
    if name == _IMPORT_JOB_NAME:
        import_csv_files(spark, **options)
        return
    output_path = options.pop("save")
    num_rows = options.pop("show")
    result = jobs[name](spark, **options)
    if output_path:
        result.write.parquet(output_path)
        result = spark.read.parquet(output_path)
    result.show(num_rows, truncate=60)


def _get_argparse_kwargs(annotation) -> dict:
    """Return ``add_argument`` kwargs for a plain, optional or sequence type annotation."""
    type_args = typing.get_args(annotation)
    if not type_args:
        return {"type": annotation}
    sequence_kwargs = (
        {"nargs": "+"} if typing.get_origin(annotation) is Sequence else {}
    )
    return _get_argparse_kwargs(type_args[0]) | sequence_kwargs
