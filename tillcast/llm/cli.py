"""CLI for the corpus jobs. Run with ``python -m tillcast.llm.cli`` or ``spark-submit``."""

import argparse
import inspect
import sys
from collections.abc import Sequence

from tillcast.errors import SettingsError, TillcastError
from tillcast.llm import jobs
from tillcast.session import build_session
from tillcast.sources import files

_JOBS = (
    jobs.page_texts,
    jobs.quality_verdicts,
    jobs.deduplicated_lines,
    jobs.near_duplicates,
    jobs.source_mix,
    jobs.piece_digests,
    jobs.packed_tokens,
    jobs.nearest_embeddings,
)


def main(argv: Sequence[str] | None = None) -> int:
    """Run one job, writing its table to ``result`` and any shards or index to ``files``.

    Both are created under a new output directory. Returns exit code 0 on success, or 2 if an
    input is missing or the output directory already exists.
    """
    args = _build_parser().parse_args(argv)
    spark = build_session()
    job = args.job
    output = args.output
    writes_files = "output_dir" in inspect.signature(job).parameters
    options = {"output_dir": f"{output}/files"} if writes_files else {}
    try:
        if files.exists(spark, output):
            raise SettingsError(f"{output} exists already; name a new folder")
        job(spark, args.data, **options).write.parquet(f"{output}/result")
    except TillcastError as error:
        print(f"tillcast: {error}", file=sys.stderr)
        return 2
    print(f"stored in {output}/result")
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tillcast.llm.cli", description="Corpus preparation"
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for job in _JOBS:
        command = subparsers.add_parser(
            job.__name__, help=job.__doc__, description=job.__doc__
        )
        command.add_argument(
            "--data", required=True, help="folder with the job's input table"
        )
        command.add_argument(
            "--output", required=True, help="a new folder that executors share"
        )
        command.set_defaults(job=job)
    return parser


if __name__ == "__main__":
    sys.exit(main())
