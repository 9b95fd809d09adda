"""Run one corpus operator on a folder of tables."""

import argparse
from collections.abc import Sequence

from chatlens.llm import jobs
from chatlens.session import get_session
from chatlens.sources import files
from chatlens.workspace import store

TABLE_JOBS = (
    jobs.document_languages,
    jobs.quality_scores,
    jobs.near_duplicate_classes,
    jobs.repeated_passage_removal,
    jobs.exact_repeat_removal,
    jobs.benchmark_contamination,
    jobs.document_fingerprints,
    jobs.bpe_round_trip,
)
FILE_JOBS = (jobs.token_file_round_trip, jobs.web_archive_round_trip)


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m chatlens.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for job in (*TABLE_JOBS, *FILE_JOBS):
        subparser = subparsers.add_parser(
            job.__name__, help=job.__doc__, description=job.__doc__
        )
        subparser.add_argument("data", help="folder of Parquet tables")
        subparser.add_argument(
            "output",
            help="new folder for the Parquet table 'result', and for any 'files'",
        )
        subparser.set_defaults(job=job)
    args = parser.parse_args(argv)

    spark = get_session(f"chatlens {args.job.__name__}")
    if files.exists(spark, args.output):
        parser.error(f"{args.output} exists already.")
    options = {"output": f"{args.output}/files"} if args.job in FILE_JOBS else {}
    result_df = store(args.job(spark, args.data, **options), f"{args.output}/result")
    print(f"Wrote {result_df.count():,} rows to {args.output}/result")


if __name__ == "__main__":
    main()
