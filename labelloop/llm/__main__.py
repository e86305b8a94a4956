"""``python -m labelloop.llm``: apply one corpus operator to a folder of tables."""

import argparse
from collections.abc import Sequence

from labelloop import folders
from labelloop.llm import queries
from labelloop.runtime import build_session

JOBS = {
    "quality": queries.quality_verdicts,
    "toxicity": queries.toxicity_scores,
    "personal-data": queries.personal_data_spans,
    "near-duplicates": queries.simhash_groups,
    "template-lines": queries.drop_template_lines,
    "repeated-passages": queries.repeated_passages,
    "contamination": queries.benchmark_contamination,
    "mix": queries.mixing_schedule,
    "shard": queries.shard_documents,
    "token-index": queries.token_file_index,
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job and write its full result as Parquet. Fail if the output path exists."""
    parser = argparse.ArgumentParser(prog="python -m labelloop.llm")
    subparsers = parser.add_subparsers(dest="job", required=True)
    for name, query in JOBS.items():
        job = subparsers.add_parser(name, help=query.__doc__, description=query.__doc__)
        job.add_argument(
            "--tables", required=True, help="folder of documents, labels, benchmark"
        )
        job.add_argument("--output", required=True, help="a new folder for the result")
    args = parser.parse_args(argv)
    spark = build_session()
    folders.require_new_path(spark, args.output)
    JOBS[args.job](spark, args.tables).write.parquet(args.output)


if __name__ == "__main__":
    main()
