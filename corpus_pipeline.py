"""Corpus pipeline: filter, deduplicate, decontaminate, mix and tokenize raw documents.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` contains the ``documents``, ``labels``
and ``benchmark`` tables. Every stage except the last returns the retained documents with all input
columns, regardless of their names. All stages process texts without truncation, accept null ids,
and return an empty result for empty input.
"""

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from labelloop import folders
from labelloop.llm.decontamination import drop_contaminated
from labelloop.llm.documents import read_documents, materialize
from labelloop.llm.mixing import Mixture, MixtureConfig
from labelloop.llm.quality import drop_low_quality, learn_quality_rules
from labelloop.llm.queries import round_trip_token_files
from labelloop.llm.simhash import SimHashConfig, drop_near_duplicates
from labelloop.runtime import build_session

# Cap at one epoch so that mixing does not reintroduce duplicates after deduplication.
SINGLE_EPOCH_MIXTURE_CONFIG = MixtureConfig(
    budget=0.9, target_entropy=0.98, max_epochs=1.0
)


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the base check or a quality rule learned from the labels.

    Null and empty texts are dropped. Duplicate rows are either all kept or all dropped.
    """
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    return drop_low_quality(docs, learn_quality_rules(docs, labels))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the lowest id in each group of near-duplicates.

    Duplicate rows collapse to one. Null and empty texts form one group, and null ids sort last.
    """
    return drop_near_duplicates(docs, SimHashConfig(shingle_words=3, max_distance=2))


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item.

    Null and empty texts are kept. Duplicate rows are either all kept or all dropped.
    """
    return drop_contaminated(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample 90 percent of the tokens, downsampling the largest sources the most.

    Null and empty texts are dropped, and a null source is treated as a separate source.
    Duplicate rows are either all kept or all dropped.
    """
    return Mixture(docs, SINGLE_EPOCH_MIXTURE_CONFIG).documents()


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write token files and return each document's position, length and checksum.

    A null or empty text encodes to just the end-of-document token. Every row is written, and rows
    with the same id are ordered by text.
    """
    return round_trip_token_files(docs)


STAGES = [
    ("quality_rules", filter_quality),
    ("simhash_near_dedup", deduplicate),
    ("benchmark_decontamination", decontaminate),
    ("source_mixing", mix_sources),
    ("token_output", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on ``documents``, materializing intermediate results as Parquet.

    Token files are written to ``output``, which must not exist, or to a scratch folder by default.
    """
    if output:
        folders.require_new_path(spark, output)
    *cleaning_stages, (_, encode) = STAGES
    docs = read_documents(spark, sf_dir)
    previous_table = None
    for name, stage in cleaning_stages:
        table = materialize(stage(spark, docs, sf_dir), name)
        if previous_table:
            previous_table.discard()
        docs, previous_table = table.rows, table
    return (
        round_trip_token_files(docs, output) if output else encode(spark, docs, sf_dir)
    )


def main(argv: Sequence[str] | None = None) -> None:
    """Convert a folder of tables to token files and print the decoded document and token counts."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "--tables", required=True, help="folder of documents, labels, benchmark"
    )
    parser.add_argument(
        "--output", required=True, help="a new folder for the token files"
    )
    args = parser.parse_args(argv)
    index = run(build_session(), args.tables, args.output)
    n_documents, n_tokens = index.selectExpr(
        "count(*)", "coalesce(sum(n_tokens), 0)"
    ).first()
    print(f"{args.output}: {n_documents} documents, {n_tokens} ids")


if __name__ == "__main__":
    main()
