"""Corpus operators with production settings, each exposed as a function of ``(spark, data_dir)``.

``data_dir`` contains the Parquet tables ``documents``, ``labels`` and ``benchmark``.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    lit,
    sha2,
    size,
    transform,
)

from labelloop.llm.decontamination import flag_contamination
from labelloop.llm.documents import read_documents
from labelloop.llm.line_templates import RecurringLines
from labelloop.llm.mixing import Mixture, MixtureConfig
from labelloop.llm.pii import find_personal_data
from labelloop.llm.pii_candidates import BASE_KINDS
from labelloop.llm.quality import evaluate_quality, learn_quality_rules
from labelloop.llm.sharding import assign_shards
from labelloop.llm.simhash import near_duplicate_groups
from labelloop.llm.substring_dedup import remove_repeated_passages
from labelloop.llm.token_files import read_token_files, write_token_files
from labelloop.llm.toxicity import score_toxicity, train_toxicity
from labelloop.scratch import new_scratch_path

N_SHARDS = 24
TOKENIZER_FILE = "word_bpe_49k.json"
END_ID = 1
TOXIC_SCORE = 0.3
TRAINING_MIXTURE_CONFIG = MixtureConfig(budget=1.5, target_entropy=0.98, max_epochs=4.0)


def shard_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to 24 shards of similar byte size, co-locating identical texts."""
    assignments = assign_shards(read_documents(spark, data_dir), n_shards=N_SHARDS)
    strategy = lit("bytes").alias("law")
    grown_shard = lit(None).cast("int").alias("grown_shard")
    return assignments.select(
        "doc_id", "size", "text_crc32", strategy, "shard", "slot", grown_shard
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learn rules from the quality labels and return each document's statistics and result."""
    docs = read_documents(spark, data_dir)
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    return evaluate_quality(docs, learn_quality_rules(docs, labels))


def token_file_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write range-coded token files and read back each document's position, length and checksum."""
    return round_trip_token_files(read_documents(spark, data_dir))


def round_trip_token_files(
    docs: DataFrame, output_dir: str | None = None, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write documents to token files, then decode the files and return per-document metadata.

    ``output_dir`` defaults to a scratch directory, and ``tokenizer_dir`` defaults to the
    ``TOKENIZER_DIR`` environment variable.
    """
    output_dir = output_dir or new_scratch_path(docs.sparkSession, "tokens")
    tokenizer_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    write_token_files(docs, output_dir, tokenizer_path, END_ID)
    return read_token_files(docs.sparkSession, output_dir, with_ids=False)


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark item, verbatim or with different parameters."""
    benchmark = spark.read.parquet(f"{data_dir}/benchmark.parquet")
    return flag_contamination(read_documents(spark, data_dir), benchmark)


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the minimum id in its connected component.

    Documents are linked when their fingerprints are within Hamming distance 2.
    """
    return near_duplicate_groups(read_documents(spark, data_dir)).selectExpr(
        "doc_id",
        "lpad(lower(hex(fingerprint)), 16, '0') AS fingerprint",
        "component_id",
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity, holding out the labels of 25% of ids from training."""
    docs = read_documents(spark, data_dir)
    held_out = (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2)
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").filter(~held_out)
    predicted = (col("score") >= TOXIC_SCORE).cast("int")
    return score_toxicity(docs, train_toxicity(docs, labels)).select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def mixing_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the read order for a source-balanced mixture with 1.5x the corpus's token count."""
    return Mixture(read_documents(spark, data_dir), TRAINING_MIXTURE_CONFIG).schedule()


def drop_template_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines whose template appears in five or more documents."""
    cleaned = RecurringLines(read_documents(spark, data_dir)).drop()
    return cleaned.withColumn("n_dropped", size("dropped_lines").cast("long"))


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts and a digest for the base kinds."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def serialize_spans(spans: Column) -> Column:
        parts = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(parts, ",")

    return find_personal_data(read_documents(spark, data_dir)).select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in BASE_KINDS
        ),
        sha2(serialize_spans(filter_spans(*BASE_KINDS)), 256).alias("base_sha256"),
        serialize_spans(col("spans")).alias("spans"),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-byte substrings seen in earlier documents and return per-document statistics."""
    return remove_repeated_passages(read_documents(spark, data_dir)).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(kept) AS n_removed",
        "bigint(size(spans)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )
