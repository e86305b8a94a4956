"""Command-line interface with one subcommand per job, taking paths and sizes as arguments."""

import argparse
import importlib
import logging
from argparse import Namespace
from collections.abc import Callable, Sequence
from fractions import Fraction
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from labelloop import schemas
from labelloop.folders import require_disjoint_paths
from labelloop.operators import deliveries, history, messages, selection
from labelloop.operators.features import (
    DEFAULT_BUCKETS,
    Featurizer,
    feature_table,
    fit_term_weights,
)
from labelloop.operators.labels import exclude_held_out
from labelloop.operators.sampling import DEFAULT_SEED
from labelloop.operators.scoring import Scorer, current_model, score_distinct
from labelloop.operators.search import (
    DEFAULT_HITS,
    Requests,
    SearchIndex,
    build_search_requests,
)
from labelloop.operators.training import DEFAULT_C, TrainingSet
from labelloop.plans import ingest, serving, splitting
from labelloop.plans.active_learning import Settings
from labelloop.plans.campaign import Campaign
from labelloop.plans.flow import run_flow
from labelloop.plans.models import ModelLog, featurize_sets
from labelloop.plans.stored_pool import learn_from_store
from labelloop.runtime import build_session
from labelloop.sources import csv_files
from labelloop.sources.lexicon import (
    MAX_ENTRIES,
    STARTER_LEXICON,
    read_lexicon,
    read_stop_words,
)
from labelloop.sources.metric_table import MetricTable
from labelloop.sources.tables import Table
from labelloop.sources.topics import resolve_topic
from labelloop.streaming.consumer import PostConsumer
from labelloop.streaming.learning import LabelRequester, Retrainer, learn_from_stream
from labelloop.streaming.pool import ingest_arriving_files
from labelloop.streaming.runner import Progress
from labelloop.streaming.scoring import MessageScores, RunningMetrics, Shortlist
from labelloop.streaming.search import RunningIndex
from labelloop.streaming.traffic import TrafficMonitor

Command = Callable[[SparkSession, Namespace], DataFrame | None]
Option = tuple[str, dict[str, Any]]

_MAX_DISPLAY_ROWS = 50
_DATASET_FORMATS = ("csv", "multiline-csv", "keyed", "parquet")
_COMMANDS: list[tuple[Command, Sequence[Option]]] = []
_TOPIC_VIEWS = {"posts": PostConsumer, "index": RunningIndex, "traffic": TrafficMonitor}
_SCORE_VIEWS = {
    "scores": MessageScores,
    "shortlist": Shortlist,
    "metrics": RunningMetrics,
}


def _required_option(flag: str, help_text: str, **kwargs: Any) -> Option:
    return flag, {"help": help_text, "required": True, **kwargs}


def _optional_option(flag: str, help_text: str, **kwargs: Any) -> Option:
    return flag, {"help": help_text, **kwargs}


def _set(flag: str, description: str) -> Option:
    return _required_option(
        flag,
        f"{description}: a table in --format, or a path after {': '.join(_DATASET_FORMATS)}:",
    )


def _report_command(*options: Option) -> Callable[[Command], Command]:
    """Register a job whose result can be written in full with ``--output``."""
    return _command(
        *options,
        _optional_option("--output", "a new table for the whole report", dest="report"),
        _optional_option("--output-format", "its Spark data source", default="parquet"),
    )


def _command(*options: Option) -> Callable[[Command], Command]:
    def register(command: Command) -> Command:
        _COMMANDS.append((command, options))
        return command

    return register


_SOURCE = _required_option("--source", "a CSV file or a folder of them")
_QUARANTINE = _required_option("--quarantine", "the table that receives unusable lines")
_TOPIC = _required_option("--topic", "a folder, or kafka://<servers>/<name>")
_SEED = _optional_option(
    "--seed", "fixes all random draws", type=int, default=DEFAULT_SEED
)
_C = _optional_option(
    "--c", "the inverse regularisation strength", type=float, default=DEFAULT_C
)
_COUNT = _optional_option(
    "--count", "posts per request", type=int, default=Settings.batch_size
)
_CAMPAIGN = _required_option("--campaign", "the folder that the labelling jobs share")
_FORMAT = (
    _optional_option(
        "--format", "the Spark data source of plain tables", default="parquet"
    ),
    _optional_option(
        "--option", "an option of that source", nargs=2, action="append", default=[]
    ),
)
_DESTINATION = (_required_option("--destination", "the table to replace"), *_FORMAT)
_METRIC_SOURCE = (
    _optional_option("--metrics", "a metric table that learning runs keep"),
    _optional_option("--log", "or a plain table of metric writes"),
    *_FORMAT,
)
_STREAM = (
    _required_option("--progress", "where the stream saves its progress"),
    _optional_option(
        "--interval", "such as '30 seconds' to run for good; else ends with its input"
    ),
)
_FEATURES = (
    _optional_option(
        "--lexicon", "a folder with the tables emoticons, slang_terms and stop_words"
    ),
    _optional_option(
        "--max-entries",
        "the longest word list to accept",
        type=int,
        default=MAX_ENTRIES,
    ),
    _optional_option(
        "--buckets", "the number of hash buckets", type=int, default=DEFAULT_BUCKETS
    ),
)
_LEARNING = (
    *_FEATURES,
    _SEED,
    _optional_option(
        "--batch-size", "posts per round", type=int, default=Settings.batch_size
    ),
    _optional_option(
        "--batch-share",
        "or this share, if more",
        type=Fraction,
        default=Settings.batch_share,
    ),
    _optional_option(
        "--c",
        "the inverse regularisation strength; searched for if omitted",
        type=float,
    ),
    _optional_option(
        "--trials", "the trials of that search", type=int, default=Settings.trials
    ),
    _optional_option(
        "--strategy",
        "how to pick",
        choices=["exact", "sliced", "random"],
        default="exact",
    ),
    _optional_option("--last-round", "stop after this round", type=int),
    _optional_option(
        "--plateau", "stop once the loss exceeds this multiple of the last", type=float
    ),
)


@_report_command(_SOURCE, _QUARANTINE)
def validate(spark: SparkSession, args: Namespace) -> DataFrame:
    """Report valid and rejected line counts for each CSV file, with rejection reasons."""
    require_disjoint_paths(spark, args.source, args.quarantine)
    lines = csv_files.read_lines(spark, args.source)
    return ingest.validate_delivery(lines, Table(args.quarantine))


@_report_command(_SOURCE)
def infer_types(spark: SparkSession, args: Namespace) -> DataFrame:
    """Infer the type of each field in each CSV file."""
    return deliveries.infer_types(csv_files.read_lines(spark, args.source))


@_command(
    _SOURCE,
    _required_option(
        "--output", "receives init, test, pool, labels, balance and quarantine"
    ),
    _optional_option(
        "--sizes", "rows per set", nargs=3, type=int, metavar=("INIT", "TEST", "POOL")
    ),
    _optional_option(
        "--whole", "use every distinct post, one to one to ten", action="store_true"
    ),
    _SEED,
)
def split(spark: SparkSession, args: Namespace) -> DataFrame:
    """Split a labelled corpus into an initial set, a test set, a pool and a label file."""
    if args.whole and args.sizes:
        raise ValueError("give either --sizes or --whole")
    require_disjoint_paths(spark, args.source, args.output)
    lines = csv_files.read_lines(spark, args.source)
    posts = ingest.load_posts(lines, Table(f"{args.output}/quarantine"), "line_id")
    if args.whole:
        split_posts = splitting.split_all_posts(posts, args.seed)
    else:
        sizes = splitting.SetSizes(*args.sizes) if args.sizes else None
        _, split_posts = splitting.sample_sets(posts.drop("line_id"), sizes, args.seed)
    return splitting.write_sets(split_posts, args.output).orderBy("split", "target")


@_command(_SOURCE, *_DESTINATION, _QUARANTINE)
def ingest_pool(spark: SparkSession, args: Namespace) -> None:
    """Overwrite the pool table with posts from CSV files, withholding their labels."""
    require_disjoint_paths(spark, args.source, args.destination, args.quarantine)
    lines = csv_files.read_lines(spark, args.source)
    ingest.load_pool(lines, _get_destination_table(args), Table(args.quarantine))


@_command(
    _SOURCE,
    _required_option("--destination", "the table to append to"),
    _QUARANTINE,
    *_STREAM,
)
def watch_pool(spark: SparkSession, args: Namespace) -> None:
    """Append CSV files to the pool as they arrive, processing each exactly once."""
    require_disjoint_paths(
        spark, args.source, args.destination, args.quarantine, args.progress
    )
    lines = csv_files.stream_lines(spark, args.source)
    ingest_arriving_files(
        lines, args.destination, args.quarantine, _build_stream_config(args)
    )


@_command(_SOURCE, _TOPIC, _QUARANTINE)
def publish(spark: SparkSession, args: Namespace) -> None:
    """Publish posts from CSV files to a topic as JSON messages."""
    require_disjoint_paths(spark, args.source, args.quarantine)
    lines = csv_files.read_lines(spark, args.source)
    ingest.publish(lines, resolve_topic(args.topic), Table(args.quarantine))


@_report_command(
    _TOPIC,
    _required_option("--table", "the folder of the kept table and its rejects"),
    *_STREAM,
    _optional_option(
        "--keep", "what to keep current", choices=_TOPIC_VIEWS, default="posts"
    ),
)
def consume(spark: SparkSession, args: Namespace) -> DataFrame:
    """Consume a topic and maintain its latest posts, search index or hourly traffic table."""
    job = _TOPIC_VIEWS[args.keep](spark, args.table)
    job.run(resolve_topic(args.topic).subscribe(spark), _build_stream_config(args))
    return job.read()


@_report_command(
    _TOPIC,
    _required_option("--table", "the folder of the kept table and its rejects"),
    _required_option("--run", "the learning run whose last model scores the posts"),
    _set("--weights-from", "the posts that give the term weights"),
    *_FORMAT,
    *_STREAM,
    *_FEATURES,
    _optional_option(
        "--keep", "what to keep current", choices=_SCORE_VIEWS, default="scores"
    ),
)
def score_topic(spark: SparkSession, args: Namespace) -> DataFrame:
    """Score a topic's posts and maintain the scores, most uncertain posts or model metrics."""
    featurizer = _featurizer(spark, args)
    term_counts = featurizer.count_terms(
        _read_dataset(spark, args, args.weights_from, "text string")
    )
    model = current_model(ModelLog(spark, args.run).latest())
    scorer = Scorer(
        featurizer, fit_term_weights(term_counts, featurizer.buckets).weights, model
    )
    job = _SCORE_VIEWS[args.keep](spark, args.table, scorer)
    job.run(resolve_topic(args.topic).subscribe(spark), _build_stream_config(args))
    return job.read()


@_report_command(_TOPIC, _set("--posts", "the stored posts"), *_FORMAT)
def audit(spark: SparkSession, args: Namespace) -> DataFrame:
    """Reconcile a topic against a stored table and list the mismatched posts."""
    stored_posts = _read_dataset(spark, args, args.posts, schemas.LABELLED_POSTS)
    return messages.audit(stored_posts, resolve_topic(args.topic).read(spark))


@_command(
    _SOURCE,
    _required_option("--json", "receives the JSON Lines"),
    *_DESTINATION,
    _QUARANTINE,
)
def export_search(spark: SparkSession, args: Namespace) -> None:
    """Convert CSV posts to JSON Lines and load a search table from them."""
    require_disjoint_paths(
        spark, args.source, args.json, args.destination, args.quarantine
    )
    lines = csv_files.read_lines(spark, args.source)
    ingest.export_for_search(
        lines, args.json, _get_destination_table(args), Table(args.quarantine)
    )


@_command(
    _set("--posts", "the posts"),
    _required_option("--index", "the index to replace"),
    *_FORMAT,
)
def index(spark: SparkSession, args: Namespace) -> None:
    """Build a full-text index."""
    SearchIndex.build(
        _read_dataset(spark, args, args.posts, "id bigint, text string")
    ).save(args.index)


@_report_command(
    _required_option("--index", "the index to search"),
    _required_option("--text", "one or more queries", nargs="+"),
    _optional_option("--hits", "posts per query", type=int, default=DEFAULT_HITS),
)
def search(spark: SparkSession, args: Namespace) -> DataFrame:
    """Return the top-ranked posts per text query, plus match counts if given multiple queries."""
    search_index = SearchIndex.load(spark, args.index)
    requests = Requests(build_search_requests(spark, *args.text))
    if len(args.text) == 1:
        return search_index.best_hits(requests, args.hits)
    return search_index.search(requests, args.hits).orderBy("request_id", "rank_no")


@_command(_set("--posts", "the posts"), *_DESTINATION, *_FEATURES)
def featurize(spark: SparkSession, args: Namespace) -> None:
    """Write each post with its cleaned text, tokens, filtered tokens, counts and features."""
    require_disjoint_paths(spark, _parse_dataset_uri(args.posts)[1], args.destination)
    stop_words = (
        read_stop_words(spark, args.lexicon, args.max_entries) if args.lexicon else ()
    )
    posts = _read_rows(spark, args, args.posts)
    _get_destination_table(args).replace(
        feature_table(posts, _featurizer(spark, args), stop_words)
    )


@_report_command(
    _set("--init", "the initial training set"),
    _set("--test", "the test set"),
    _set("--pool", "the pool; rows without a usable id go to <run>/quarantine"),
    _set("--labels", "the pool's labels"),
    _required_option("--run", "the run's folder; naming an unfinished run resumes it"),
    _optional_option(
        "--metrics", "a metric table shared with other runs; default <run>/metrics"
    ),
    _optional_option("--log", "a plain table to replace by the recorded metrics"),
    _optional_option(
        "--shared-weights",
        "weight all sets by initial and pool text",
        action="store_true",
    ),
    *_FORMAT,
    *_LEARNING,
)
def learn(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run active learning: query the most uncertain posts, label them, refit and evaluate."""
    for uri in (args.init, args.test, args.pool, args.labels):
        overwritten_paths = filter(None, [f"{args.run}/quarantine", args.log])
        require_disjoint_paths(spark, _parse_dataset_uri(uri)[1], *overwritten_paths)
    completed_rounds = learn_from_store(
        _read_dataset(spark, args, args.init, schemas.LABELLED_POSTS),
        _read_dataset(spark, args, args.test, schemas.LABELLED_POSTS),
        _read_rows(spark, args, args.pool),
        _read_dataset(spark, args, args.labels, schemas.LABELS),
        _featurizer(spark, args),
        args.run,
        _settings(args),
        shared_weights=args.shared_weights,
        metrics=MetricTable(spark, args.metrics) if args.metrics else None,
        log=_table(args, args.log) if args.log else None,
    )
    return completed_rounds.drop("model_id", "intercept", "weights").orderBy("round_no")


@_report_command(
    _set("--init", "the initial training set, which also gives the term weights"),
    _set("--test", "the test set"),
    _TOPIC,
    _set("--labels", "the labels of the topic's posts"),
    _required_option("--run", "the run's folder"),
    _optional_option(
        "--share",
        "of each batch to request",
        type=Fraction,
        default=Settings.batch_share,
    ),
    _C,
    *_FORMAT,
    *_STREAM,
    *_FEATURES,
)
def learn_from_topic(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run active learning continuously on posts streamed from a topic."""
    featurizer = _featurizer(spark, args)
    init, test = featurize_sets(
        featurizer,
        _read_dataset(spark, args, args.init, schemas.LABELLED_POSTS),
        _read_dataset(spark, args, args.test, schemas.LABELLED_POSTS),
    )
    requester = LabelRequester(spark, args.run, featurizer, init.weights, args.share)
    models = learn_from_stream(
        messages.decode(resolve_topic(args.topic).subscribe(spark)).filter(
            messages.IS_VALID
        ),
        _read_dataset(spark, args, args.labels, schemas.LABELS),
        requester,
        Retrainer(init, test, requester.requests.read, args.run, args.c),
        _build_stream_config(args),
    )
    return models.drop("intercept", "weights").orderBy("model_id")


@_command(
    _set("--labelled", "the posts labelled so far"),
    _set("--pool", "the pool; posts that are already labelled are left out"),
    _required_option("--output", "the CSV folder to replace"),
    _optional_option(
        "--quarantine", "receives rows without a usable id; default <output>-quarantine"
    ),
    _COUNT,
    _C,
    *_FORMAT,
    *_FEATURES,
)
def request_labels(spark: SparkSession, args: Namespace) -> None:
    """Fit once and write the most uncertain pool posts as CSV, for annotators to label."""
    quarantine = args.quarantine or f"{args.output.rstrip('/')}-quarantine"
    for uri in (args.labelled, args.pool):
        require_disjoint_paths(
            spark, _parse_dataset_uri(uri)[1], args.output, quarantine
        )
    featurizer = _featurizer(spark, args)
    labelled = _read_dataset(spark, args, args.labelled, schemas.LABELLED_POSTS)
    valid_posts, _ = ingest.validate_pool(
        _read_rows(spark, args, args.pool), Table(quarantine)
    )
    pool = exclude_held_out(valid_posts, labelled)
    fit = TrainingSet(featurizer.featurize(labelled, "target")).fit(args.c)
    scored = score_distinct(featurizer.featurize(pool, "id"), fit.model)
    csv_files.write_posts(
        selection.build_label_request(pool, scored, args.count), args.output
    )


@_command(
    _set("--init", "the initial training set"),
    _set("--test", "the test set"),
    _set("--pool", "the pool; rows without a usable id go to <campaign>/quarantine"),
    _CAMPAIGN,
    _optional_option(
        "--models",
        "a model table whose newest model picks; else a fit on the initial set",
    ),
    _COUNT,
    _C,
    *_FORMAT,
    *_FEATURES,
)
def start_labelling(spark: SparkSession, args: Namespace) -> None:
    """Start a labelling campaign and write its first request to <campaign>/request-1."""
    for uri in (args.init, args.test, args.pool):
        require_disjoint_paths(spark, _parse_dataset_uri(uri)[1], args.campaign)
    quarantine = Table(f"{args.campaign}/quarantine")
    Campaign.start(
        _read_dataset(spark, args, args.init, schemas.LABELLED_POSTS),
        _read_dataset(spark, args, args.test, schemas.LABELLED_POSTS),
        ingest.validate_pool(_read_rows(spark, args, args.pool), quarantine)[0],
        _featurizer(spark, args),
        args.campaign,
        (
            current_model(_read_dataset(spark, args, args.models, schemas.MODELS))
            if args.models
            else None
        ),
        args.count,
        args.c,
    )


@_report_command(
    _CAMPAIGN,
    _required_option(
        "--request", "the number of the request that is answered", type=int
    ),
    _set("--answers", "the annotators' labels"),
    *_FORMAT,
)
def take_answers(spark: SparkSession, args: Namespace) -> DataFrame:
    """Ingest the annotators' labels for a request, refit, evaluate and write the next request."""
    answers = _read_dataset(spark, args, args.answers, schemas.LABELS)
    return Campaign(spark, args.campaign).take_answers(args.request, answers)


@_command(
    _set("--labelled", "the labelled posts"),
    _required_option("--model", "the saved classifier to replace"),
    _C,
    *_FORMAT,
    *_FEATURES,
)
def train(spark: SparkSession, args: Namespace) -> None:
    """Fit a classifier and save it along with its lexicon and term weights."""
    require_disjoint_paths(spark, _parse_dataset_uri(args.labelled)[1], args.model)
    labelled = _read_dataset(spark, args, args.labelled, "target double, text string")
    serving.train_scorer(labelled, _featurizer(spark, args), args.c).save(
        spark, args.model
    )


@_command(
    _required_option("--model", "a saved classifier"),
    _SOURCE,
    *_DESTINATION,
    _QUARANTINE,
)
def classify(spark: SparkSession, args: Namespace) -> None:
    """Predict the sentiment of posts in CSV files."""
    require_disjoint_paths(
        spark, args.model, args.source, args.destination, args.quarantine
    )
    lines = csv_files.read_lines(spark, args.source)
    serving.classify(
        lines, args.model, _get_destination_table(args), Table(args.quarantine)
    )


@_report_command(
    *_METRIC_SOURCE,
    _optional_option(
        "--points", "training sizes to show", type=int, default=history.CURVE_POINTS
    ),
)
def curve(spark: SparkSession, args: Namespace) -> DataFrame:
    """Show the learning curve from recorded metrics."""
    return history.learning_curve(
        _read_metrics(spark, args, MetricTable.read), args.points
    )


@_report_command(*_METRIC_SOURCE)
def compare_runs(spark: SparkSession, args: Namespace) -> DataFrame:
    """Compare recorded runs by best accuracy and number of labels required."""
    return history.compare_runs(_read_metrics(spark, args, MetricTable.writes))


@_command(
    _SOURCE,
    _required_option("--output", "receives the tables of every stage"),
    *_LEARNING,
)
def flow(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run the end-to-end pipeline from a raw corpus to a learning curve."""
    require_disjoint_paths(spark, args.source, args.output)
    lines = csv_files.read_lines(spark, args.source)
    curve_points = run_flow(
        lines, _featurizer(spark, args), args.output, _settings(args)
    )
    return curve_points.orderBy("round_no")


@_report_command(
    _required_option(
        "--name", "module and function in labelloop.queries, such as text.clean_text"
    ),
    _required_option("--tables", "the folder of Parquet tables"),
)
def query(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run one of the predefined queries."""
    module, _, function = f"labelloop.queries.{args.name}".rpartition(".")
    return getattr(importlib.import_module(module), function)(spark, args.tables)


def _parse_dataset_uri(uri: str) -> tuple[str | None, str]:
    scheme, _, location = uri.partition(":")
    return (scheme, location) if scheme in _DATASET_FORMATS else (None, uri)


def _read_rows(
    spark: SparkSession,
    args: Namespace,
    uri: str,
    csv_schema: str = schemas.LABELLED_POSTS,
) -> DataFrame:
    """Read the dataset at ``uri`` as stored, using ``csv_schema`` for CSV files."""
    scheme, location = _parse_dataset_uri(uri)
    if scheme in ("csv", "multiline-csv"):
        return csv_files.read_posts(
            spark, location, csv_schema, multi_line=scheme != "csv"
        )
    if scheme == "keyed":
        return PostConsumer(spark, location).read()
    return (Table(location) if scheme else _table(args, location)).read(spark)


def _read_dataset(
    spark: SparkSession, args: Namespace, uri: str, schema: str
) -> DataFrame:
    """Read a dataset and cast it to ``schema``. A value that cannot be cast raises an error."""
    csv_schema = schemas.LABELS if schema == schemas.LABELS else schemas.LABELLED_POSTS
    df = _read_rows(spark, args, uri, csv_schema)
    target_schema = StructType.fromDDL(schema)
    return df.select(*(df[field.name].cast(field.dataType) for field in target_schema))


def _read_metrics(
    spark: SparkSession, args: Namespace, reader: Callable[[MetricTable], DataFrame]
) -> DataFrame:
    if (args.metrics is None) == (args.log is None):
        raise ValueError("give either --metrics or --log")
    if args.log:
        return _table(args, args.log).read(spark)
    return reader(MetricTable(spark, args.metrics))


def _table(args: Namespace, location: str) -> Table:
    return Table(location, args.format, dict(args.option))


def _get_destination_table(args: Namespace) -> Table:
    return _table(args, args.destination)


def _build_stream_config(args: Namespace) -> Progress:
    return Progress(args.progress, args.interval)


def _featurizer(spark: SparkSession, args: Namespace) -> Featurizer:
    if args.lexicon is None:
        return Featurizer(STARTER_LEXICON, args.buckets)
    return Featurizer(read_lexicon(spark, args.lexicon, args.max_entries), args.buckets)


def _settings(args: Namespace) -> Settings:
    strategies = {
        "exact": selection.UncertaintySampling(),
        "sliced": selection.PartitionedUncertaintySampling(),
        "random": selection.RandomSampling(args.seed),
    }
    return Settings(
        c=args.c,
        trials=args.trials,
        seed=args.seed,
        batch_size=args.batch_size,
        batch_share=args.batch_share,
        strategy=strategies[args.strategy],
        last_round=args.last_round,
        plateau=args.plateau,
    )


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser for all subcommands."""
    parser = argparse.ArgumentParser(
        prog="labelloop", description="Active learning on Spark."
    )
    subcommands = parser.add_subparsers(required=True, metavar="JOB")
    for command, options in _COMMANDS:
        name = command.__name__.replace("_", "-")
        summary = command.__doc__
        subcommand = subcommands.add_parser(name, help=summary, description=summary)
        subcommand.set_defaults(command=command, report=None)
        for flag, kwargs in options:
            subcommand.add_argument(flag, **kwargs)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job and preview its report, if any. ``--output`` writes the full report."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("labelloop").setLevel(logging.INFO)
    report = args.command(build_session(), args)
    if args.report:
        report = Table(args.report, args.output_format, {"header": "true"}).create(
            report
        )
    if report is not None:
        report.show(_MAX_DISPLAY_ROWS, truncate=60)
