"""End-to-end tests that run the CLI jobs in sequence on a synthetic corpus."""

import pytest

from labelloop import cli, schemas
from labelloop.plans.campaign import Campaign
from labelloop.sources.csv_files import read_posts, write_posts
from labelloop.sources.tables import Table


@pytest.fixture(scope="module")
def folder(tables, tmp_path_factory):
    folder = tmp_path_factory.mktemp("jobs")
    lines = sorted(tables["corpus_lines"], key=lambda line: line["line_id"])
    (folder / "corpus.csv").write_text(
        "\n".join(line["raw_line"] for line in lines), "utf-8"
    )
    return folder


@pytest.fixture(scope="module")
def run(spark, folder):
    """Return a CLI runner that expands ``@`` to the test directory and collects the report."""

    def run_command(command):
        argv = [arg.replace("@", f"{folder}/") for arg in command.split()]
        args = cli.build_parser().parse_args(argv)
        report_df = args.command(spark, args)
        return None if report_df is None else report_df.collect()

    return run_command


@pytest.fixture(scope="module")
def test_posts(run):
    """Split the corpus, ingest the pool, and return the test set consumed from the topic."""
    run("split --source @corpus.csv --output @sets --whole")
    run("ingest-pool --source @sets/pool --destination @pool --quarantine @bad")
    run("publish --source @sets/test --topic @topic --quarantine @bad")
    return run("consume --topic @topic --table @test --progress @consumed")


def test_audit_finds_no_mismatches_after_publish(run, test_posts):
    assert len(test_posts) == 32
    assert run("audit --topic @topic --posts csv:@sets/test") == []


def test_learn_then_score_topic_with_trained_model(run, test_posts):
    history = run(
        "learn --init csv:@sets/init --test keyed:@test --pool @pool --labels csv:@sets/labels"
        " --run @run --c 0.1 --batch-size 100 --strategy sliced --last-round 2"
    )
    assert [row.stop_reason for row in history] == [None, None, "last_round"]
    assert all(100 <= row.n_queried <= 108 for row in history[1:])
    curve = run("curve --metrics @run/metrics")
    assert [row[:2] for row in curve] == [
        (row.n_new_samples, row.acc) for row in history
    ]
    assert [row.n_rounds for row in run("compare-runs --metrics @run/metrics")] == [3]

    (running_metrics,) = run(
        "score-topic --topic @topic --table @scores --progress @scored --run @run"
        " --weights-from keyed:@test --keep metrics"
    )
    assert running_metrics.loss == pytest.approx(history[-1].loss)


def test_request_labels_writes_distinct_posts(spark, run, folder, test_posts):
    run(
        "request-labels --labelled csv:@sets/init --pool @pool --output @request --count 12"
    )
    requested = read_posts(spark, str(folder / "request"), schemas.POSTS).collect()
    assert len({row.id for row in requested}) == len(requested) == 12


def test_learn_from_topic_adds_samples_and_reduces_loss(run, test_posts):
    run("publish --source @sets/pool --topic @arrivals --quarantine @bad")
    first, second = run(
        "learn-from-topic --init csv:@sets/init --test keyed:@test --topic @arrivals"
        " --labels csv:@sets/labels --run @continuous --progress @learnt --share 1/2"
    )
    assert 0 < second.n_new_samples - first.n_new_samples <= first.n_requested
    assert second.loss < first.loss


def test_watch_pool_matches_batch_ingestion(spark, run, folder, test_posts):
    run(
        "watch-pool --source @sets/pool --destination @live --quarantine @odd --progress @watched"
    )
    streamed_df, batch_df = (
        Table(str(folder / name)).read(spark) for name in ("live", "pool")
    )
    assert streamed_df.count() == batch_df.count() > 0
    assert streamed_df.drop("file_name").exceptAll(batch_df).isEmpty()


def test_search_returns_ranked_hits_from_exported_corpus(run, test_posts):
    run(
        "export-search --source @sets/pool --json @json --destination @texts --quarantine @bad"
    )
    run("index --posts @texts --index @index")
    assert [
        row.rank_no for row in run("search --index @index --text coffee --hits 2")
    ] == [1, 2]


def test_job_rejects_destination_containing_source(run):
    with pytest.raises(ValueError, match="lies within"):
        run("ingest-pool --source @corpus.csv --destination @ --quarantine @bad")


def test_report_is_printed_to_stdout(spark, folder, capsys):
    cli.main(
        [
            "validate",
            "--source",
            f"{folder}/corpus.csv",
            "--quarantine",
            f"{folder}/bad",
        ]
    )
    assert "corpus.csv" in capsys.readouterr().out


def test_long_report_is_written_without_truncation(spark, tmp_path):
    (tmp_path / "in").mkdir()
    for n in range(60):
        (tmp_path / "in" / f"{n}.csv").write_text(f"4,{n},d,f,u,t\n")
    command = (
        "validate --source @in --quarantine @bad --output @report --output-format csv"
    )
    cli.main(command.replace("@", f"{tmp_path}/").split())
    report = spark.read.csv(str(tmp_path / "report"), header=True).collect()
    assert {(row.file_name, row.n_valid) for row in report} == {
        (f"{n}.csv", "1") for n in range(60)
    }


def test_learn_from_raw_orc_pool_quarantines_invalid_ids(
    spark, run, folder, test_posts
):
    ids = ["", "n/a", "0002050", "2050", "2051", "2052"]
    (folder / "raw.csv").write_text(
        "".join(f"4,{post_id},d,f,feed,tie\n" for post_id in ids)
    )
    run(
        "ingest-pool --source @raw.csv --destination @orc-pool --format orc --quarantine @bad"
    )
    history = run(
        "learn --init csv:@sets/init --test keyed:@test --pool @orc-pool --labels csv:@sets/labels"
        " --run @orc-run --log @orc-log --format orc --c 0.1 --batch-size 2"
    )
    assert [(row.n_remaining, row.n_rejected) for row in history] == [
        (3, 2),
        (1, 2),
        (0, 2),
    ]
    quarantined = spark.read.parquet(str(folder / "orc-run" / "quarantine")).collect()
    assert {row.id for row in quarantined} == {None, "n/a"}
    curve = run("curve --log @orc-log --format orc")
    assert [row.n_new_samples for row in curve] == sorted(
        {row.n_new_samples for row in history}
    )


def test_campaign_requests_labels_and_refits_for_two_rounds(
    spark, run, folder, test_posts
):
    run(
        "start-labelling --init csv:@sets/init --test keyed:@test --pool @pool --campaign @campaign"
        " --count 20"
    )
    with pytest.raises(ValueError, match="not waiting"):
        run("take-answers --campaign @campaign --request 2 --answers csv:@sets/labels")
    requested_ids = set()
    answered_ids = set()
    next_ids = None
    for n in (1, 2):
        request_df = read_posts(spark, f"{folder}/campaign/request-{n}", schemas.POSTS)
        ids = {row.id for row in request_df.collect()}
        assert len(ids - requested_ids) == 20 and next_ids in (None, ids)
        requested_ids |= ids
        answered_ids |= {row.id for row in request_df.collect() if row.user_name}
        unrequested_df = spark.sql("SELECT 1L AS id, 'ann' AS user_name, 0D AS target")
        answers_df = request_df.selectExpr(
            "id", "user_name", "id % 2 * 4D AS target"
        ).union(unrequested_df)
        write_posts(answers_df, f"{folder}/answers-{n}")
        status = run(
            f"take-answers --campaign @campaign --request {n} --answers csv:@answers-{n}"
        )
        assert {row.id for row in status if row.state == "labelled"} == answered_ids
        assert {
            row.id for row in status if row.state == "unanswered"
        } == requested_ids - answered_ids
        next_ids = {row.id for row in status if row.requested_next}

    campaign = Campaign(spark, f"{folder}/campaign")
    first, *_, last = sorted(
        row.n_new_samples for row in campaign.log.metrics.read().collect()
    )
    assert last - first == len(answered_ids)
    assert campaign.rejects.read().count() == 2 + len(requested_ids - answered_ids)
    assert campaign.remaining_pool().count() == len(status) - 40
    files = set(folder.glob("campaign/**/*"))
    run("take-answers --campaign @campaign --request 1 --answers csv:@answers-1")
    assert set(folder.glob("campaign/**/*")) == files


def test_classify_applies_saved_model_to_csv(spark, run, folder, test_posts):
    run("train --labelled csv:@sets/pool --model @model --c 0.1")
    run(
        "classify --model @model --source @sets/test --destination @predicted --quarantine @bad"
    )
    rows = Table(str(folder / "predicted")).read(spark).collect()
    assert len(rows) == 32 and sum(row.prediction == row.target for row in rows) > 24


def test_featurize_writes_feature_table(spark, run, folder, data_dir, test_posts):
    run(f"featurize --posts csv:@sets/test --destination @stages --lexicon {data_dir}")
    rows = Table(str(folder / "stages")).read(spark).collect()
    assert len(rows) == 32 and all(sum(row.counts) == len(row.tokens) for row in rows)


def test_flow_rejects_resume_with_different_corpus_or_seed(run, folder):
    curve = run("flow --source @corpus.csv --output @flow --c 0.1")
    files = set(folder.glob("flow/**/*"))
    (folder / "grown.csv").write_bytes(
        (folder / "corpus.csv").read_bytes() + b"\n4,5,d,f,u,new"
    )
    for changed_args in ("--source @grown.csv", "--source @corpus.csv --seed 8"):
        with pytest.raises(ValueError, match="was started with (corpus|seed)"):
            run(f"flow {changed_args} --output @flow --c 0.1")
    assert set(folder.glob("flow/**/*")) == files
    assert run("flow --source @corpus.csv --output @flow --c 0.1") == curve
