import pytest

import corpus_pipeline
from labelloop.llm.__main__ import JOBS, main
from labelloop.llm.queries import shard_documents
from labelloop.llm.token_files import read_token_files
from tests.helpers import assert_same_rows


def test_help_lists_all_jobs(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    help_text = capsys.readouterr().out
    assert all(name in help_text for name in JOBS)


def test_job_writes_full_result(spark, sample_dir, tmp_path):
    output = str(tmp_path / "shards")
    main(["shard", "--tables", str(sample_dir), "--output", output])
    expected = shard_documents(spark, str(sample_dir)).collect()
    assert_same_rows(spark.read.parquet(output).collect(), expected)


def test_pipeline_reports_document_and_token_counts(
    spark, sample_dir, tmp_path, capsys
):
    output = str(tmp_path / "tokens")
    corpus_pipeline.main(["--tables", str(sample_dir), "--output", output])
    lengths = [len(row.ids) for row in read_token_files(spark, output).collect()]
    assert lengths
    assert f"{len(lengths)} documents, {sum(lengths)} ids" in capsys.readouterr().out


@pytest.mark.parametrize(
    ("command", "job"), [(main, ["quality"]), (corpus_pipeline.main, [])]
)
def test_rejects_existing_output_before_reading_tables(spark, tmp_path, command, job):
    with pytest.raises(ValueError, match="exists already"):
        command(
            [*job, "--tables", str(tmp_path / "missing"), "--output", str(tmp_path)]
        )
