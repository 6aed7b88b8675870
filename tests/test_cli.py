import shutil

import pytest

from tests.support import assert_matches_sql
from wattlake import cli
from wattlake.queries import (
    ingestion_sql,
    lakehouse_sql,
    quality_sql,
    runs_sql,
    streams_sql,
)


@pytest.fixture
def run(spark, lake, odd_dir, tmp_path, monkeypatch):
    """Return a CLI runner that uses the test Spark session. ``{data}``, ``{lake}`` and ``{tmp}`` expand to directories."""
    monkeypatch.setattr(cli, "build_session", lambda master: spark)
    return lambda command: cli.main(
        [
            arg.format(data=odd_dir, lake=lake.root, tmp=tmp_path)
            for arg in command.split()
        ]
    )


def test_meter_reading_jobs_run_individually(spark, run, odd_dir, tmp_path):
    assert (
        run(
            "ingest --feed {data}/reading_feed.parquet --messages {tmp}/topic --dead-letters {tmp}/rejects"
        )
        == 0
    )
    assert run("consume --messages {tmp}/topic --max-messages 4") == 0
    assert run("silver --lake {lake} --messages {tmp}/topic") == 0
    assert (
        run("append --lake {lake} --readings {data}/reading_corrections.parquet") == 1
    )
    assert run("gate --lake {lake}") == 0
    assert run("gate --lake {lake} --min-rows 1000") == 1
    assert (
        run(
            "merge --lake {lake} --corrections {data}/reading_corrections.parquet --refuse-ambiguous"
        )
        == 1
    )
    assert run("gold --lake {lake} --gold {tmp}/totals") == 0
    assert run("export {tmp}/totals --output {tmp}/exported --output-format orc") == 0
    assert_matches_sql(
        spark.read.orc(str(tmp_path / "exported")),
        odd_dir,
        runs_sql.TRUSTED_BUILDING_TOTALS_SQL,
    )


def test_lakehouse(run, lake, odd_dir):
    input_args = "--readings {data}/meter_readings.parquet --corrections {data}/reading_corrections.parquet"
    assert run("lakehouse --lake {lake} " + input_args) == 0
    assert_matches_sql(lake.gold.read(), odd_dir, lakehouse_sql.LAKEHOUSE_JOB_SQL)


def test_lakehouse_with_orc_table_format(spark, run, odd_dir, tmp_path):
    input_args = "--readings {data}/meter_readings.parquet --corrections {data}/reading_corrections.parquet"
    assert (
        run(
            "lakehouse --lake {lake} --table-format orc --gold {tmp}/totals "
            + input_args
        )
        == 0
    )
    assert_matches_sql(
        spark.read.orc(str(tmp_path / "totals")),
        odd_dir,
        lakehouse_sql.LAKEHOUSE_JOB_SQL,
    )


def test_bronze_load_is_idempotent(spark, run, lake, odd_dir):
    for _ in range(2):
        assert run("bronze --lake {lake} --feed {data}/reading_feed.parquet") == 0
    assert (
        lake.bronze.size + lake.misfit_records.size
        == spark.read.parquet(f"{odd_dir}/reading_feed.parquet").count()
    )


def test_live_lakehouse(run, lake, odd_dir, tmp_path):
    for name in ("reading_feed", "reading_corrections"):
        (tmp_path / name).mkdir()
        shutil.copy(f"{odd_dir}/{name}.parquet", tmp_path / name)
    assert (
        run(
            "live --lake {lake} --feed {tmp}/reading_feed --corrections {tmp}/reading_corrections --free-after 1"
        )
        == 0
    )
    assert_matches_sql(lake.gold.read(), odd_dir, streams_sql.LIVE_LAKEHOUSE_JOB_SQL)


def test_answer_from_reembedded_store_with_custom_settings(run, lake):
    assert run("reembed --chunks {data}/stored_chunks.parquet --store {tmp}/store") == 0
    assert (
        run(
            "answer --lake {lake} --store {tmp}/store --ask pump --k 8 --top-n 7 --fusion-constant 1"
        )
        == 0
    )
    assert len(lake.answers.read().first().source_chunk_ids) == 7


def test_promote(run, lake, odd_dir):
    assert run("promote --lake {lake} --readings {data}/meter_readings.parquet") == 0
    assert_matches_sql(
        lake.gold.read(), odd_dir, quality_sql.PROMOTE_PASSING_BATCHES_SQL
    )


def test_pipeline_resumes_after_completed_stage_and_fails_at_quality_gate(run, lake):
    assert (
        run(
            "run ingestion --lake {lake} --key monday --feed {data}/reading_feed.parquet"
        )
        == 0
    )
    corrections_arg = "--corrections {data}/reading_corrections.parquet"
    assert (
        run(
            "run end-to-end --lake {lake} --key monday --min-rows 1000 "
            + corrections_arg
        )
        == 1
    )
    assert (
        lake.messages.version == 1 and lake.gold.exists() and not lake.answers.exists()
    )
    assert run("publish-audit --audit {lake}/audit --destination {lake}/published") == 0
    assert lake.table("published").size == 10


def test_index_and_answer_from_text_files(run, tmp_path, capsys):
    (tmp_path / "guides").mkdir()
    (tmp_path / "guides" / "heating.txt").write_text(
        "Solar panels face south.\fBleed the boiler in autumn.\fIndex"
    )
    assert run("index --lake {lake} --documents {tmp}/guides --files txt") == 0
    assert run("answer --lake {lake} --ask boiler") == 0
    assert "[Source 1 | page 1]\nBleed the boiler in autumn." in capsys.readouterr().out


def test_stream_processes_all_available_input(spark, run, odd_dir, tmp_path):
    (tmp_path / "inbox").mkdir()
    shutil.copy(f"{odd_dir}/meter_readings.parquet", tmp_path / "inbox")
    assert run("stream meters --lake {lake} --source {tmp}/inbox --batch-size 1") == 0
    assert run("status meters --lake {lake} --output {tmp}/status") == 0
    assert_matches_sql(
        spark.read.parquet(str(tmp_path / "status")),
        odd_dir,
        streams_sql.STREAM_METER_STATUS_SQL,
    )


def test_runs_query_by_name(spark, run, odd_dir, tmp_path):
    assert run("query ingestion.rule_set_comparison {data} --output {tmp}/result") == 0
    assert_matches_sql(
        spark.read.parquet(str(tmp_path / "result")),
        odd_dir,
        ingestion_sql.RULE_SET_COMPARISON_SQL,
    )
    assert run("query ingestion.unknown {data}") == run("gold --lake {lake}") == 1
