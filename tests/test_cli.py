import pytest

from millrace.cli import main, run_job
from tests.builders import change, message
from tests.helpers import rows


def test_lists_jobs_and_plans_with_descriptions(capsys):
    main(["list"])
    output = capsys.readouterr().out
    assert "job backup.export_database: Back up tables" in output
    assert "plan word_count: Count" in output


def test_runs_streaming_job_from_settings_file(scratch):
    topic = scratch.publish(message({"currency": "eur"}), message({"test": True}))
    settings = {
        "job": "ingest.message_stream_to_table",
        "topic": {"location": topic.location, "name": topic.name},
        "schema": "currency string",
        "table": scratch.table().location,
        "run": {"checkpoint": scratch.run.checkpoint, "once": True},
        "transform": "millrace.plans.ingest:clean_purchase",
    }
    main(["job", scratch.file("job.json", settings)])
    assert scratch.stored("target", "currency") == ["EUR"]


def test_deserializes_nested_settings_into_job_arguments(spark, scratch):
    scratch.lines("in/1.jsonl", change("t", {"id": 1}))
    settings = {
        "job": "transactional.change_files_to_shadowed_tables",
        "source": {"folder": scratch.path("in"), "start_time": "2024-01-01T00:00:00Z"},
        "source_type": "mysql",
        "specs": [{"name": "t", "schema": "id long", "keys": ["id"]}],
        "target": scratch.dataset.location,
        "counters": scratch.table("counters").location,
        "dead_letters": {"location": scratch.queue.location, "max_retries": 1},
        "run": {"checkpoint": scratch.run.checkpoint, "once": True},
    }
    run_job(spark, settings)
    query = {
        "sql": "SELECT id + 1 FROM {t}",
        "tables": {"t": {"location": scratch.table("t").location}},
    }
    run_job(
        spark,
        {
            "job": "exports.copy_table",
            "source": query,
            "target": scratch.table().location,
        },
    )
    assert scratch.stored() == [2]


def test_rejects_unknown_job(spark):
    with pytest.raises(ValueError, match="no job 'os.system'"):
        run_job(spark, {"job": "os.system"})


def test_plan_writes_result_to_output_path(spark, scratch, sample_dir):
    main(["plan", "ingest_counters", str(sample_dir), "--output", scratch.path("out")])
    assert rows(spark.read.parquet(scratch.path("out")), "topic") == [
        "meters_north",
        "meters_south",
    ]
