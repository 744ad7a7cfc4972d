import json
import random
from datetime import date

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from millrace.operators import cells, merges
from millrace.operators.changes import normalize_change_json
from millrace.operators.dead_letters import route_dlq_records
from millrace.operators.features import split_dataset
from millrace.operators.frames import (
    broadcast_if_small,
    cached,
    ensure_scan_parallelism,
)
from millrace.operators.generate import generate_records
from millrace.operators.logs import batch_events
from millrace.operators.messages import filter_by_attribute
from millrace.operators.ordering import LINES_PER_BLOCK, combine_json_lines, max_before
from millrace.operators.parents import compute_retry_counts
from millrace.operators.rows import json_to_rows
from millrace.operators.transforms import (
    apply_failsafe_udf,
    apply_flatmap_udf,
    apply_text_udf,
)
from millrace.schemas import load_schema
from millrace.sources.tables import read_partitions
from tests.builders import change
from tests.helpers import rows

CHANGE_SCHEMA = "id long, second long, position long, gone boolean, value string"
CHANGE_ORDER = merges.ChangeOrder(["id"], ["second", "position"], "gone")


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def test_failsafe_udf_captures_errors_and_drops_empty_results(scratch):
    results = {
        "good": "ok",
        "none": None,
        "empty": "",
        "number": 1,
        "half a character": "\ud800",
    }
    records = apply_failsafe_udf(
        scratch.frame("text string", *results, "unknown"), results.__getitem__
    )
    outcomes = rows(
        records, F.coalesce("text", F.substring_index("failure.error", ":", 1))
    )
    assert outcomes == ["KeyError", "TypeError", "UnicodeEncodeError", "ok"]
    with pytest.raises(PySparkException, match="KeyError"):
        apply_text_udf(
            scratch.frame("text string", "unknown"), results.__getitem__
        ).count()


def test_flatmap_udf_can_return_record_list_or_none(scratch):
    inputs = [
        '{"out":{"a":1}}',
        '{"out":[{"a":2},{"a":3}]}',
        '{"out":[]}',
        "{}",
        '{"out":[{"a":4},5]}',
    ]
    records = apply_flatmap_udf(
        scratch.frame("text string", *inputs), lambda record: record.get("out")
    )
    assert rows(records, "text") == ['{"a":1}', '{"a":2}', '{"a":3}', None]


def test_json_is_parsed_once_without_python_udfs(spark, plan_of):
    json_df = spark.range(9).select(F.to_json(F.struct("id")).alias("text"))
    plan = plan_of(
        json_to_rows(json_df, load_schema("id long, name string")).where(
            "failure IS NULL AND row.id > 1"
        )
    )
    assert sum("parseJson" in line for line in plan.splitlines()) == 1
    assert "Python" not in plan


def test_invalid_attribute_regex_fails_fast(scratch):
    with pytest.raises(ValueError, match="not a regular expression"):
        filter_by_attribute(
            scratch.frame("attributes map<string,string>"), "region", "a)(b"
        )


@pytest.mark.parametrize("block_size", [None, 7])
def test_blockwise_running_max_matches_sequential_scan(scratch, block_size):
    rng = random.Random(1)
    changes = [
        (rng.choice([0, 0, rng.randrange(30)]), seq, rng.randrange(seq + 9))
        for seq in range(400)
    ]
    max_by_key, expected = {1: 150}, []
    for key, seq, value in changes:
        expected.append((seq, max_by_key.get(key)))
        max_by_key[key] = max(value, max_by_key.get(key, value))
    result_df = max_before(
        scratch.frame(
            "key long, at long, value long", *rng.sample(changes, len(changes))
        ),
        ["key"],
        [F.col("at")],
        "value",
        block_size and F.floor(F.col("at") / block_size),
        scratch.frame("key long, value long", (1, 150)),
    )
    assert rows(result_df, "at", "max_before") == expected


def test_latest_change_per_key_uses_partial_aggregation(scratch, plan_of):
    changelog = scratch.frame(
        CHANGE_SCHEMA,
        (1, 1, 10, True, "delete"),
        (1, 1, 10, None, "live"),
        (1, 1, 9, False, "older"),
        (1, 1, None, False, "oldest"),
    )
    assert rows(CHANGE_ORDER.winners(changelog), "value") == ["live"]
    assert "partial_max_by" in plan_of(CHANGE_ORDER.winners(changelog))


def test_merge_strategies_handle_stale_changes_differently(scratch):
    replica = scratch.frame(
        CHANGE_SCHEMA,
        (1, 5, 9, False, "old"),
        (2, 5, 9, False, "old"),
        (3, 5, 9, False, "old"),
    )
    changelog = scratch.frame(
        CHANGE_SCHEMA,
        (1, 5, 1, False, "new"),
        (2, 4, 1, False, "new"),
        (3, 6, 1, True, None),
        (4, 1, 1, True, None),
    )
    assert rows(
        merges.merge_replica(replica, changelog, CHANGE_ORDER), "id", "value"
    ) == [
        (1, "new"),
        (2, "old"),
    ]
    assert rows(
        merges.merge_changelog(replica, changelog, CHANGE_ORDER), "id", "value"
    ) == [
        (1, "new"),
        (2, "new"),
    ]
    assert rows(
        merges.merge_with_tombstones(replica, changelog, CHANGE_ORDER).where(
            "NOT gone"
        ),
        "id",
        "value",
    ) == [
        (1, "old"),
        (2, "old"),
    ]


def test_diff_tables_compares_values_and_types(scratch):
    left = scratch.frame(
        "id long, x double, n int", (1, float("nan"), 1), (None, None, 1)
    )
    assert merges.diff_tables(left, left, ["id"]).isEmpty()
    right = left.withColumn("n", F.col("n").cast("long"))
    assert rows(merges.diff_tables(left, right, ["id"]), "differing_columns") == [
        ["n"],
        ["n"],
    ]


def test_retention_and_partition_filters_are_pushed_down(spark, scratch, plan_of):
    table = scratch.table()
    table.append(
        scratch.frame("gone boolean, day date", (True, date(2024, 1, 1))),
        partition_column="day",
    )
    retained_df = merges.apply_changelog_retention(
        table.read(spark), F.col("day"), F.col("gone"), date(2024, 3, 1)
    )
    for df in (retained_df, read_partitions(spark, table, "day >= '2024-02-28'")):
        assert any(
            "PartitionFilters" in line and "2024-02-28" in line
            for line in plan_of(df).splitlines()
        )


def test_only_small_lookups_are_broadcast(spark):
    lookup = spark.range(5)
    assert broadcast_if_small(lookup, max_rows=4) is lookup
    assert rows(broadcast_if_small(lookup, max_rows=5)) == list(range(5))


@pytest.mark.parametrize(
    "limit, routes",
    [(2, ["retry", "severe", "severe"]), (0, ["retry", "retry", "severe"])],
)
def test_dlq_routing_respects_retry_limit(scratch, limit, routes):
    assert [
        row.route
        for row in route_dlq_records(
            scratch.frame("retry_count long", 2, 3, None), limit
        ).collect()
    ] == routes


def test_unlimited_retries_stop_when_no_progress_is_made(scratch):
    edges = scratch.frame(
        "id long, parent long", *[(i, i - 1) for i in range(1, 9)], (20, 21), (21, 20)
    )
    retries = compute_retry_counts(
        edges, "id", "parent", scratch.frame("id long", 0), max_retries=0
    )
    assert [count for _, count in rows(retries, "id", "retry_count")] == [
        *range(8),
        None,
        None,
    ]


def test_lines_are_combined_in_order_across_blocks(spark):
    line_count = 2 * LINES_PER_BLOCK + 5
    lines = spark.range(line_count).select(
        F.lit("a").alias("file_path"),
        F.col("id").alias("line_no"),
        F.col("id").cast("string").alias("line"),
    )
    assert rows(combine_json_lines(lines.repartition(5))) == [
        ("a", line_count, ",".join(map(str, range(line_count))))
    ]


def test_each_sender_has_at_most_one_partial_batch(spark):
    events = spark.range(1003, numPartitions=7).selectExpr(
        "string(id) AS message_id", "string(id) AS text"
    )
    batches = batch_events(events, 100, 4, "run").collect()
    assert sorted(batch.batch_size for batch in batches) == [50, 51, 51, 51] + [100] * 8
    assert len({batch.batch_id for batch in batches}) == 12
    assert {batch.sender for batch in batches if batch.batch_size < 100} == {0, 1, 2, 3}
    assert sorted(
        int(event) for batch in batches for event in batch.body.split("\n")
    ) == list(range(1003))


def test_oversized_wide_row_is_split_and_round_trips(spark):
    cells_df = spark.range(500).selectExpr(
        "binary(if(id < 450, 'hot', 'cold')) AS row_key",
        "'f' AS family",
        "binary('q') AS qualifier",
        "id AS ts_micros",
        "binary('') AS cell_value",
    )
    wide_rows = cells.cells_to_wide_rows(cells_df, split_above=100)
    assert rows(wide_rows, "key") == [b"cold"] + [b"hot"] * 5
    mutations = cells.wide_rows_to_mutations(wide_rows, max_cells=30)
    assert max(rows(mutations, F.size("cells"))) == 30
    assert rows(cells.mutations_to_cells(mutations)) == rows(cells_df)


def test_unsupported_cell_types_are_rejected(scratch):
    with pytest.raises(ValueError, match="cannot hold"):
        cells.flatten_to_cells(
            scratch.frame("id long, nested array<array<int>>"), ["id"], "f", 0
        )


def test_split_fractions_must_sum_to_one(spark):
    with pytest.raises(ValueError, match="add up to 1"):
        split_dataset(F.lit(1), {"train": 0.5, "test": 0.4}, 1)


def test_generated_records_depend_only_on_seed_and_row_index(spark):
    template = """{
        "user": {"mail": "{{username()}}@example.com"},
        "at": [{{double(1, 2)}}],
        "ip": "{{ipv6()}}"
    }"""
    small_sample, large_sample, reseeded_sample = (
        rows(generate_records(spark, template, *args))
        for args in [(3, 1), (50, 1), (3, 2)]
    )
    assert small_sample == large_sample[:3] != reseeded_sample
    record = small_sample[0][1]
    assert (
        record.user.mail.endswith("@example.com")
        and 1 <= record.at[0] < 2
        and record.ip.count(":") == 7
    )
    with pytest.raises(ValueError, match="unknown field kind"):
        generate_records(spark, '{"a": {{planet()}}}', 1, 1)


def test_only_large_scans_with_few_files_are_repartitioned(spark, scratch):
    cores = spark.sparkContext.defaultParallelism
    for name, row_count, file_count in [
        ("tiny", 10, 1),
        ("narrow", 50_000, 1),
        ("wide", 50_000, cores),
    ]:
        spark.range(row_count, numPartitions=file_count).selectExpr(
            "md5(string(id))"
        ).write.parquet(scratch.path(name))
        df = spark.read.parquet(scratch.path(name))
        assert (ensure_scan_parallelism(df) is not df) == (
            name == "narrow" and cores > 1
        )


def test_normalized_changes_include_stream_name_copied_columns_and_source(scratch):
    line = change(
        "T",
        {"ID": 1.0},
        "2021-12-25 05:42:04.408",
        method="oracle-backfill",
        row_id="r",
        extra=1,
    )
    changes = normalize_change_json(
        scratch.frame("text string", line),
        lowercase=True,
        copy_columns={"id": "old_id", "_metadata_row_id": "rowid", "absent": "nothing"},
        stream="main",
        keep_source=True,
    )
    (row,) = changes.collect()
    assert row.members == {"id": "1.0", "old_id": "1.0", "rowid": '"r"'}
    assert (row["_metadata_stream"], row["_metadata_timestamp"]) == ("main", 1640410924)
    assert json.loads(row["_metadata_source"])["extra"] == 1


def test_cdc_envelope_is_parsed_once_and_flags_are_not_coerced(scratch, plan_of):
    line = change("T", {"id": 1}, is_deleted="true", log_position=1.5, log_file=7)
    changes = normalize_change_json(scratch.frame("text string", line).repartition(2))
    assert "from_json" not in plan_of(changes)
    assert rows(
        changes, "_metadata_deleted", "_metadata_log_position", "_metadata_log_file"
    ) == [(False, None, "7")]


def test_identical_dataframes_are_cached_independently(spark, plan_of):
    with cached(spark.range(3)) as outer:
        with cached(spark.range(3)) as inner:
            assert inner.count() == 3
        assert "InMemoryRelation" in plan_of(outer.groupBy().count())
