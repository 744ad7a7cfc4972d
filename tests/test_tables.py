import random
from collections import Counter
from functools import partial

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from millrace import storage
from millrace.jobs.exports import compact_table, copy_table
from millrace.jobs.wide_columns import table_to_cells
from millrace.operators.merges import ChangeOrder, delete_by_key
from millrace.schemas import (
    TableSpec,
    column_types,
    evolve_schema,
    load_schema,
    member_name,
    sort_by_dependency,
)
from millrace.sinks.tables import (
    Dispositions,
    LoadRefusedError,
    DynamicTableSink,
    merge_latest_changes,
    write_table,
)
from millrace.streaming.runs import Batch
from millrace.tables import KeyedTable, Table
from tests.helpers import rows


def test_append_adds_new_columns_and_rejects_type_changes(scratch):
    table = scratch.table()
    table.append(scratch.frame("id long", 1))
    table.append(scratch.frame("`a.b` string, id long", ("x", 2)))
    assert scratch.stored() == [(1, None), (2, "x")]
    with pytest.raises(ValueError, match="cannot take string"):
        table.append(scratch.frame("id string", "3"))


def test_batch_append_is_idempotent_per_stream(scratch):
    for stream, batch_id in [("a", 0), ("a", 0), ("b", 0), ("a", 1), ("a", 0)]:
        scratch.table().append(
            scratch.frame("name string", f"{stream}{batch_id}"), Batch(stream, batch_id)
        )
    assert scratch.stored() == ["a0", "a1", "b0"]


def test_reads_are_snapshot_isolated_and_writes_are_atomic(spark, scratch):
    table = scratch.table(frame=scratch.frame("id long", 1))
    snapshot_df = table.read(spark)
    table.replace(snapshot_df.select((F.col("id") + 1).alias("id")))
    with pytest.raises(PySparkException):
        table.replace(spark.range(9).where(F.assert_true(F.col("id") < 8).isNull()))
    assert (rows(snapshot_df), scratch.stored()) == ([1], [2])
    assert len(table.obsolete_folders()) == 1


def test_reading_missing_table_raises(spark, scratch):
    with pytest.raises(FileNotFoundError):
        scratch.table().read(spark)


def test_drop_partitions_rejects_stale_version(scratch):
    table = scratch.table()
    table.append(
        scratch.frame("id long, part string", (1, "a/b"), (2, None), (3, "c")),
        partition_column="part",
    )
    stale_version = table.version()
    table.append(scratch.frame("id long, part string", (4, "a/b")))
    with pytest.raises(RuntimeError, match="another writer"):
        table.drop_partitions(["a/b"], stale_version)
    table.drop_partitions(["a/b"], table.version())
    assert scratch.stored() == [(2, None), (3, "c")]


def test_compaction_preserves_rows_and_committed_batch_ids(spark, scratch):
    table = scratch.table()
    for batch_id in range(3):
        table.append(scratch.frame("id long", batch_id), Batch("a", batch_id))
    assert compact_table(spark, table).count() == 3
    table.append(scratch.frame("id long", 2), Batch("a", 2))
    assert scratch.stored() == [0, 1, 2]
    assert len(table.read(spark).inputFiles()) == 1


def test_small_updates_avoid_full_table_rewrites_and_scans(spark, scratch):
    def get_stored_bytes():
        return sum(storage.file_sizes(f"{table.location}/data"))

    table = KeyedTable(scratch.table().location, ["id"], bucket_bytes=200_000)
    table.upsert(
        spark.range(60_000).withColumn("value", F.md5(F.col("id").cast("string")))
    )
    assert table.version().buckets >= 16
    expected, base_files = (
        dict(table.read(spark).collect()),
        table.read(spark).inputFiles(),
    )
    table_bytes = sum(sum(storage.file_sizes(path)) for path in base_files)
    bytes_before = get_stored_bytes()

    rng = random.Random(1)
    for batch_id in range(10):
        updates = dict.fromkeys(
            [None, 7, *rng.sample(range(61_000), 100)], f"batch {batch_id}"
        )
        table.upsert(scratch.frame("id int, value string", *updates.items()))
        expected |= updates
    deletes_df = scratch.frame("id long", 7, 8)
    table.update(deletes_df, partial(delete_by_key, selected=deletes_df, keys=["id"]))
    del expected[7], expected[8]

    assert get_stored_bytes() - bytes_before < table_bytes / 20
    assert len(table.version().deltas) <= 8
    assert Counter(map(tuple, table.read(spark).collect())) == Counter(expected.items())
    candidates_df = table.candidates(scratch.frame("id long", 7, 9, None))
    assert dict(candidates_df.collect()) == {key: expected[key] for key in (9, None)}
    assert len(set(candidates_df.inputFiles()) & set(base_files)) <= 3


def test_large_deltas_are_compacted_into_base_files(spark, scratch):
    table = KeyedTable(scratch.table().location, ["id"], bucket_bytes=100_000)
    delta_counts = []
    for batch_id, num_keys in enumerate([2000, 1000, 10]):
        table.upsert(
            spark.range(num_keys).withColumn(
                "value", F.xxhash64("id") % 10**9 * 10 + batch_id
            )
        )
        delta_counts.append(len(table.version().deltas))
    assert delta_counts == [0, 1, 0]
    assert rows(table.read(spark).groupBy(F.pmod("value", 10)).count()) == [
        (0, 1000),
        (1, 990),
        (2, 10),
    ]


def test_version_file_reads_stay_bounded_after_many_appends(
    spark, scratch, monkeypatch
):
    table = scratch.table()
    df = scratch.frame("id long", 1)
    table.append(df)
    (folder,) = table.version().folders
    monkeypatch.setattr(Table, "_write", lambda *_: folder)
    for _ in range(999):
        table.append(df)

    opened_paths, read_json = [], storage.read_json
    monkeypatch.setattr(
        storage, "read_json", lambda path: opened_paths.append(path) or read_json(path)
    )
    assert table.partition_values() == set()
    assert len(opened_paths) <= 20
    assert table.version().number == 1000


def test_dynamic_sink_routes_to_many_tables_in_two_scans(spark, scratch):
    scan_count = spark.sparkContext.accumulator(0)

    def count_scans(batches):
        scan_count.add(1)
        return batches

    source_df = spark.range(40, numPartitions=1).selectExpr(
        "concat('t/', id % 20) AS table_name", "id"
    )
    records = source_df.mapInArrow(count_scans, source_df.schema).selectExpr(
        "*", "map('n', string(id)) AS members"
    )
    DynamicTableSink(scratch.dataset).append(records)
    assert scan_count.value == 2
    assert len(scratch.dataset.table_names()) == 20
    assert scratch.stored("t/3") == ["23", "3"]


def test_table_to_cells_routes_duplicate_keys_to_error_table(spark, scratch):
    source_df = scratch.frame(
        "id string, failure string", ("a", "1"), ("a", "2"), ("b", "3")
    )
    table_to_cells(spark, source_df, "id", "f", scratch.table())
    assert scratch.stored("target", "cell_value") == [b"3"]
    assert scratch.stored("target_error_records") == [("a", "1"), ("a", "2")]


def test_tombstone_is_hidden_and_blocks_stale_inserts(scratch):
    order = ChangeOrder(["id"], ["version"], "gone")
    for change, expected in [
        ((1, 5, True), []),
        ((1, 4, False), []),
        ((1, 5, False), [5]),
    ]:
        merge_latest_changes(
            scratch.table(),
            scratch.frame("id long, version long, gone boolean", change),
            order,
        )
        assert scratch.stored("target", "version") == expected


def test_table_names_support_arbitrary_strings(scratch):
    names = ["", "..", "_hidden", "a/b", "A$ *{x}", "é%", "+a", "表" * 300]
    for name in names:
        scratch.table(name, scratch.frame("name string", name))
    assert scratch.dataset.table_names() == sorted(names)
    assert [scratch.stored(name) for name in names] == [[name] for name in names]


def test_rejected_loads_leave_target_unchanged(spark, scratch):
    source_df = scratch.frame("id long", 1)
    with pytest.raises(LoadRefusedError):
        copy_table(
            spark, source_df, scratch.table(), dispositions=Dispositions(create="never")
        )
    with pytest.raises(ValueError, match="unknown columns: name"):
        copy_table(spark, source_df, scratch.table(), ["name"])
    assert not scratch.table().exists()
    copy_table(
        spark, source_df, scratch.table(), dispositions=Dispositions(write="if_empty")
    )
    with pytest.raises(LoadRefusedError):
        copy_table(
            spark,
            source_df,
            scratch.table(),
            dispositions=Dispositions(write="if_empty"),
        )
    assert scratch.stored() == [1]


def test_stream_truncates_only_on_first_batch(scratch):
    table = scratch.table(frame=scratch.frame("id long", 9))
    for batch_id in (0, 0, 1):
        write_table(
            scratch.frame("id long", batch_id),
            table,
            Dispositions(write="truncate"),
            batch=Batch("a", batch_id),
        )
    assert scratch.stored() == [0, 1]


def test_copy_table_accepts_catalog_table_name(spark, scratch):
    scratch.frame("id long", 1, 2).createOrReplaceTempView("small_numbers")
    copy_table(spark, "small_numbers", scratch.table(), where="id > 1")
    assert scratch.stored() == [2]


def test_load_schema_parses_names_types_and_modes_from_file(scratch):
    fields = [
        {"name": "id", "type": "integer", "mode": "REQUIRED"},
        {
            "name": "items",
            "type": "RECORD",
            "mode": "REPEATED",
            "fields": [{"name": "sku", "type": "STRING(9)"}],
        },
    ]
    schema = load_schema(scratch.file("schema.json", {"fields": fields}))
    assert schema == load_schema("id long not null, items array<struct<sku string>>")
    with pytest.raises(ValueError, match="unknown column type"):
        load_schema(scratch.file("bad.json", [{"name": "id", "type": "WIDGET"}]))


def test_evolve_schema_resolves_case_insensitive_name_collisions(spark):
    schema = evolve_schema(
        load_schema("note long"), ["Note", "note", "id"], {}, reserved=["ID"]
    )
    assert schema.names == ["note", "Note_", "id_"]
    assert list(map(member_name, schema)) == ["note", "Note", "id"]
    assert evolve_schema(schema, ["Note"], {}) == schema


def test_sort_by_dependency_orders_parents_first_despite_cycles(spark):
    def make_spec(name, *parents):
        return TableSpec(
            name, load_schema("id long"), ["id"], dict.fromkeys(parents, ("id",))
        )

    specs = [
        make_spec("c", "b"),
        make_spec("b", "a", "b"),
        make_spec("a"),
        make_spec("other"),
    ]
    assert [table.name for table in sort_by_dependency(specs, ["c"])] == ["a", "b", "c"]


def test_source_catalog_types_map_to_spark_types():
    types = column_types(
        {"a": "int(11) unsigned", "b": "TIMESTAMP(6) WITH TIME ZONE", "c": "XMLTYPE"}
    )
    assert [dtype.simpleString() for dtype in types.values()] == [
        "bigint",
        "timestamp",
        "string",
    ]


def test_bucketed_table_supports_deletes_and_new_columns(spark, scratch):
    table = KeyedTable(scratch.table().location, ["id"], bucket_bytes=1000)
    table.replace(spark.range(1000, numPartitions=1))
    for deletes_df in (spark.range(500), spark.range(499, 998)):
        table.update(
            deletes_df, partial(delete_by_key, selected=deletes_df, keys=["id"])
        )
    table.upsert(scratch.frame("id long, name string", (999, "last")))
    assert table.version().buckets > 1
    assert scratch.stored() == [(998, None), (999, "last")]
    with pytest.raises(ValueError, match="only updates"):
        table.append(spark.range(1))
