"""Test that streaming plans give the same result with a crash and restart after each batch."""

import os
from collections import Counter
from datetime import timedelta
from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from millrace.plans.workspace import Workspace
from tests.helpers import CrashingRun, run_in_background
from tests.models import MODELS
from tests.models.messages import event_time, window_end
from tests.models.support import Data

ARRIVAL_ORDER = {
    "messages": ["payload"],
    "log_records": ["append_time"],
    "account_changes": ["read_time", "change_uuid"],
}
FILES_PER_BATCH, FILES_PER_STREAM = 3, 6


@pytest.fixture(scope="module")
def split_dir(data_dir, tmp_path_factory):
    """Copy the input tables, splitting each stream into files ordered by modification time."""
    output_dir = tmp_path_factory.mktemp("split")
    for path in Path(data_dir).glob("*.parquet"):
        if path.stem not in ARRIVAL_ORDER:
            (output_dir / path.name).write_bytes(path.read_bytes())
            continue
        table = pq.read_table(path).sort_by(
            [(name, "ascending") for name in ARRIVAL_ORDER[path.stem]]
        )
        size = len(table) // FILES_PER_STREAM + 1
        (output_dir / path.name).mkdir()
        for index in range(FILES_PER_STREAM):
            # Distribute messages round-robin so that redeliveries land in different batches.
            round_robin = table.take(list(range(index, len(table), FILES_PER_STREAM)))
            part_path = output_dir / path.name / f"{index}.parquet"
            pq.write_table(
                (
                    round_robin
                    if path.stem == "messages"
                    else table.slice(index * size, size)
                ),
                part_path,
            )
            os.utime(part_path, (0, 1_700_000_000 + index))
    return str(output_dir)


@pytest.fixture(scope="module")
def results(spark, split_dir, request):
    def create_crashing_run(workspace, name="stream"):
        return CrashingRun(
            workspace.path(f"checkpoints/{name}"), once=True, max_files=FILES_PER_BATCH
        )

    def run_plan(name):
        return MODELS[name].plan(spark, split_dir).toArrow()

    plan_names = [
        item.callspec.params["name"]
        for item in request.session.items
        if item.module is request.module
    ]
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(Workspace, "run", create_crashing_run)
        yield run_in_background(
            spark, {name: partial(run_plan, name) for name in plan_names}
        )


@pytest.mark.parametrize("name", ["watermarked_window_counts"])
def test_on_time_records_are_counted_once(results, data_dir, name):
    total_counts = Counter()
    on_time_counts = Counter()
    for record in Data(data_dir).log_records:
        window = record.topic, window_end(event_time(record))
        total_counts[window] += 1
        on_time_counts[window] += record.append_time - event_time(record) <= timedelta(
            minutes=10
        )
    actual_counts = {
        (row["topic"], row["window_end"]): row["record_count"]
        for row in results[name].result().to_pylist()
    }
    assert on_time_counts <= Counter(actual_counts) <= total_counts
