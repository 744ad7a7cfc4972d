"""A temporary workspace for job tests and a stream runner that injects failures."""

import os
from concurrent.futures import ThreadPoolExecutor
from itertools import count

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import inheritable_thread_target
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from millrace.operators.frames import local_frame
from millrace.schemas import load_schema
from millrace.sources.messages import (
    LOG_RECORD_SCHEMA,
    MESSAGE_SCHEMA,
    KeyedLog,
    Topic,
    read_messages,
)
from millrace.streaming.dead_letter_queue import DeadLetterQueue
from millrace.streaming.runs import StreamRun
from millrace.tables import Dataset
from tests.builders import START, as_bytes


def rows(frame, *column_names):
    """Collect the rows as a sorted list of tuples, or of scalars if there is only one column."""
    collected = (frame.select(*column_names) if column_names else frame).collect()
    values = [tuple(row) if len(row) > 1 else row[0] for row in collected]
    try:
        return sorted(values)
    except TypeError:
        return sorted(values, key=repr)


def run_in_background(spark, actions):
    """Submit named actions to a small thread pool and return their futures by name."""
    pool = ThreadPoolExecutor(4)
    futures = {
        name: pool.submit(inheritable_thread_target(spark)(action))
        for name, action in actions.items()
    }
    pool.shutdown(wait=False)
    return futures


class CrashingRun(StreamRun):
    """Fails each micro-batch once, after its writes but before Spark commits it, then restarts."""

    def start(self, stream, handle, *args, **options):
        crashed_batches = set()

        def handle_then_crash(frame, batch):
            handle(frame, batch)
            if batch not in crashed_batches:
                crashed_batches.add(batch)
                raise RuntimeError("planned crash")

        while True:
            try:
                return super().start(stream, handle_then_crash, *args, **options)
            except StreamingQueryException as error:
                if "RuntimeError: planned crash" not in str(error):
                    raise


class Scratch:
    """An isolated folder for test sources and sinks. Files get increasing modification times."""

    def __init__(self, spark, folder):
        self.spark, self.folder = spark, folder
        self.run = StreamRun(self.path("checkpoint"), once=True)
        self.dataset = Dataset(self.path("tables"))
        self.queue = DeadLetterQueue(self.path("queue"))
        self._clock = count(int(START.timestamp()))

    def path(self, name):
        return str(self.folder / name)

    def frame(self, schema, *values):
        return local_frame(
            self.spark,
            [value if isinstance(value, tuple) else (value,) for value in values],
            schema,
        )

    def evaluate(self, column_fn, *values, kind="string"):
        """Apply a column function to the values and return the results in input order."""
        df = local_frame(self.spark, [(value,) for value in values], f"value {kind}")
        return [result for (result,) in df.select(column_fn(F.col("value"))).collect()]

    def table(self, name="target", frame=None):
        if frame is not None:
            self.dataset.table(name).replace(frame)
        return self.dataset.table(name)

    def stored(self, name="target", *column_names):
        return rows(self.table(name).read(self.spark), *column_names)

    def file(self, name, content):
        path = self.folder / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(as_bytes(content))
        os.utime(path, (0, next(self._clock)))
        return str(path)

    def lines(self, name, *lines):
        return self.file(name, b"".join(as_bytes(line) + b"\n" for line in lines))

    def topic(self, name="input"):
        return Topic(self.path(f"topics/{name}"), name)

    def publish(self, *messages):
        self._parquet("topics/input", messages, MESSAGE_SCHEMA)
        return self.topic()

    def log(self, *records):
        self._parquet("log", records, LOG_RECORD_SCHEMA)
        return KeyedLog(self.path("log"), topic_prefix="")

    def published(self, name):
        return read_messages(self.spark, self.topic(name)).withColumn(
            "text", F.col("payload").cast("string")
        )

    def queued(self, route):
        return rows(self.queue.lines(self.spark, route), "line")

    def _parquet(self, folder, records, schema):
        buffer = pa.BufferOutputStream()
        pq.write_table(
            pa.Table.from_pylist(list(records), to_arrow_schema(load_schema(schema))),
            buffer,
        )
        self.file(
            f"{folder}/{next(self._clock)}.parquet", buffer.getvalue().to_pybytes()
        )
