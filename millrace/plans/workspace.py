"""Sources and sinks for a single plan run."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace import storage
from millrace.database import Database
from millrace.functions.columns import any_of
from millrace.operators.frames import local_frame, union_inputs
from millrace.schemas import Schema
from millrace.session import configure, create_work_folder
from millrace.sinks.files import FORMATS, write_line_files, write_named_files
from millrace.sinks.loads import error_table
from millrace.sources.change_files import ChangeFileSource
from millrace.sources.inputs import scan_matching
from millrace.sources.messages import KeyedLog, Notifications, Topic, read_messages
from millrace.sources.patterns import FilePattern, parent_folder
from millrace.streaming.dead_letter_queue import DeadLetterQueue
from millrace.streaming.runs import StreamRun
from millrace.tables import Dataset, Table

METER_TOPICS = ("meters_north", "meters_south")


class Workspace:
    """Reads tables from ``data_dir`` and writes all output to a new folder on shared storage.

    Some input tables store file contents, with one row per file or per line. These are extracted
    unchanged for jobs that read files.
    """

    def __init__(self, spark: SparkSession, data_dir: str) -> None:
        self.spark = configure(spark)
        self._data_dir = str(data_dir)
        self._folder = create_work_folder(spark)

    def input_path(self, name: str) -> str:
        return storage.join(self._data_dir, f"{name}.parquet")

    def input(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.input_path(name))

    def input_stream(self, name: str, run: StreamRun) -> DataFrame:
        reader = (
            run.reader(self.spark).format("parquet").schema(self.input(name).schema)
        )
        return FilePattern.parse(self.input_path(name)).scan(reader)

    def input_topic(self, name: str | None = None) -> Topic:
        return Topic(self.input_path("messages"), name)

    def input_notifications(self) -> Notifications:
        return Notifications(self.input_topic("file_events"), "landing")

    def input_log(self, topic_prefix: str | None = None) -> KeyedLog:
        """Return the keyed log for topics matching ``topic_prefix`` (default: the meter topics)."""
        topics = METER_TOPICS if topic_prefix is None else ()
        return KeyedLog(self.input_path("log_records"), topics, topic_prefix)

    def text_files(self, *folders: str) -> str:
        """Extract the given folders from ``file_lines`` and return their root folder."""
        write_line_files(
            self.input("file_lines").where(_below(folders)), self.path("landing")
        )
        return self._with_folders(self.path("landing"), folders)

    def stored_files(self, *folders: str) -> str:
        """Extract the given folders from ``stored_files`` and return their root folder."""
        files_df = self.input("stored_files").where(_below(folders))
        write_named_files(
            files_df.select("file_path", "content", F.lit(0).alias("part")),
            self.path("store"),
        )
        return self._with_folders(self.path("store"), folders)

    def change_files(self, name: str = "change_lines", **options) -> ChangeFileSource:
        """Extract CDC files from a table of lines.

        Modification times cannot be set on remote storage, so there they are stored in a table.
        """
        lines_df = self.input(name)
        folder = self.path("landing")
        if not storage.is_local(folder):
            times_df = lines_df.groupBy("file_path").agg(
                F.max("file_time").alias("file_time")
            )
            lines_df, options["file_times"] = lines_df.drop("file_time"), Table(
                self.path("file_times")
            )
            options["file_times"].replace(times_df)
        write_line_files(lines_df, folder)
        return ChangeFileSource(folder, **options)

    def path(self, name: str) -> str:
        return storage.join(self._folder, name)

    def run(self, name: str = "stream") -> StreamRun:
        return StreamRun(self.path(f"checkpoints/{name}"), once=True)

    def dataset(self, name: str = "tables") -> Dataset:
        return Dataset(self.path(name))

    def table(self, name: str, rows: DataFrame | None = None) -> Table:
        """Return a target table, creating it only if initial ``rows`` are provided."""
        table = self.dataset().table(name)
        if rows is not None:
            table.replace(rows)
        return table

    def topic(self, name: str) -> Topic:
        return Topic(storage.make_folder(self.path(f"topics/{name}")), name)

    def queue(self) -> DeadLetterQueue:
        return DeadLetterQueue(self.path("dead_letters"))

    def errors(self, table: Table) -> DataFrame:
        return error_table(table).read(self.spark)

    def published(self, topic: Topic) -> DataFrame:
        return read_messages(self.spark, topic)

    def all_tables(
        self,
        dataset: Dataset,
        schema: str,
        transform: Callable[[str, DataFrame], DataFrame],
    ) -> DataFrame:
        """Union ``transform(name, df)`` over all tables, using the column names in ``schema``."""
        empty_df = local_frame(self.spark, [], schema)
        dfs = [
            transform(name, dataset.table(name).read(self.spark))
            for name in dataset.table_names()
        ]
        return union_inputs(empty_df, *[df.toDF(*empty_df.columns) for df in dfs])

    def written_files(
        self, location: str, file_format: str, schema: Schema
    ) -> DataFrame:
        """Read ``location`` recursively, adding ``file_path`` and ``folder`` columns."""
        reader = (
            self.spark.read.format(FORMATS[file_format])
            .schema(schema)
            .option("lineSep", "\n")
        )
        df = scan_matching(
            self.spark, reader, FilePattern(storage.make_folder(location), "**")
        )
        return df.select(
            "record.*", "file_path", parent_folder("file_path").alias("folder")
        )

    def database(self, **tables: str) -> Database:
        """Create an embedded database from table names and their SQL column definitions.

        It runs in the driver JVM, so executors can access it only in local mode.
        """
        self.spark._jvm.System.setProperty(
            "derby.stream.error.method", "java.io.Writer.nullWriter"
        )
        database = Database(f"jdbc:derby:memory:{storage.unique_name()};create=true")
        statements = [
            f"CREATE TABLE {database.quote(name)} ({ddl})"
            for name, ddl in tables.items()
        ]
        database.execute(self.spark, statements)
        return database

    @staticmethod
    def _with_folders(root: str, folders: tuple[str, ...]) -> str:
        for folder in folders:
            storage.make_folder(storage.join(root, folder))
        return root


def _below(folders: tuple[str, ...]) -> Column:
    return any_of(F.col("file_path").startswith(f"{folder}/") for folder in folders)
