"""Plans that relay and publish messages between topics, keyed logs and files."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace import storage
from millrace.functions import json_text
from millrace.jobs import generation, messaging
from millrace.operators.frames import evaluate_once, union_inputs
from millrace.operators.messages import attribute_pairs, wrap_message
from millrace.plans.ingest import drop_heartbeats
from millrace.plans.workspace import Workspace
from millrace.session import run_concurrently
from millrace.sources.messages import (
    KeyedLog,
    read_messages_repartitioned,
    read_keyed_log,
)

# Filter per relay: (attribute name, regex that must fully match the attribute value).
RELAYS = {
    "all": (None, None),
    "no_region": ("region", None),
    "europe": ("region", "eu-(west|north)"),
}

GAME_EVENT_TEMPLATE = """{
  "event_id": "{{uuid()}}",
  "event_time": {{timestamp("2024-03-01", "2024-03-02")}},
  "ipv4": "{{ipv4()}}",
  "quest": "{{random("north", "deep", "home")}}",
  "score": {{integer(100, 10000)}},
  "completed": {{bool()}}
}"""


def relay_messages_by_attribute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run three relays on the purchases topic and return the messages each one forwarded."""
    work = Workspace(spark, data_dir)
    relay = partial(messaging.relay_messages, spark, work.input_topic("purchases"))
    run_concurrently(
        spark,
        [
            partial(relay, work.topic(name), work.run(name), *rule)
            for name, rule in RELAYS.items()
        ],
    )
    return union_inputs(*[work.published(work.topic(name)) for name in RELAYS]).select(
        F.col("topic").alias("relay"),
        "message_id",
        F.hex("payload").alias("payload_hex"),
        attribute_pairs(F.col("attributes")).alias("attribute_pairs"),
    )


def keyed_log_to_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish meter readings to a topic, dropping heartbeats and dead-lettering failures."""
    work = Workspace(spark, data_dir)
    main_topic = work.topic("main")
    dead_letter_topic = work.topic("dead")
    messaging.keyed_log_to_messages(
        spark,
        work.input_log(),
        main_topic,
        dead_letter_topic,
        work.run(),
        drop_heartbeats,
    )
    published_df = union_inputs(
        work.published(main_topic), work.published(dead_letter_topic)
    )
    return published_df.select(
        F.col("topic").alias("destination"), F.col("payload").cast("string")
    )


def messages_to_keyed_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish purchases and logs to keyed log topics with eight partitions and read them back."""
    work = Workspace(spark, data_dir)
    keyed_log = KeyedLog(storage.make_folder(work.path("log")), ["purchases", "logs"])
    topics = [work.input_topic(name) for name in keyed_log.topics]
    messaging.messages_to_keyed_log(spark, topics, keyed_log.location, 8, work.run())
    return read_keyed_log(spark, keyed_log).drop("append_time")


def text_files_to_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish every line of the stored log files."""
    work = Workspace(spark, data_dir)
    topic = work.topic("lines")
    messaging.text_files_to_messages(
        spark, f"{work.stored_files('plain')}/**/*.log", topic
    )
    return work.published(topic).select("message_id", F.col("payload").cast("string"))


def text_file_stream_to_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the access log files and publish each line once."""
    work = Workspace(spark, data_dir)
    topic = work.topic("lines")
    messaging.text_file_stream_to_messages(
        spark, work.text_files("access"), topic, work.run()
    )
    return work.published(topic).select("message_id", F.col("payload").cast("string"))


def wrap_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Wrap each log message in a JSON envelope and summarize the envelope's contents."""
    work = Workspace(spark, data_dir)
    envelopes = wrap_message(
        read_messages_repartitioned(spark, work.input_topic("logs"))
    )
    data = F.col("members")["data"]
    attributes = F.col("members")["attributes"]
    return evaluate_once(envelopes, members=json_text.members(F.col("text"))).select(
        "message_id",
        data.startswith("{").alias("data_is_object"),
        json_text.string(data).alias("data_text"),
        json_text.member_names(data).alias("data_names"),
        json_text.member_names(attributes).alias("attribute_names"),
        F.col("text").alias("envelope"),
    )


def generate_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Populate a table with synthetic game events, matching the input message count."""
    work = Workspace(spark, data_dir)
    table = work.table("game_events")
    template_file = storage.write_bytes(
        work.path("game_event.template"), GAME_EVENT_TEMPLATE.encode()
    )
    generation.generate(
        spark, template_file, work.input("messages").count(), table, seed=100
    )
    return table.read(spark).withColumn("score", F.col("score").cast("int"))


# DuckDB reference queries that the tests use to verify the plan results.

RELAY_MESSAGES_BY_ATTRIBUTE_SQL = """
SELECT
    unnest(['all']
        || if(attributes['region'] IS NULL, ['no_region'], [])
        || if(attributes['region'] IN ('eu-west', 'eu-north'), ['europe'], [])) AS relay,
    message_id, hex(payload) AS payload_hex,
    coalesce(list_sort([concat(e.key, '=', e.value) FOR e IN map_entries(attributes)]), [])
        AS attribute_pairs
FROM messages WHERE topic = 'purchases'
"""
