"""Reference models for the document and entity plans."""

import re
from collections import Counter
from contextlib import suppress

from millrace.plans import documents
from tests.models.messages import with_attributes
from tests.models.support import (
    Fraction,
    Misfit,
    dump_json,
    model_of,
    only,
    parse_object,
    part,
    strict,
    require_string_list,
    winners,
)

KEY_COLUMNS = "namespace_id kind entity_name"


def parse_entity_bodies(data, kind=None, namespace=None):
    for row in data.entities:
        body = parse_object(row.body)
        if (
            body is not None
            and kind in (None, row.kind)
            and namespace in (None, row.namespace_id)
        ):
            yield row, body


def format_entity_line(row, body):
    return dump_json(
        {
            "key": {
                "namespace": row.namespace_id,
                "kind": row.kind,
                "name": row.entity_name,
            },
            "properties": body,
        }
    )


def parse_entity(line):
    """Parse a JSON line into (key, properties), or return None if it is not a valid entity."""
    entity = parse_object(line) or {}
    namespace, kind, name = map(part(entity, "key").get, ["namespace", "kind", "name"])
    if (
        only(kind, str)
        and only(name, str)
        and isinstance(namespace, str | None)
        and type(entity.get("properties")) is dict
    ):
        return (namespace or "", kind, name), entity["properties"]
    return None


@model_of(documents, json=["doc"])
def messages_to_documents(data):
    for message in data.topic("purchases"):
        if (document := with_attributes(message)) is None:
            yield message.message_id, False, None, None, None
        else:
            yield (
                message.message_id,
                True,
                sorted(document),
                only(document.get("currency"), str),
                dump_json(document),
            )


@model_of(documents, json=["body"])
def text_files_to_entities(data):
    store = {row.pick(KEY_COLUMNS): ("kept", row.body) for row in data.entities}
    valid_entities = list(
        filter(None, (parse_entity(row.line) for row in data.lines("entities/")))
    )
    key_counts = Counter(key for key, _ in valid_entities)
    for key, properties in valid_entities:
        if key_counts[key] == 1:
            store[key] = "replaced" if key in store else "inserted", dump_json(
                properties
            )
    for key, (origin, body) in store.items():
        yield *key, origin, (
            None if parse_object(body) is None else sorted(parse_object(body))
        ), body


@model_of(documents, json=["body"])
def message_stream_to_entities(data):
    valid_messages = [
        message
        for message in data.topic("entity_writes")
        if parse_entity(message.payload)
    ]
    for message in winners(
        valid_messages,
        lambda row: parse_entity(row.payload)[0],
        lambda row: row.pick("publish_time message_id"),
    ).values():
        key, properties = parse_entity(message.payload)
        yield *key, message.message_id, sorted(properties), dump_json(properties)


@model_of(documents)
def table_to_entities(data):
    email_counts = Counter(row.email for row in data.accounts)
    for row in data.accounts:
        if row.email is None or len(row.email.encode()) > 1500:
            yield row.account_id, "bad_key", *[None] * 5
        elif email_counts[row.email] > 1:
            yield row.account_id, "duplicate_key", *[None] * 5
        else:
            updated_at = row.updated_at.replace(
                microsecond=row.updated_at.microsecond // 1000 * 1000
            )
            opened_on = row.opened_on and row.opened_on.isoformat()
            has_long_notes = len((row.notes or "").encode()) > 1500
            yield row.account_id, "stored", row.email, opened_on, updated_at, row.notes, has_long_notes


@model_of(documents)
def entities_to_table(data):
    for row, body in parse_entity_bodies(data, "profile", ""):
        values = [
            only(body.get(name), field_type)
            for name, field_type in (("handle", str), ("age", int), ("public", bool))
        ]
        yield row.entity_name, *values, only(part(body, "home").get("city"), str)


@model_of(documents, json=["payload"])
def entities_to_messages(data):
    for row, body in parse_entity_bodies(data, "profile", "north"):
        if body.get("public") is True:
            yield (
                row.entity_name,
                only(body.get("handle"), str),
                sorted(body),
                format_entity_line(row, body),
            )


@model_of(documents, json=["line"])
def entities_to_text(data):
    return [
        (row.kind, row.entity_name, sorted(body), format_entity_line(row, body))
        for row, body in parse_entity_bodies(data, namespace="")
    ]


@model_of(documents)
def entities_bulk_delete(data):
    deleted_keys = {
        row.pick(KEY_COLUMNS)
        for row, body in parse_entity_bodies(data, "session", "")
        if only(body.get("expires"), int) is not None
        and body["expires"] < 1709251200
        and body.get("keep") is not True
    }
    return [
        row.pick(f"{KEY_COLUMNS} body")
        for row in data.entities
        if row.pick(KEY_COLUMNS) not in deleted_keys
    ]


def signature(value):
    if isinstance(value, dict):
        return (
            "{"
            + ",".join(
                f"{dump_json(name)}:{signature(value[name])}" for name in sorted(value)
            )
            + "}"
        )
    if isinstance(value, list):
        return "[" + ",".join(sorted(set(map(signature, value)))) + "]"
    type_names = {
        type(None): "NULL",
        bool: "BOOLEAN",
        str: "STRING",
        int: "INTEGER",
        Fraction: "DOUBLE",
    }
    return f'"{type_names[type(value)]}_VALUE"'


@model_of(documents)
def entity_schema_census(data):
    schema_counts = Counter(
        (row.kind, signature(body)) for row, body in parse_entity_bodies(data)
    )
    return [(*schema_key, count) for schema_key, count in schema_counts.items()]


@model_of(documents)
def documents_to_table(data):
    for row, movie in parse_entity_bodies(data, "movie"):
        with suppress(Misfit):
            rating = strict(movie.get("rating"), dict) or {}
            fields = (
                strict(movie.get("title"), str),
                strict(movie.get("year"), int),
                require_string_list(movie.get("cast")),
            )
            yield (
                row.namespace_id,
                row.entity_name,
                *fields,
                strict(rating.get("stars"), float),
                strict(rating.get("votes"), int),
            )


@model_of(documents)
def movie_documents_to_table(data):
    for row, movie in parse_entity_bodies(data, "movie"):
        year = movie.get("year")
        if type(year) is str and re.match(r"[0-9+-][0-9]{3}", year):
            year = int(year[:4])
        elif year is not None and not (type(year) is int and -(2**31) <= year < 2**31):
            year = 1900
        lead_actor = (only(movie.get("cast"), list) or [None])[0]
        yield (
            row.namespace_id,
            row.entity_name,
            only(movie.get("title"), str),
            only(lead_actor, str),
            year,
            only(movie.get("plot"), str),
        )
