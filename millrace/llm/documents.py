"""Helpers for building document keys and joining operator decisions back to the input rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.functions.columns import column
from millrace.llm.scratch import ScratchSpace

# Composite document key: the id, plus a text hash that distinguishes rows with the same id. A null
# id is stored as _MAX_ID and flagged by a non-negative hash.
DOC_KEY = ["doc", "variant"]

_MAX_ID = 2**63 - 1


def text_or_empty(text_col: str) -> Column:
    return F.coalesce(column(text_col), F.lit(""))


def split_on_whitespace(text: Column) -> Column:
    """Split on ASCII whitespace and drop empty strings. Faster than extracting regex matches."""
    return F.array_remove(F.split(F.regexp_replace(text, r"[\x09-\x0D]", " "), " "), "")


def build_doc_key(id_col: str, text_col: str) -> list[Column]:
    doc_id = column(id_col).cast("long")
    text_hash = F.shiftrightunsigned(F.xxhash64(text_or_empty(text_col)), 1)
    return [
        F.coalesce(doc_id, F.lit(_MAX_ID)).alias("doc"),
        F.when(doc_id.isNull(), text_hash)
        .otherwise(F.bitwise_not(text_hash))
        .alias("variant"),
    ]


def id_from_key(struct_col: str | None = None) -> Column:
    """Recover the original id from the document key, optionally nested in ``struct_col``."""
    doc, variant = (
        F.col(f"{struct_col}.{name}" if struct_col else name) for name in DOC_KEY
    )
    return F.when(variant < 0, doc)


def keyed(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Select the document key and ``text`` of each row as non-null columns."""
    return docs.select(
        *build_doc_key(id_col, text_col), text_or_empty(text_col).alias("text")
    )


def deduplicate_with_counts(texts: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Deduplicate ``keyed`` rows by document key, adding the row count as ``copies``.

    Keys are counted first so that only the texts of duplicate rows are aggregated.
    """
    duplicates = (
        texts.groupBy(DOC_KEY).agg(F.count("*").alias("copies")).where("copies > 1")
    )
    duplicates = scratch.write(duplicates)
    with_counts = texts.withColumn("copies", F.lit(1).cast("long"))
    if duplicates.isEmpty():
        return with_counts
    deduped = texts.join(duplicates, DOC_KEY).dropDuplicates(DOC_KEY)
    return with_counts.join(duplicates, DOC_KEY, "left_anti").unionByName(
        scratch.write(deduped)
    )


def join_decisions(
    docs: DataFrame, decisions: DataFrame, id_col: str, text_col: str
) -> DataFrame:
    """Left join ``docs`` to ``decisions`` on the document key.

    Input columns are nested in the ``row`` struct to avoid name collisions. ``decisions`` must have
    at most one row per key; its columns are null for unmatched rows.
    """
    keyed_docs = docs.select(
        F.struct("*").alias("row"), *build_doc_key(id_col, text_col)
    )
    return keyed_docs.join(decisions.hint("shuffle_hash"), DOC_KEY, "left")
