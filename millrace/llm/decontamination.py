"""Detect benchmark contamination in documents with a prefix-filtered set containment join.

The filters follow Xiao, Wang, Lin and Yu, "Efficient Similarity Joins for Near Duplicate
Detection" (2008).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from millrace.functions.columns import ascii_lower
from millrace.llm.arrays import extend, sizes_to_offsets, concat_ranges, hash_words
from millrace.llm.documents import (
    DOC_KEY,
    id_from_key,
    keyed,
    text_or_empty,
    join_decisions,
)
from millrace.llm.scratch import ScratchSpace
from millrace.operators.frames import evaluate_once

_WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_SEPARATORS = bytes(byte for byte in range(128) if not chr(byte).isalnum())

# Number of leading hash bits that index the prefilter bitset, regardless of benchmark size.
_PREFILTER_BITS = 27


@dataclass(frozen=True)
class Decontamination:
    """Finds document spans that match a window of a benchmark item.

    Text is split into words on ASCII punctuation, space and control characters, with A to Z
    lowercased. A window is ``window_words`` consecutive words of an item, or the whole item if it
    is shorter. It is represented as the set of its ``shingle_words``-word shingles, each with its
    offset. A document span of the same length matches if it contains at least ``min_containment``
    of that set; 1.0 requires identical words.

    A matching span must contain a shingle from the window's prefix (its least frequent shingles in
    the corpus), so only those are joined. Length and positional filters prune most candidates, and
    the rest are verified against the actual words.

    Documents and items that are null or have no words never match, and an empty benchmark flags
    nothing. Texts are never truncated. Items with the same id count as one, and a null item id is
    treated as "". See the package documentation for the handling of duplicate rows, ids, other
    columns and empty tables.
    """

    window_words: int = 10
    shingle_words: int = 3
    min_containment: float = 1.0
    id_col: str = "doc_id"
    text_col: str = "text"

    def __post_init__(self) -> None:
        if (
            not 0 < self.min_containment <= 1
            or not 0 < self.shingle_words <= self.window_words
        ):
            raise ValueError(
                "need 0 < min_containment <= 1 and 0 < shingle_words <= window_words"
            )

    def report(self, docs: DataFrame, benchmark: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``n_words``, ``hit_words`` (0-based positions) and ``items`` per row.

        ``benchmark`` has the columns ``item_id`` and ``text``. Item ids are returned as sorted
        strings.
        """
        with ScratchSpace(docs.sparkSession) as scratch:
            scanned, hits = self._search(docs, benchmark, scratch)
            report = scanned.join(hits, DOC_KEY, "left").select(
                id_from_key().alias("doc_id"),
                F.col("n_words").cast("long"),
                F.coalesce("hit_words", F.array()).alias("hit_words"),
                F.coalesce("items", F.array()).alias("items"),
            )
            return scratch.keep(scratch.write(report))

    def apply(self, docs: DataFrame, benchmark: DataFrame) -> DataFrame:
        """Return the rows that do not match any benchmark window."""
        with ScratchSpace(docs.sparkSession) as scratch:
            hits = scratch.keep(
                scratch.write(self._search(docs, benchmark, scratch)[1])
            )
        joined = join_decisions(docs, hits, self.id_col, self.text_col)
        return joined.where(F.col("items").isNull()).select("row.*")

    def _search(
        self, docs: DataFrame, benchmark: DataFrame, scratch: ScratchSpace
    ) -> tuple[DataFrame, DataFrame]:
        """Return the scanned rows with their word counts, and the hits per matching document."""
        texts = keyed(docs, self.id_col, self.text_col)
        item_windows = scratch.write(self._item_windows(benchmark))
        windows = scratch.write(
            self._shingled(item_windows.select("window").distinct())
        )
        window_shingles = windows.select(
            "*", F.posexplode("shingles").alias("offset", "shingle")
        )

        widths = sorted(
            row.width for row in windows.select("width").distinct().collect()
        )
        prefilter = docs.sparkSession.sparkContext.broadcast(
            _build_prefilter(window_shingles)
        )
        schema = "doc long, variant long, n_words int, found array<struct<{}>>"
        scan = partial(_scan, prefilter, widths, self.window_words - self.shingle_words)
        fields = "shingle long, position int, before int, after int"
        scanned = scratch.write(texts.mapInArrow(scan, schema.format(fields)))
        prefilter.unpersist()

        doc_shingles = scanned.select(*DOC_KEY, "n_words", F.inline("found"))
        matches = scratch.write(
            _verify_candidates(
                _find_candidates(
                    doc_shingles, _select_prefix_shingles(window_shingles, doc_shingles)
                ),
                texts,
            )
        )
        return scanned, _aggregate_matches(matches, item_windows)

    def _item_windows(self, benchmark: DataFrame) -> DataFrame:
        item_id = F.coalesce(F.col("item_id").cast("string"), F.lit(""))
        items = benchmark.select(
            item_id.alias("item"), text_or_empty("text").alias("text")
        )
        items = evaluate_once(items, words=_extract_words(F.col("text"))).where(
            F.size("words") > 0
        )
        last_start = F.greatest(F.size("words") - self.window_words + 1, F.lit(1))
        starts = items.withColumn("start", F.explode(F.sequence(F.lit(1), last_start)))
        window = F.array_join(F.slice("words", F.col("start"), self.window_words), " ")
        return starts.select("item", window.alias("window")).distinct()

    def _shingled(self, windows: DataFrame) -> DataFrame:
        """Add ``length``, ``shingles``, shingle ``width`` and minimum overlap (``needed``)."""
        shingle_words = self.shingle_words

        @F.arrow_udf("array<long>")
        def hash_shingles(texts: pa.Array) -> pa.Array:
            word_hashes, counts = hash_words(texts, _SEPARATORS)
            widths = np.minimum(counts, shingle_words)
            sizes = counts - widths + 1
            by_width = np.stack(_hash_shingles_by_width(word_hashes, shingle_words))
            hashes = by_width[
                np.repeat(widths - 1, sizes),
                concat_ranges(sizes_to_offsets(counts)[:-1], sizes),
            ]
            return pa.ListArray.from_arrays(
                sizes_to_offsets(sizes).astype(np.int32), hashes.view(np.int64)
            )

        df = windows.withColumn("length", F.size(F.split("window", " ")))
        df = df.withColumn("width", F.least("length", F.lit(shingle_words)))
        min_overlap = F.expr(
            f"cast(ceil((length - width + 1) * {self.min_containment:f}BD) as int)"
        )
        return df.withColumns(
            {"needed": min_overlap, "shingles": hash_shingles("window")}
        )


def _extract_words(text: Column) -> Column:
    return F.regexp_extract_all(ascii_lower(text), F.lit(_WORD), 0)


def _hash_shingles_by_width(
    word_hashes: np.ndarray, max_width: int
) -> list[np.ndarray]:
    """Hash the shingle starting at each word, for every width from 1 to ``max_width``."""
    shingles = [word_hashes]
    for shift in range(1, max_width):
        shingles.append(extend(shingles[-1], np.roll(word_hashes, -shift)))
    return shingles


def _build_prefilter(window_shingles: DataFrame) -> np.ndarray:
    """Build a fixed-size bitset that matches all benchmark shingles, with few false positives."""
    slots = window_shingles.select(
        F.shiftrightunsigned("shingle", 64 - _PREFILTER_BITS).alias("slot")
    )
    bits = F.expr("bit_or(shiftleft(1L, cast(slot % 64 as int)))").alias("bits")
    cells = slots.groupBy(F.shiftright("slot", 6).alias("cell")).agg(bits).toArrow()
    bitset = np.zeros(1 << _PREFILTER_BITS - 6, np.int64)
    bitset[cells["cell"].to_numpy()] = cells["bits"].to_numpy()
    return bitset.view(np.uint64)


def _scan(
    screen: Broadcast, widths: list[int], reach: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Count the words in each text and list its shingles that pass the prefilter (``screen``).

    Each shingle includes the number of others that pass within ``reach`` words before and after it.
    """
    for batch in batches:
        word_hashes, counts = hash_words(batch["text"], _SEPARATORS)
        offsets = sizes_to_offsets(counts)
        by_width = _hash_shingles_by_width(word_hashes, max(widths, default=1))
        parts = [np.empty((4, 0), np.int64)]
        for width in widths:
            slots = by_width[width - 1] >> 64 - _PREFILTER_BITS
            starts = np.flatnonzero(screen.value[slots >> 6] >> (slots & 63) & 1)
            starts = starts[
                starts + width <= offsets[np.searchsorted(offsets, starts, "right")]
            ]
            n_before = np.arange(len(starts)) - np.searchsorted(starts, starts - reach)
            n_after = (
                np.searchsorted(starts, starts + reach, "right")
                - np.arange(len(starts))
                - 1
            )
            parts.append(
                np.stack(
                    [
                        by_width[width - 1][starts].view(np.int64),
                        starts,
                        n_before,
                        n_after,
                    ]
                )
            )
        merged = np.concatenate(parts, axis=1)
        shingles, starts, n_before, n_after = merged[
            :, np.argsort(merged[1], kind="stable")
        ]
        list_offsets = np.searchsorted(starts, offsets)
        int_fields = np.stack(
            [starts - np.repeat(offsets[:-1], np.diff(list_offsets)), n_before, n_after]
        )
        doc_shingles = pa.StructArray.from_arrays(
            [shingles, *int_fields.astype(np.int32)],
            ["shingle", "position", "before", "after"],
        )
        result = batch.select(DOC_KEY).append_column(
            "n_words", pa.array(counts, pa.int32())
        )
        yield result.append_column(
            "found",
            pa.ListArray.from_arrays(list_offsets.astype(np.int32), doc_shingles),
        )


def _select_prefix_shingles(
    window_shingles: DataFrame, doc_shingles: DataFrame
) -> DataFrame:
    """Select each window's k + 1 rarest shingles, where a matching span may miss at most k."""
    ranked = window_shingles.drop("shingles").join(
        doc_shingles.groupBy("shingle").count(), "shingle", "left"
    )
    by_frequency = Window.partitionBy("window").orderBy("count", "shingle", "offset")
    ranked = ranked.withColumn("rank", F.row_number().over(by_frequency))
    return ranked.where("rank <= (length - width + 1) - needed + 1")


def _find_candidates(doc_shingles: DataFrame, prefixes: DataFrame) -> DataFrame:
    """Collect each document's candidate spans into ``stretches``.

    A candidate aligns with a prefix shingle and passes the length and positional filters.
    """
    aligned = doc_shingles.join(prefixes, "shingle").withColumn(
        "start", F.expr("position - offset")
    )
    in_bounds = F.expr("start >= 0 and start + length <= n_words")
    max_overlap = F.expr(
        "least(before, offset) + 1 + least(after, length - width - offset)"
    )
    candidates = aligned.where(in_bounds & (max_overlap >= F.col("needed")))
    span = F.struct("start", "window", "length", "width", "needed")
    return candidates.groupBy(DOC_KEY).agg(F.collect_set(span).alias("stretches"))


def _verify_candidates(candidates: DataFrame, texts: DataFrame) -> DataFrame:
    candidate_docs = texts.join(candidates.hint("shuffle_hash"), DOC_KEY)
    candidate_docs = evaluate_once(candidate_docs, words=_extract_words(F.col("text")))
    spans = candidate_docs.select(*DOC_KEY, "words", F.inline("stretches"))
    pairs = evaluate_once(
        spans,
        own=F.expr("slice(words, start + 1, length)"),
        wanted=F.split("window", " "),
    )
    matching_positions = F.filter(
        F.expr("sequence(1, length - width + 1)"),
        lambda pos: F.slice("own", pos, F.col("width"))
        == F.slice("wanted", pos, F.col("width")),
    )
    overlaps = evaluate_once(pairs.drop("words"), overlap=F.size(matching_positions))
    return overlaps.where("overlap >= needed").select(
        *DOC_KEY, "start", "length", "window"
    )


def _aggregate_matches(matches: DataFrame, item_windows: DataFrame) -> DataFrame:
    positions = matches.select(
        *DOC_KEY, F.expr("explode(sequence(start, start + length - 1)) as at")
    )
    hit_words = positions.groupBy(DOC_KEY).agg(
        F.sort_array(F.collect_set("at")).alias("hit_words")
    )
    items = (
        matches.select(*DOC_KEY, "window").join(item_windows, "window").groupBy(DOC_KEY)
    )
    return hit_words.join(
        items.agg(F.sort_array(F.collect_set("item")).alias("items")), DOC_KEY
    )
