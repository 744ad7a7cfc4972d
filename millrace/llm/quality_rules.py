"""Filter out documents whose text statistics are outliers for their language and source.

No Python runs on the executors.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.functions.columns import bind, column
from millrace.llm.documents import (
    DOC_KEY,
    id_from_key,
    build_doc_key,
    split_on_whitespace,
    text_or_empty,
    join_decisions,
)
from millrace.llm.robust import MinimumCovariance, chi_square_quantile
from millrace.llm.scratch import ScratchSpace
from millrace.operators.frames import evaluate_once

_WINDOW_WORDS = 5

# Maps each feature, transformed to be roughly symmetric, to its standard deviation floor.
# Smaller differences carry no quality signal, however uniform a source is.
_FEATURES = {
    "ln(word_chars / n_words)": 0.05,
    "sqrt(n_symbols / word_chars)": 0.03,
    "sqrt(n_capitals / word_chars)": 0.04,
    "sqrt(n_dup_lines / n_lines)": 0.15,
    "sqrt(n_repeat_words / n_words)": 0.10,
    "sqrt(n_stutters / n_words)": 0.05,
}


@dataclass(frozen=True)
class QualityRules:
    """Filters documents with two base rules followed by multivariate outlier detection.

    A document fails the base rules if it has fewer than ``min_words`` words, or if more than
    ``max_repeat_percent`` of its words are in 5-grams repeated within the document. Null and blank
    texts therefore fail. Texts are never truncated.

    A minimum covariance determinant estimate is fitted to the remaining documents per language and
    source. A document is rejected if its squared Mahalanobis distance exceeds the chi-square
    quantile at ``level``. Sources with fewer than ``min_cohort`` remaining documents are pooled by
    language; if the pool is also too small, only the base rules apply. A null language or source is
    treated as a value of its own. Documents at the same distance are kept or rejected together.
    Duplicate rows all count toward the estimates. See the package docs for the handling of ids,
    extra columns and empty tables.
    """

    min_words: int = 10
    max_repeat_percent: int = 20
    level: float = 0.99999
    support: float = 0.6
    min_cohort: int = 50
    id_col: str = "doc_id"
    text_col: str = "text"
    lang_col: str = "lang"
    source_col: str = "source"

    def report(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, counts, ``base_failed``, squared ``distance`` and ``kept`` per row."""
        decisions = self._verdicts(docs)
        return decisions.select(
            id_from_key().alias("doc_id"), *decisions.drop(*DOC_KEY).columns
        )

    def apply(self, docs: DataFrame) -> DataFrame:
        """Return the rows that pass the quality rules."""
        rejected = (
            self._verdicts(docs)
            .where(~F.col("kept"))
            .select(*DOC_KEY, "kept")
            .distinct()
        )
        joined = join_decisions(docs, rejected, self.id_col, self.text_col)
        return joined.where(F.col("kept").isNull()).select("row.*")

    def _verdicts(self, docs: DataFrame) -> DataFrame:
        lang = column(self.lang_col)
        source = column(self.source_col)
        texts = docs.select(
            *build_doc_key(self.id_col, self.text_col),
            F.xxhash64(lang.isNull(), lang).alias("pool"),
            F.xxhash64(lang.isNull(), lang, source.isNull(), source).alias("origin"),
            text_or_empty(self.text_col).alias("text"),
        )
        is_repetitive = 100 * F.col("n_repeat_words") > self.max_repeat_percent * F.col(
            "n_words"
        )
        stats = _compute_text_stats(texts).withColumn(
            "base_failed", (F.col("n_words") < max(self.min_words, 1)) | is_repetitive
        )
        estimator = MinimumCovariance(list(_FEATURES.values()), self.support)
        threshold = chi_square_quantile(self.level, len(_FEATURES))
        with ScratchSpace(docs.sparkSession) as scratch:
            vectors = scratch.write(self._vectors(scratch.write(stats)))
            scored = estimator.distances(
                vectors, vectors.where(F.col("x").isNotNull()), scratch
            )
            is_kept = ~F.col("base_failed") & (
                F.coalesce("distance", F.lit(0.0)) <= threshold
            )
            decisions = scored.withColumn("kept", is_kept).drop("cohort", "x")
            return scratch.keep(scratch.write(decisions))

    def _vectors(self, stats: DataFrame) -> DataFrame:
        """Add ``cohort`` and the feature vector ``x`` (null if excluded from outlier detection)."""
        sizes = stats.groupBy("pool", "origin").agg(
            F.count_if(~F.col("base_failed")).alias("size")
        )
        cohort = F.when(F.col("size") >= self.min_cohort, F.col("origin")).otherwise(
            F.col("pool")
        )
        origins = sizes.select("origin", "size", cohort.alias("cohort"))
        cohorts = origins.groupBy("cohort").agg(
            (F.sum("size") >= self.min_cohort).alias("fitted")
        )
        vector = F.when(
            F.col("fitted") & ~F.col("base_failed"), F.array(*map(F.expr, _FEATURES))
        )
        joined = stats.join(origins.join(cohorts, "cohort"), "origin")
        return joined.withColumn("x", vector).drop("pool", "origin", "size", "fitted")


def _compute_text_stats(texts: DataFrame) -> DataFrame:
    """Replace the ``text`` column with its statistics.

    Spark evaluates higher-order functions and their arguments without codegen, so each array is
    computed in a separate step and the per-word lambdas are kept minimal.
    """
    text, words, lines, hashes = map(F.col, ["text", "words", "lines", "hashes"])
    tokenized = evaluate_once(
        texts,
        words=split_on_whitespace(text),
        lines=F.filter(F.split(text, "\n"), lambda line: line.rlike(r"\S")),
    )
    hashed = evaluate_once(tokenized, hashes=_hash_windows(words))
    # Skip the sort in the common case where all window hashes are distinct.
    has_duplicates = F.size(F.array_distinct(hashes)) < F.size(hashes)
    by_hash = _sorted_entries(hashes, F.sequence(F.lit(1), F.size(hashes)))
    with_sorted_hashes = evaluate_once(hashed, by_hash=F.when(has_duplicates, by_hash))

    equals_next = F.zip_with(
        words, _drop_first(words), lambda word, next_word: word.eqNullSafe(next_word)
    )
    counts = {
        "n_words": F.size(words),
        "word_chars": F.length(F.concat_ws("", words)),
        "n_symbols": F.regexp_count(text, F.lit("[#*$%&|<>]")),
        "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
        "n_repeat_words": F.coalesce(
            _count_repeated_words(words, _duplicate_key_starts(F.col("by_hash"))),
            F.lit(0),
        ),
        "n_lines": F.size(lines),
        "n_capitals": F.regexp_count(text, F.lit(r"\p{Lu}")),
        "n_stutters": F.size(F.array_remove(equals_next, False)),
    }
    stats = evaluate_once(
        with_sorted_hashes,
        **{name: count.cast("long") for name, count in counts.items()},
    )
    return stats.drop("text", "words", "lines", "hashes", "by_hash")


def _hash_windows(words: Column) -> Column:
    """Hash each 5-gram by combining 1-, 2- and 4-gram hashes."""

    def combine_hashes(
        prefixes: Column, suffixes: Column, prefix_len: int, suffix_len: int
    ) -> Column:
        aligned_suffixes = _drop_first(suffixes, prefix_len)
        return F.zip_with(
            prefixes,
            aligned_suffixes,
            lambda a, b: F.shiftleft(a, suffix_len).bitwiseXOR(b),
        )

    def hash_five_grams(unigrams: Column) -> Column:
        four_grams = bind(
            combine_hashes(unigrams, unigrams, 1, 1),
            lambda bigrams: combine_hashes(bigrams, bigrams, 2, 2),
        )
        return F.slice(
            combine_hashes(four_grams, unigrams, 4, 1),
            1,
            F.greatest(F.size(unigrams) - 4, F.lit(0)),
        )

    return bind(F.transform(words, lambda word: F.xxhash64(word)), hash_five_grams)


def _count_repeated_words(words: Column, candidate_starts: Column) -> Column:
    """Count the words covered by repeated windows, given all candidate start positions."""

    def sort_by_text(starts: Column) -> Column:
        def get_window_text(start: Column) -> Column:
            return F.concat_ws(
                " ", *[words[start + (offset - 1)] for offset in range(_WINDOW_WORDS)]
            )

        return _sorted_entries(F.transform(starts, get_window_text), starts)

    def count_covered_words(starts: Column) -> Column:
        gaps = F.zip_with(
            starts, _drop_first(starts), lambda start, next_start: next_start - start
        )
        window_size = F.lit(_WINDOW_WORDS)
        return F.aggregate(
            gaps, F.lit(0), lambda acc, gap: acc + F.least(gap, window_size)
        )

    return bind(
        F.sort_array(bind(bind(candidate_starts, sort_by_text), _duplicate_key_starts)),
        count_covered_words,
    )


def _sorted_entries(keys: Column, starts: Column) -> Column:
    return F.sort_array(F.arrays_zip(keys.alias("key"), starts.alias("start")))


def _duplicate_key_starts(entries: Column) -> Column:
    """Return the start positions of entries with duplicate keys. ``entries`` must be sorted."""

    def get_matching_starts(entry: Column, next_entry: Column) -> Column:
        return F.when(
            entry["key"] == next_entry["key"],
            F.array(entry["start"], next_entry["start"]),
        )

    pairs = F.zip_with(entries, _drop_first(entries), get_matching_starts)
    return F.array_distinct(F.flatten(F.array_compact(pairs)))


def _drop_first(items: Column, count: int = 1) -> Column:
    return F.slice(items, 1 + count, F.size(items))
