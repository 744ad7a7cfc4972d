"""Quality filtering by perplexity under a language model trained on trusted text."""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from millrace.functions.columns import column, is_true
from millrace.llm import kneser_ney
from millrace.llm.documents import (
    DOC_KEY,
    id_from_key,
    build_doc_key,
    text_or_empty,
    join_decisions,
)
from millrace.llm.scratch import ScratchSpace

# Quantiles come from a histogram of all documents with this many bins per unit of log perplexity.
_BINS_PER_UNIT = 1000


@dataclass(frozen=True)
class PerplexityFilter:
    """Keeps the ``keep_quantile`` fraction of documents with the lowest perplexity per language.

    The model is trained on all ``trusted`` documents (see ``kneser_ney``). The default
    ``min_count`` prevents it from memorizing them. Each threshold is at most 0.1% above the exact
    quantile, and documents with equal perplexity are kept or rejected together.

    The corpus is scored in ``passes`` sequential batches, so only one batch's intermediate data is
    on disk at a time. Neither ``passes`` nor ``block_bytes`` affects the result.

    Null and blank texts are scored as an empty sentence and always rejected. Texts are never
    truncated. A null language is treated as its own language. For languages with no trusted text,
    perplexity and threshold are null and all non-blank documents are kept. Duplicate rows all count
    toward training and the quantiles. See the package docs for the handling of ids, extra columns
    and empty tables.
    """

    order: int = 3
    min_count: int = 2
    keep_quantile: float = 0.9
    passes: int = 4
    block_bytes: int = kneser_ney.BLOCK_BYTES
    id_col: str = "doc_id"
    text_col: str = "text"
    lang_col: str = "lang"

    def report(self, docs: DataFrame, trusted: DataFrame) -> DataFrame:
        """Return each row's ``doc_id``, ``n_words``, ``perplexity``, ``threshold`` and ``kept``."""
        decisions = self._verdicts(docs, trusted)
        return decisions.select(
            id_from_key().alias("doc_id"), "n_words", "perplexity", "threshold", "kept"
        )

    def apply(self, docs: DataFrame, trusted: DataFrame) -> DataFrame:
        """Return the rows that pass the perplexity filter."""
        rejected = (
            self._verdicts(docs, trusted).where(~F.col("kept")).select(*DOC_KEY, "kept")
        )
        joined = join_decisions(docs, rejected.distinct(), self.id_col, self.text_col)
        return joined.where(F.col("kept").isNull()).select("row.*")

    def _verdicts(self, docs: DataFrame, trusted: DataFrame) -> DataFrame:
        texts = self._texts(docs)
        batch_id = F.pmod(F.xxhash64(*DOC_KEY), self.passes)
        with ScratchSpace(docs.sparkSession) as scratch:
            model = kneser_ney.train(
                self._texts(trusted),
                scratch,
                self.order,
                self.min_count,
                self.block_bytes,
            )
            batch_scores = [
                model.score(texts.where(batch_id == i), scratch)
                for i in range(self.passes)
            ]
            scores = reduce(DataFrame.union, batch_scores)
            with_cutoffs = scores.join(
                scratch.write(self._last_kept_bins(scores)), "language", "left"
            )
            is_kept = (F.col("n_words") > 0) & ~is_true(
                _perplexity_bin() > F.col("last_bin")
            )
            threshold = F.exp(F.col("last_bin") / _BINS_PER_UNIT)
            decisions = with_cutoffs.withColumns(
                {"threshold": threshold, "kept": is_kept}
            )
            return scratch.keep(scratch.write(decisions))

    def _last_kept_bins(self, scores: DataFrame) -> DataFrame:
        histogram = (
            scores.dropna(subset="perplexity")
            .groupBy("language", _perplexity_bin().alias("bin"))
            .count()
        )
        language_window = Window.partitionBy("language")
        cdf = F.sum("count").over(language_window.orderBy("bin")) / F.sum("count").over(
            language_window
        )
        upper_bins = histogram.withColumn("share", cdf).where(
            F.col("share") >= self.keep_quantile
        )
        return upper_bins.groupBy("language").agg(F.min("bin").alias("last_bin"))

    def _texts(self, docs: DataFrame) -> DataFrame:
        return docs.select(
            *build_doc_key(self.id_col, self.text_col),
            F.hash(column(self.lang_col)).alias("language"),
            text_or_empty(self.text_col).alias("text"),
        )


def _perplexity_bin() -> Column:
    return F.ceil(F.log("perplexity") * _BINS_PER_UNIT)
