"""Filter pages by URL, using explicit host and path rules first, then weighted term matching."""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from typing import Literal, NamedTuple
from urllib.parse import unquote

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.functions.columns import ascii_lower, column
from millrace.llm.documents import text_or_empty
from millrace.llm.scratch import configure
from millrace.operators.frames import evaluate_once

# A single match on one of these terms flags an adult, gambling or pharma spam site.
STRICT_TERMS = (
    "camgirl",
    "camgirls",
    "cialis",
    "hentai",
    "onlinecasino",
    "porn",
    "porno",
    "viagra",
    "xxx",
)

# Terms that also have legitimate uses, mapped to their weight in the spam score.
SOFT_TERMS = {
    "adult": 1.0,
    "bet": 1.0,
    "betting": 1.0,
    "bonus": 0.5,
    "casino": 1.5,
    "cheap": 1.0,
    "crack": 1.0,
    "dating": 1.0,
    "escort": 1.5,
    "farm": 0.5,
    "free": 0.5,
    "jackpot": 1.0,
    "keygen": 1.5,
    "loan": 1.0,
    "loans": 1.0,
    "nude": 1.5,
    "payday": 1.0,
    "pharmacy": 1.0,
    "pills": 1.0,
    "poker": 1.0,
    "replica": 1.0,
    "sex": 1.5,
    "slots": 1.0,
    "spam": 1.5,
    "torrent": 1.0,
    "warez": 1.5,
    "win": 0.5,
}

_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"


class Rule(NamedTuple):
    """An allow or block rule for paths starting with ``path`` on a host and its subdomains."""

    verdict: Literal["allow", "block"]
    host: str
    path: str = "/"


@dataclass(frozen=True)
class UrlFilter:
    """Allows or blocks each URL.

    The longest matching rule applies; ties prefer the longer host, then block over allow. If no
    rule matches, a URL is blocked by any strict term, or by two or more distinct soft terms whose
    weights sum to at least ``soft_limit``. Terms are matched case-insensitively in one Aho-Corasick
    pass over the whole percent-decoded URL, and count only when not adjacent to a letter.

    Rows are evaluated independently with no shuffle, so duplicates are preserved and empty input
    gives empty output. A URL that is null or lacks ``://`` has an empty host and path, matches no
    rule and is classified by its terms.
    """

    rules: Sequence[Rule] = ()
    strict_terms: Sequence[str] = STRICT_TERMS
    soft_terms: Mapping[str, float] = field(default_factory=SOFT_TERMS.copy)
    soft_limit: float = 2.0
    url_col: str = "url"

    def __post_init__(self) -> None:
        if any(
            rule.verdict not in ("allow", "block") or not rule.host
            for rule in self.rules
        ):
            raise ValueError("a rule needs a host, and the verdict 'allow' or 'block'")

    def report(self, pages: DataFrame, id_col: str = "page_id") -> DataFrame:
        """Return ``page_id``, ``host``, ``path``, ``rule``, ``verdict`` and term hits per row."""
        return self._judged(pages, column(id_col)).withColumnRenamed(
            "carried", "page_id"
        )

    def apply(self, pages: DataFrame) -> DataFrame:
        """Return the allowed rows with all columns unchanged."""
        classified = self._judged(pages, F.struct("*"))
        return classified.where(F.col("verdict") == "allow").select("carried.*")

    def _judged(self, pages: DataFrame, passthrough: Column) -> DataFrame:
        configure(pages.sparkSession)
        urls = pages.select(
            passthrough.alias("carried"), text_or_empty(self.url_col).alias("url")
        )
        urls = evaluate_once(
            urls,
            host=ascii_lower(F.regexp_extract("url", _HOST_AND_PATH, 1)),
            path=F.regexp_extract("url", _HOST_AND_PATH, 2),
        )
        urls = evaluate_once(urls, fit=self._best_rule()).withColumn(
            "found", self._terms()
        )
        is_spam = (F.size("found.soft_terms") > 1) & (
            F.col("found.soft_score") >= self.soft_limit
        )
        fallback = F.when(
            (F.size("found.strict_terms") > 0) | is_spam, "block"
        ).otherwise("allow")
        rule = F.concat("fit.host", "fit.path").alias("rule")
        verdict = F.coalesce("fit.verdict", fallback).alias("verdict")
        return urls.select("carried", "host", "path", rule, verdict, "found.*")

    def _best_rule(self) -> Column:
        ranked = sorted(
            (rule._replace(host=rule.host.lower()) for rule in self.rules),
            key=lambda rule: (len(rule.host + rule.path), len(rule.host), rule.verdict),
            reverse=True,
        )
        rules = F.from_json(
            F.lit(json.dumps([rule._asdict() for rule in ranked])),
            "array<struct<verdict string, host string, path string>>",
        )

        def matches_url(rule: Column) -> Column:
            domain = F.concat(F.lit("."), rule["host"])
            host_matches = F.concat(F.lit("."), "host").endswith(domain)
            return host_matches & F.col("path").startswith(rule["path"])

        return F.get(F.filter(rules, matches_url), 0)

    def _terms(self) -> Column:
        strict = {term.lower() for term in self.strict_terms}
        soft = {term.lower(): weight for term, weight in self.soft_terms.items()}
        automaton = ahocorasick.Automaton()
        for term in strict | soft.keys():
            automaton.add_word(term, term)
        automaton.make_automaton()

        def match_terms(url: str) -> tuple[list[str], list[str], float]:
            hits = (
                _match_whole_words(automaton, unquote(url).lower())
                if len(automaton)
                else set()
            )
            soft_hits = sorted(hits & soft.keys())
            return (
                sorted(hits & strict),
                soft_hits,
                float(sum(soft[term] for term in soft_hits)),
            )

        @F.arrow_udf(
            "strict_terms array<string>, soft_terms array<string>, soft_score double"
        )
        def url_terms(urls: pa.Array) -> pa.Array:
            str_list = pa.list_(pa.string())
            schema = {
                "strict_terms": str_list,
                "soft_terms": str_list,
                "soft_score": pa.float64(),
            }
            return pa.array(map(match_terms, urls.to_pylist()), pa.struct(schema))

        return url_terms("url")


def _match_whole_words(automaton: ahocorasick.Automaton, text: str) -> set[str]:
    padded = f"\0{text}\0"
    return {
        term
        for end_index, term in automaton.iter(padded)
        if not padded[end_index - len(term)].isalpha()
        and not padded[end_index + 1].isalpha()
    }
