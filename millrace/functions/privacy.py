"""De-identification rules. A rule is a function from a text column to a text column."""

from __future__ import annotations

import hmac
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from millrace.functions.columns import bind, coalesce_strings, full_match

Rule = Callable[[Column], Column]

_OCTET = r"(?:25[0-5]|2[0-4]\d|1?\d?\d)"

# Detection patterns by PII type. If several types match, the first takes precedence.
DETECTORS = {
    "EMAIL_ADDRESS": r"(?<![.%+-])[\p{L}\w.%+-]++@(?:[\p{L}\d-]++\.(?=[\p{L}\d]))++\p{L}{2,}",
    "CREDENTIAL": r"""(?i:password|passwd|secret|token|api[_-]?key) ?[=:] ?"""
    r"""(?:"[^"\n]++"|'[^'\n]++'|[^\s"']{8,})""",
    "IBAN": r"[A-Z]{2}\d\d(?: ?[A-Z0-9]{4}){3,7}(?: ?\d{1,3})?",
    "CARD_NUMBER": r"\d{13,19}|\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{5}",
    "SOCIAL_SECURITY_NUMBER": r"\d{3}-\d\d-\d{4}",
    "IP_ADDRESS": rf"(?<!\d\.){_OCTET}(?:\.{_OCTET}){{3}}(?!\.\d)",
    "PHONE_NUMBER": r"(?:\+\d{1,3}[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}"
    r"|\+\d(?:[ -]?\d){7,14}",
}
_DETECTOR_PREFILTER = r"[\d@=:]"


def keep(text: Column) -> Column:
    return text


def redact(replacement: str = "[REDACTED]") -> Rule:
    return lambda _: F.lit(replacement)


def mask(visible_chars: int = 1, mask_char: str = "*") -> Rule:
    """Mask every code point after the first ``visible_chars``."""
    return lambda text: F.rpad(text.substr(1, visible_chars), F.length(text), mask_char)


def tokenize(secret: bytes, digits_only: bool = False) -> Rule:
    """Replace text with an HMAC, which works as a join key but reveals nothing without the secret.

    With ``digits_only``, non-digit characters are stripped before hashing. Empty text becomes null.
    """
    if not secret:
        raise ValueError("tokens need a secret")
    return _HmacTokenizer(secret, digits_only)


@dataclass(frozen=True)
class _HmacTokenizer:
    """Computes hex HMAC-SHA-256 tokens in a Python UDF to keep the secret out of query plans."""

    secret: bytes = field(repr=False)
    digits_only: bool

    def __call__(self, text: Column) -> Column:
        return self.each(F.array(text))[0]

    def each(self, texts: Column) -> Column:
        """Tokenize a whole array of strings, since Spark cannot call a Python UDF per element."""

        def compute_hmac(value: bytes | None) -> str | None:
            return hmac.digest(self.secret, value, "sha256").hex() if value else None

        def tokenize_batch(batch: pa.Array) -> pa.Array:
            digests = [
                list(map(compute_hmac, values or [])) for values in batch.to_pylist()
            ]
            return pa.array(digests, pa.list_(pa.string()))

        if self.digits_only:
            texts = F.transform(
                texts, lambda text: F.regexp_replace(text, "[^0-9]+", "")
            )
        return F.arrow_udf(tokenize_batch, "array<string>")(texts.cast("array<binary>"))


@dataclass(frozen=True)
class PiiInspector:
    """Detects PII in free text and replaces only the matching spans.

    A span is replaced with its PII type in brackets, unless ``rules`` has a rule for that type. All
    types are matched in one pass, so replacements are never rescanned. ``clue`` is a cheap regex
    prefilter: text that does not match it is skipped, so every finding must contain a match.
    """

    detectors: Mapping[str, str] = field(default_factory=DETECTORS.copy)
    rules: Mapping[str, Rule] = field(default_factory=dict)
    clue: str | None = None

    @property
    def _pattern(self) -> str:
        alternatives = "|".join(f"(?:{pattern})" for pattern in self.detectors.values())
        return rf"(?<![\p{{L}}\d])(?:{alternatives})(?![\p{{L}}\d])"

    def findings(self, text: Column) -> Column:
        """Return the PII matches in the text, in order, as structs of ``kind`` and ``span``."""

        def classify(span: Column) -> Column:
            kind = coalesce_strings(
                F.when(full_match(span, pattern), name)
                for name, pattern in self.detectors.items()
            )
            return F.struct(
                F.coalesce(kind, F.lit("PERSONAL")).alias("kind"), span.alias("span")
            )

        prefilter = self.clue or (
            _DETECTOR_PREFILTER if self.detectors.items() <= DETECTORS.items() else ""
        )
        candidate_text = F.when(~text.rlike(prefilter), "").otherwise(text)
        return F.transform(
            F.regexp_extract_all(candidate_text, F.lit(self._pattern), 0), classify
        )

    def replace(self, text: Column, findings: Column) -> Column:
        """Return the text with its ``findings`` replaced."""
        kinds, spans = findings["kind"], findings["span"]
        rule_outputs = [
            _apply_rule_to_array(rule, spans) for rule in self.rules.values()
        ]
        candidates = F.arrays_zip(
            *[c.alias(str(i)) for i, c in enumerate([kinds, *rule_outputs])]
        )

        def append_replacement(prefix: Column, candidate: Column) -> Column:
            kind = candidate["0"]
            replacements = [
                F.when(kind == name, candidate[str(i)])
                for i, name in enumerate(self.rules, 1)
            ]
            label = F.concat(F.lit("["), kind, F.lit("]"))
            return F.concat_ws("", prefix, F.coalesce(*replacements, label))

        segments = F.zip_with(
            F.split(text, self._pattern), candidates, append_replacement
        )
        return F.when(F.size(findings) > 0, F.array_join(segments, "")).otherwise(text)

    def __call__(self, text: Column) -> Column:
        if any(isinstance(rule, _HmacTokenizer) for rule in self.rules.values()):
            return self.replace(text, self.findings(text))
        return bind(self.findings(text), lambda findings: self.replace(text, findings))


def _apply_rule_to_array(rule: Rule, texts: Column) -> Column:
    if isinstance(rule, _HmacTokenizer):
        return rule.each(texts)
    return F.transform(texts, lambda text: rule(text))
