"""Small test corpora. All text is synthetic."""

import random
import re

from millrace.operators.frames import local_frame

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string"

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\r\v\f",
    "one",
    "ÉCOLE École école İ ß",
    "nul\0byte and\u00a0no-break\u2003space",
    "😀 漢字 " * 3,
    "\n\nblank lines\n\n",
]

# Column names that the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMNS = [
    "doc",
    "variant",
    "row",
    "words",
    "lines",
    "label",
    "kept",
    "items",
    "removed",
    "a.b",
]


def generate_text(seed: int, num_words: int, words_per_line: int = 0) -> str:
    """Generate random text with Zipf-like word frequencies, wrapped at ``words_per_line`` if set."""
    rng = random.Random(seed)
    words = [word(int(5000 ** rng.random())) for _ in range(num_words)]
    step = words_per_line or max(num_words, 1)
    return "\n".join(" ".join(words[i : i + step]) for i in range(0, num_words, step))


def word(rank: int) -> str:
    syllables = ["ka", "lo", "mi", "né", "ru", "sta", "ve", "zo", "thi", "pu"]
    return "".join(syllables[int(digit)] for digit in str(rank))


def apply_random_edits(text: str, seed: int, num_edits: int = 1) -> str:
    rng, words = random.Random(seed), text.split(" ")
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = word(rng.randrange(9999))
    return " ".join(words)


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def split_on_whitespace(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def documents(spark, texts, ids=None, langs=None, sources=None):
    count = len(texts)
    columns = (
        ids or range(count),
        texts,
        langs or ["en"] * count,
        sources or ["web"] * count,
    )
    return table(spark, list(zip(*columns, strict=True)), DOCUMENT_SCHEMA)


def table(spark, rows, schema):
    return local_frame(spark, rows, schema).coalesce(3)
