import math
from collections import Counter, defaultdict

import pytest

from millrace.llm.perplexity_filter import PerplexityFilter
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    documents,
    generate_text,
    split_on_whitespace,
)


class ReferenceKneserNeyModel:
    """In-memory interpolated modified Kneser-Ney model. An n-gram is ``(language, *words)``."""

    def __init__(self, texts, order, min_count):
        self.order, self.min_count = order, min_count
        self.followers = defaultdict(dict)
        self.discounts = {}
        counts = Counter(
            ngram for lang, text in texts for ngram in self.grams(lang, text)
        )
        for size in range(order, 0, -1):
            for ngram, count in counts.items():
                self.followers[ngram[:-1]][ngram[-1]] = count
            n = Counter(counts.values())
            y = n[1] / (n[1] + 2 * n[2])
            self.discounts[size] = [
                0,
                *(k - (k + 1) * y * n[k + 1] / n[k] for k in (1, 2, 3)),
            ]
            counts = Counter((ngram[0], *ngram[2:]) for ngram in counts)

    def grams(self, lang, text):
        words = (
            [" start"] * (self.order - 1)
            + split_on_whitespace(ascii_lower(text))
            + [" end"]
        )
        return [
            (lang, *words[i : i + self.order])
            for i in range(len(words) - self.order + 1)
        ]

    def probability(self, ngram):
        size = len(ngram) - 1
        followers = self.followers[ngram[:-1]]
        lower_order_prob = (
            self.probability((ngram[0], *ngram[2:]))
            if size > 1
            else 1 / (len(followers) + 1)
        )

        def get_discount(count):
            is_pruned = size > 1 and count < self.min_count
            return count if is_pruned else self.discounts[size][min(count, 3)]

        if not followers:
            return lower_order_prob
        count = followers.get(ngram[-1], 0)
        count_of_counts = Counter(followers.values())
        discount_mass = sum(
            get_discount(value) * frequency
            for value, frequency in count_of_counts.items()
        )
        return (count - get_discount(count) + discount_mass * lower_order_prob) / sum(
            followers.values()
        )

    def perplexity(self, lang, text):
        ngrams = self.grams(lang, text)
        return math.exp(
            -sum(math.log(self.probability(ngram)) for ngram in ngrams) / len(ngrams)
        )


@pytest.mark.parametrize(
    ("order", "min_count", "passes"), [(3, 2, 2), (3, 1, 1), (2, 3, 1), (4, 2, 1)]
)
def test_sharded_perplexities_match_reference_model(spark, order, min_count, passes):
    train_texts = [generate_text(seed, 150) for seed in range(60)] + [None, ""]
    train_texts += [
        generate_text(100 + copies, 300 // copies**2)
        for copies in (2, 3, 4)
        for _ in range(copies)
    ]
    train_langs = ["fr", None] * 10 + ["en"] * (len(train_texts) - 20)
    texts = [
        *EDGE_CASE_TEXTS,
        *train_texts[15:25],
        train_texts[-1].upper(),
        *(generate_text(seed, 40) for seed in range(200, 208)),
    ]
    langs = [["en", "fr", None][i % 3] for i in range(len(texts))]
    model = ReferenceKneserNeyModel(
        list(zip(train_langs, train_texts, strict=True)), order, min_count
    )

    report = PerplexityFilter(order, min_count, passes=passes, block_bytes=9000).report(
        documents(spark, texts, langs=langs),
        documents(spark, train_texts, langs=train_langs),
    )

    expected = list(map(model.perplexity, langs, texts))
    assert [
        row.perplexity for row in report.orderBy("doc_id").collect()
    ] == pytest.approx(expected, rel=1e-9)
    context = model.grams("en", train_texts[-1])[5][:-1]
    vocabulary = [*model.followers["en",], " unknown"]
    assert sum(
        model.probability((*context, word)) for word in vocabulary
    ) == pytest.approx(1)


def test_rejects_low_quality_held_out_texts_per_language(spark):
    def to_synthetic_language(text):
        return " ".join(
            word + str(len(word) * i % 7) for i, word in enumerate(text.split())
        )

    train_texts = [generate_text(seed, 300) for seed in range(40)]
    held_out = [generate_text(seed, 200) for seed in range(100, 117)] + [
        generate_text(117, 200_000)
    ]
    low_quality = [generate_text(seed, 200).replace(" ", "$$$ ") for seed in (200, 201)]
    texts = [
        *held_out,
        *low_quality,
        *map(to_synthetic_language, held_out + low_quality),
        "no model",
        "",
    ]
    docs = documents(spark, texts, langs=["en"] * 20 + ["xx"] * 20 + ["zz"] * 2)
    train_docs = documents(
        spark,
        [*train_texts, *map(to_synthetic_language, train_texts)],
        langs=["en"] * 40 + ["xx"] * 40,
    )

    classifier = PerplexityFilter(passes=1, block_bytes=20_000)
    rows = classifier.report(docs, train_docs).orderBy("doc_id").collect()

    assert [row.doc_id for row in rows if not row.kept] == [18, 19, 38, 39, 41]
    assert rows[0].threshold == pytest.approx(
        max(row.perplexity for row in rows[:18]), rel=0.001
    )
    assert rows[20].threshold > 2 * rows[0].threshold
    assert (rows[40].perplexity, rows[40].threshold) == (None, None)
