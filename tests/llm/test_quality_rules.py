import random
import re
from collections import Counter

import numpy as np
import pytest

from millrace.llm.quality_rules import QualityRules
from millrace.llm.robust import MinimumCovariance, chi_square_quantile
from millrace.llm.scratch import ScratchSpace
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    split_on_whitespace,
    table,
)

BASE_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def base_statistics(text):
    words = split_on_whitespace(text)
    lines = [line for line in (text or "").split("\n") if split_on_whitespace(line)]
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    counts = Counter(ngrams)
    n_repeat_words = len(
        {
            i + offset
            for i, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for offset in range(5)
        }
    )
    n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    failed = len(words) < 10 or 100 * n_repeat_words > 20 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        failed,
    )


def test_base_statistics_and_rules(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "a " * 5,
        "a " * 6,
        "x\n \nx\n \nx \n#*$%&|<>",
        f"v w x y z {generate_text(1, 40)} v w x y z",
        f"v w x y z {generate_text(1, 39)} v w x y z",
        f"{generate_text(2, 9)} 1 {generate_text(2, 7)} 2 {generate_text(2, 12)}",
        generate_text(3, 9),
        generate_text(3, 10),
        generate_text(4, 100_000, 12),
        *(
            "".join(random.Random(size).choices("ab  \n\t", k=size))
            for size in range(0, 600, 20)
        ),
    ]
    rows = QualityRules().report(documents(spark, texts)).orderBy("doc_id").collect()
    assert [tuple(row[name] for name in BASE_COLUMNS) for row in rows] == list(
        map(base_statistics, texts)
    )
    assert all(row.kept != row.base_failed and row.distance is None for row in rows)


def test_detects_outliers_per_source(spark):
    def make_tabular_text(seed):
        return generate_text(seed, 150, 15).replace(" ", " | ")

    outliers = [make_tabular_text(seed) for seed in range(300, 315)] + [
        generate_text(seed, 150).upper() for seed in range(5)
    ]
    articles = [generate_text(seed, 150, 15) for seed in range(60)]
    texts = (
        outliers
        + articles
        + [make_tabular_text(seed) for seed in range(400, 460)]
        + articles
        + [make_tabular_text(500)]
    )
    sources = (
        ["news"] * 80 + [None] * 60 + [f"blog {number % 20}" for number in range(61)]
    )

    filtered_df = QualityRules().apply(documents(spark, texts, sources=sources))

    assert sorted(row.doc_id for row in filtered_df.collect()) == list(range(20, 200))


def test_covariance_estimate_tolerates_one_third_outliers_and_captures_correlation(
    spark,
):
    rng = np.random.default_rng(1)
    covariance = np.array([[1, 0.9, 0], [0.9, 1, 0], [0, 0, 4]])
    inliers = rng.multivariate_normal([5, 0, -3], covariance, 2000)
    points = np.vstack(
        [inliers, rng.normal([9, -4, -3], 0.3, (1000, 3)), [[6.2, -1.2, -3]]]
    )
    vectors_df = table(
        spark,
        [(n, 1, list(x)) for n, x in enumerate(points)],
        "n int, cohort long, x array<double>",
    )

    with ScratchSpace(spark) as scratch:
        distances_df = MinimumCovariance([0.05] * 3).distances(
            vectors_df, vectors_df, scratch
        )
        rows = distances_df.orderBy("n").collect()

    distances = np.array([row.distance for row in rows])
    centred = points - [5, 0, -3]
    expected = np.einsum("ij,jk,ik->i", centred, np.linalg.inv(covariance), centred)
    assert distances == pytest.approx(expected, rel=0.2, abs=0.3)
    assert (distances[2000:] > chi_square_quantile(0.999, 3)).all()
    assert chi_square_quantile(0.975, 3) == pytest.approx(9.348, rel=0.01)
