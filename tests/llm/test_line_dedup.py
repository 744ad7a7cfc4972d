import random
import re
from collections import Counter
from functools import cache
from itertools import combinations

import numpy as np
import xxhash
from pyspark.sql import functions as F

from millrace.llm import line_dedup
from millrace.llm.documents import keyed
from millrace.llm.line_dedup import LineDedup, fingerprint_lines, within_edits
from millrace.llm.scratch import ScratchSpace
from millrace.session import temporary_settings
from tests.llm import models
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    apply_random_edits,
    generate_text,
    table,
)


def edit_distance(left, right):
    offsets = np.arange(len(right) + 1)
    row = offsets
    code_points = np.array([ord(char) for char in right])
    for char in left:
        costs = np.minimum(row[1:] + 1, row[:-1] + (code_points != ord(char)))
        row = np.minimum.accumulate(np.append(row[0] + 1, costs) - offsets) + offsets
    return int(row[-1])


def normalise_line(line):
    return " ".join(re.findall(r"[^\W_]+", line.lower()))


@cache
def fingerprint(line):
    weights = {word: len(word.encode()) for word in line.split(" ")}
    return models.simhash(weights.items())


def lcs_length(left, right):
    """Return the longest common subsequence length, used to cheaply bound the edit distance."""
    position_masks = letter_places(left)
    full_mask = (1 << len(left)) - 1
    row = full_mask
    for char in right:
        matched = row & position_masks.get(char, 0)
        row = (row + matched | row - matched) & full_mask
    return len(left) - row.bit_count()


@cache
def letter_places(line):
    return {
        x: sum(1 << i for i, char in enumerate(line) if char == x) for x in set(line)
    }


def linked(left, right):
    max_length = max(len(left), len(right))
    return (
        5 * abs(len(left) - len(right)) <= max_length
        and 5 * (max_length - lcs_length(left, right)) <= max_length
        and 5 * edit_distance(left, right) <= max_length
    )


def deduplicate_lines(texts):
    lines = {
        normalise_line(line) for text in texts for line in (text or "").split("\n")
    }
    groups = models.least_reachable(lines - {""}, linked)
    seen = set()

    def is_first_occurrence(line):
        group = groups.get(normalise_line(line))
        is_first = group is None or group not in seen
        seen.add(group)
        return is_first

    return [
        text and "\n".join(filter(is_first_occurrence, text.split("\n")))
        for text in texts
    ]


def test_matches_brute_force_deduplication(spark):
    texts = [
        "\n".join(
            [
                generate_text(100 + seed, 12),
                apply_random_edits(generate_text(seed % 3, 90), seed),
                "---",
                "Read more!",
            ]
        )
        for seed in range(90)
    ]
    reordered = " ".join(reversed(generate_text(0, 90).split(" ")))
    texts += [
        *EDGE_CASE_TEXTS,
        generate_text(0, 90),
        reordered,
        apply_random_edits(reordered, 5),
        "read  MORE",
        "Advertisement 1",
        "Advertisement 2",
        "x\ny\nx",
    ]
    texts += [generate_text(7, 30_000)] * 2

    rows = LineDedup().report(documents(spark, texts)).orderBy("doc_id").collect()

    assert [row.text for row in rows] == deduplicate_lines(texts)
    assert sum(1 in row.removed_lines for row in rows[:90]) > 20
    assert rows[texts.index(reordered)].text == reordered


def test_finds_similar_lines_regardless_of_fingerprint_distance(spark):
    def make_edited_pairs(n_words, n_edits):
        lines = [
            generate_text(1000 * n_words + 100 * n_edits + seed, n_words)
            for seed in range(60)
        ]
        return [
            (line, apply_random_edits(line, seed, n_edits))
            for seed, line in enumerate(lines)
        ]

    pair_groups = [
        make_edited_pairs(*params)
        for params in [(6, 1), (12, 1), (30, 1), (30, 4), (100, 12)]
    ]
    # Each of these pairs straddles a length threshold where the n-gram size changes.
    boundary_cases = [
        (generate_text(n, n).replace(" ", ""), n) for n in (15, 32, 64, 160, 640, 5000)
    ]
    pair_groups.append([(line[:n], line[: n - n // 10]) for line, n in boundary_cases])
    pair_groups = [
        [(a, b) for a, b in pairs if a != b and linked(a, b)] for pairs in pair_groups
    ]
    short_pairs = [("abcde", "abxde"), ("fghi", "fgxhi"), ("0123456789", "012x456y89")]
    short_pairs += [("一二三四五", "一二六四五"), ("qqwwjjbbddggff", "qqwjjbbdggff")]
    texts = ["\n".join(pair) for pairs in [*pair_groups, short_pairs] for pair in pairs]
    docs = documents(spark, [*texts, "uvwxy\nvwxyq"])

    rows = LineDedup().report(docs).orderBy("doc_id").collect()

    removed = {
        text: row.removed_lines for text, row in zip(texts, rows[:-1], strict=True)
    }
    for pairs in pair_groups:
        assert sum(removed["\n".join(pair)] == [1] for pair in pairs) > 0.9 * len(pairs)
    assert all(removed["\n".join(pair)] == [1] for pair in short_pairs)
    assert rows[-1].removed_lines == []


def test_groups_similar_lines_dominated_by_one_long_word(spark):
    # This key is made up for the test.
    key = "9f86d081884c7d659a2feaa0c55ad015a3bf4f1b"
    key_lines = [f"old key {key}", f"new key {key}", f"old key {key[:-1]}c"]
    ad_lines = [f"Advertisement {i}" for i in range(1, 2001)]
    distinct_line = "Advertisement of a new car"

    deduped_df = (
        LineDedup()
        .apply(documents(spark, [*ad_lines, *key_lines, distinct_line]))
        .orderBy("doc_id")
    )

    assert [row.text for row in deduped_df.collect()] == [
        "Advertisement 1",
        key_lines[0],
        distinct_line,
    ]


def test_fingerprints_match_reference_below_and_above_counter_limit(spark):
    lines = [
        "Advertisement 1",
        generate_text(1, 9),
        generate_text(2, 2000),
        " ".join(map(str, range(20_000))),
    ]
    # U+023A takes two bytes in UTF-8, but its lowercase form takes three.
    lines += [
        " ".join("Ⱥ" * (2729 + n) for n in range(3)) + "x" * padding
        for padding in (2, 3)
    ]
    keyed_df = keyed(documents(spark, ["\n".join(lines)]), "doc_id", "text")
    rows = fingerprint_lines(keyed_df).orderBy("line_no").collect()
    assert [row.fingerprint % 2**64 for row in rows] == [
        fingerprint(normalise_line(x)) for x in lines
    ]


def test_compares_long_lines_with_scattered_edits_efficiently(spark):
    line = generate_text(2, 60_000)
    pair_df = table(
        spark,
        [(line, f"ka {apply_random_edits(line, 3, 40)} lo")],
        "a string, b string",
    )
    assert pair_df.select(
        within_edits(F.split("a", " "), F.split("b", " "), F.lit(70_000))
    ).first()[0]


def test_drops_emptied_documents_but_keeps_blank_inputs(spark):
    deduped_df = LineDedup().apply(
        documents(spark, ["a b\nc", "A, b.\n\nC", "", None, "c\nd"])
    )
    assert {row.doc_id: row.text for row in deduped_df.collect()} == {
        0: "a b\nc",
        2: "",
        3: None,
        4: "d",
    }


def test_fast_paths_match_exact_edit_distance(spark):
    lines = [generate_text(seed, 1 + seed % 7) for seed in range(30)] + [
        generate_text(30, 250)
    ]
    pairs = [
        (line, other)
        for line in lines
        for other in (
            f"ka {line}",
            f"{line} {line}",
            apply_random_edits(line, 1),
            lines[3],
        )
    ]
    rows = [
        (a, b, max(edit_distance(a, b) - delta, 0))
        for a, b in pairs
        for delta in (0, 1)
    ]
    is_within_limit = within_edits(
        F.split("a", " "), F.split("b", " "), F.col("allowed")
    )
    result_df = table(spark, rows, "a string, b string, allowed int").select(
        "*", is_within_limit
    )
    for a, b, max_edits, actual in result_df.collect():
        assert actual == (edit_distance(a, b) <= max_edits)


def with_insertions(line, interval):
    return " ".join(
        word + " q" * (i % interval == 0) for i, word in enumerate(line.split(" "))
    )


def test_skips_full_comparison_for_word_insertions(spark, monkeypatch):
    lines = [generate_text(n_words, n_words) for n_words in (60, 150, 2000)]
    rows = [(line, with_insertions(line, 4), len(line) // 5) for line in lines]
    rows += [(b, a, max_edits) for a, b, max_edits in rows]
    error_expr = F.raise_error(F.concat(F.lit("compared in full: "), "a")).cast("int")
    monkeypatch.setattr(F, "call_function", lambda *_: error_expr)
    is_within_limit = within_edits(
        F.split("a", " "), F.split("b", " "), F.col("allowed")
    )
    result_df = table(spark, rows, "a string, b string, allowed int").select(
        is_within_limit
    )
    assert [actual for (actual,) in result_df.collect()] == [True] * len(rows)


def test_word_alignment_never_underestimates_edit_distance(spark):
    lines = [generate_text(seed, 50 + seed) for seed in range(20)] + [
        "ab ab b " * 40 + "ab"
    ]
    pairs = [
        (x, with_insertions(apply_random_edits(x, i, i), 2 + i))
        for i, x in enumerate(lines)
    ]
    pairs += [(b, a) for a, b in pairs] + [(lines[0], lines[1]), (lines[0], "ka")]
    rows = [
        (a, b, edit_distance(a, b) - delta, not delta)
        for a, b in pairs
        for delta in (0, 1)
    ]
    is_within_limit = within_edits(
        F.split("a", " "), F.split("b", " "), F.col("allowed")
    )
    cases_df = table(spark, rows, "a string, b string, allowed int, expected boolean")
    assert (
        cases_df.where(~is_within_limit.eqNullSafe(F.col("expected"))).collect() == []
    )


def test_large_buckets_generate_each_pair_once_in_bounded_tiles(spark):
    labels = {line: max(line, 0) for line in range(-20, 60)}
    buckets = {0: range(-20, 40), 1: range(-20, 60), 2: range(20, 60)}
    rows = [
        (b, line, 2000, labels[line]) for b, lines in buckets.items() for line in lines
    ]
    members_df = table(spark, rows, "bucket long, line long, length int, label long")
    contents_df = table(
        spark, [(line, str(line)) for line in labels], "line long, content string"
    )

    pairs = line_dedup._generate_cross_component_pairs(
        line_dedup._filter_multi_component_buckets(members_df), contents_df
    )
    pairs = pairs.where("apart").collect()

    actual = [
        tuple(sorted([int(pair.content), int(pair.other_content)])) for pair in pairs
    ]
    assert sorted(actual) == [
        (a, b) for a, b in combinations(labels, 2) if labels[a] != labels[b]
    ]
    assert (
        max(Counter((pair.bucket, pair.row, pair.column) for pair in pairs).values())
        <= 100
    )


def test_finds_matches_not_involving_most_frequent_line(spark):
    first, second = (normalise_line(generate_text(seed, 60)) for seed in (1, 2))
    # Removing every other space keeps the line similar but leaves no words to align.
    merged_words = re.sub(r"(\S+) (\S+)", r"\1\2", second)
    lines = [
        normalise_line(generate_text(0, 60)),
        first,
        with_insertions(first, 5),
        second,
        merged_words,
    ]
    rows = [(i, 9 - i, line) for i, line in enumerate(lines)]
    candidates_df = table(spark, rows, "line long, uses long, content string")
    members_df = candidates_df.selectExpr("explode(array(1L, 2L)) as bucket", "line")
    with ScratchSpace(spark) as scratch:
        labels = dict(LineDedup()._labels(members_df, candidates_df, scratch).collect())
    assert models.group_by_label(labels) == {
        frozenset(group) for group in ([0], [1, 2], [3, 4])
    }


def test_skips_full_comparison_for_lines_sharing_only_a_passage(spark, monkeypatch):
    def embed_passage(seed, n_before, n_after):
        return " ".join(
            [
                generate_text(seed, n_before),
                generate_text(0, 120),
                generate_text(seed + 1, n_after),
            ]
        )

    def fail_on_full_comparison(name, left, right, max_edits):
        error_expr = F.raise_error(F.concat(F.lit("compared in full: "), "a")).cast(
            "int"
        )
        is_partial = 2 * F.length(left) < F.length("a")
        return F.when(
            is_partial, original_call_function(name, left, right, max_edits)
        ).otherwise(error_expr)

    pairs = [
        (embed_passage(1, *padding), embed_passage(3, *padding))
        for padding in [(90, 5), (5, 90), (90, 90)]
    ]
    rows = [(a, b, max(len(a), len(b)) // 5) for a, b in pairs]
    original_call_function = F.call_function
    monkeypatch.setattr(F, "call_function", fail_on_full_comparison)
    is_within_limit = within_edits(
        F.split("a", " "), F.split("b", " "), F.col("allowed")
    )
    result_df = table(spark, rows, "a string, b string, allowed int").select(
        is_within_limit
    )
    assert [actual for (actual,) in result_df.collect()] == [False] * len(rows)


def test_prefix_and_suffix_bounds_never_overestimate_edit_distance(spark):
    def embed_passage(seed, passage):
        return " ".join(
            [
                generate_text(seed, seed % 11),
                passage,
                generate_text(seed + 99, seed % 7),
            ]
        ).strip()

    passages = [generate_text(1, 80), "ab " * 90 + "ab", " ".join(["𠀀𠀁 漢字 𝒜"] * 40)]
    pairs = [
        (embed_passage(n, text), embed_passage(3 * n + 1, text))
        for text in passages
        for n in range(40)
    ]
    rows = [
        (a, b, edit_distance(a, b) - delta, not delta)
        for a, b in pairs
        for delta in (0, 1)
    ]
    is_within_limit = within_edits(
        F.split("a", " "), F.split("b", " "), F.col("allowed")
    )
    cases_df = table(spark, rows, "a string, b string, allowed int, expected boolean")
    assert (
        cases_df.where(~is_within_limit.eqNullSafe(F.col("expected"))).collect() == []
    )


def test_duplicate_lines_are_aggregated_before_single_shuffle(spark, capsys):
    texts_df = spark.range(0, 1000, 1, 4).selectExpr(
        "concat('Read more about ', id % 2) as text"
    )
    line_dedup._compute_minhash_bands(texts_df, 0.8).explain()
    _, before_shuffle = capsys.readouterr().out.split("Exchange")
    assert "Aggregate" in before_shuffle


def test_minhash_bands_skip_overflow_checks_and_preserve_session_ansi_mode(
    spark, capsys
):
    texts_df = spark.range(9).selectExpr("concat('Read more about ', id) as text")
    settings = {"spark.sql.ansi.enabled": "true", "spark.sql.adaptive.enabled": "false"}
    with temporary_settings(spark, settings):
        line_dedup._compute_minhash_bands(texts_df, 0.8).explain("codegen")
        assert spark.conf.get("spark.sql.ansi.enabled") == "true"
    generated_code = capsys.readouterr().out
    multiplier = random.Random(0).getrandbits(32) | 1
    multiply_lines = [
        line for line in generated_code.split("\n") if f"{multiplier}L" in line
    ]
    assert multiply_lines and not any(
        "multiplyExact" in line for line in multiply_lines
    )


def test_minhash_bands_match_arbitrary_precision_reference(spark):
    def chained_hash(*parts):
        seed = 42
        for part in parts:
            seed = xxhash.xxh64_intdigest(part, seed)
        return seed

    def compute_expected_bands(line, ngram_size):
        padded = f" {line} ".encode("utf-16-be")
        rng = random.Random(0)
        band_hashes = [0] * 24
        ngrams = [
            padded[i : i + 2 * ngram_size]
            for i in range(0, len(padded) - 2 * ngram_size + 1, 2)
        ]
        salts = [1, 2, 3, 4] if ngram_size == 3 else [1]
        hashes = [
            chained_hash(np.int32(salt).tobytes(), ngram)
            for salt in salts
            for ngram in ngrams
        ]
        for band in range(24):
            multiplier = rng.getrandbits(32) | 1
            for bin_id in {value % 4 for value in hashes}:
                min_hash = min(
                    (value >> 33) * multiplier % 2**32
                    for value in hashes
                    if value % 4 == bin_id
                )
                parts = np.int32(band), np.int64(bin_id), np.int64(min_hash)
                band_hashes[band] ^= chained_hash(*[part.tobytes() for part in parts])
        return band_hashes

    line_lengths = {3: 20, 4: 40, 5: 100, 7: 300, 9: 1000, 12: 6000}
    lines = {
        n: normalise_line(generate_text(n, length))[:length].strip()
        for n, length in line_lengths.items()
    }
    rows = line_dedup._compute_minhash_bands(
        documents(spark, [*lines.values()] * 2), 0.8
    ).collect()
    actual = sorted((row.gram, [band % 2**64 for band in row.bands]) for row in rows)
    assert actual == [(n, compute_expected_bands(line, n)) for n, line in lines.items()]
