"""Exact and near-duplicate line removal across a corpus. No Python runs on the executors."""

from __future__ import annotations

import random
from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.llm.components import connected_components, relabel
from millrace.llm.documents import DOC_KEY, keyed, join_decisions
from millrace.llm.scratch import ScratchSpace
from millrace.llm.simhash import find_similar_pairs, build_candidate_buckets, simhash
from millrace.operators.frames import evaluate_once
from millrace.session import temporary_settings

# A word is a run of letters and digits of any script.
_WORD = r"\p{LD}+"
_LINE_POSITION_KEY = [*DOC_KEY, "line_no"]
_LONG_LINE_WORDS = 200
_SHORT_LINE_CHARS = 100

# Above this length, word alignment is much cheaper than computing the exact edit distance.
_ALIGNED_LINE_CHARS = 200

# Alignment searches this many words in each direction. Spans longer than _SPAN_CHARS are counted
# as fully replaced.
_ALIGNMENT_LOOKAHEAD = 8
_SPAN_CHARS = 200

# Prefix or suffix length, per allowed edit, to compare before the whole line. Unrelated prose needs
# about three edits per four characters, so this is usually enough to reject a pair early.
_END_CHARS_PER_EDIT = 1.75

# A bucket's self-join is split into tiles with about this many characters on each side.
_TILE_CHARS = 20_000

# Up to this size a line's word weights fit 16-bit counters, even if lowercasing adds bytes.
_HUGE_LINE_BYTES = 1 << 14

# Lines below this length have too few n-grams for reliable MinHash matching.
_TINY_LINE_CHARS = 15

# Minimum line length -> character n-gram size. Short n-grams tolerate edits in short lines, but
# unrelated long lines have most of them in common.
_NGRAM_SIZES = {_TINY_LINE_CHARS: 3, 32: 4, 64: 5, 160: 7, 640: 9, 5000: 12}

# N-grams are binned by hash. Each band combines the per-bin minima under a random permutation.
_BANDS = 24
_BINS = 4

# N-grams up to this size are hashed once per bin, as short lines would otherwise leave bins empty.
_SMALL_NGRAM_SIZE = 3

# Bands are matched in several passes to limit how much data is shuffled at a time.
_BANDS_PER_PASS = 12


@dataclass(frozen=True)
class LineDedup:
    """Keeps the first occurrence of each group of similar lines, by document id and line number.

    A line is normalised to its lowercase words, joined by single spaces. Two normalised lines share
    an edge if they are a candidate pair and ``1 - edit distance / longer length`` is at least
    ``min_similarity``. Groups are the connected components of the resulting graph.

    Lines are candidates if their fingerprints are within Hamming distance ``max_distance``, or if
    they match in one of 24 MinHash bands of their character n-grams, which catch far less similar
    lines. Similar lines under 15 characters are always candidates. Longer pairs can be missed,
    mostly when they are near the threshold and their edits are evenly distributed.

    A fingerprint is the SimHash of a line's distinct words, weighted by byte length. Lines in which
    the same word outweighs all others are therefore always candidates. No single word dominates the
    MinHash bands, so they also match lines in which that word is changed.

    Lines without words are never removed, so null and blank texts are unchanged. Lines and texts
    are never truncated for comparison. ``max_bucket`` limits the number of fingerprints per bucket
    without affecting which pairs are found. See the package documentation for the handling of
    duplicate rows, ids, other columns and empty tables.
    """

    max_distance: int = 3
    min_similarity: float = 0.8
    max_bucket: int = 512
    id_col: str = "doc_id"
    text_col: str = "text"

    def report(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``n_lines``, ``removed_lines`` (0-based) and new ``text`` per row."""
        return self._edited(docs).select(
            F.col("row")[self.id_col].alias("doc_id"),
            "n_lines",
            "removed_lines",
            "text",
        )

    def apply(self, docs: DataFrame) -> DataFrame:
        """Remove duplicate lines and drop any documents that become blank as a result."""
        is_unchanged = F.size("removed_lines") == 0
        retained_docs = self._edited(docs).where(
            is_unchanged | F.col("text").rlike(r"\S")
        )
        return retained_docs.select(
            [
                (F.col("text") if name == self.text_col else F.col("row")[name]).alias(
                    name
                )
                for name in docs.columns
            ]
        )

    def _edited(self, docs: DataFrame) -> DataFrame:
        rows = join_decisions(docs, self._removals(docs), self.id_col, self.text_col)
        text = F.col("row")[self.text_col]
        removed = F.col("removed")
        rows = evaluate_once(rows, lines=F.split(F.coalesce(text, F.lit("")), "\n"))
        retained_indices = F.array_except(
            F.sequence(F.lit(0), F.size("lines") - 1), removed
        )
        deduped_text = F.array_join(
            F.transform(retained_indices, lambda i: F.col("lines")[i]), "\n"
        )
        return evaluate_once(
            rows,
            n_lines=F.size("lines").cast("long"),
            removed_lines=F.coalesce(removed, F.array().cast("array<int>")),
            text=F.when(removed.isNull(), text).otherwise(deduped_text),
        )

    def _removals(self, docs: DataFrame) -> DataFrame:
        """Return the sorted duplicate line numbers, as ``removed``, for each affected document."""
        texts = keyed(docs, self.id_col, self.text_col)
        with ScratchSpace(docs.sparkSession) as scratch:
            occurrences = scratch.write(fingerprint_lines(texts))
            first_position = F.min(F.struct(*_LINE_POSITION_KEY)).alias("first")
            lines = occurrences.groupBy("line").agg(
                first_position,
                F.count("*").alias("uses"),
                F.min("fingerprint").alias("fingerprint"),
            )
            lines = scratch.write(lines)
            members = self._shared_buckets(lines, texts, scratch)

            # Most lines have no candidate duplicates, so filter them out early.
            candidates = scratch.write(lines.join(members, "line", "left_semi"))
            lines = lines.where("uses > 1").union(candidates.where("uses = 1"))
            candidates = scratch.write(_with_content(candidates, texts))

            labelled = lines.join(
                self._labels(members, candidates, scratch), "line", "left"
            )
            labelled = scratch.write(
                labelled.withColumn("label", F.coalesce("label", "line"))
            )
            canonical = labelled.groupBy("label").agg(F.min("first").alias("keeper"))
            duplicates = occurrences.join(
                labelled.select("line", "label").join(canonical, "label"), "line"
            )
            duplicates = duplicates.where(
                F.struct(*_LINE_POSITION_KEY) != F.col("keeper")
            )
            removed = F.sort_array(F.collect_list("line_no")).alias("removed")
            return scratch.keep(scratch.write(duplicates.groupBy(DOC_KEY).agg(removed)))

    def _shared_buckets(
        self, lines: DataFrame, texts: DataFrame, scratch: ScratchSpace
    ) -> DataFrame:
        """Return ``(bucket, line)`` rows. Two lines are a candidate pair if they share a bucket."""
        bucket_dfs = [
            _drop_singleton_buckets(self._fingerprint_buckets(lines, scratch), scratch)
        ]
        bucket_dfs.append(
            _drop_singleton_buckets(
                _build_deletion_buckets(texts, self.min_similarity, scratch), scratch
            )
        )
        signatures = scratch.write(_compute_minhash_bands(texts, self.min_similarity))
        for start in range(0, _BANDS, _BANDS_PER_PASS):
            bucket = F.explode(F.slice("bands", start + 1, _BANDS_PER_PASS)).alias(
                "bucket"
            )
            bucket_dfs.append(
                _drop_singleton_buckets(signatures.select(bucket, "line"), scratch)
            )
        scratch.drop(signatures)
        return reduce(DataFrame.union, bucket_dfs)

    def _fingerprint_buckets(
        self, lines: DataFrame, scratch: ScratchSpace
    ) -> DataFrame:
        """Assign lines to one ``bucket`` per fingerprint and per pair of similar fingerprints."""
        fingerprint = F.col("fingerprint")
        other_fingerprint = F.col("other")
        distinct_fingerprints = scratch.write(lines.select(fingerprint).distinct())
        buckets = build_candidate_buckets(
            distinct_fingerprints, self.max_distance, self.max_bucket, scratch
        )
        similar_pairs = scratch.write(find_similar_pairs(buckets, self.max_distance))
        endpoints = similar_pairs.select(
            F.xxhash64(fingerprint, other_fingerprint).alias("bucket"),
            F.explode(F.array(fingerprint, other_fingerprint)).alias("fingerprint"),
        )
        pair_buckets = endpoints.join(lines, "fingerprint").select("bucket", "line")
        return pair_buckets.union(lines.select(fingerprint, "line"))

    def _labels(
        self, members: DataFrame, candidates: DataFrame, scratch: ScratchSpace
    ) -> DataFrame:
        """Return the connected component ``label`` of each distinct candidate ``line``.

        Each line is first compared with the most frequent line in each of its buckets, which merges
        large clusters of variants in linear time. Long lines in different components are then
        merged if a cheap upper bound proves them similar. Only the remaining cross-component pairs
        need an exact comparison.
        """
        line_stats = candidates.select(
            "line", "uses", F.length("content").alias("length")
        )
        member_stats = scratch.write(members.join(line_stats, "line"))
        members = scratch.write(_pair_with_most_frequent_line(member_stats))
        scratch.drop(member_stats)
        pairs = members.select(F.col("line").alias("a"), "length", "b", "other_length")
        pairs = _with_pair_contents(
            pairs.where(self._lengths_fit()).distinct(), candidates
        )
        edges = pairs.where(self._similar(within_edits))
        labels = candidates.select("line", F.col("line").alias("label"))

        for min_length, predicate in [
            (_ALIGNED_LINE_CHARS, _upper_bound_within_distance),
            (0, _exact_within_distance),
        ]:
            labels = scratch.write(
                relabel(labels, connected_components(edges, scratch), "label")
            )
            members = members.select("bucket", "line", "length").join(labels, "line")
            members = scratch.write(_filter_multi_component_buckets(members))
            if members.isEmpty():
                return labels
            pairs = _generate_cross_component_pairs(
                members.where(F.col("length") > min_length), candidates
            )
            pairs = pairs.where(
                F.when(F.col("apart") & self._lengths_fit(), self._similar(predicate))
            )
            edges = pairs.select("label", "other_label").toDF("a", "b").distinct()
        return relabel(labels, connected_components(edges, scratch), "label")

    def _allowed_edits(self) -> Column:
        max_length = "greatest(length, other_length)"
        return F.expr(
            f"cast(floor({max_length} * (1 - {self.min_similarity:f}BD)) as int)"
        )

    def _lengths_fit(self) -> Column:
        return F.abs(F.col("length") - F.col("other_length")) <= self._allowed_edits()

    def _similar(self, predicate: Callable[[Column, Column, Column], Column]) -> Column:
        """Check if ``content`` is similar to ``other_content``. Short lines skip ``predicate``."""
        contents = [F.col("content"), F.col("other_content")]
        allowed = self._allowed_edits()
        levenshtein_match = F.call_function("levenshtein", *contents, allowed) >= 0
        words = F.array(*[F.split(content, " ") for content in contents])
        predicate_match = _given(
            words, lambda pair: predicate(pair[0], pair[1], allowed)
        )
        return F.when(
            F.col("length") <= _SHORT_LINE_CHARS, levenshtein_match
        ).otherwise(predicate_match)


def within_edits(left: Column, right: Column, allowed: Column) -> Column:
    """Check whether two word arrays, joined by spaces, are within edit distance ``allowed``.

    The exact comparison takes quadratic time, so it runs only if the cheap bounds are inconclusive.
    """

    def is_within_distance(pair: Column) -> Column:
        args = pair[0], pair[1], allowed
        return _upper_bound_within_distance(*args) | _exact_within_distance(*args)

    return _given(F.array(left, right), is_within_distance)


def _given(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply ``func`` with ``value`` bound to a lambda variable, so it is evaluated only once."""
    return F.transform(F.array(value), func)[0]


def _upper_bound_within_distance(
    left: Column, right: Column, allowed: Column
) -> Column:
    """Check if any of three linear-time upper bounds on edit distance is at most ``allowed``."""

    def replacement_cost(a: Column, b: Column) -> Column:
        return F.when(a == b, 0).otherwise(F.greatest(F.length(a), F.length(b)) + 1)

    is_long = F.length(F.array_join(left, " ")) > _ALIGNED_LINE_CHARS
    can_chunk = F.least(F.size(left), F.size(right)) > _LONG_LINE_WORDS
    return (
        (_array_sum(F.zip_with(left, right, replacement_cost)) <= allowed)
        | (is_long & (_alignment_upper_bound(left, right) <= allowed))
        | (can_chunk & (_count_unmatched_chars(left, right) <= allowed))
    )


def _exact_within_distance(left: Column, right: Column, allowed: Column) -> Column:
    """Run the exact edit distance check after trimming the common prefix and suffix."""

    def common_prefix_length(a: Column, b: Column) -> Column:
        matches = F.array_append(F.zip_with(a, b, lambda x, y: x.eqNullSafe(y)), False)
        return (F.array_position(matches, False) - 1).cast("int")

    def is_within_distance(affix_lengths: Column) -> Column:
        prefix_len = affix_lengths[0]
        suffix_len = F.least(
            affix_lengths[1], F.size(left) - prefix_len, F.size(right) - prefix_len
        )
        trimmed = [
            _join_word_span(words, prefix_len, F.size(words) - suffix_len)
            for words in (left, right)
        ]
        oriented = _given(
            F.array(*trimmed), lambda pair: _orient_for_early_exit(pair, allowed)
        )
        return _given(
            oriented, lambda pair: _within_edit_distance(pair[0], pair[1], allowed)
        )

    affix_lengths = F.array(
        common_prefix_length(left, right),
        common_prefix_length(F.reverse(left), F.reverse(right)),
    )
    return _given(affix_lengths, is_within_distance)


def _orient_for_early_exit(pair: Column, allowed: Column) -> Column:
    """Reverse both strings if their suffixes share fewer words than their prefixes."""

    def count_shared_words(take_affix: Callable[[Column, Column], Column]) -> Column:
        words = [F.split(take_affix(pair[side], 2 * allowed), " ") for side in (0, 1)]
        return F.size(F.array_intersect(*words))

    reversed_pair = F.array(F.reverse(pair[0]), F.reverse(pair[1]))
    return F.when(
        count_shared_words(F.right) < count_shared_words(F.left), reversed_pair
    ).otherwise(pair)


def _within_edit_distance(left: Column, right: Column, allowed: Column) -> Column:
    """Check whether two strings are within edit distance ``allowed``, comparing prefixes first.

    Trimming the same number of characters from both strings never increases their distance, so a
    pair can be rejected on its prefixes alone. This rules out most lines that merely quote the same
    passage.
    """

    def is_within_distance(*texts: Column) -> Column:
        return F.call_function("levenshtein", *texts, allowed) >= 0

    trim_len = F.greatest(F.length(left), F.length(right)) - (
        allowed * _END_CHARS_PER_EDIT
    ).cast("int")
    prefixes = [F.left(text, F.length(text) - trim_len) for text in (left, right)]
    return ((trim_len <= allowed) | is_within_distance(*prefixes)) & is_within_distance(
        left, right
    )


def _join_word_span(words: Column, start: Column, end: Column) -> Column:
    """Concatenate ``words[start:end]`` (0-based), with a space after each word."""
    return F.concat_ws(" ", F.slice(words, start + 1, end - start), F.lit(""))


def _alignment_upper_bound(left: Column, right: Column) -> Column:
    """Compute an upper bound on edit distance by summing the edits between aligned words.

    After a mismatch, the lines are realigned where two consecutive words match.
    """

    def make_state(left_pos: Column, right_pos: Column, edits: Column) -> Column:
        return F.struct(
            left_pos.alias("own"), right_pos.alias("other"), edits.alias("edits")
        )

    def count_edits_to(state: Column, left_pos: Column, right_pos: Column) -> Column:
        def span_cost(spans: Column) -> Column:
            max_length = F.greatest(F.length(spans[0]), F.length(spans[1]))
            distance = F.levenshtein(spans[0], spans[1])
            return F.when(max_length <= _SPAN_CHARS, distance).otherwise(max_length)

        spans = F.array(
            _join_word_span(left, state["own"], left_pos),
            _join_word_span(right, state["other"], right_pos),
        )
        return state["edits"] + _given(spans, span_cost)

    def advance(state: Column, left_pos: Column) -> Column:
        start = state["other"] + F.greatest(
            left_pos - state["own"] - _ALIGNMENT_LOOKAHEAD, F.lit(0)
        )

        def realign(match_pos: Column) -> Column:
            next_right = start + match_pos
            is_match = (match_pos > 0) & F.get(left, left_pos + 1).eqNullSafe(
                F.get(right, next_right)
            )
            realigned = make_state(
                left_pos + 1,
                next_right,
                count_edits_to(state, left_pos, next_right - 1),
            )
            return F.when(is_match, realigned).otherwise(state)

        word = F.get(left, left_pos)
        window = F.slice(right, start + 1, 2 * _ALIGNMENT_LOOKAHEAD + 1)
        is_aligned = (left_pos == state["own"]) & (word == F.get(right, state["other"]))
        return F.when(
            is_aligned, make_state(left_pos + 1, state["other"] + 1, state["edits"])
        ).otherwise(_given(F.array_position(window, word).cast("int"), realign))

    zero = F.lit(0)
    lengths = (F.size(left), F.size(right))
    positions = F.sequence(zero, F.size(left))
    initial_state = make_state(zero, zero, zero)
    return F.aggregate(
        positions, initial_state, advance, lambda state: count_edits_to(state, *lengths)
    )


def _count_unmatched_chars(left: Column, right: Column) -> Column:
    """Count the characters of both lines outside the chunks that they share in the same order.

    Uses content-defined chunking on word hashes, so inserting a word does not shift other chunks.
    """

    def split_chunks(words: Column) -> Column:
        def append_delimiter(word: Column) -> Column:
            return F.concat(word, F.when(F.hash(word) % 16 == 0, " |").otherwise(" "))

        chunks = F.split(F.array_join(F.transform(words, append_delimiter), ""), r"\|")
        return F.filter(chunks, lambda chunk: F.length(chunk) > 32)

    shared_chunks = [
        F.array_intersect(split_chunks(a), split_chunks(b))
        for a, b in [(left, right), (right, left)]
    ]
    matched_chars = _array_sum(
        F.zip_with(
            *shared_chunks, lambda a, b: F.when(a == b, F.length(a)).otherwise(0)
        )
    )
    return F.length(F.concat_ws(" ", left, right)) + 1 - 2 * matched_chars


def _array_sum(numbers: Column) -> Column:
    return F.aggregate(numbers, F.lit(0), lambda total, number: total + number)


def _extract_words(line: Column) -> Column:
    return F.regexp_extract_all(F.lower(line), F.lit(_WORD), 0)


def _normalise_line(line: Column) -> Column:
    return F.array_join(_extract_words(line), " ")


def fingerprint_lines(texts: DataFrame) -> DataFrame:
    """Return the position, content hash (``line``) and ``fingerprint`` of each line with words."""

    def is_oversized(col_name: str) -> Column:
        return F.octet_length(col_name) > _HUGE_LINE_BYTES

    line_cols = [*DOC_KEY, F.posexplode(F.split("text", "\n")).alias("line_no", "raw")]
    regular = texts.select(line_cols).where(~is_oversized("raw"))
    oversized = (
        texts.where(is_oversized("text")).select(line_cols).where(is_oversized("raw"))
    )
    return _fingerprints(regular, counter_bits=16).union(
        _fingerprints(oversized, counter_bits=32)
    )


def _fingerprints(lines: DataFrame, counter_bits: int) -> DataFrame:
    lines = evaluate_once(lines, words=_extract_words(F.col("raw")))
    lines = evaluate_once(lines, line=F.xxhash64("words"))
    words = lines.select(
        *_LINE_POSITION_KEY, "line", F.explode(F.array_distinct("words")).alias("word")
    )
    features = words.withColumns(
        {"hash": F.xxhash64("word"), "weight": F.octet_length("word")}
    )
    return simhash(features, [*_LINE_POSITION_KEY, "line"], counter_bits)


def _explode_lines(texts: DataFrame) -> DataFrame:
    return texts.select(F.explode(F.split("text", "\n")).alias("raw"))


def _deduplicate_lines(lines: DataFrame) -> DataFrame:
    """Return each distinct ``line`` hash with its normalised ``content``.

    Map-side deduplication prevents skew from very common lines. Grouping the result by ``line``
    needs no further shuffle.
    """
    lines = evaluate_once(lines, words=_extract_words(F.col("raw"))).where(
        F.size("words") > 0
    )
    lines = lines.selectExpr(
        "xxhash64(words) as line", "array_join(words, ' ') as content"
    )
    return lines.dropDuplicates(["line"])


def _build_deletion_buckets(
    texts: DataFrame, min_similarity: float, scratch: ScratchSpace
) -> DataFrame:
    """Assign each tiny ``line`` to one ``bucket`` per deletion variant within its edit limit.

    Two similar lines always share a variant: the subsequence left unchanged by their edits.
    """
    max_edits = f"cast(floor(length(content) * (1 - {min_similarity:f}BD)) as int)"
    deletions = "transform(sequence(0, length(rest)), i -> left(rest, i) || substr(rest, i + 2))"
    step = f"array_distinct(flatten(transform(rests, rest -> {deletions})))"
    variants = f"aggregate(array_repeat(0, {max_edits}), array(content), (rests, edit) -> {step})"
    # Normalising just a prefix is enough to filter out most longer lines.
    prefix = _normalise_line(F.substring("raw", 1, 2 * _TINY_LINE_CHARS))
    tiny_lines = _deduplicate_lines(
        _explode_lines(texts).where(F.length(prefix) < _TINY_LINE_CHARS)
    )
    tiny_lines = tiny_lines.where(F.length("content") < _TINY_LINE_CHARS)
    members = scratch.write(tiny_lines).selectExpr(
        "line", f"explode({variants}) as rest"
    )
    return members.select(F.xxhash64("rest").alias("bucket"), "line")


def _compute_minhash_bands(texts: DataFrame, min_similarity: float) -> DataFrame:
    """Compute MinHash ``bands``, with one row per distinct ``line`` and n-gram size (``gram``).

    Each line uses the n-gram size for its own length plus any that a longer, similar line could
    use, so that the two can share a bucket.
    """
    lines = _deduplicate_lines(_explode_lines(texts))
    min_lengths = list(_NGRAM_SIZES)
    ngram_sizes = ", ".join(
        f"if(length >= {start} * {min_similarity:f}BD and length < {end}, {size}, null)"
        for (start, size), end in zip(
            _NGRAM_SIZES.items(), [*min_lengths[1:], 1 << 31], strict=True
        )
    )
    # UTF-16 allows slicing n-grams by byte offset, without scanning the preceding characters.
    padded = F.expr("encode(concat(' ', content, ' '), 'UTF-16BE')")
    lines = evaluate_once(lines, length=F.length("content"), padded=padded)
    salts = f"sequence(1, if(gram <= {_SMALL_NGRAM_SIZE}, {_BINS}, 1))"
    ngrams = (
        lines.selectExpr("line", "padded", f"explode(array({ngram_sizes})) as gram")
        .where("gram is not null")
        .selectExpr("*", f"explode({salts}) as salt")
        .selectExpr(
            "*",
            "explode(sequence(1, greatest(length(padded) - 2 * gram, 0) + 1, 2)) as i",
        )
        .selectExpr(
            "line", "gram", "xxhash64(salt, substring(padded, i, 2 * gram)) as hash"
        )
    )

    rng, bands = random.Random(0), range(_BANDS)
    permutations = [
        f"(shiftrightunsigned(hash, 33) * {rng.getrandbits(32) | 1})" for _ in bands
    ]
    # A 31-bit by 32-bit product always fits in a long, so skip the cost of ANSI overflow checks.
    with temporary_settings(texts.sparkSession, {"spark.sql.ansi.enabled": "false"}):
        minima = [
            F.expr(f"min({permutations[n]} & {2**32 - 1}) as least_{n}") for n in bands
        ]
        bins = ngrams.groupBy("line", "gram", F.pmod("hash", _BINS).alias("bin")).agg(
            *minima
        )
    band_hashes = ", ".join(f"bit_xor(xxhash64({n}, bin, least_{n}))" for n in bands)
    return bins.groupBy("line", "gram").agg(F.expr(f"array({band_hashes}) as bands"))


def _drop_singleton_buckets(members: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Keep the ``(bucket, line)`` rows of buckets with more than one member."""
    shared = scratch.write(
        members.groupBy("bucket").count().where("count > 1").select("bucket")
    )
    return scratch.write(
        members.join(shared.hint("shuffle_hash"), "bucket", "left_semi")
    )


def _with_content(lines: DataFrame, texts: DataFrame) -> DataFrame:
    """Add each line's normalised ``content``, read from the document where it first occurs."""
    lookups = F.collect_list(F.struct("first.line_no", "line", "uses"))
    lookups = lines.groupBy("first.doc", "first.variant").agg(lookups.alias("wanted"))
    sources = evaluate_once(
        texts.join(lookups.hint("shuffle_hash"), DOC_KEY), raw=F.split("text", "\n")
    )
    content = _normalise_line(F.col("raw")[F.col("line_no")]).alias("content")
    line_contents = sources.select("raw", F.inline("wanted")).select(
        "line", "uses", content
    )
    return line_contents.dropDuplicates(["line"])


def _pair_with_most_frequent_line(members: DataFrame) -> DataFrame:
    """Pair each bucket's most frequent line, as ``b``, with every other member of the bucket."""
    sort_key = F.struct(
        "uses", F.col("line").alias("b"), F.col("length").alias("other_length")
    )
    most_frequent = members.groupBy("bucket").agg(F.max(sort_key).alias("best"))
    pairs = members.join(most_frequent, "bucket").select(
        "bucket", "line", "length", "best.*"
    )
    return pairs.where("line != b").drop("uses")


def _with_pair_contents(pairs: DataFrame, candidates: DataFrame) -> DataFrame:
    """Add the ``content`` of line ``a`` and the ``other_content`` of line ``b``."""
    endpoints = pairs.withColumn("line", F.explode(F.array("a", "b")))
    # Join content per endpoint, then regroup by pair to spread a hot line's pairs across tasks.
    content_aggs = [
        F.expr(f"first(if(line = {endpoint}, content, null), true) {name}")
        for endpoint, name in [("a", "content"), ("b", "other_content")]
    ]
    return (
        endpoints.join(candidates.select("line", "content"), "line")
        .groupBy(pairs.columns)
        .agg(*content_aggs)
    )


def _filter_multi_component_buckets(members: DataFrame) -> DataFrame:
    """Keep members of buckets with multiple components, adding the ``largest`` component's label.

    Also adds the dimensions of each bucket's tile grid: ``rows`` tiles for the lines outside the
    largest component, by ``columns`` tiles for all lines.
    """

    def count_tiles(chars: str, lines: str) -> Column:
        return F.expr(f"least(ceil(({chars}) / {_TILE_CHARS}), {lines})")

    size_aggs = F.count("*").alias("lines"), F.sum("length").alias("chars")
    component_sizes = members.groupBy("bucket", "label").agg(*size_aggs)
    buckets = component_sizes.groupBy("bucket").agg(
        F.max(F.struct("lines", "label", "chars")).alias("top"),
        *[F.sum(name).alias(name) for name in ("lines", "chars")],
    )
    multi_component_buckets = buckets.where("lines > top.lines").select(
        "bucket",
        F.col("top.label").alias("largest"),
        count_tiles("chars - top.chars", "lines - top.lines").alias("rows"),
        count_tiles("chars", "lines").alias("columns"),
    )
    return members.join(multi_component_buckets, "bucket")


def _generate_cross_component_pairs(
    members: DataFrame, candidates: DataFrame
) -> DataFrame:
    """Self-join each bucket, flagging the cross-component pairs to compare as ``apart``.

    A bucket's largest component appears on only one side of the join, so it is never paired with
    itself. Each line carries a capped list of its lowest bucket ids, and a pair is not flagged
    again if those lists share an earlier bucket. Each tile has its own join key, which spreads
    large buckets across tasks.
    """
    first_buckets = F.slice(
        F.sort_array(F.collect_list("bucket")), 1, 2 * _BANDS
    ).alias("first")
    lines = (
        members.groupBy("line")
        .agg(first_buckets)
        .join(candidates.select("line", "content"), "line")
    )
    earlier_buckets = F.filter("first", lambda bucket: bucket < F.col("bucket"))
    members = members.join(lines, "line").withColumn("earlier", earlier_buckets)

    def assign_tiles(hash_axis: str, replica_axis: str) -> DataFrame:
        replicas = f"explode(sequence(0, {replica_axis}s - 1)) as {replica_axis}"
        return members.selectExpr(
            "*", f"pmod(line, {hash_axis}s) as {hash_axis}", replicas
        )

    join_keys = ["bucket", "row", "column"]
    value_cols = ["label", "length", "content", "earlier"]
    other_cols = [F.col(name).alias(f"other_{name}") for name in value_cols]
    smaller_components = assign_tiles("row", "column").where("label != largest")
    pairs = smaller_components.join(
        assign_tiles("column", "row").select(*join_keys, *other_cols), join_keys
    )
    is_cross_component = F.expr("other_label = largest or label < other_label")
    return pairs.withColumn(
        "apart", is_cross_component & ~F.arrays_overlap("earlier", "other_earlier")
    )
