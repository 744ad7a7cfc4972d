"""Byte-level BPE as a streaming transducer with bounded lookahead.

The bound follows Berglund and van der Merwe, "Formalizing BPE Tokenization" (2023).
``tokenization`` runs the encoder and decoder in Spark tasks.
"""

from __future__ import annotations

import codecs
from collections.abc import Iterable, Iterator, Sequence
from functools import cache

import numpy as np
import pandas as pd
import regex
import tokenizers

from millrace import storage
from millrace.llm.arrays import sizes_to_offsets, concat_ranges, run_starts

# The pre-tokenization regex of byte-level tokenizers. Tokens never cross pre-token boundaries.
_PRETOKENIZER_TEMPLATE = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?{L}+| ?{N}+| ?[^\s{L}{N}]+|\s+(?!\S)|\s+"
)

# A segment is a unit of input that can be tokenized independently: a pre-token, the stable byte
# prefix of a long pre-token, or a special token id.
Segment = str | bytes | int


class Vocabulary:
    """The tokens and merge list of a byte-level BPE tokenizer in the ``tokenizers`` JSON format."""

    def __init__(self, config: dict) -> None:
        _validate_byte_level_bpe(config)
        alphabet = _byte_alphabet()
        model = config["model"]

        def to_bytes(token: str) -> bytes:
            return bytes(alphabet[char] for char in token)

        self.specials = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        ids = {
            to_bytes(t): id_
            for t, id_ in model["vocab"].items()
            if t not in self.specials
        }
        pairs = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        )
        merges = [(to_bytes(left), to_bytes(right)) for left, right in pairs]
        self.lookahead = compute_lookahead(merges)

        self._byte_ids = np.array([ids[bytes([byte])] for byte in range(256)])
        self._ranks = pd.Index(
            [ids[left] << 32 | ids[right] for left, right in merges], "int64"
        )
        self._merged_ids = np.array(
            [ids[left + right] for left, right in merges], np.int64
        )

        bytes_by_id = {id_: token for token, id_ in ids.items()}
        bytes_by_id |= {id_: text.encode() for text, id_ in self.specials.items()}
        tokens = [bytes_by_id.get(id_, b"") for id_ in range(max(bytes_by_id) + 1)]
        self._spellings = np.frombuffer(b"".join(tokens), np.uint8)
        self._sizes = np.array([len(token) for token in tokens])
        self._offsets = sizes_to_offsets(self._sizes)

    @classmethod
    def load(cls, path: str) -> Vocabulary:
        return cls(storage.read_json(path))

    def merge(self, segments: Sequence[Segment]) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all segments and the token count per segment."""
        # Deduplicate with a dict, since pandas compares strings only up to their first NUL.
        distinct = {item: code for code, item in enumerate(dict.fromkeys(segments))}
        codes = np.fromiter(map(distinct.get, segments), np.int64, len(segments))
        special_ids = np.array(
            [item if type(item) is int else -1 for item in distinct], np.int64
        )
        data = [b"\0" if type(item) is int else _to_utf8(item) for item in distinct]
        segment_ids = np.repeat(
            np.arange(len(data)), np.fromiter(map(len, data), np.int64)
        )
        ids = self._byte_ids[np.frombuffer(b"".join(data), np.uint8)]
        ids, segment_ids = self._apply_merges(
            np.where(special_ids[segment_ids] < 0, ids, special_ids[segment_ids]),
            segment_ids,
        )
        counts = np.bincount(segment_ids, minlength=len(data))
        return (
            ids.astype(np.int32)[
                concat_ranges(sizes_to_offsets(counts)[codes], counts[codes])
            ],
            counts[codes],
        )

    def spell(self, ids: np.ndarray) -> bytes:
        """Decode token ids to bytes, skipping unknown ids."""
        ids = ids[(ids >= 0) & (ids < len(self._sizes))]
        return self._spellings[
            concat_ranges(self._offsets[ids], self._sizes[ids])
        ].tobytes()

    def stable_size(self, data: bytes) -> int:
        """Count the leading bytes of a partial pre-token whose tokens more input cannot change."""
        ends = sizes_to_offsets(self._sizes[self.merge([data])[0]])
        return int(ends[ends <= max(len(data) - self.lookahead, 0)][-1])

    def _apply_merges(
        self, ids: np.ndarray, segment_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Apply each segment's lowest-rank merge in vectorized passes until no merges remain."""
        no_merge = len(self._ranks)
        finished = [(ids[:0], segment_ids[:0])]
        while len(ids):
            starts = run_starts(segment_ids)
            ranks = np.append(
                self._ranks.get_indexer(ids[:-1] << 32 | ids[1:]), no_merge
            )
            ranks[ranks < 0] = no_merge
            ranks[starts - 1] = no_merge
            min_ranks = np.minimum.reduceat(ranks, starts).repeat(
                np.diff(starts, append=len(ids))
            )
            is_active = min_ranks < no_merge
            finished.append((ids[~is_active], segment_ids[~is_active]))

            positions = np.flatnonzero(is_active & (ranks == min_ranks))
            # When pairs overlap, as in "aaaa", merge every other one, starting from the left.
            overlap_starts = np.where(np.diff(positions, prepend=-2) > 1, positions, 0)
            positions = positions[
                (positions - np.maximum.accumulate(overlap_starts)) % 2 == 0
            ]
            ids[positions] = self._merged_ids[ranks[positions]]
            is_active[positions + 1] = False
            ids = ids[is_active]
            segment_ids = segment_ids[is_active]
        ids, segment_ids = map(np.concatenate, zip(*finished, strict=True))
        order = np.argsort(segment_ids, kind="stable")
        return ids[order], segment_ids[order]


def compute_lookahead(merges: Iterable[tuple[bytes, bytes]]) -> int:
    """Return the maximum number of trailing bytes whose tokens can change with more input.

    A change propagates one token to the left when that token can merge with a changed neighbour,
    and each step uses a later merge than the previous one. ``chain_sizes`` maps each token to the
    size in bytes of the longest such chain that ends at it.
    """
    chain_sizes: dict[bytes, int] = {}
    known_tokens = {bytes([byte]) for byte in range(256)}
    for left, right in merges:
        if (
            left not in known_tokens
            or right not in known_tokens
            or left + right in known_tokens
        ):
            raise ValueError(
                "each merge must make a new token from tokens made before it"
            )
        known_tokens.add(left + right)
        tail_size = max(
            chain_sizes.get(right[:size], 0) for size in range(1, len(right) + 1)
        )
        chain_sizes[left] = max(chain_sizes.get(left, 0), len(left) + tail_size)
    return max(chain_sizes.values(), default=0)


class Encoder:
    """Splits a stream of text chunks into segments, emitting each once its tokens are stable.

    Only the incomplete tail of the input is buffered between chunks. The buffer is bounded by the
    lookahead plus one token and one special token, even within an arbitrarily long word.
    """

    def __init__(self, vocabulary: Vocabulary) -> None:
        self._vocabulary = vocabulary
        special_tokens = sorted(vocabulary.specials, key=len, reverse=True)
        self._special = regex.compile(
            "|".join(map(regex.escape, special_tokens)) or "(?!)"
        )
        self._special_chars = max(map(len, special_tokens), default=1)
        self._unsplit = ""
        self._unmerged = b""

    @property
    def held_bytes(self) -> int:
        return len(self._unmerged) + len(self._unsplit.encode())

    def feed(self, chunk: str, final: bool = False) -> list[Segment]:
        """Consume a chunk and return stable segments. ``final`` flushes and resets the encoder."""
        text = self._unsplit + chunk
        start = 0
        segments = []
        # A special token starting at or after this offset may be incomplete.
        safe_end = len(text) if final else max(len(text) - self._special_chars + 1, 0)
        for match in self._special.finditer(text):
            if match.start() < safe_end:
                segments += self._split(text[start : match.start()], final=True)
                segments.append(self._vocabulary.specials[match[0]])
                start = match.end()
        segments += self._split(text[start:safe_end], final)
        self._unsplit += text[max(start, safe_end) :]
        return segments

    def _split(self, text: str, final: bool) -> list[Segment]:
        segments = _select_pretokenizer_pattern(text).findall(text)
        # The last pre-token may grow, and a single letter may still join a preceding apostrophe.
        pending = (
            []
            if final or not segments
            else segments[-2 if len(segments[-1]) == 1 else -1 :]
        )
        del segments[len(segments) - len(pending) :]
        if segments and self._unmerged:
            segments[0], self._unmerged = self._unmerged + segments[0].encode(), b""
        self._unsplit = "".join(pending)
        if pending and len(pending[0]) > 3:
            # Two characters are enough for the regex to resume the same kind of pre-token.
            data = self._unmerged + pending[0][:-2].encode()
            stable_size = (
                self._vocabulary.stable_size(data)
                if len(data) > self._vocabulary.lookahead
                else 0
            )
            segments.append(data[:stable_size])
            self._unmerged, self._unsplit = (
                data[stable_size:],
                self._unsplit[len(pending[0]) - 2 :],
            )
        return segments


def decode_stream(
    vocabulary: Vocabulary, chunks: Iterable[np.ndarray]
) -> Iterator[str]:
    """Decode chunks of token ids to text, buffering at most one incomplete character.

    Invalid UTF-8 is replaced with U+FFFD.
    """
    decoder = codecs.getincrementaldecoder("utf-8")("replace")
    for ids in chunks:
        yield decoder.decode(vocabulary.spell(ids))
    yield decoder.decode(b"", final=True)


_NON_LATIN_PATTERN = regex.compile(r"[^\x00-ͯ - ]")


def _select_pretokenizer_pattern(text: str) -> regex.Pattern:
    return _compile_pretokenizer_pattern(_NON_LATIN_PATTERN.search(text) is not None)


@cache
def _compile_pretokenizer_pattern(any_script: bool) -> regex.Pattern:
    """Compile the regex. ``any_script`` excludes letters and digits too new for ``tokenizers``."""
    classes = {name: rf"\p{{{name}}}" for name in "LN"}
    if any_script:
        characters = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x110000)]))
        for name, pattern in classes.items():
            remove_known = tokenizers.normalizers.Replace(
                tokenizers.Regex(f"{pattern}+"), ""
            )
            unknown = remove_known.normalize_str(
                "".join(regex.findall(pattern, characters))
            )
            classes[name] = (
                f"[{pattern}--[{_to_regex_ranges(unknown)}]]" if unknown else pattern
            )
    return regex.compile(_PRETOKENIZER_TEMPLATE.format(**classes), regex.VERSION1)


def _to_regex_ranges(characters: str) -> str:
    code_points = np.array([ord(character) for character in characters])
    runs = np.split(code_points, np.flatnonzero(np.diff(code_points) > 1) + 1)
    return "".join(f"{chr(run[0])}-{chr(run[-1])}" for run in runs)


def _to_utf8(segment: str | bytes) -> bytes:
    return segment.encode() if isinstance(segment, str) else segment


def _byte_alphabet() -> dict[str, int]:
    """Map vocabulary characters to bytes. Visible bytes are unchanged; the rest start at U+0100."""
    visible = [
        byte for byte in range(256) if chr(byte).isprintable() and byte != ord(" ")
    ]
    remapped = sorted(set(range(256)) - set(visible))
    return {chr(byte): byte for byte in visible} | {
        chr(256 + n): b for n, b in enumerate(remapped)
    }


def _validate_byte_level_bpe(config: dict) -> None:
    model = config["model"]
    pretokenizer = config["pre_tokenizer"] or {}
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    unsupported_flags = ("single_word", "lstrip", "rstrip")
    if (
        (model["type"], pretokenizer.get("type")) != ("BPE", "ByteLevel")
        or config["normalizer"]
        or pretokenizer["add_prefix_space"]
        or not pretokenizer.get("use_regex", True)
        or any(map(model.get, unsupported_options))
        or any(
            token[flag]
            for token in config["added_tokens"]
            for flag in unsupported_flags
        )
    ):
        raise ValueError("only plain byte-level BPE tokenizers are supported")
