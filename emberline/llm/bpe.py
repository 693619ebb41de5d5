"""Byte-level BPE using dynamic programming over text prefixes instead of replaying merges.

A token sequence is the BPE encoding of its text if and only if every adjacent pair is *compatible*, meaning that
encoding their concatenated bytes yields the same two tokens. Each prefix therefore has a unique last token: the only
suffix token compatible with the last token of the preceding prefix. An Aho-Corasick automaton finds the suffix tokens
in one pass, and backtracking from the end recovers the ids. Runtime is linear in the text length.
"""

import codecs
import json
import math
import re
from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from tokenizers import pre_tokenizers

from emberline.llm import batches
from emberline.llm.segments import SegmentEncoder, pack

MAX_CACHED_PAIRS = 2**20
# Fast path: most segments are a single Latin word, which the pre-tokenizer would not split.
ONE_LATIN_WORD = re.compile(" ?[A-Za-zÀ-ÖØ-öø-ÿ]+")


def _unicode_to_bytes() -> dict[str, int]:
    """Map byte-level vocabulary characters to byte values. Visible Latin-1 characters map to their code points."""
    printable = [
        byte for byte in range(256) if chr(byte).isprintable() and chr(byte) != " "
    ]
    remapped = sorted(set(range(256)) - set(printable))
    return {chr(byte): byte for byte in printable} | {
        chr(256 + index): byte for index, byte in enumerate(remapped)
    }


def _require_plain_byte_level(config: dict) -> None:
    model = config["model"]
    pre_tokenizer = config.get("pre_tokenizer") or {}
    model_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    token_options = ("single_word", "lstrip", "rstrip")
    if (
        (model.get("type"), pre_tokenizer.get("type")) != ("BPE", "ByteLevel")
        or config.get("normalizer")
        or pre_tokenizer["add_prefix_space"]
        or not pre_tokenizer.get("use_regex", True)
        or any(map(model.get, model_options))
        or any(
            token[option]
            for token in config["added_tokens"]
            for option in token_options
        )
        or not _unicode_to_bytes().keys() <= model["vocab"].keys()
    ):
        raise ValueError(
            "only plain byte-level BPE is supported: all 256 bytes, no normaliser, prefix or suffix"
        )


class BytePairCodec:
    """Byte-level BPE codec for the contents of a ``tokenizer.json``. Lookup tables are built once and sent to tasks."""

    def __init__(self, tokenizer_json: str):
        config = json.loads(tokenizer_json)
        _require_plain_byte_level(config)
        vocabulary = config["model"]["vocab"]
        char_to_byte = _unicode_to_bytes()
        self.added_tokens = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        longest_first = sorted(self.added_tokens, key=len, reverse=True)
        self._added_pattern = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )
        # Use the library's own pre-tokenizer, because which characters are letters depends on the Unicode version.
        self._splitter = pre_tokenizers.ByteLevel(add_prefix_space=False)
        self._byte_chars = "".join(sorted(char_to_byte, key=char_to_byte.get))

        base_tokens = vocabulary.keys() - self.added_tokens.keys()
        id_to_bytes = {
            vocabulary[text]: bytes(map(char_to_byte.get, text)) for text in base_tokens
        }
        id_to_bytes |= {
            token: text.encode() for text, token in self.added_tokens.items()
        }
        self._spellings = pa.array(
            [id_to_bytes.get(token, b"") for token in range(max(id_to_bytes) + 1)],
            pa.binary(),
        )

        self._merge_ranks: dict[tuple[int, int], int] = {}
        # Maps each token to (merge rank, left part, right part). Single bytes have rank -1.
        self._origins = {vocabulary[char]: (-1, None, None) for char in char_to_byte}
        self._remembered: dict[int, bool] = {}
        self._learn_merges(config["model"]["merges"], vocabulary)
        self._automaton = ahocorasick.Automaton()
        for text, token in vocabulary.items():
            if token in self._origins:
                self._automaton.add_word(text, (token, len(text)))
        self._automaton.make_automaton()

    def _learn_merges(self, merges: list, vocabulary: dict[str, int]) -> None:
        """Register reachable merges, skipping any always pre-empted by an earlier merge across the pair's boundary."""
        pairs = [
            merge.split(" ") if isinstance(merge, str) else merge for merge in merges
        ]
        forward_refs = set()
        for rank, (first, second) in enumerate(pairs):
            left, right, token = (
                vocabulary[first],
                vocabulary[second],
                vocabulary[first + second],
            )
            missing_parts = {
                part for part in (left, right) if part not in self._origins
            }
            forward_refs |= missing_parts
            if not missing_parts and self.compatible(left, right):
                if token in forward_refs:
                    raise ValueError(
                        f"the merge that makes {first + second!r} is listed after one that uses it"
                    )
                self._merge_ranks[left, right] = rank
                self._origins[token] = rank, left, right

    def compatible(self, left: int, right: int) -> bool:
        """Return whether encoding the concatenated bytes of two tokens yields the same two tokens.

        Undoes their merges in reverse rank order. The tokens are incompatible if, at any step, the two parts at the
        boundary could have merged before the merge just undone. On equal ranks, the leftmost merge applies first.
        """
        rank_limit = math.inf
        while self._merge_ranks.get((left, right), math.inf) >= rank_limit:
            left_rank, _, left_suffix = self._origins[left]
            right_rank, right_prefix, _ = self._origins[right]
            if left_rank > right_rank:
                rank_limit, left = left_rank, left_suffix
            elif right_rank >= 0:
                rank_limit, right = right_rank + 1, right_prefix
            else:
                return True
        return False

    def _encode_piece(self, piece: str) -> list[int]:
        # last_tokens[i] is the last token of the prefix ending at i; the previous token ends at backpointers[i].
        last_tokens = []
        backpointers = []
        cache = self._remembered
        for end, (token, length) in self._automaton.iter(piece):
            if end < len(last_tokens):
                continue
            if end >= length:
                pair_key = last_tokens[end - length] << 32 | token
                is_compatible = cache.get(pair_key)
                if is_compatible is None:
                    is_compatible = cache[pair_key] = self.compatible(
                        last_tokens[end - length], token
                    )
                    if len(cache) > MAX_CACHED_PAIRS:
                        cache.clear()
                if not is_compatible:
                    continue
            last_tokens.append(token)
            backpointers.append(end - length)
        ids, end = [], len(piece) - 1
        while end >= 0:
            ids.append(last_tokens[end])
            end = backpointers[end]
        return ids[::-1]

    def encode(self, text: str) -> list[int]:
        """Encode text as token ids. Added tokens are emitted only where they appear literally in the text."""
        ids = []
        for part in self._added_pattern.split(text):
            if part in self.added_tokens:
                ids.append(self.added_tokens[part])
            elif ONE_LATIN_WORD.fullmatch(part):
                ids += self._encode_piece(
                    codecs.charmap_decode(part.encode(), "strict", self._byte_chars)[0]
                )
            else:
                for piece, _ in self._splitter.pre_tokenize_str(part):
                    ids += self._encode_piece(piece)
        return ids

    def encode_all(self, text_batches: Iterator[pa.Array]) -> Iterator[pa.ListArray]:
        """Apply :meth:`encode` to a task's text batches, encoding each distinct word once."""
        encoder = SegmentEncoder(
            lambda segments: map(pack, map(self.encode, segments)),
            list(self.added_tokens),
        )
        return (encoder.encode(texts.fill_null("")) for texts in text_batches)

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        """Decode each list of token ids to a string."""
        offsets = batches.lengths_to_offsets(
            pc.list_value_length(id_lists).fill_null(0).to_numpy()
        )
        ids = id_lists.flatten()
        in_range = pc.and_(pc.greater_equal(ids, 0), pc.less(ids, len(self._spellings)))
        token_bytes = self._spellings.take(pc.if_else(in_range, ids, None)).fill_null(
            b""
        )
        joined = pc.binary_join(batches.as_lists(token_bytes, offsets), b"")
        return pa.array(
            [text.decode(errors="replace") for text in joined.to_pylist()], pa.string()
        )


def encode(text: Column, codec: BytePairCodec) -> Column:
    """Encode a text column as arrays of integer token ids.

    Null or empty text yields an empty array. Input is never truncated, and runtime is linear even for very long
    words. Rows are encoded independently, so duplicate texts get identical ids regardless of other columns.
    """

    @batches.batch_udf("array<int>")
    def bpe_encode(text_batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return codec.encode_all(text_batches)

    return bpe_encode(text)


def decode(ids: Column, codec: BytePairCodec) -> Column:
    """Decode arrays of token ids to text, including added tokens.

    A null array yields an empty string, null and unknown ids are skipped, and invalid UTF-8 is replaced with U+FFFD.
    """

    @batches.batch_udf("string")
    def bpe_decode(id_batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return map(codec.decode, id_batches)

    return bpe_decode(ids)


def round_trip(text: Column, codec: BytePairCodec) -> Column:
    """Run :func:`encode` and then :func:`decode` in one Python worker to verify a corpus.

    Returns a struct of ``ids``, packed as binary little-endian unsigned 32-bit integers, and the ``decoded`` text.
    """

    @batches.batch_udf("ids binary, decoded string")
    def bpe_round_trip(text_batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for id_lists in codec.encode_all(text_batches):
            ids, offsets = batches.flatten_lists(id_lists)
            yield batches.as_structs(
                ids=batches.as_binaries(ids.astype("<u4"), offsets),
                decoded=codec.decode(id_lists),
            )

    return bpe_round_trip(text)
