"""Batch tokenization that encodes each distinct word only once."""

import json
import os
import string
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from tokenizers import Tokenizer
from tokenizers.models import BPE
from tokenizers.pre_tokenizers import ByteLevel

from shelfrank.llm.arrays import to_binary_array

DEFAULT_TOKENIZER = "byte_bpe_50k.json"

_SEGMENTS_PER_RUN = 64
_CACHE_BYTES = 16 * 2**20
# Added tokens that match only whole words treat the underscore as a word character.
_PUNCTUATION = string.punctuation.replace("_", "").encode()
# UTF-8 lead bytes of the non-ASCII whitespace characters.
_WHITESPACE_LEAD_BYTES = b"\xc2\xe1\xe2\xe3"
# Latin, Greek and Cyrillic letters, on which the Unicode tables of Arrow and of the tokenizer agree.
_SINGLE_WORD_PATTERN = r"^ ?[^\P{L}\x{530}-\x{10FFFF}]+$"
# A byte-level vocabulary maps printable bytes to themselves and the rest to code points starting at 256.
_NON_PRINTABLE_MASK = np.isin(np.arange(256), [*range(0x21), *range(0x7F, 0xA1), 0xAD])
_BYTE_TO_UNICODE = np.where(
    _NON_PRINTABLE_MASK, 255 + _NON_PRINTABLE_MASK.cumsum(), np.arange(256)
).astype("<u2")
# This byte never occurs in valid UTF-8.
_SEPARATOR = "\xff"


def read_tokenizer(path: str | None = None) -> str:
    """Read a ``tokenizer.json`` definition, defaulting to the byte-level BPE in ``$TOKENIZER_DIR``."""
    return Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)).read_text(
        "utf-8"
    )


class BatchTokenizer:
    """Produces exactly the same ids as ``Tokenizer.encode(text, add_special_tokens=False)``, without truncation.

    A byte-level tokenizer never merges across the last whitespace before a word, or between a word and trailing
    punctuation. Texts are split at these boundaries into *segments*. Most segments repeat, so their ids are stored
    in a size-limited cache. Uncached segments are concatenated at the same kind of boundary into *runs*, because the
    tokenizer's per-input overhead exceeds the cost of encoding a word. Single-word segments skip pre-tokenization
    and go directly to the tokenizer's model. For any other tokenizer type, each text is a single segment.

    A segment's ids are stored as packed 32-bit integers in a binary value, which Arrow copies faster than a list.
    """

    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._begins_word, self._ends_word = self._safe_bytes()
        self._widths = self._token_widths()
        self._memo = _TokenCache()

    def encode(self, texts: pa.ChunkedArray) -> list[np.ndarray]:
        """Return the token ids of each text, treating nulls as empty strings."""
        text_array = pa.concat_arrays(
            texts.fill_null("").cast(pa.large_string()).chunks
        )
        offsets = _byte_offsets(text_array)
        can_split = self._safe_cuts(text_array)
        can_split[offsets] = True
        split_offsets = np.flatnonzero(can_split)
        segments = _split_at_offsets(text_array, split_offsets).dictionary_encode()
        ids = self._ids_of(segments.dictionary, segments.indices.to_numpy())
        bounds = (
            _byte_offsets(ids.cast(pa.large_binary()))[
                np.searchsorted(split_offsets, offsets)
            ]
            // 4
        )
        return np.split(
            np.frombuffer(ids.buffers()[2], np.int32, bounds[-1]), bounds[1:-1]
        )

    def _safe_cuts(self, texts: pa.LargeStringArray) -> np.ndarray:
        """Return a mask over all byte offsets, including the end, marking splits known to preserve the token ids."""
        offsets = _byte_offsets(texts)
        data = _data_buffer(texts)
        can_split = np.zeros(len(data) + 1, bool)
        space_offsets = np.flatnonzero((data[:-1] == 0x20) | (data[:-1] == 0x0A))
        can_split[space_offsets] = self._begins_word[data[space_offsets + 1]]
        # Trailing whitespace must not be treated as preceding the next text's first word.
        can_split[offsets - 1] = False
        punct_offsets = np.flatnonzero(self._ends_word[data[1:]]) + 1
        can_split[punct_offsets] = (data[punct_offsets - 1] >= ord("a")) & (
            data[punct_offsets - 1] <= ord("z")
        )
        can_split[1:] |= can_split[:-1] & (data == 0x0A)
        return can_split

    def _ids_of(
        self, segments: pa.LargeStringArray, indices: np.ndarray
    ) -> pa.BinaryArray:
        """Look up or encode the distinct ``segments`` and return the token ids of those at ``indices``."""
        segment_bytes = segments.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
        hashes = np.fromiter(
            map(xxhash.xxh32_intdigest, segment_bytes), np.uint32, len(segment_bytes)
        )
        is_cached, cached_ids = self._memo.find(segments, hashes)
        new_segments = segments.filter(~is_cached)
        new_ids = self._encode_new(new_segments)
        self._memo.add(new_segments, hashes[~is_cached], new_ids)
        return pa.concat_arrays([cached_ids, new_ids]).take(
            _stable_partition_positions(is_cached)[indices]
        )

    def _encode_new(self, segments: pa.LargeStringArray) -> pa.BinaryArray:
        if self._widths is None or not len(segments):
            return to_binary_array(
                *_encode_texts(self._tokenizer, segments.to_pylist())
            )
        is_word = pc.match_substring_regex(segments, _SINGLE_WORD_PATTERN).to_numpy(
            zero_copy_only=False
        )
        parts = [
            self._encode_words(segments.filter(is_word)),
            self._encode_in_runs(segments.filter(~is_word)),
        ]
        return pa.concat_arrays(parts).take(_stable_partition_positions(is_word))

    def _encode_words(self, words: pa.LargeStringArray) -> pa.BinaryArray:
        """Encode many words per model input, terminating each with a separator that the model never merges."""
        model = self._tokenizer.model
        offsets = _byte_offsets(words)
        symbols = (
            _BYTE_TO_UNICODE[
                np.insert(_data_buffer(words), offsets[1:], ord(_SEPARATOR))
            ]
            .tobytes()
            .decode("utf-16-le")
        )
        starts = (offsets[:-1] + np.arange(len(words)))[::_SEGMENTS_PER_RUN]
        runs = [symbols[start:end] for start, end in pairwise([*starts, len(symbols)])]
        ids, _ = _encode_texts(Tokenizer(model), runs)
        is_separator = ids == model.token_to_id(_SEPARATOR)
        return to_binary_array(
            ids[~is_separator], np.diff(np.flatnonzero(is_separator), prepend=-1) - 1
        )

    def _encode_in_runs(self, segments: pa.LargeStringArray) -> pa.BinaryArray:
        offsets = _byte_offsets(segments)
        continues_run = self._safe_cuts(segments)[offsets]
        continues_run[::_SEGMENTS_PER_RUN] = False
        ids, _ = _encode_texts(
            self._tokenizer,
            _split_at_offsets(segments, offsets[~continues_run]).to_pylist(),
        )
        return to_binary_array(
            ids, np.diff(np.searchsorted(self._widths[ids].cumsum(), offsets, "right"))
        )

    def _token_widths(self) -> np.ndarray | None:
        """Return each token's byte length by id, or ``None`` if the model is not a plain byte-level BPE."""
        model = self._tokenizer.model
        vocabulary = self._tokenizer.get_vocab()
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        is_plain_bpe = (
            self._begins_word.any()
            and isinstance(model, BPE)
            and not (
                model.continuing_subword_prefix
                or model.end_of_word_suffix
                or model.ignore_merges
            )
            and [token for token in vocabulary if _SEPARATOR in token] == [_SEPARATOR]
            and all(
                model.token_to_id(byte) is not None for byte in ByteLevel.alphabet()
            )
            and all(
                token.content.isascii() and not token.content.isalpha()
                for token in added_tokens
            )
        )
        if not is_plain_bpe:
            return None
        widths = np.zeros(max(vocabulary.values()) + 1, np.int32)
        widths[list(vocabulary.values())] = list(map(len, vocabulary))
        return widths

    def _safe_bytes(self) -> tuple[np.ndarray, np.ndarray]:
        """Return two masks of byte values: those allowing a split before preceding whitespace, and after a preceding letter."""
        pre_tokenizer = self._tokenizer.pre_tokenizer
        settings = json.loads(pre_tokenizer.__getstate__()) if pre_tokenizer else {}
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        is_plain_byte_level = (
            self._tokenizer.normalizer is None
            and settings.items()
            >= {
                "type": "ByteLevel",
                "use_regex": True,
                "add_prefix_space": False,
            }.items()
            and not any(
                token.lstrip or token.rstrip or token.content.split() != [token.content]
                for token in added_tokens
            )
        )
        begins_word = (np.arange(256) > 0x20) & is_plain_byte_level
        begins_word[
            [
                *_WHITESPACE_LEAD_BYTES,
                *(token.content.encode()[0] for token in added_tokens),
            ]
        ] = False
        punctuation = set(_PUNCTUATION).difference(
            *(token.content.encode() for token in added_tokens)
        )
        return (
            begins_word,
            np.isin(np.arange(256), list(punctuation)) & is_plain_byte_level,
        )


class _TokenCache:
    """Cache of token ids by segment, indexed by sorted hashes so that a lookup reads only the entries it needs."""

    def __init__(self):
        # Sentinel entry: real segments are never empty, and the maximum hash keeps every search in bounds.
        self._stretches = pa.array([""], pa.large_string())
        self._ids = pa.array([b""])
        self._hashes = np.array([2**32 - 1], np.uint32)
        self._places = np.zeros(1, np.int32)

    def find(
        self, segments: pa.LargeStringArray, hashes: np.ndarray
    ) -> tuple[np.ndarray, pa.BinaryArray]:
        """Return a cache-hit mask and the ids of the hits. Text is compared to guard against hash collisions."""
        # Searches in ascending order are several times faster.
        order = np.argsort(hashes)
        positions = np.empty(len(hashes), np.int32)
        positions[order] = self._places[np.searchsorted(self._hashes, hashes[order])]
        is_cached = pc.equal(self._stretches.take(positions), segments).to_numpy(
            zero_copy_only=False
        )
        return is_cached, self._ids.take(positions[is_cached])

    def add(
        self, segments: pa.LargeStringArray, hashes: np.ndarray, ids: pa.BinaryArray
    ) -> None:
        order = np.argsort(hashes).astype(np.int32)
        arrays = (
            self._stretches,
            self._ids,
            self._hashes,
            self._places,
            segments,
            ids,
            hashes,
            order,
        )
        # The most frequent segments appear early, so a full cache stops growing instead of evicting entries.
        if not len(segments) or sum(array.nbytes for array in arrays) > _CACHE_BYTES:
            return
        insertion_points = np.searchsorted(self._hashes, hashes[order])
        self._hashes = np.insert(self._hashes, insertion_points, hashes[order])
        self._places = np.insert(
            self._places, insertion_points, len(self._stretches) + order
        )
        self._stretches, self._ids = pa.concat_arrays(
            [self._stretches, segments]
        ), pa.concat_arrays([self._ids, ids])


def _encode_texts(
    tokenizer: Tokenizer, texts: list[str]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated token ids of ``texts`` and the token count of each text."""
    ids, offsets = [], [0]
    for text in texts:
        ids += tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids
        offsets.append(len(ids))
    return np.fromiter(ids, np.int32, len(ids)), np.diff(offsets)


def _stable_partition_positions(mask: np.ndarray) -> np.ndarray:
    """Return each item's index after a stable partition that puts the items selected by ``mask`` first."""
    return np.where(mask, mask.cumsum(), mask.sum() + (~mask).cumsum()) - 1


def _byte_offsets(texts: pa.LargeStringArray | pa.LargeBinaryArray) -> np.ndarray:
    return np.frombuffer(texts.buffers()[1], np.int64, len(texts) + 1)


def _data_buffer(texts: pa.LargeStringArray) -> np.ndarray:
    return np.frombuffer(texts.buffers()[2], np.uint8, _byte_offsets(texts)[-1])


def _split_at_offsets(
    texts: pa.LargeStringArray, offsets: np.ndarray
) -> pa.LargeStringArray:
    """Return a zero-copy view of ``texts`` as the strings between consecutive byte ``offsets``."""
    return pa.LargeStringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets), texts.buffers()[2]
    )
