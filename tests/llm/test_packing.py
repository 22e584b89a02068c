import random
import zlib
from collections import Counter, defaultdict
from itertools import chain, combinations, permutations
from unittest.mock import Mock

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer
from tokenizers.models import BPE
from tokenizers.pre_tokenizers import ByteLevel, Whitespace

from shelfrank.llm.bins import best_fit_decreasing, improve_by_swaps
from shelfrank.llm.packing import assemble_sequences, pack_documents, pack_pieces
from shelfrank.llm.queries import packed_pieces, read_table
from shelfrank.llm.tokenizing import BatchTokenizer, read_tokenizer
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    documents,
    generate_prose,
    table,
    with_conflicting_columns,
)

FRAGMENTS = [*"  \n\n\t\xa0\u3000\x1cé7.,!<'", "the", "'s", "<|endoftext|>"]


@pytest.fixture(scope="module")
def tokenizers():
    return Tokenizer.from_str(read_tokenizer()), BatchTokenizer(read_tokenizer())


def assert_packed_without_gaps(pieces, capacity: int) -> int:
    sequence_lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == sequence_lengths[piece.sequence_id]
        sequence_lengths[piece.sequence_id] += piece.length
    assert max(sequence_lengths.values()) <= capacity
    return len(sequence_lengths)


def assert_same_token_ids(
    reference: Tokenizer, batched: BatchTokenizer, texts: list[str]
) -> None:
    actual = [ids.tolist() for ids in batched.encode(pa.chunked_array([texts]))]
    assert actual == [
        reference.encode(text, add_special_tokens=False).ids for text in texts
    ]


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(
        st.none() | st.lists(st.sampled_from(FRAGMENTS), max_size=20).map("".join),
        min_size=1,
        max_size=5,
    )
)
def test_splitting_texts_into_segments_preserves_token_ids(tokenizers, texts):
    reference, batched = tokenizers
    actual = batched.encode(pa.chunked_array([["skipped", *texts]], pa.string())[1:])
    assert [ids.tolist() for ids in actual] == [
        reference.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


def test_swaps_use_fewer_bins_than_best_fit():
    initial_bins = best_fit_decreasing([5, 4, 4, 3, 2, 2], 10)
    assert (len(initial_bins), len(improve_by_swaps(initial_bins, 10))) == (3, 2)


@pytest.mark.parametrize("seed", range(20))
def test_local_search_preserves_items_and_reaches_lower_bound_or_local_optimum(seed):
    lengths = random.Random(seed).choices(range(18, 55), k=50)
    bins = improve_by_swaps(best_fit_decreasing(lengths, 100), 100)
    assert Counter(chain(*bins)) == Counter(lengths) and max(map(sum, bins)) <= 100
    swap_improves = [
        max(sum(source_bin), sum(target_bin))
        < sum(target_bin) + sum(moved) - sum(returned)
        <= 100
        for source_bin, target_bin in permutations(bins, 2)
        for num_moved, num_returned in ((1, 0), (1, 1), (2, 1), (1, 2))
        for moved in combinations(source_bin, num_moved)
        for returned in combinations(target_bin, num_returned)
    ]
    assert len(bins) == -(-sum(lengths) // 100) or not any(swap_improves)


def test_duplicates_are_distributed_across_shards_with_disjoint_sequences(spark):
    pieces_df = with_conflicting_columns(
        table(spark, [(25,)] * 2000, {"length": pa.int64()}), "shard", "lot", "offset"
    )
    packed_rows = pack_pieces(pieces_df, 100, per_shard=250).collect()
    assert (
        len(packed_rows) == 2000
        and 500 <= assert_packed_without_gaps(packed_rows, 100) < 509
    )
    assert max(Counter(piece.sequence_id % 9 for piece in packed_rows).values()) < 300
    assert_conflicting_columns_preserved(packed_rows)


def test_edge_case_rows_round_trip_through_packed_sequences(spark, tokenizers):
    rows = [
        (1, None),
        (2, ""),
        (None, "no id"),
        (3, "twice"),
        (3, "twice"),
        (4, " a" * 63),
        (5, generate_prose(0, 30_000)),
    ]
    packed_df = pack_documents(
        with_conflicting_columns(documents(spark, rows), "length"),
        capacity=64,
        with_ids=True,
    )
    sequences = dict(
        assemble_sequences(packed_df).select("sequence_id", "ids").collect()
    )
    pieces = packed_df.collect()
    assert_packed_without_gaps(pieces, 64)
    expected_ids = {
        doc_id: tokenizers[0].encode(text or "").ids + [0] for doc_id, text in rows
    }
    assert sum(piece.length for piece in pieces) == sum(
        len(expected_ids[doc_id]) for doc_id, _ in rows
    )
    for piece in pieces:
        assert piece.length == 64 or piece.piece == 0
        actual_ids = sequences[piece.sequence_id][
            piece.offset : piece.offset + piece.length
        ]
        assert (
            actual_ids
            == expected_ids[piece.doc_id][piece.start : piece.start + piece.length]
        )
    assert pack_documents(documents(spark, [])).collect() == []


def test_sample_corpus_packs_within_one_percent_of_lower_bound(
    spark, data_dir, tokenizers
):
    doc_rows = (
        read_table(spark, data_dir, "documents").select("doc_id", "text").collect()
    )
    expected_ids = {
        doc_id: np.array(tokenizers[0].encode(text).ids + [0], "<u4")
        for doc_id, text in doc_rows
    }
    pieces = packed_pieces(spark, data_dir).collect()
    total_tokens = sum(map(len, expected_ids.values()))
    assert sum(piece.length for piece in pieces) == total_tokens
    assert all(
        row.ids_crc32
        == zlib.crc32(expected_ids[row.doc_id][row.start : row.start + row.length])
        for row in pieces
    )
    assert assert_packed_without_gaps(pieces, 2048) <= 1.01 * total_tokens / 2048


def test_trailing_whitespace_is_tokenized_independently_of_next_text(tokenizers):
    (reference, batched), texts = tokenizers, ["one\n\n", "two"]
    actual = [ids.tolist() for ids in batched.encode(pa.chunked_array([texts]))]
    assert actual == [
        reference.encode(text, add_special_tokens=False).ids for text in texts
    ]


def test_uncached_words_are_concatenated_into_fewer_tokenizer_inputs(tokenizers):
    # The words are synthetic test data.
    batched = BatchTokenizer(read_tokenizer())
    texts = [generate_prose(seed, 1000).replace("e", "3") for seed in range(5)]
    batched._tokenizer = spy = Mock(
        wraps=batched._tokenizer, model=batched._tokenizer.model
    )
    assert_same_token_ids(tokenizers[0], batched, texts)
    assert (
        0
        < sum(len(call.args[0]) for call in spy.encode_batch_fast.call_args_list)
        < 250
    )


def test_cached_words_avoid_tokenizer_calls_and_full_cache_scan(tokenizers):
    batched = BatchTokenizer(read_tokenizer())
    pool = pa.default_memory_pool()
    # Warm the cache with synthetic words.
    for seed in range(3):
        batched.encode(pa.chunked_array([[generate_prose(seed, 20_000)]]))
    batched._tokenizer = spy = Mock(wraps=batched._tokenizer)
    bytes_before = pool.total_bytes_allocated()
    assert_same_token_ids(
        tokenizers[0], batched, [generate_prose(seed, 10) for seed in range(3)]
    )
    assert pool.total_bytes_allocated() - bytes_before < 2**16 and not spy.mock_calls


def test_hash_collisions_do_not_change_token_ids(tokenizers, monkeypatch):
    monkeypatch.setattr(xxhash, "xxh32_intdigest", len)
    batched = BatchTokenizer(read_tokenizer())
    rng = random.Random(0)
    # The random texts are synthetic test data.
    for _ in range(200):
        texts = [
            "".join(rng.choices(FRAGMENTS, k=rng.randrange(12))) for _ in range(40)
        ]
        assert_same_token_ids(tokenizers[0], batched, texts)


@pytest.mark.parametrize(
    "quirk",
    ["missing byte", "word suffix", "added accent", "added word", "other splitter"],
)
def test_token_ids_match_reference_for_nonstandard_bpe_configs(quirk):
    alphabet = sorted(
        set(ByteLevel.alphabet()) - ({"o"} if quirk == "missing byte" else set())
    )
    vocabulary = {
        token: token_id
        for token_id, token in enumerate(
            [*alphabet, *(f"{byte}</w>" for byte in alphabet)]
        )
    }
    reference = Tokenizer(
        BPE(vocabulary, [], end_of_word_suffix="</w>" if quirk == "word suffix" else "")
    )
    reference.pre_tokenizer = (
        Whitespace() if quirk == "other splitter" else ByteLevel(add_prefix_space=False)
    )
    reference.add_tokens({"added accent": ["é,"], "added word": ["or"]}.get(quirk, []))
    assert_same_token_ids(
        reference,
        BatchTokenizer(reference.to_str()),
        ["one café, or 2 or 3", " more, or one more"],
    )


@pytest.mark.parametrize(("token", "merges"), [("one", []), ("e\xff", [("e", "\xff")])])
def test_words_are_encoded_separately_when_concatenation_would_change_token_ids(
    token, merges
):
    vocabulary = {
        entry: token_id for token_id, entry in enumerate([*ByteLevel.alphabet(), token])
    }
    reference = Tokenizer(BPE(vocabulary, merges, ignore_merges=not merges))
    reference.pre_tokenizer = ByteLevel(add_prefix_space=False)
    assert_same_token_ids(
        reference, BatchTokenizer(reference.to_str()), ["one more", "one"]
    )


def test_token_ids_match_reference_for_unicode_letters_marks_and_spaces(tokenizers):
    # The texts are synthetic test data.
    characters = map(chr, [*range(0x3100), 0x4E2D, 0xFEFF, 0x1F600])
    assert_same_token_ids(
        *tokenizers,
        [f"{char} a{char}s {char}{char}\n\n{char}t \n{char}" for char in characters],
    )
