"""Test bin completion against exhaustive search, and best-fit packing for a lossless round trip."""

import random
import zlib
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from marginbook.llm.best_fit_packing import pack_best_fit
from marginbook.llm.bin_completion import (
    best_fit,
    count_bins,
    solve_bin_completion,
    bin_count_lower_bound,
    is_dominated,
)
from marginbook.llm.packing import assemble_sequences
from marginbook.llm.queries import (
    BYTE_TOKENIZER_NAME,
    pack_corpus_best_fit,
    read_corpus_table,
    get_default_tokenizer_file,
)
from tests.compare import assert_rows_equal
from tests.llm.corpus import random_text, table


@pytest.fixture(scope="module")
def tokenizer_file():
    return get_default_tokenizer_file(BYTE_TOKENIZER_NAME)


@pytest.fixture(scope="module")
def plain_ids(tokenizer_file):
    tokenizer = Tokenizer.from_file(tokenizer_file)
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]


def length_histogram(lengths, capacity):
    return np.bincount(np.array(lengths, int), minlength=capacity + 1)


def reference_best_fit(lengths, capacity):
    residuals = []
    for length in sorted(lengths, reverse=True):
        best_residual = min(
            (residual for residual in residuals if residual >= length), default=None
        )
        if best_residual is not None:
            residuals.remove(best_residual)
        residuals.append((best_residual or capacity) - length)
    return len(residuals)


def optimal_bin_count(lengths, capacity):
    """Return the minimum bin count, using a bitmask DP over (bin count, load of the last bin)."""
    best = [(0, capacity)]
    for subset in range(1, 2 ** len(lengths)):
        members = [n for n in range(len(lengths)) if subset >> n & 1]
        prev_states = [(*best[subset ^ 1 << n], lengths[n]) for n in members]
        best.append(
            min(
                (bins, load + size) if load + size <= capacity else (bins + 1, size)
                for bins, load, size in prev_states
            )
        )
    return best[-1][0]


def assert_valid_packing(packing, counts):
    packed_counts = np.zeros_like(counts)
    for pattern, bins in packing:
        assert bins > 0 and 0 < sum(length * count for length, count in pattern) < len(
            counts
        )
        for length, count in pattern:
            packed_counts[length] += count * bins
    assert packed_counts.tolist() == counts.tolist()


def test_bin_completion_finds_optimum_missed_by_best_fit():
    rng = random.Random(1)
    num_improved = 0
    num_above_bound = 0
    for _ in range(500):
        capacity = rng.randint(10, 60)
        lengths = [
            rng.randint(capacity // 5, capacity * 3 // 5)
            for _ in range(rng.randint(0, 10))
        ]
        counts = length_histogram(lengths, capacity)
        packing = solve_bin_completion(counts)
        baseline = best_fit(counts)
        assert_valid_packing(packing, counts)
        assert_valid_packing(baseline, counts)
        assert (
            count_bins(packing)
            == optimal_bin_count(lengths, capacity)
            >= bin_count_lower_bound(counts)
        )
        assert count_bins(baseline) == reference_best_fit(lengths, capacity)
        num_improved += count_bins(packing) < count_bins(baseline)
        num_above_bound += count_bins(packing) > bin_count_lower_bound(counts)
    assert num_improved >= 5 and num_above_bound >= 5


@settings(max_examples=300, deadline=None)
@given(
    st.lists(st.integers(1, 9), max_size=4),
    st.integers(0, 3),
    st.sets(st.integers(1, 20)),
)
def test_is_dominated_matches_brute_force_swap_search(
    packed_lengths, waste, excluded_lengths
):
    expected = any(
        sum(subset) <= piece <= sum(subset) + waste and subset != (piece,)
        for size in range(len(packed_lengths) + 1)
        for subset in combinations(packed_lengths, size)
        for piece in excluded_lengths
    )
    excluded_mask = sum(1 << piece for piece in excluded_lengths)
    assert (
        is_dominated(tuple(Counter(packed_lengths).items()), waste, excluded_mask)
        == expected
    )


def test_bin_completion_scales_to_billions_of_pieces():
    # Worst case for best-fit decreasing: it uses 11/9 times the optimal number of bins.
    counts = length_histogram([51] * 6 + [27] * 6 + [26] * 6 + [23] * 12, 100) * 10**9
    assert_valid_packing(solve_bin_completion(counts), counts)
    assert count_bins(solve_bin_completion(counts)) == 9 * 10**9
    assert count_bins(solve_bin_completion(counts, steps=0)) == 11 * 10**9


@pytest.mark.parametrize("steps", [1, 7, 300, 3000])
def test_step_limited_search_returns_valid_packing(steps):
    counts = length_histogram(np.random.default_rng(steps).integers(40, 200, 5000), 512)
    packing = solve_bin_completion(counts, steps)
    assert_valid_packing(packing, counts)
    assert (
        bin_count_lower_bound(counts)
        <= count_bins(packing)
        <= count_bins(best_fit(counts))
    )


def test_packing_round_trips_documents(spark, tokenizer_file, plain_ids):
    rng = random.Random(2)
    rows = [(n, random_text(rng, rng.randint(1, 60))) for n in range(60)]
    rows += [(n, "the same text again") for n in range(60, 90)]
    rows += [(90, None), (91, ""), (None, "no id"), (92, "twice"), (92, "twice")]
    rows += [
        (93, " go" * 99),
        (94, " go" * 100),
        (95, " go" * 199),
        (96, " go" * 99_999),
    ]
    pieces_df = pack_best_fit(
        table(spark, rows), tokenizer_file, 2, sequence_length=100
    )
    sequences = sorted(
        assemble_sequences(pieces_df, pad_id=-1, sequence_length=100).collect()
    )

    unpacked = []
    for index, sequence in enumerate(sequences):
        next_offset = 0
        for offset, length, doc_id, start in sequence.boundaries:
            assert offset == next_offset
            unpacked.append(
                (doc_id, start, sequence.input_ids[offset : offset + length])
            )
            next_offset += length
        assert sequence.sequence_id == index and next_offset <= 100
    expected = [
        (doc_id, max(end - 100, 0), ids[max(end - 100, 0) : end])
        for doc_id, ids in [(doc_id, plain_ids(text)) for doc_id, text in rows]
        for end in range(len(ids), 0, -100)
    ]
    assert_rows_equal(unpacked, expected)
    assert len(sequences) <= reference_best_fit([len(ids) for *_, ids in expected], 100)


def test_packing_plan_beats_best_fit_across_partitions(spark, tokenizer_file):
    lengths = [51] * 6 + [27] * 6 + [26] * 6 + [23] * 12
    docs_df = table(
        spark, [(n, " go" * (length - 1)) for n, length in enumerate(lengths)]
    )
    pieces_df = pack_best_fit(docs_df, tokenizer_file, 2, sequence_length=100)
    assert_rows_equal(
        pieces_df.groupBy("sequence_id").sum("length"), [(n, 100) for n in range(9)]
    )


def test_empty_input_returns_no_rows(spark, tokenizer_file):
    assert pack_best_fit(table(spark, []), tokenizer_file, 2).collect() == []


def test_packs_sample_corpus(spark, data_root, plain_ids):
    data_dir = str(data_root / "sf0.01")
    docs = read_corpus_table(spark, data_dir, "documents").collect()
    ids = {doc.doc_id: np.array(plain_ids(doc.text), "<u4") for doc in docs}
    pieces = pack_corpus_best_fit(spark, data_dir).collect()
    lengths_by_doc = defaultdict(list)
    next_offsets = Counter()
    for piece in sorted(pieces, key=lambda piece: piece.piece):
        prev_lengths = lengths_by_doc[piece.doc_id]
        assert (piece.piece, piece.start) == (len(prev_lengths), sum(prev_lengths))
        assert piece.length == 1024 or piece.piece == 0
        assert piece.ids_crc32 == zlib.crc32(
            ids[piece.doc_id][piece.start :][: piece.length]
        )
        lengths_by_doc[piece.doc_id].append(piece.length)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == next_offsets[piece.sequence_id] <= 1024 - piece.length
        next_offsets[piece.sequence_id] += piece.length
    assert all(sum(lengths_by_doc[doc_id]) == len(ids[doc_id]) for doc_id in ids)
    assert len(next_offsets) <= reference_best_fit(
        [piece.length for piece in pieces], 1024
    )
