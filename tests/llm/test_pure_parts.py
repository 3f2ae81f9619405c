"""The parts that need no session, against brute force and exact round trips."""

import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from nodepulse.llm import byte_network, hamming_codes, near_duplicates, packing, pair_grammar, suffix_sort
from nodepulse.llm.word_ids import WordEncoder

RANDOM = np.random.default_rng(0)


@pytest.mark.parametrize("plain", [False, True])
@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_word_by_word_ids_equal_those_of_whole_texts(name, plain):
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    whole = Tokenizer.from_file(path)
    whole.encode_special_tokens = plain
    pick = random.Random(1)
    texts = ["", "<|endoftext|> a", "a <|endoftext|>b <|endoftext|>", "a", "x<|startoftext|> <|", "日本語 テ　ス", "\x1c x\x01 \x01", *("".join(pick.choices(" \n\tab'st.,1é\xa0\x01", k=n)) for n in range(400))]
    # Accents as own characters, letters that change their length in lower case, and marks that follow letters.
    texts += ["".join(pick.choices(["a", "Zé", "e\u0301", "İ", "Σ", "ß", "д", "'ll", "=\u0338", "…", ".", "7", "_", " ", "\n"], k=n)) for n in range(200)]
    assert [x.tolist() for x in WordEncoder(path, plain).encode(texts)] == [whole.encode(t, add_special_tokens=False).ids for t in texts]


def test_words_two_bits_apart_share_a_codeword():
    words = RANDOM.integers(0, 1 << 23, 3000)
    others = words ^ (1 << RANDOM.integers(0, 23, 3000)) ^ (1 << RANDOM.integers(0, 23, 3000))
    near = map(set, hamming_codes.near_codeword_indices(words).tolist())
    assert all(a & set(b) for a, b in zip(near, hamming_codes.near_codeword_indices(others).tolist()))


def test_fingerprints_three_bits_apart_share_a_key():
    values = RANDOM.integers(0, 1 << 63, 2000, dtype=np.uint64)
    others = values.copy()
    for _ in range(3):
        others ^= np.uint64(1) << RANDOM.integers(0, 64, 2000).astype(np.uint64)
    keys = []
    for some in (values, others):
        found = [set() for _ in some]
        for row, key in zip(*near_duplicates.fuzzy_keys(some)):
            found[row].add(int(key))
        keys.append(found)
    assert all(a & b for a, b in zip(*keys))


def test_suffixes_are_sorted():
    text = RANDOM.integers(97, 99, 3000).astype(np.uint8)
    text[1500:1900] = text[:400]
    starts = np.arange(2900)
    ends = np.minimum(starts + 250, 3000)
    order = suffix_sort.Suffixes(text, suffix_sort.PrefixHashes(text), starts, ends).sort()
    suffixes = [text[a:b].tobytes() for a, b in zip(starts, ends)]
    assert [suffixes[i] for i in order] == sorted(suffixes)


@pytest.mark.parametrize("vocabulary", [5000, 70000])
def test_pair_grammar_round_trip(vocabulary):
    for ids in (RANDOM.zipf(1.3, 50000) % 5000, np.zeros(0), np.full(101, 7)):
        grammar = pair_grammar.compress(ids.astype(np.uint32), vocabulary)
        assert (pair_grammar.expand(grammar) == ids).all()
        assert (pair_grammar.expand(grammar, 33, 50) == ids[33:83]).all()


def test_no_frequent_pair_is_left():
    passage = RANDOM.integers(0, 5000, 700)
    for ids in (np.full(100_000, 7), np.tile(passage, 40), RANDOM.zipf(1.2, 300_000) % 60_000):
        grammar = pair_grammar.compress(ids.astype(np.uint32), 60_000)
        pairs = np.stack([grammar.symbols[:-1], grammar.symbols[1:]])
        assert np.unique(pairs, axis=1, return_counts=True)[1].max(initial=0) < pair_grammar.LEAST_COUNT
        assert (pair_grammar.expand(grammar) == ids).all()


def test_packed_lengths_fit_and_lose_nothing():
    counts = {int(n): int(RANDOM.integers(1, 50)) for n in RANDOM.integers(1, 129, 60)}
    slots, sequences = packing.pack_histogram(counts, 128)
    used = np.zeros((sequences, 128), int)
    for s in slots:
        used[s.first_sequence : s.first_sequence + s.count, s.offset : s.offset + s.length] += 1
    assert used.max() == 1 and used.any(axis=1).all()
    assert {n: sum(s.count for s in slots if s.length == n) for n in counts} == counts


def test_pieces_go_where_most_room_is():
    slots, sequences = packing.pack_histogram({7: 1, 6: 1, 3: 2}, 10)
    assert sequences == 2 and [(s.first_sequence, s.offset) for s in slots if s.length == 3] == [(1, 6), (0, 7)]


def test_network_gradients_are_slopes():
    network = byte_network.ByteNetwork.fresh(5, 3, 1)
    data, labels = RANDOM.integers(0, 256, (7, 4)), np.array([0, 1, 2, 1])

    def loss():
        return -np.log(byte_network.probabilities(network.scores(data).astype(float))[:, labels, np.arange(4)]).mean()

    for weights, slopes in zip(network.weights(), network.gradients(data, labels)):
        at = np.unravel_index(np.abs(slopes).argmax(), slopes.shape)
        middle = weights[at]
        weights[at] = middle + 0.02
        above = loss()
        weights[at] = middle - 0.02
        below = loss()
        weights[at] = middle
        assert slopes[at] == pytest.approx((above - below) / 0.04, rel=0.02, abs=1e-4)
