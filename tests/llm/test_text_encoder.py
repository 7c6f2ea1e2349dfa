"""Tests for high-cardinality encoding cost and the token id cache. All words are synthetic."""

import cProfile
import pstats
import random
from string import ascii_lowercase

import pyarrow as pa
from tokenizers import Tokenizer, normalizers

from tallyline.llm.kernels.memo import PackedWordCache
from tallyline.llm.kernels.tokenizer import TextEncoder
from tests.llm.corpora import reference_token_ids, get_word_tokenizer_file


def generate_rare_words(count):
    rng = random.Random(1)
    return list(
        dict.fromkeys("".join(rng.choices(ascii_lowercase, k=10)) for _ in range(count))
    )


def doubled(words):
    return pa.array(
        [2 * word.encode() + b"." for word in words.to_pylist()], pa.binary()
    )


def test_encoding_uncached_words_avoids_per_word_python_calls():
    words = generate_rare_words(20_000)
    words[::100] = [f"{word}~" for word in words[::100]]
    text = " ".join([*words, "1977", "7~7"])
    encoder = TextEncoder(get_word_tokenizer_file())
    encoder.encode(pa.array(["warm up"]), 2)
    with cProfile.Profile() as profile:
        ids, _ = encoder.encode(pa.array([text]), 2)
    assert ids.tolist() == reference_token_ids(text)
    assert pstats.Stats(profile).total_calls < len(words)


def test_words_normalised_to_a_separator_match_reference_ids(tmp_path):
    tokenizer = Tokenizer.from_file(get_word_tokenizer_file())
    tokenizer_file = str(tmp_path / "folding.json")
    tokenizer.normalizer = normalizers.Sequence(
        [normalizers.NFKC(), normalizers.Lowercase()]
    )
    tokenizer.save(tokenizer_file)
    text = "one x⁷y two 7～ 17 three"
    ids, _ = TextEncoder(tokenizer_file).encode(pa.array([text], pa.large_string()), 2)
    assert ids.tolist() == reference_token_ids(text, tokenizer_file)


def test_packed_cache_fits_most_words_in_64_bytes_each():
    words = pa.array(generate_rare_words(5000))
    miss_counts = []

    def compute(uncached_words):
        miss_counts.append(len(uncached_words))
        return doubled(uncached_words)

    cache = PackedWordCache(compute, 64 * len(words))
    assert cache.get_all(words) == cache.get_all(words) == doubled(words)
    assert miss_counts[0] == len(words) and sum(miss_counts[1:]) < 0.15 * len(words)


def test_packed_cache_is_correct_when_full_and_slots_collide():
    rng = random.Random(2)
    words = ["", "é", "É", "\0", "x" * 300, "y" * 5000, *generate_rare_words(80)]
    cache = PackedWordCache(doubled, 2000)
    batches = [
        pa.array(rng.sample(words, rng.randint(0, 60)), pa.string()) for _ in range(300)
    ]
    assert list(map(cache.get_all, batches)) == list(map(doubled, batches))
