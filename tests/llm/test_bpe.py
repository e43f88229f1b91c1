"""Test the BPE transducer against tiktoken and streaming decoding against Python's decoder."""

from collections import Counter
from hashlib import sha256
from itertools import batched, product

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from tallywell.llm import bpe, jobs
from tallywell.llm.transducer import Transducer
from tallywell.llm.utf8 import Utf8Stream
from tallywell.llm.words import WordCache
from tests.llm.odd_rows import EDGE_CASE_DOCUMENTS, EDGE_CASE_TEXTS, random_text

BYTE_RANKS = {bytes((byte,)): byte for byte in range(256)}


def build_tiktoken_encoding(ranks) -> tiktoken.Encoding:
    pattern = bpe.SPLIT_PATTERN.pattern
    return tiktoken.Encoding(
        "test", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )


@pytest.fixture(scope="module", params=["byte_bpe_50k", "byte_bpe_multi_50k"])
def both(request, tokenizer_dir) -> tuple:
    codec = bpe.BytePairCodec.from_rank_file(
        tokenizer_dir / f"{request.param}.tiktoken"
    )
    return codec, build_tiktoken_encoding(codec.ranks)


@settings(deadline=None, max_examples=300, derandomize=True)
@given(texts=st.lists(EDGE_CASE_TEXTS, max_size=4))
def test_token_ids_match_tiktoken_and_round_trip(both, texts):
    codec, reference = both
    ids = codec.encode_texts(pa.array(texts, pa.string()))
    assert ids.to_pylist() == [reference.encode_ordinary(text) for text in texts]
    assert codec.decode_lists(ids).to_pylist() == texts


def test_pretokenization_matches_tiktoken_for_every_code_point():
    # Each merge reveals whether a character was grouped with the preceding letter, digit or symbol.
    pairs = [bytes((first, second)) for first in b"a1!" for second in range(256)]
    ranks = BYTE_RANKS | {pair: rank for rank, pair in enumerate(pairs, 256)}
    code_points = [*range(0xD800), *range(0xE000, 0x40000), *range(0xE0000, 0xE1000)]
    texts = [
        "".join(f"a{c}1{c}!{c}" for c in map(chr, batch))
        for batch in batched(code_points, 64)
    ]
    ids = bpe.BytePairCodec(ranks).encode_texts(pa.array(texts)).to_pylist()
    expected = map(build_tiktoken_encoding(ranks).encode_ordinary, texts)
    assert [
        text[1]
        for text, actual_ids, expected_ids in zip(texts, ids, expected)
        if actual_ids != expected_ids
    ] == []


@settings(deadline=None, max_examples=100, derandomize=True)
@given(st.lists(st.text("ab", min_size=2, max_size=5), unique=True, max_size=15))
def test_matches_tiktoken_for_arbitrary_merge_ranks(tokens):
    ranks = BYTE_RANKS | {
        token.encode(): rank for rank, token in enumerate(tokens, 256)
    }
    texts = [
        "".join(letters) for size in (3, 8) for letters in product("ab", repeat=size)
    ]
    ids = bpe.BytePairCodec(ranks).encode_texts(pa.array(texts)).to_pylist()
    assert ids == list(map(build_tiktoken_encoding(ranks).encode_ordinary, texts))


def test_lookahead_and_memory_are_bounded_for_very_long_word(codec):
    word = random_text(5000, seed=7).replace(" ", "")
    transducer = Transducer(codec.ranks, max_arcs=2000)
    ids = []
    assert transducer.arcs == 0
    transducer.run(word.encode(), ids)
    assert ids == build_tiktoken_encoding(codec.ranks).encode_ordinary(word)
    assert len(transducer.states) <= 2001
    assert max(map(len, transducer.states)) < 20


def test_full_word_cache_evicts_rare_words_and_keeps_frequent_ones():
    cache_misses = Counter()

    def encode_words(words: pa.Array) -> pa.Array:
        cache_misses.update(words.to_pylist())
        return pa.array(
            [list(word.encode()) for word in words.to_pylist()], pa.list_(pa.int32())
        )

    cache = WordCache(encode_words, max_bytes=3000)
    for text in [f"{random_text(20, seed % 10)} the" for seed in range(20)]:
        assert cache.encode_texts(pa.array([text])).to_pylist() == [list(text.encode())]
    assert cache_misses[" the"] == 1 and cache_misses[random_text(1, seed=0)] == 2


@given(
    st.lists(
        st.binary(max_size=3)
        | st.sampled_from([b"\xf0\x9f", b"\x8c", b"\xed", b"\xa0"])
    )
)
def test_streaming_decode_is_independent_of_chunk_boundaries(chunks):
    stream = Utf8Stream()
    decoded = "".join([*map(stream.feed, chunks), stream.close()])
    assert decoded == b"".join(chunks).decode(errors="replace")


def test_decode_stream_buffers_character_until_complete(codec):
    ids = np.array([[codec.ranks[bytes((byte,))]] for byte in "a🌱".encode()])
    assert list(codec.decode_stream(ids)) == ["a", "", "", "", "🌱", ""]
    assert list(codec.decode_stream(ids[:3])) == ["a", "", "", "�"]
    with pytest.raises(IndexError):
        codec.decode_ids(np.array([codec.size]))


def test_encode_and_decode_columns_handle_edge_cases(odd_docs, documents, table, codec):
    encode = build_tiktoken_encoding(codec.ranks).encode_ordinary
    ids_col = bpe.encode("text", codec)
    rows = odd_docs.select("doc_id", ids_col, bpe.decode(ids_col, codec)).collect()
    assert Counter((doc_id, tuple(ids), text) for doc_id, ids, text in rows) == Counter(
        (doc_id, tuple(encode(text or "")), text or "")
        for doc_id, text in EDGE_CASE_DOCUMENTS
    )
    assert documents([]).select(ids_col).collect() == []
    assert table("ids array<int>", [(None,)]).select(
        bpe.decode("ids", codec)
    ).collect() == [("",)]


def test_round_trip_job_reports_expected_digests(spark, test_data, codec):
    def sha256_hex(text: str) -> str:
        return sha256(text.encode()).hexdigest()

    encode = build_tiktoken_encoding(codec.ranks).encode_ordinary
    expected = []
    for doc in pq.read_table(test_data / "sf0.001/documents.parquet").to_pylist():
        ids = list(map(str, encode(doc["text"])))
        expected.append(
            (
                doc["doc_id"],
                len(ids),
                sha256_hex(" ".join(ids)),
                sha256_hex(doc["text"]),
            )
        )
    result_df = jobs.token_round_trip(spark, str(test_data / "sf0.001"))
    assert sorted(result_df.collect()) == sorted(expected)
