"""Test that MinHash gives unbiased estimates of shingle Jaccard similarity at any text length."""

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from tallywell.llm.minhash import MinHash, to_hex
from tests.llm.odd_rows import LONG_TEXT, EDGE_CASE_DOCUMENTS, random_text
from tests.support.plans import get_physical_plan


def jaccard(a: str, b: str) -> float:
    shingles_a, shingles_b = (
        {*zip(*(text.split()[offset:] for offset in range(5)))} for text in (a, b)
    )
    return len(shingles_a & shingles_b) / len(shingles_a | shingles_b)


def likeness(table, pairs, minhash: MinHash = MinHash()) -> list[float]:
    fingerprints_df = (
        table("a string, b string", pairs)
        .select(*map(minhash.fingerprint, "ab"))
        .toDF(*"ab")
    )
    return [
        value
        for (value,) in fingerprints_df.select(minhash.likeness("a", "b")).collect()
    ]


@pytest.mark.parametrize(
    ("minhash", "shared", "own", "error"),
    [
        # With so few shingles, bin collisions raise the expected error from 0.047 to 0.058.
        pytest.param(MinHash(), 8, 2, 0.07, id="nearly all bins empty"),
        pytest.param(MinHash(), 60, 30, 0.06, id="half of the bins empty"),
        pytest.param(MinHash(), 800, 100, 0.05, id="all bins filled"),
        pytest.param(MinHash(bits=1, bins=256), 100, 100, 0.08, id="one bit"),
        pytest.param(MinHash(bits=16, bins=64), 100, 100, 0.08, id="sixteen bits"),
    ],
)
def test_similarity_estimates_are_unbiased(table, minhash, shared, own, error):
    pairs = [
        tuple(
            f"{random_text(shared, seed)} {random_text(own, seed + offset)}"
            for offset in (1000, 2000)
        )
        for seed in range(120)
    ]
    residuals = np.subtract(
        likeness(table, pairs, minhash), [jaccard(*pair) for pair in pairs]
    )
    assert abs(residuals.mean()) < 0.02
    assert residuals.std() < error


def test_unrelated_short_texts_have_low_similarity(table):
    assert (
        max(likeness(table, [(f"left {n}", f"right {n}") for n in range(200)])) < 0.15
    )


def test_similarity_of_normalized_empty_and_truncated_texts(table):
    equivalent_pairs = [(None, ""), ("", " \n"), ("Ab  ç\td", "ab Ç d ")]
    assert likeness(table, equivalent_pairs) == [1.0] * 3
    empty_score, truncated_score = likeness(
        table, [("", "word"), (LONG_TEXT, LONG_TEXT[: len(LONG_TEXT) // 2])]
    )
    assert empty_score < 0.15 and 0.35 < truncated_score < 0.65


def test_fingerprints_edge_cases_without_python_udf_or_shuffle(odd_docs, documents):
    fingerprints_df = odd_docs.select("text", to_hex(MinHash().fingerprint("text")))
    assert not [
        node
        for node in ("Python", "Exchange")
        if node in get_physical_plan(fingerprints_df)
    ]
    rows = fingerprints_df.collect()
    assert len(rows) == len(EDGE_CASE_DOCUMENTS) and {
        len(fingerprint) for _, fingerprint in rows
    } == {128}
    assert len(set(rows)) == len({text for _, text in EDGE_CASE_DOCUMENTS})
    assert documents([]).select(MinHash().fingerprint("text")).collect() == []


def test_similarity_of_null_fingerprints_is_null(spark):
    null_fingerprint = F.lit(None).cast("array<bigint>")
    assert spark.range(1).select(
        MinHash().likeness(null_fingerprint, null_fingerprint)
    ).collect() == [(None,)]


@pytest.mark.parametrize(
    "given", [{"bins": 100}, {"bits": 3}, {"bins": 8}, {"shingle_words": 0}]
)
def test_rejects_invalid_parameters(given):
    with pytest.raises(ValueError):
        MinHash(**given)


def chained_hash(*parts: bytes) -> int:
    """Compute a signed XXH64 like Spark's multi-column xxhash64, where each hash seeds the next."""
    seed = 42
    for part in parts:
        seed = xxhash.xxh64_intdigest(part, seed)
    return seed - (seed >> 63 << 64)


def plain_fingerprint(text: str) -> str:
    def pack_int(value: int, num_bytes: int = 4) -> bytes:
        return value.to_bytes(num_bytes, "little", signed=True)

    words, bins = text.lower().encode().split(), {}
    shingles = (words[start : start + 5] for start in range(max(len(words) - 4, 1)))
    for shingle_hash in sorted(chained_hash(*shingle) for shingle in shingles):
        bins.setdefault((shingle_hash >> 57) + 64, shingle_hash)

    def densify_bin(empty_bin: int) -> int:
        probes = [
            chained_hash(pack_int(empty_bin), pack_int(-attempt)) % 128
            for attempt in range(1, 7)
        ]
        probes += sorted(
            bins, key=lambda b: (chained_hash(pack_int(empty_bin), pack_int(b)) >> 7, b)
        )
        source_bin = next(probe for probe in probes if probe in bins)
        return chained_hash(pack_int(bins[source_bin], 8), pack_int(empty_bin))

    return "".join(
        f"{(bins[n] if n in bins else densify_bin(n)) & 15:x}" for n in range(128)
    )


def test_binning_densification_and_packing_match_reference(table):
    texts = [
        "",
        "Two  WORDS\n",
        *(random_text(num_words, seed=num_words) for num_words in (6, 20, 150, 3000)),
    ]
    result_df = table("text string", zip(texts)).select(
        to_hex(MinHash().fingerprint("text"))
    )
    assert [fingerprint for (fingerprint,) in result_df.collect()] == list(
        map(plain_fingerprint, texts)
    )
