"""Synthetic edge-case data for the LLM tests."""

import math
import random
import sys
from string import ascii_lowercase

from hypothesis import strategies as st


def random_text(num_words: int, seed: int, alphabet: str = ascii_lowercase) -> str:
    """Generate space-separated random words, deterministically for a given seed."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 8))) for _ in range(num_words)
    )


LONG_TEXT = random_text(40_000, seed=1)

EDGE_CASE_DOCUMENTS = [
    (1, None),
    (2, ""),
    (3, " \t\r\n\x0b\x0c"),
    (4, "Word"),
    (5, "wORD"),
    (6, "two words"),
    (7, "Ünï ÇØDE ß İ 漢字 🌱🌱  x   y \x00\x1c it's  \n\n done "),
    (8, "ünï çøde ß i 漢字 🌱🌱  x   y \x00\x1c it's  \n\n done "),
    (9, "<|endoftext|> 12345 !!!"),
    (10, LONG_TEXT),
    (11, LONG_TEXT + " postscript"),
    (12, "a" * 30_000),
    (13, random_text(50, seed=2)),
    (13, random_text(50, seed=2)),
    (14, random_text(50, seed=3)),
    (14, random_text(50, seed=4)),
    (None, random_text(50, seed=5)),
    (None, random_text(50, seed=3)),
    (-(2**63), random_text(50, seed=6)),
    (2**63 - 1, random_text(50, seed=6)),
]

# Four-dimensional embeddings that no operator can use: null, or with null or non-finite values.
INVALID_EMBEDDINGS = [
    None,
    [1.0, None, 0.0, 0.0],
    [1.0, math.nan, 0.0, 0.0],
    [1.0, math.inf, 0.0, 0.0],
    [1.0, -math.inf, None, 0.0],
]

# Names that collide with the operators' intermediate and output columns.
CONFLICTING_COLUMNS = (
    *(
        "row",
        "key",
        "digest",
        "_block",
        "_bits",
        "_piece",
        "fingerprint",
        "root",
        "pieces",
    ),
    *(
        "part",
        "rank",
        "serial",
        "group",
        "rows",
        "score",
        "shard",
        "offset",
        "with.dot",
    ),
    *(
        "vector",
        "products",
        "cluster",
        "anchor",
        "bands",
        "code",
        "is_open",
        "range",
        "is_guest",
    ),
)

WHITESPACE_CHARS = [chr(code) for code in range(sys.maxunicode) if chr(code).isspace()]
EDGE_CASE_TEXTS = st.lists(
    st.sampled_from([*WHITESPACE_CHARS, *"  aet1=é.🌱", "'s", "'ll", " the", "ing"])
    | st.characters(codec="utf-8")
).map("".join)
