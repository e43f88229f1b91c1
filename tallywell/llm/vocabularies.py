"""Load the vocabulary for the built-in jobs from a given directory or ``TOKENIZER_DIR``."""

import os
from pathlib import Path

from tallywell.llm.bpe import BytePairCodec
from tallywell.llm.packing import ByteLevelTokenizer

# The token id appended after each document in a packed sequence.
END_OF_DOCUMENT_ID = 0


def _tokenizer_path(tokenizer_dir: str | None, filename: str) -> Path:
    return Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename)


def load_byte_pair_codec(tokenizer_dir: str | None = None) -> BytePairCodec:
    """Load the vocabulary from its tiktoken rank file."""
    return BytePairCodec.from_rank_file(
        _tokenizer_path(tokenizer_dir, "byte_bpe_50k.tiktoken")
    )


def load_packing_tokenizer(tokenizer_dir: str | None = None) -> ByteLevelTokenizer:
    """Load the same vocabulary from its ``tokenizers`` JSON file."""
    return ByteLevelTokenizer(_tokenizer_path(tokenizer_dir, "byte_bpe_50k.json"))
