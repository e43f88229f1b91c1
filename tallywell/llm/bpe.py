"""Byte-level BPE with a finite-state transducer encoder and a streaming decoder.

Encoding and decoding are column functions: they need no shuffle, return a value for every row,
including duplicates, and leave other columns unchanged. Null and empty texts encode to an empty
array, and null ids decode to an empty string. Texts may be of any length. Special token strings
are encoded as ordinary text.
"""

import base64
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from tokenizers import Regex
from tokenizers.normalizers import Replace

from tallywell.llm.transducer import Transducer
from tallywell.llm.utf8 import Utf8Stream
from tallywell.llm.words import WordCache, split_ids_by_word, join_words
from tallywell.llm.workers import map_texts, ship_package

# Pre-tokenization pattern used by the rank files. A token never spans two matches.
SPLIT_PATTERN = regex.compile(
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_LETTER_OR_DIGIT = r"[\p{L}\p{N}]"
_WORDS_PER_CHUNK = 256
_IDS_PER_BLOCK = 1 << 14


def _make_splitter(texts: list[str]) -> Callable[[str], list[str]]:
    """Return a function that splits any of ``texts`` into matches of ``SPLIT_PATTERN``.

    ``regex`` supports a newer Unicode version than the tokenizer libraries, which treat its newest
    letters and digits as unassigned. Those characters are replaced with a placeholder symbol
    during matching.
    """
    non_alnum = Replace(Regex(_LETTER_OR_DIGIT), "").normalize_str(
        "".join(set("".join(texts)))
    )
    placeholders = str.maketrans(
        dict.fromkeys(regex.findall(_LETTER_OR_DIGIT, non_alnum), "?")
    )

    def split(text: str) -> list[str]:
        matches = SPLIT_PATTERN.finditer(text.translate(placeholders))
        return [text[match.start() : match.end()] for match in matches]

    return split if placeholders else SPLIT_PATTERN.findall


class BytePairCodec:
    """BPE encoder and decoder in which a token's rank is both its id and its merge priority.

    Ids starting at ``size`` decode to the ``reserved`` strings and are never produced by encoding.
    """

    def __init__(self, ranks: Mapping[bytes, int], reserved: Sequence[str] = ()):
        if any(bytes((byte,)) not in ranks for byte in range(256)):
            raise ValueError(
                "a byte-level vocabulary needs a token for each of the 256 bytes"
            )
        self.ranks = dict(ranks)
        self.reserved = tuple(reserved)
        self.size = max(ranks.values()) + 1

    def __reduce__(self):
        return type(self), (self.ranks, self.reserved)

    @classmethod
    def from_rank_file(cls, path: str | Path) -> "BytePairCodec":
        """Load a file with one Base64 token and rank per line. Only the driver needs the file."""
        lines = map(bytes.split, filter(None, Path(path).read_bytes().splitlines()))
        return cls({base64.b64decode(token): int(rank) for token, rank in lines})

    @cached_property
    def _transducer(self) -> Transducer:
        return Transducer(self.ranks)

    @cached_property
    def _tokens(self) -> np.ndarray:
        by_rank = {rank: token for token, rank in self.ranks.items()}
        tokens = [*map(by_rank.get, range(self.size)), *map(str.encode, self.reserved)]
        return np.array(tokens, object)

    @cached_property
    def _token_bytes(self) -> np.ndarray:
        return np.bincount(
            list(self.ranks.values()), list(map(len, self.ranks))
        ).astype(np.int32)

    @cached_property
    def _cache(self) -> WordCache:
        return WordCache(self._encode_words)

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        chunks = join_words(words, _WORDS_PER_CHUNK)
        ids = []
        split = _make_splitter(chunks)
        get_rank = self.ranks.get
        transduce = self._transducer.run
        for chunk in chunks:
            for piece in map(str.encode, split(chunk)):
                # Emit an exact vocabulary match directly, even if no merge sequence produces it.
                if (token_id := get_rank(piece)) is None:
                    transduce(piece, ids)
                else:
                    ids.append(token_id)
        return split_ids_by_word(ids, self._token_bytes, words)

    def encode_texts(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text to a list of token ids."""
        return self._cache.encode_texts(texts)

    def decode_stream(self, blocks: Iterable[np.ndarray]) -> Iterator[str]:
        """Yield the decoded text for each block of ids, then flush. Raise on unknown ids."""
        stream = Utf8Stream()
        for ids in blocks:
            yield stream.feed(b"".join(self._tokens[ids.astype(np.uint32)].tolist()))
        yield stream.close()

    def decode_ids(self, ids: np.ndarray) -> str:
        """Decode a single sequence of token ids."""
        starts = range(0, len(ids), _IDS_PER_BLOCK)
        return "".join(self.decode_stream(ids[i : i + _IDS_PER_BLOCK] for i in starts))

    def decode_lists(self, id_lists: pa.ListArray) -> pa.Array:
        """Decode each list of token ids to a string."""
        texts = [
            self.decode_ids(ids.values.to_numpy()) if ids.is_valid else ""
            for ids in id_lists
        ]
        return pa.array(texts, pa.string())

    def encode_and_decode(self, texts: pa.Array) -> pa.StructArray:
        """Return each text's token ids and the string decoded from them."""
        ids = self.encode_texts(texts)
        return pa.StructArray.from_arrays(
            [ids, self.decode_lists(ids)], ["ids", "decoded"]
        )


def encode(text: Column | str, codec: BytePairCodec) -> Column:
    """Encode the full text as an array of integer token ids."""
    return map_texts(text, codec.encode_texts, "array<int>")


def decode(ids: Column | str, codec: BytePairCodec) -> Column:
    """Decode token ids to text. A partial character at either end becomes U+FFFD."""
    spark = SparkSession.active()
    ship_package(spark)
    broadcast_codec = spark.sparkContext.broadcast(codec)

    def decode_lists(id_lists: pa.Array) -> pa.Array:
        return broadcast_codec.value.decode_lists(id_lists)

    return F.arrow_udf(decode_lists, "string")(ids)


def round_trip(text: Column | str, codec: BytePairCodec) -> Column:
    """Encode and decode in a single Python UDF, returning a struct of ``ids`` and ``decoded``."""
    return map_texts(
        text, codec.encode_and_decode, "struct<ids: array<int>, decoded: string>"
    )
