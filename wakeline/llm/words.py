"""Word tokenization and n-gram hashing for chunks of UTF-8 text."""

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash

from wakeline.llm.arrays import lengths_to_offsets, pack, mix64, unpack

WHITE_SPACE = b" \t\n\v\f\r"
PUNCTUATION = string.punctuation.encode()
NOT_ALPHANUMERIC = bytes(code for code in range(128) if not chr(code).isalnum())
_LOWERCASE_TABLE = bytes.maketrans(
    string.ascii_uppercase.encode(), string.ascii_lowercase.encode()
)


@dataclass(frozen=True)
class TokenizedWords:
    """Dictionary-encoded words for a batch of texts; ``codes`` index into ``dictionary``."""

    codes: np.ndarray
    dictionary: pa.Array
    offsets: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    def spellings(self) -> list[bytes]:
        return self.dictionary.to_numpy(zero_copy_only=False).tolist()

    def dictionary_hashes(self) -> np.ndarray:
        return np.fromiter(map(xxhash.xxh3_64_intdigest, self.spellings()), np.uint64)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash for each word occurrence. Hashes are stable across chunks."""
        return self.dictionary_hashes()[self.codes]


def split_words(
    texts: pa.Array,
    separators: bytes = WHITE_SPACE,
    apart: bytes = b"",
    lower: bool = False,
) -> TokenizedWords:
    """Split texts into words, defined as maximal runs of bytes not in the ASCII ``separators``.

    Runs of the ASCII characters in ``apart`` become separate words. ``lower`` lowercases A-Z only.
    """
    data, text_offsets = unpack(texts)
    raw_bytes = data.tobytes()
    class_table = bytes(
        0 if byte in separators else 1 + (byte in apart) for byte in range(256)
    )
    byte_classes = np.frombuffer(raw_bytes.translate(class_table), np.uint8)
    in_word = byte_classes > 0
    continues_run = np.zeros(len(data) + 1, bool)
    continues_run[1:-1] = byte_classes[1:] == byte_classes[:-1]
    continues_run[text_offsets] = False
    word_starts = np.flatnonzero(in_word & ~continues_run[:-1])
    word_ends = np.flatnonzero(in_word & ~continues_run[1:])

    word_bytes = np.frombuffer(
        raw_bytes.translate(_LOWERCASE_TABLE if lower else None, separators), np.uint8
    )
    encoded = pack(
        word_bytes, lengths_to_offsets(word_ends - word_starts + 1)
    ).dictionary_encode()
    return TokenizedWords(
        encoded.indices.to_numpy(),
        encoded.dictionary,
        np.searchsorted(word_starts, text_offsets),
    )


def ngram_hashes(word_hashes: np.ndarray, offsets: np.ndarray, n: int) -> np.ndarray:
    """Hash the n-gram ending at each word. N-grams are truncated at the start of each text."""
    text_starts = offsets[offsets < len(word_hashes)]
    hashes = word_hashes
    for _ in range(n - 1):
        prefix_hashes = np.roll(mix64(hashes), 1)
        prefix_hashes[text_starts] = 0
        hashes = prefix_hashes + word_hashes
    return hashes
