"""Encode texts as token ids using a ``tokenizers`` vocabulary file."""

import os
from functools import cached_property
from itertools import chain, islice, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from wakeline.llm.arrays import lengths_to_offsets, take_rows
from wakeline.llm.words import WHITE_SPACE, split_words

WORD_TOKENIZER = "word_bpe_49k.json"

_WORD_CACHE_SIZE = 1_000_000
# Uncached words are encoded in batches of this size, delimited by a marker token.
_WORDS_PER_CALL = 200
_MARKER = b"~"


def get_tokenizer_path(name: str, folder: str | None = None) -> Path:
    """Return the path of a vocabulary file in ``folder``, which defaults to ``TOKENIZER_DIR``."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError(f"set TOKENIZER_DIR to the folder that holds {name}")
    return Path(folder, name)


class Encoder:
    """Encode texts with the tokenizer at ``path`` and append ``end_id``. Meant to be broadcast.

    With ``special_as_text``, special tokens that appear in a text are encoded as ordinary text.

    Tokenizers that drop whitespace encode each word independently. For these, each worker caches
    the ids of the first million distinct words it sees and only tokenizes cache misses.
    """

    def __init__(self, path: str | Path, end_id: int, special_as_text: bool = False):
        self._definition = Path(path).read_text(encoding="utf-8")
        self._special_as_text = special_as_text
        self._remembered: dict[bytes, bytes] = {}
        self.end_id = end_id
        self.max_id = max(
            end_id, *Tokenizer.from_str(self._definition).get_vocab().values()
        )
        self.id_type = np.dtype("<u2" if self.max_id < 1 << 16 else "<u4")

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated ids of a column of UTF-8 texts and the token count per text."""
        if self._mark_id is None:
            ids, offsets = self._encode_each(texts.to_pylist())
        else:
            words = split_words(texts)
            ids, word_offsets = take_rows(
                *self._look_up(words.spellings()), words.codes
            )
            offsets = word_offsets[words.offsets]
        return np.insert(ids, offsets[1:], self.end_id), np.diff(offsets) + 1

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.encode_special_tokens = self._special_as_text
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _mark_id(self) -> int | None:
        """The marker's id if it is the same single token next to any whitespace, otherwise None."""
        sample = (
            b"".join(_MARKER + bytes([space]) for space in WHITE_SPACE)
            + WHITE_SPACE
            + _MARKER
        )
        ids, _ = self._encode_each([sample])
        return (
            int(ids[0])
            if len(ids) == len(WHITE_SPACE) + 1 and len(set(ids)) == 1
            else None
        )

    def _encode_each(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        encode = self._tokenizer.encode_batch_fast
        decoded = (text.decode(errors="replace") for text in texts)
        ids = [encode([text], add_special_tokens=False)[0].ids for text in decoded]
        return np.fromiter(chain.from_iterable(ids), self.id_type), lengths_to_offsets(
            [*map(len, ids)]
        )

    def _encode_words(self, words: list[bytes]) -> list[bytes]:
        ids, _ = self._encode_each([(b" %b " % _MARKER).join(words)])
        marker_indices = np.flatnonzero(ids == self._mark_id)
        itemsize = self.id_type.itemsize
        if len(marker_indices) == len(words) - 1:
            offsets, gap = (
                np.concatenate([[0], marker_indices + 1, [len(ids) + 1]]),
                itemsize,
            )
        else:
            (ids, offsets), gap = self._encode_each(words), 0
        packed = ids.tobytes()
        return [
            packed[start : stop - gap]
            for start, stop in pairwise((offsets * itemsize).tolist())
        ]

    def _look_up(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        word_ids = list(map(self._remembered.get, words))
        cache_misses = (i for i, ids in enumerate(word_ids) if ids is None)
        while indices := list(islice(cache_misses, _WORDS_PER_CALL)):
            new_words = [words[i] for i in indices]
            new_ids = self._encode_words(new_words)
            for i, ids in zip(indices, new_ids):
                word_ids[i] = ids
            if len(self._remembered) < _WORD_CACHE_SIZE:
                self._remembered.update(zip(new_words, new_ids))
        lengths = np.fromiter(map(len, word_ids), np.int64) // self.id_type.itemsize
        return np.frombuffer(b"".join(word_ids), self.id_type), lengths_to_offsets(
            lengths
        )
