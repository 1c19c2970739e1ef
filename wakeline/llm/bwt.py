"""Column-wise construction of the Burrows-Wheeler transform and the LCP array of many strings.

Implements the external-memory algorithm of Bauer, Cox, Rosone and Sciortino, "Lightweight LCP
construction for next-generation sequencing datasets" (2012). The strings are left-aligned, and each
round inserts the suffixes that start in one column, from the last column to the first. A round
reads the previous round's arrays from one file and writes the new ones to another, sequentially.
"""

import uuid
from collections.abc import Iterator, Sequence
from functools import lru_cache

import numpy as np
import pyarrow as pa

from wakeline.llm.arrays import concat_ranges, unpack
from wakeline.llm.tasks import resolve_filesystem


@lru_cache(maxsize=4)
def _make_row_indices(bits: int) -> np.ndarray:
    """Return ``range(2**bits)`` in a dtype wide enough to pack a byte above the index bits."""
    return np.arange(1 << bits, dtype=np.uint32 if bits <= 24 else np.uint64)


class StringCollection:
    """A collection of byte strings whose suffixes are sorted together.

    Row r represents the r-th smallest suffix. ``bwt[r]`` is the byte preceding it, and ``lcp[r]``
    is the length of its longest common prefix with row r - 1, capped at ``lcp_limit``. Every string
    ends in a unique sentinel, so common prefixes never cross string boundaries.
    """

    def __init__(self, strings: pa.Array, lcp_limit: int):
        data, offsets = unpack(strings)
        self.lcp_limit = lcp_limit
        self.lcp_type = np.min_scalar_type(lcp_limit + 1)
        self._longest_first = np.argsort(-np.diff(offsets), kind="stable")
        lengths = np.diff(offsets)[self._longest_first]
        self.width = int(lengths[0])

        in_bounds = np.arange(self.width + 1) <= lengths[:, None]
        preceding = np.zeros(in_bounds.shape, np.uint8)
        preceding[:, 1:][in_bounds[:, 1:]] = data[
            concat_ranges(offsets[self._longest_first], lengths)
        ]
        self._preceding = np.ascontiguousarray(preceding.T)
        self._strings_in_column = in_bounds.sum(axis=0)

        self._row_bits = int(in_bounds.sum()).bit_length()
        self._numbers = _make_row_indices(self._row_bits)
        self.n_rows = 0
        # Row index of each string's longest suffix inserted so far.
        self._rows = np.zeros(0, np.int64)

    def insert_column(
        self, column: int, bwt: np.ndarray, lcp: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Insert the suffixes starting at ``column`` into the BWT and LCP of all later columns."""
        if column > self.width:
            return bwt, lcp
        n_strings = self._strings_in_column[column]
        ranks, lcp_prev, lcp_next = self._extend_left(bwt, lcp)
        extended_rows = n_strings + ranks
        # A string is first inserted as its empty suffix, which sorts before all non-empty ones.
        self._rows = np.concatenate(
            [extended_rows, np.arange(len(extended_rows), n_strings)]
        )
        self.n_rows += n_strings

        is_existing = np.ones(self.n_rows, bool)
        is_existing[self._rows] = False
        new_bwt = np.empty(self.n_rows, np.uint8)
        new_bwt[is_existing] = bwt
        new_bwt[self._rows] = self._preceding[column, :n_strings]
        new_lcp = np.zeros(self.n_rows + 1, self.lcp_type)
        new_lcp[:-1][is_existing] = lcp
        new_lcp[extended_rows + 1] = lcp_next
        new_lcp[extended_rows] = lcp_prev
        return new_bwt, new_lcp[:-1]

    def _extend_left(self, bwt: np.ndarray, lcp: np.ndarray) -> np.ndarray:
        """Return the rank of each string's next suffix and its LCP with both neighbours.

        The rank is given by the LF mapping. The neighbours extend the nearest rows above and below
        with the same BWT byte, so each LCP is one plus the minimum LCP value over the rows between.
        """
        result = np.zeros((3, len(self._rows)), np.int64)
        if not len(bwt):
            return result
        row_order = np.argsort(self._rows)
        rows = self._rows[row_order]
        keys = self._keys(bwt)
        query_keys = keys[rows]
        keys.sort()
        # Searching in ascending order is several times faster.
        key_order = np.argsort(bwt[rows], kind="stable")
        ranks = np.empty_like(rows)
        ranks[key_order] = np.searchsorted(keys, query_keys[key_order])

        neighbours = keys.take(ranks[:, None] + np.arange(-1, 2), mode="clip")
        same_byte = (neighbours >> self._row_bits == bwt[rows, None]) & (
            neighbours != query_keys[:, None]
        )
        bounds = np.where(same_byte, self._row_of(neighbours), rows[:, None]) + 1
        min_lcp = np.minimum.reduceat(np.append(lcp, lcp[:1]), bounds.ravel()).reshape(
            -1, 3
        )
        neighbour_lcp = (
            np.minimum(min_lcp[:, :2] + 1, self.lcp_limit) * same_byte[:, ::2]
        )
        result[0, row_order], result[1:, row_order] = ranks, neighbour_lcp.T
        return result

    def suffix_rows(self, bwt: np.ndarray, n_columns: int) -> np.ndarray:
        """Compute the inverse suffix array from the final ``bwt``.

        Entry ``[s, c]`` is the row of the suffix of string s at column c. Columns past the end of a
        string repeat the row of its empty suffix.
        """
        rows_by_byte = self._row_of(np.sort(np.delete(self._keys(bwt), self._rows)))
        next_suffix_row = np.concatenate([np.arange(len(self._rows)), rows_by_byte])
        rows = np.empty((n_columns, len(self._rows)), np.int64)
        rows[0, self._longest_first] = self._rows
        for column in range(1, n_columns):
            rows[column] = next_suffix_row[rows[column - 1]]
        return rows.T

    def _keys(self, bwt: np.ndarray) -> np.ndarray:
        """Return packed integer sort keys that order rows by BWT byte, then by row index."""
        keys = np.left_shift(bwt, self._row_bits, dtype=self._numbers.dtype)
        keys |= self._numbers[: len(bwt)]
        return keys

    def _row_of(self, keys: np.ndarray) -> np.ndarray:
        return (keys & ((1 << self._row_bits) - 1)).astype(np.int64)


def build_transforms(
    collections: Sequence[StringCollection], folder_uri: str
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the final ``bwt`` and ``lcp`` arrays of each collection, in order.

    All collections advance in lockstep and share one spill file per round, so only one collection's
    arrays are in memory at a time. The files are written to a temporary directory under
    ``folder_uri``, which is deleted on exit.
    """
    fs, base_dir = resolve_filesystem(folder_uri)
    spill_dir = f"{base_dir}/rounds-{uuid.uuid4().hex}"

    def read_round(column: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        with fs.open_input_stream(f"{spill_dir}/{column}") as stream:
            for collection in collections:
                bwt = np.frombuffer(stream.read(collection.n_rows), np.uint8)
                lcp = stream.read(len(bwt) * collection.lcp_type.itemsize)
                yield bwt, np.frombuffer(lcp, collection.lcp_type)
        fs.delete_file(f"{spill_dir}/{column}")

    fs.create_dir(spill_dir)
    try:
        prev_round = (
            (np.zeros(0, np.uint8), np.zeros(0, c.lcp_type)) for c in collections
        )
        for column in range(max(c.width for c in collections), -1, -1):
            with fs.open_output_stream(f"{spill_dir}/{column}") as stream:
                for arrays, collection in zip(prev_round, collections, strict=True):
                    stream.writelines(collection.insert_column(column, *arrays))
            prev_round = read_round(column)
        yield from prev_round
    finally:
        fs.delete_dir(spill_dir)
