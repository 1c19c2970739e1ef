"""Encode documents to SentencePiece ids and decode them back to text.

Each chunk of texts is split into words wherever no piece can span two adjacent characters. Each
distinct word is segmented once, batched with all other words of the same length (``viterbi``). The
``sentencepiece`` library is only used to read the model file and apply its normalization rules.
"""

import sys
from functools import cached_property
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

from wakeline.llm.arrays import (
    CHUNK_BYTES,
    to_list_array,
    lengths_to_offsets,
    row_indices,
    pack,
    chunk_slices,
    concat_ranges,
    run_offsets,
    take_rows,
    iter_text_chunks,
    unpack,
)
from wakeline.llm.corpus import doc_id, load_documents, text_bytes
from wakeline.llm.encoding import get_tokenizer_path
from wakeline.llm.tasks import Batches, map_batches
from wakeline.llm.viterbi import Segmenter

PIECE_MODEL = "piece_bpe_32k.model"

_Piece = ModelProto.SentencePiece
_SPACE = "▁"


class PieceModel:
    """Batch tokenizer for a unigram or BPE model file without user-defined pieces."""

    def __init__(self, path: str | Path):
        self._serialized = Path(path).read_bytes()
        model = ModelProto.FromString(self._serialized)
        trainer_spec = model.trainer_spec
        normalizer_spec = model.normalizer_spec
        pieces = list(model.pieces)
        vocab = {
            entry.piece: i
            for i, entry in enumerate(pieces)
            if entry.type == _Piece.NORMAL
        }
        bigrams = {bigram for text in vocab for bigram in pairwise(text)}
        mergeable_chars = sorted(
            {character for bigram in bigrams for character in bigram}
        )
        if (
            trainer_spec.model_type not in (TrainerSpec.UNIGRAM, TrainerSpec.BPE)
            or trainer_spec.treat_whitespace_as_suffix
            or any(
                entry.type in (_Piece.USER_DEFINED, _Piece.UNUSED) for entry in pieces
            )
            or not vocab.keys() >= set(mergeable_chars)
        ):
            raise ValueError(f"{path} is not a plain unigram or BPE model")
        scores = {text: pieces[i].score for text, i in vocab.items()}
        self._segmenter = Segmenter(
            vocab, scores, trainer_spec.model_type == TrainerSpec.BPE
        )

        # Characters that never appear in a multi-character piece share class 0.
        self._classes = np.zeros(sys.maxunicode + 1, np.int32)
        self._classes[[*map(ord, mergeable_chars)]] = np.arange(
            1, len(mergeable_chars) + 1
        )
        self._can_join = np.zeros((len(mergeable_chars) + 1,) * 2, bool)
        for left, right in bigrams:
            self._can_join[self._classes[ord(left)], self._classes[ord(right)]] = True

        types = np.array([entry.type for entry in pieces])
        self._unknown_id = int(np.flatnonzero(types == _Piece.UNKNOWN)[0])
        self._byte_ids = np.flatnonzero(types == _Piece.BYTE)
        surfaces = [
            _get_surface_bytes(entry, trainer_spec.unk_surface) for entry in pieces
        ]
        strip_leading_space = (
            normalizer_spec.add_dummy_prefix or normalizer_spec.remove_extra_whitespaces
        )
        # Each piece has a second surface form for the start of a text, without the dummy prefix space.
        surfaces += [
            surface[strip_leading_space and entry.piece.startswith(_SPACE) :]
            for surface, entry in zip(surfaces, pieces)
        ]
        self._surfaces = unpack(pa.array(surfaces, pa.binary()))
        self.n_pieces = len(pieces)

    @cached_property
    def _normalize(self):
        return SentencePieceProcessor(model_proto=self._serialized).normalize

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode a binary column of UTF-8 texts, returning the piece ids and their row offsets."""
        normalized = [
            self._normalize(text.decode(errors="replace")) for text in texts.to_pylist()
        ]
        text_offsets = lengths_to_offsets([*map(len, normalized)])
        code_points = np.frombuffer("".join(normalized).encode("utf-32-le"), "<u4")

        classes = self._classes.take(code_points)
        is_boundary = np.ones(len(code_points) + 1, bool)
        is_boundary[1:-1] = ~self._can_join.take(
            classes[:-1] * len(self._can_join) + classes[1:]
        )
        is_boundary[text_offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        words = pack(code_points, word_offsets).dictionary_encode()

        ids, offsets = take_rows(
            *self._encode_words(words.dictionary), words.indices.to_numpy()
        )
        offsets = offsets[np.searchsorted(word_offsets, text_offsets)]
        return (
            (ids, offsets) if self._byte_ids.size else self._fuse_unknown(ids, offsets)
        )

    def _encode_words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        code_points, starts = unpack(words, "<u4")
        lengths = np.diff(starts)
        length_order = np.argsort(lengths, kind="stable")
        counts = np.zeros(len(words), np.int64)
        encoded_groups = []
        for start, stop in pairwise(run_offsets(lengths[length_order])):
            rows = length_order[start:stop]
            matrix = code_points[starts[rows, None] + np.arange(lengths[rows[0]])]
            pieces, counts[rows] = self._segmenter.segment(matrix)
            encoded_groups.append((rows[counts[rows] > 0], pieces))
        # An out-of-vocabulary character never merges, so it is always a single-character word.
        for row in np.flatnonzero(counts == 0):
            utf8_bytes = list(chr(code_points[starts[row]]).encode())
            pieces = (
                self._byte_ids[utf8_bytes]
                if self._byte_ids.size
                else [self._unknown_id]
            )
            counts[row] = len(pieces)
            encoded_groups.append(([row], pieces))

        offsets = lengths_to_offsets(counts)
        ids = np.empty(offsets[-1], np.int32)
        for rows, pieces in encoded_groups:
            ids[concat_ranges(offsets[rows], counts[rows])] = pieces
        return ids, offsets

    def _fuse_unknown(
        self, ids: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        run_keys = np.where(ids == self._unknown_id, -1, np.arange(len(ids)))
        run_starts = run_offsets(row_indices(np.diff(offsets)), run_keys)[:-1]
        return ids[run_starts], np.searchsorted(run_starts, offsets)

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
        """Decode rows of piece ids to bytes. Out-of-range ids decode as the unknown piece."""
        ids = np.where((ids >= 0) & (ids < self.n_pieces), ids, self._unknown_id)
        non_empty = np.append(
            np.flatnonzero((np.diff(self._surfaces[1]) > 0)[ids]), len(ids)
        )
        first_non_empty = non_empty[np.searchsorted(non_empty, offsets[:-1])]
        ids[first_non_empty[first_non_empty < offsets[1:]]] += self.n_pieces
        content, piece_offsets = take_rows(*self._surfaces, ids)
        return pack(content, piece_offsets[offsets])


def _get_surface_bytes(piece: _Piece, unk_surface: str) -> bytes:
    if piece.type == _Piece.BYTE:
        return bytes([int(piece.piece[1:-1], 16)])
    special_surfaces = {_Piece.CONTROL: "", _Piece.UNKNOWN: unk_surface}
    return special_surfaces.get(piece.type, piece.piece.replace(_SPACE, " ")).encode()


def _encode(batches: Batches, model: Broadcast) -> Batches:
    for chunk in iter_text_chunks(batches, CHUNK_BYTES // 2):
        ids, offsets = model.value.encode(chunk["text"])
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"],
                "n_pieces": np.diff(offsets),
                "piece_ids": to_list_array(ids, offsets),
                "round_trip": pc.equal(model.value.decode(ids, offsets), chunk["text"]),
            }
        )


def encode_documents(docs: DataFrame, model: PieceModel) -> DataFrame:
    """Return ``doc_id``, ``n_pieces``, ``piece_ids`` and ``round_trip`` per row, without a shuffle.

    ``round_trip`` is true if decoding the ids reproduces the text. It is false when the model is
    lossy: it normalizes the text, lacks a character, or treats a literal U+2581 as a space.

    Null and empty texts produce no pieces. Ties between segmentations are broken in favor of the
    longer last piece. Texts may be any length, but a long run of one character takes one iteration
    per character. Document ids may be null or duplicated, and other columns are ignored.
    """
    return map_batches(
        docs.select(doc_id(), text_bytes()),
        _encode,
        "doc_id long, n_pieces long, piece_ids array<int>, round_trip boolean",
        model=docs.sparkSession.sparkContext.broadcast(model),
    )


def _decode(batches: Batches, model: Broadcast) -> Batches:
    for batch in batches:
        lengths = batch["piece_ids"].value_lengths().fill_null(0).to_numpy()
        for rows in chunk_slices(lengths_to_offsets(lengths), CHUNK_BYTES // 4):
            ids = batch["piece_ids"][rows].flatten().fill_null(-1).to_numpy()
            texts = model.value.decode(ids, lengths_to_offsets(lengths[rows]))
            yield pa.record_batch({"doc_id": batch["doc_id"][rows], "text": texts})


def decode_documents(encoded: DataFrame, model: PieceModel) -> DataFrame:
    """Decode each row's ``piece_ids``, returning ``doc_id`` and ``text``.

    Null lists are treated as empty and null piece ids as unknown. Invalid UTF-8 becomes U+FFFD.
    """
    decoded = map_batches(
        encoded.select(doc_id(), F.col("piece_ids").cast("array<long>")),
        _decode,
        "doc_id long, text binary",
        model=encoded.sparkSession.sparkContext.broadcast(model),
    )
    return decoded.withColumn("text", F.make_valid_utf8(F.col("text").cast("string")))


def sentence_piece_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode every document and check whether it round-trips through decoding."""
    return encode_documents(
        load_documents(spark, data_dir), PieceModel(get_tokenizer_path(PIECE_MODEL))
    )
