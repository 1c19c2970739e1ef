"""A compressed, random-access file format for token ids.

Ids are split into fixed-size blocks. Each block is transposed into bit or byte planes, where a
plane holds the same bit or byte of every id. Frequent tokens have small ids, so entropy varies
widely between planes, and each is compressed as a separate zstandard frame. File layout, all
little-endian:

* the frames, ordered by block and then from the least significant plane up;
* the chunk index: the size of each frame, as uint32;
* the document index: one ``_DOCUMENT_DTYPE`` record per document;
* ``_TRAILER``.

Each output folder contains a Parquet table ``_manifest``, which is written last. It lists the
committed files and the start offset of each in the global id sequence.
"""

import struct
from collections.abc import Iterable, Iterator
from dataclasses import astuple, dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wakeline.llm.arrays import (
    CHUNK_BYTES,
    lengths_to_offsets,
    pack,
    chunk_slices,
    iter_text_chunks,
)
from wakeline.llm.corpus import doc_id, load_documents, text_bytes, text_or_empty
from wakeline.llm.encoding import WORD_TOKENIZER, Encoder, get_tokenizer_path
from wakeline.llm.prefix_scan import with_prefix_aggregates
from wakeline.llm.tasks import (
    Batches,
    map_batches,
    write_part_atomically,
    resolve_filesystem,
)
from wakeline.llm.workspace import Workspace
from wakeline.session import get_parallelism
from wakeline.storage import Location, create_scratch_folder

_DOCUMENT_DTYPE = np.dtype(
    [("doc_id", "<i8"), ("id_is_null", "?"), ("n_tokens", "<i8")]
)
# PlaneLayout fields, id count, document count and magic bytes.
_TRAILER = struct.Struct("<IHHQQ8s")
_MAGIC_BYTES = b"PLANES01"
_MANIFEST_SCHEMA = "file string, start long, n_ids long, n_documents long"


@dataclass(frozen=True)
class PlaneLayout:
    """Block layout: ``block_size`` ids in ``n_planes`` planes of ``plane_bits`` (1 or 8) bits."""

    block_size: int
    plane_bits: int
    n_planes: int

    def compress(self, ids: np.ndarray) -> list[bytes]:
        """Compress a block of ids into one frame per plane."""
        planes = (
            (ids >> plane_index * self.plane_bits).astype(np.uint8)
            for plane_index in range(self.n_planes)
        )
        if self.plane_bits == 1:
            planes = (np.packbits(plane & 1, bitorder="little") for plane in planes)
        compressor = zstandard.ZstdCompressor(level=1, write_checksum=True)
        return [compressor.compress(plane) for plane in planes]

    def decompress(self, frames: Iterable[bytes], n_ids: int) -> np.ndarray:
        """Decompress the frames of one block into token ids."""
        ids = np.zeros(n_ids, "<u4")
        for plane_index, frame in enumerate(frames):
            plane = np.frombuffer(zstandard.decompress(frame), np.uint8)
            if self.plane_bits == 1:
                plane = np.unpackbits(plane, count=n_ids, bitorder="little")
            ids |= plane.astype(np.uint32) << plane_index * self.plane_bits
        return ids


class PlaneFile:
    """Random-access reader for a token plane file. ``read`` decompresses only the blocks needed."""

    def __init__(self, source: pa.NativeFile):
        self._source = source
        trailer_offset = source.size() - _TRAILER.size
        trailer = source.read_at(_TRAILER.size, max(trailer_offset, 0))
        if trailer_offset < 0 or not trailer.endswith(_MAGIC_BYTES):
            raise ValueError("not a complete file of token planes")
        *layout_fields, self.n_ids, n_documents, _ = _TRAILER.unpack(trailer)
        self.layout = PlaneLayout(*layout_fields)

        n_frames = -(-self.n_ids // self.layout.block_size) * self.layout.n_planes
        index_size = 4 * n_frames + _DOCUMENT_DTYPE.itemsize * n_documents
        index_bytes = source.read_at(index_size, trailer_offset - index_size)
        self._frame_offsets = lengths_to_offsets(
            np.frombuffer(index_bytes[: 4 * n_frames], "<u4")
        )
        self.documents = np.frombuffer(index_bytes[4 * n_frames :], _DOCUMENT_DTYPE)

    def read(self, start: int, stop: int) -> np.ndarray:
        """Return the ids at file positions ``[start, stop)`` as little-endian uint32."""
        if not 0 <= start < stop <= self.n_ids:
            raise IndexError(f"ids {start} to {stop} are not in a file of {self.n_ids}")
        block_size = self.layout.block_size
        blocks = [
            self._block(i) for i in range(start // block_size, -(-stop // block_size))
        ]
        return np.concatenate(blocks)[start % block_size :][: stop - start]

    def _block(self, block_index: int) -> np.ndarray:
        block_size, _, n_planes = astuple(self.layout)
        offsets = self._frame_offsets[block_index * n_planes :][: n_planes + 1]
        compressed = self._source.read_at(offsets[-1] - offsets[0], offsets[0])
        frames = (
            compressed[start:stop] for start, stop in pairwise(offsets - offsets[0])
        )
        return self.layout.decompress(
            frames, min(block_size, self.n_ids - block_index * block_size)
        )


def _write_part(
    batches: Batches, folder_uri: str, encoder: Broadcast, layout: PlaneLayout
) -> Batches:
    index_chunks = []

    def iter_blocks() -> Iterator[np.ndarray]:
        remainder = np.zeros(0, encoder.value.id_type)
        for chunk in iter_text_chunks(batches):
            ids, lengths = encoder.value.encode(chunk["text"])
            fields = [chunk["doc_id"].fill_null(0), chunk["doc_id"].is_null(), lengths]
            index_chunks.append(np.rec.fromarrays(fields, dtype=_DOCUMENT_DTYPE))
            ids = np.concatenate([remainder, ids])
            *full_blocks, remainder = np.split(
                ids, range(layout.block_size, len(ids), layout.block_size)
            )
            yield from full_blocks
        if len(remainder):
            yield remainder

    def get_counts() -> tuple[int, int]:
        return sum(int(chunk["n_tokens"].sum()) for chunk in index_chunks), sum(
            map(len, index_chunks)
        )

    def iter_file_bytes() -> Iterator[bytes]:
        frame_sizes = []
        for frames in map(layout.compress, iter_blocks()):
            frame_sizes += map(len, frames)
            yield from frames
        yield np.array(frame_sizes, "<u4").tobytes()
        yield from (chunk.tobytes() for chunk in index_chunks)
        yield _TRAILER.pack(*astuple(layout), *get_counts(), _MAGIC_BYTES)

    file_name = write_part_atomically(folder_uri, ".planes", iter_file_bytes())
    n_ids, n_documents = get_counts()
    yield pa.record_batch(
        {"file": [file_name], "n_ids": [n_ids], "n_documents": [n_documents]}
    )


def write_token_planes(
    docs: DataFrame,
    path: str,
    encoder: Encoder,
    block_size: int = 1 << 16,
    plane_bits: int = 8,
) -> None:
    """Tokenize ``docs`` and write the ids to the new folder ``path``, in ascending ``doc_id`` order.

    Null ``doc_id`` values sort last, and ties are broken by text hash. Duplicate rows are kept.
    Null or empty text is encoded as just the end id, long text spans multiple blocks, and other
    columns are ignored. Each ``doc_id`` range partition is written by one task to one file.
    """
    if plane_bits not in (1, 8):
        raise ValueError("a plane holds one bit or eight bits of each id")
    spark = docs.sparkSession
    folder = Location(spark, path)
    workspace = Workspace(spark, "planes")
    if folder.exists():
        raise FileExistsError(path)
    folder.create()

    sort_keys = F.asc_nulls_last("doc_id"), "text_hash"
    texts = docs.select(
        doc_id(), text_bytes(), F.xxhash64(text_or_empty()).alias("text_hash")
    )
    part_files = map_batches(
        texts.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys),
        _write_part,
        "file string, n_ids long, n_documents long",
        folder_uri=folder.uri(),
        encoder=spark.sparkContext.broadcast(encoder),
        layout=PlaneLayout(
            block_size, plane_bits, -(-encoder.max_id.bit_length() // plane_bits)
        ),
    )
    manifest = with_prefix_aggregates(
        workspace.store(part_files), workspace, ["file"], sums={"start": "n_ids"}
    )
    manifest.write.parquet((folder / "_manifest").path)


def _read_parts(batches: Batches, folder_uri: str) -> Batches:
    filesystem, folder = resolve_filesystem(folder_uri)
    for part in (row for batch in batches for row in batch.to_pylist()):
        with filesystem.open_input_file(f"{folder}/{part['file']}") as source:
            reader = PlaneFile(source)
            doc_offsets = lengths_to_offsets(reader.documents["n_tokens"])
            for rows in chunk_slices(doc_offsets, CHUNK_BYTES // 2):
                documents, offsets = (
                    reader.documents[rows],
                    doc_offsets[rows.start : rows.stop + 1],
                )
                yield pa.record_batch(
                    {
                        "doc_id": pa.array(
                            documents["doc_id"].copy(), mask=documents["id_is_null"]
                        ),
                        "start": part["start"] + offsets[:-1],
                        "n_tokens": np.diff(offsets),
                        "ids": pack(
                            reader.read(offsets[0], offsets[-1]), offsets - offsets[0]
                        ),
                    }
                )


def read_token_planes(spark: SparkSession, path: str) -> DataFrame:
    """Read a folder into one row per document: ``doc_id``, ``start``, ``n_tokens`` and ``ids``.

    ``start`` is the document's token offset across all files. ``ids`` is a binary column of
    little-endian uint32 values, including the end id.
    """
    folder = Location(spark, path)
    manifest = spark.read.schema(_MANIFEST_SCHEMA).parquet((folder / "_manifest").path)
    return map_batches(
        manifest.repartition(get_parallelism(spark)),
        _read_parts,
        "doc_id long, start long, n_tokens long, ids binary",
        folder_uri=folder.uri(),
    )


def token_plane_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as token planes, read it back, and return a summary of each document."""
    path = (create_scratch_folder(spark, "tokens") / "planes").path
    encoder = Encoder(get_tokenizer_path(WORD_TOKENIZER), end_id=1)
    write_token_planes(load_documents(spark, data_dir), path, encoder)
    return (
        read_token_planes(spark, path)
        .withColumn("ids_crc32", F.crc32("ids"))
        .drop("ids")
    )
