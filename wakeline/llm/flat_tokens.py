"""Count tokens per document in flat token files.

Many trainers read files that contain only token ids, with an end-of-document id as the delimiter.
These files have no index, so document boundaries must be found by scanning. Files of any size are
split into blocks that are scanned independently. A prefix scan over the blocks then gives each
block the start offset of its first document and the number of preceding documents.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from numpy.typing import DTypeLike
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wakeline.llm.arrays import to_list_array, iter_text_chunks
from wakeline.llm.corpus import doc_id, text_bytes
from wakeline.llm.encoding import Encoder
from wakeline.llm.prefix_scan import with_prefix_aggregates
from wakeline.llm.tasks import (
    Batches,
    map_batches,
    write_part_atomically,
    resolve_filesystem,
)
from wakeline.llm.workspace import Workspace
from wakeline.session import get_parallelism
from wakeline.storage import Location, write_table


def _write_part(batches: Batches, folder_uri: str, encoder: Broadcast) -> Batches:
    doc_ids = []

    def iter_encoded_chunks() -> Iterator[bytes]:
        for chunk in iter_text_chunks(batches):
            ids, _ = encoder.value.encode(chunk["text"])
            if np.count_nonzero(ids == encoder.value.end_id) > len(chunk):
                raise ValueError(
                    "the end id occurs inside a text; choose one that no text can have"
                )
            doc_ids.extend(chunk["doc_id"].to_pylist())
            yield ids.tobytes()

    file_name = write_part_atomically(folder_uri, ".bin", iter_encoded_chunks())
    yield pa.record_batch(
        {
            "file": pa.repeat(file_name, len(doc_ids)),
            "ordinal": np.arange(len(doc_ids)),
            "doc_id": pa.array(doc_ids, pa.int64()),
        }
    )


def write_flat_tokens(docs: DataFrame, path: str, encoder: Encoder) -> DataFrame:
    """Write one flat token file per partition of ``docs`` to the new directory ``path``.

    Returns the provenance table, stored in ``_documents``, which maps each row's ``doc_id`` to its
    ``file`` and its ``ordinal`` in that file. A null or empty text is written as just the end id.
    """
    output_dir = Location(docs.sparkSession, path)
    if output_dir.exists():
        raise FileExistsError(path)
    output_dir.create()
    provenance = map_batches(
        docs.select(doc_id(), text_bytes()),
        _write_part,
        "file string, ordinal long, doc_id long",
        folder_uri=output_dir.uri(),
        encoder=docs.sparkSession.sparkContext.broadcast(encoder),
    )
    return write_table(provenance, (output_dir / "_documents").path)


def _find_document_ends(
    batches: Batches, folder_uri: str, end_id: int, id_type: np.dtype, block_size: int
) -> Batches:
    """Yield the document end offsets (``ends``) per block. End of file always ends a document."""
    filesystem, folder = resolve_filesystem(folder_uri)
    for batch in batches:
        for file, start, n_ids in zip(*batch.to_pydict().values()):
            stop = min(start + block_size, n_ids)
            with filesystem.open_input_file(f"{folder}/{file}") as source:
                block_bytes = source.read_at(
                    (stop - start) * id_type.itemsize, start * id_type.itemsize
                )
            is_end = np.frombuffer(block_bytes, id_type) == end_id
            is_truncated = stop == n_ids and not is_end[-1]
            is_end[-1] |= is_truncated
            ends = start + np.flatnonzero(is_end) + 1
            end_columns = {
                "ends": to_list_array(ends, [0, len(ends)]),
                "is_cut_off": [is_truncated],
            }
            yield pa.record_batch({"file": [file], "first": [start], **end_columns})


def scan_documents(
    spark: SparkSession,
    path: str,
    end_id: int,
    id_type: DTypeLike = "<u2",
    block_size: int = 1 << 22,
    file_pattern: str = "*.bin",
) -> DataFrame:
    """Return one row per document in the flat token files found recursively under ``path``.

    The columns are ``file`` (relative to ``path``), the document's zero-based ``ordinal`` and
    ``start`` token offset in that file, ``n_tokens`` (including the end id), and ``terminated``,
    which is false for trailing tokens after a file's last end id. Two consecutive end ids produce
    an empty document of one token. Empty files have no documents, and trailing bytes that do not
    form a complete id are ignored. A document may span any number of blocks; ``block_size``, in
    tokens, does not affect the result.
    """
    workspace = Workspace(spark, "separators")
    id_type = np.dtype(id_type)
    folder_uri = Location(spark, path).uri()
    listing = spark.read.load(
        path, "binaryFile", pathGlobFilter=file_pattern, recursiveFileLookup=True
    )
    files = listing.select(
        F.substr("path", F.lit(len(folder_uri) + 2)).alias("file"),
        F.expr(f"length div {id_type.itemsize}").alias("n_ids"),
    )
    block_starts = F.sequence(F.lit(0), F.col("n_ids") - 1, F.lit(block_size))
    blocks = files.filter(F.col("n_ids") > 0).select(
        "file", F.explode(block_starts), "n_ids"
    )
    block_ends = workspace.store(
        map_batches(
            blocks.repartition(get_parallelism(spark)),
            _find_document_ends,
            "file string, first long, ends array<long>, is_cut_off boolean",
            folder_uri=folder_uri,
            end_id=end_id,
            id_type=id_type,
            block_size=block_size,
        ).withColumns({"n_ends": F.size("ends"), "last_end": F.array_max("ends")})
    )
    with_offsets = with_prefix_aggregates(
        block_ends,
        workspace,
        order=["first"],
        sums={"n_earlier": "n_ends"},
        maxima={"earlier_end": "last_end"},
        within=["file"],
    )
    position = F.col("place")
    start = F.coalesce(F.get("ends", position - 1), "earlier_end", F.lit(0))
    return with_offsets.select("*", F.posexplode("ends").alias("place", "end")).select(
        "file",
        (F.col("n_earlier") + position).alias("ordinal"),
        start.alias("start"),
        (F.col("end") - start).alias("n_tokens"),
        (~F.col("is_cut_off") | (position < F.col("n_ends") - 1)).alias("terminated"),
    )


def count_tokens(provenance: DataFrame, path: str, encoder: Encoder) -> DataFrame:
    """Run ``scan_documents`` on the output of ``write_flat_tokens`` and attach each ``doc_id``.

    Every written row is returned, including those with null or duplicate ids.
    """
    documents = scan_documents(
        provenance.sparkSession, path, encoder.end_id, encoder.id_type
    )
    return provenance.join(documents, ["file", "ordinal"], "left").select(
        "doc_id", "n_tokens", "file", "ordinal", "start", "terminated"
    )
