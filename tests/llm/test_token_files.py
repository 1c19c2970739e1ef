"""Test token IDs written to flat files and plane files against the reference tokenizer."""

import random
import zlib
from collections import Counter
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
import zstandard
from pyspark.errors import PythonException
from tokenizers import Tokenizer

from tests.llm.corpora import (
    count_rows,
    make_documents_df,
    make_edge_case_documents,
    generate_text,
    read_texts,
)
from wakeline.llm.encoding import WORD_TOKENIZER, Encoder, get_tokenizer_path
from wakeline.llm.flat_tokens import count_tokens, scan_documents, write_flat_tokens
from wakeline.llm.token_planes import (
    PlaneLayout,
    PlaneFile,
    read_token_planes,
    token_plane_files,
    write_token_planes,
)

END_OF_TEXT = 49407


def reference_token_ids(
    documents, tokenizer_name=WORD_TOKENIZER, special_as_text=False
) -> list[list[int]]:
    tokenizer = Tokenizer.from_file(str(get_tokenizer_path(tokenizer_name)))
    tokenizer.encode_special_tokens = special_as_text
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids
        for _, text in documents
    ]


def pack_ids(ids: list[int]) -> bytes:
    return np.array([*ids, 1], "<u4").tobytes()


@pytest.fixture(scope="module")
def encoder() -> Encoder:
    return Encoder(get_tokenizer_path(WORD_TOKENIZER), end_id=1)


@pytest.mark.parametrize("name", [WORD_TOKENIZER, "byte_bpe_50k.json"])
def test_word_cache_does_not_change_token_ids(name):
    rng = random.Random(0)
    fragments = [
        *"aAsSt'~.,!\"1é İΣJß_<|>\t\n\r\x1c\x85\xa0̸́̌ 😀",
        "<|endoftext|>",
        "'ll",
    ]
    random_documents = [
        (0, "".join(rng.choices(fragments, k=rng.randint(0, 30)))) for _ in range(3000)
    ]
    encoder = Encoder(get_tokenizer_path(name), end_id=1)
    for documents in (make_edge_case_documents(), random_documents, random_documents):
        ids, lengths = encoder.encode(
            pa.array([text or "" for _, text in documents], pa.binary())
        )
        actual = [
            token_ids.tolist() for token_ids in np.split(ids, np.cumsum(lengths)[:-1])
        ]
        assert actual == [
            [*token_ids, 1] for token_ids in reference_token_ids(documents, name)
        ]


def test_flat_file_token_counts_match_tokenizer(spark, tmp_path, documents):
    encoder = Encoder(
        get_tokenizer_path(WORD_TOKENIZER), END_OF_TEXT, special_as_text=True
    )
    path = str(tmp_path / "flat 100%")
    counts_df = count_tokens(
        write_flat_tokens(make_documents_df(spark, documents), path, encoder),
        path,
        encoder,
    )
    expected = zip(documents, reference_token_ids(documents, special_as_text=True))
    assert count_rows(counts_df, "doc_id", "n_tokens") == Counter(
        (doc_id, len(ids) + 1) for (doc_id, _), ids in expected
    )


def test_rejects_end_of_text_token_inside_document(spark, tmp_path):
    encoder = Encoder(get_tokenizer_path(WORD_TOKENIZER), END_OF_TEXT)
    with pytest.raises(PythonException, match="inside a text"):
        write_flat_tokens(
            make_documents_df(spark, [(1, "a <|endoftext|> b")]),
            str(tmp_path / "flat"),
            encoder,
        )


@pytest.mark.parametrize(
    ("id_type", "block_size"), [("<u2", 1), ("<u2", 4), (">u4", 7), ("<u2", 999)]
)
def test_scan_handles_documents_spanning_blocks(spark, tmp_path, id_type, block_size):
    # IDs 1 and 256 produce two adjacent zero bytes, which look like a misaligned end ID.
    files = {
        "a.bin": [0, 0, 1, 256, 0, *[7] * 30, 0],
        "b/c.bin": [5, 5, 5, 0, 6, 6],
        "d.bin": [9] * 9,
        "e.bin": [],
    }
    (tmp_path / "b").mkdir()
    for name, ids in files.items():
        (tmp_path / name).write_bytes(
            np.array(ids, id_type).tobytes() + b"\0" * (name > "d")
        )
    assert sorted(
        count_rows(
            scan_documents(spark, str(tmp_path), 0, id_type, block_size)
        ).elements()
    ) == [
        ("a.bin", 0, 0, 1, True),
        ("a.bin", 1, 1, 1, True),
        ("a.bin", 2, 2, 3, True),
        ("a.bin", 3, 5, 31, True),
        ("b/c.bin", 0, 0, 4, True),
        ("b/c.bin", 1, 4, 2, False),
        ("d.bin", 0, 0, 9, False),
    ]


@pytest.mark.parametrize("plane_bits", [1, 8])
def test_plane_files_round_trip_ids_in_order(
    spark, tmp_path, encoder, documents, plane_bits
):
    path = str(tmp_path / "planes")
    write_token_planes(
        make_documents_df(spark, documents),
        path,
        encoder,
        block_size=1001,
        plane_bits=plane_bits,
    )
    rows = read_token_planes(spark, path).orderBy("start").collect()
    expected = Counter(
        (doc_id, pack_ids(ids))
        for (doc_id, _), ids in zip(documents, reference_token_ids(documents))
    )
    assert Counter((row.doc_id, row.ids) for row in rows) == expected
    assert rows == sorted(rows, key=lambda row: (row.doc_id is None, row.doc_id or 0))
    assert [row.start for row in rows] == [
        0,
        *accumulate(row.n_tokens for row in rows),
    ][:-1]


@pytest.mark.parametrize("layout", [PlaneLayout(13, 1, 32), PlaneLayout(13, 8, 4)])
def test_compression_round_trips_32_bit_ids(layout):
    ids = np.random.default_rng(0).integers(2**32, size=13, dtype=np.uint32)
    assert (layout.decompress(layout.compress(ids), len(ids)) == ids).all()


def test_range_read_skips_other_blocks_and_detects_corruption(spark, tmp_path, encoder):
    documents = [(1, generate_text(1, 2000))]
    write_token_planes(
        make_documents_df(spark, documents),
        str(tmp_path / "planes"),
        encoder,
        block_size=100,
    )
    (path,), (ids,) = (tmp_path / "planes").glob("*.planes"), reference_token_ids(
        documents
    )
    # Deliberately corrupt the first frame.
    content = bytearray(path.read_bytes())
    content[20] ^= 1
    plane_file = PlaneFile(pa.BufferReader(content))
    assert plane_file.read(250, 777).tolist() == ids[250:777]
    with pytest.raises(zstandard.ZstdError):
        plane_file.read(0, 1)
    with pytest.raises(ValueError, match="not a complete file"):
        PlaneFile(pa.BufferReader(content[:-1]))


@pytest.mark.parametrize("write", [write_flat_tokens, write_token_planes])
def test_write_fails_if_output_directory_exists(spark, tmp_path, encoder, write):
    with pytest.raises(FileExistsError):
        write(make_documents_df(spark, []), str(tmp_path), encoder)


def test_report_lists_document_offsets_and_checksums(spark, sample_dir):
    documents = sorted(read_texts(sample_dir))
    expected_ids = reference_token_ids(documents)
    offsets = accumulate((len(ids) + 1 for ids in expected_ids), initial=0)
    assert count_rows(token_plane_files(spark, sample_dir)) == Counter(
        (doc_id, offset, len(ids) + 1, zlib.crc32(pack_ids(ids)))
        for (doc_id, _), offset, ids in zip(documents, offsets, expected_ids)
    )
