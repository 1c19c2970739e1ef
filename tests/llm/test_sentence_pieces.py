"""Test the Viterbi encoder and the decoder against the sentencepiece library."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

from tests.llm.corpora import count_rows, make_documents_df
from wakeline.llm.encoding import get_tokenizer_path
from wakeline.llm.sentence_pieces import (
    PIECE_MODEL,
    PieceModel,
    decode_documents,
    encode_documents,
    sentence_piece_ids,
)


@pytest.fixture(scope="module")
def model() -> PieceModel:
    return PieceModel(get_tokenizer_path(PIECE_MODEL))


@pytest.fixture(scope="module")
def library() -> SentencePieceProcessor:
    return SentencePieceProcessor(model_file=str(get_tokenizer_path(PIECE_MODEL)))


def make_random_piece_texts(processor: SentencePieceProcessor) -> list[str]:
    rng = random.Random(0)
    pieces = [
        processor.id_to_piece(i).replace("▁", " ")
        for i in range(259, processor.get_piece_size())
    ]
    pieces += [*"aaeel=-. \n\r", "𓀀", "𓀀𓀁"] * 1000
    runs = [
        unit * n + suffix
        for unit in (" ", "=", "a", "ab", "-")
        for n in range(70)
        for suffix in ("", "a")
    ]
    return [*runs, *("".join(rng.choices(pieces, k=12)) for _ in range(5000))]


def encode_texts(model: PieceModel, texts: list[str]) -> list[list[int]]:
    ids, offsets = model.encode(pa.array(texts, pa.binary()))
    return [text_ids.tolist() for text_ids in np.split(ids, offsets[1:-1])]


def test_ids_match_sentencepiece_and_round_trip(spark, model, library, documents):
    encoded_df = encode_documents(make_documents_df(spark, documents), model)
    expected_ids = [tuple(library.encode(text or "")) for _, text in documents]
    assert count_rows(encoded_df) == Counter(
        (i, len(ids), ids, True) for (i, _), ids in zip(documents, expected_ids)
    )
    assert count_rows(decode_documents(encoded_df, model)) == Counter(
        (i, text or "") for i, text in documents
    )


def test_bpe_merges_match_sentencepiece_for_random_pieces_and_ties(model, library):
    texts = make_random_piece_texts(library)
    assert encode_texts(model, texts) == library.encode(texts)


@pytest.mark.parametrize("byte_fallback", [True, False])
def test_unigram_model_selects_most_probable_segmentation(
    tmp_path, library, byte_fallback
):
    # Reuse the vocabulary with synthetic log probabilities that often tie.
    rng = random.Random(1)
    unigram = ModelProto.FromString(library.serialized_model_proto())
    unigram.trainer_spec.model_type = TrainerSpec.UNIGRAM
    unigram.trainer_spec.byte_fallback = byte_fallback
    if not byte_fallback:
        del unigram.pieces[3:259]
    for piece in unigram.pieces:
        piece.score = -rng.randint(4, 12)
    path = tmp_path / "unigram.model"
    path.write_bytes(unigram.SerializeToString())
    texts = make_random_piece_texts(library)
    expected = SentencePieceProcessor(model_file=str(path)).encode(texts)
    assert encode_texts(PieceModel(path), texts) == expected


def test_decoding_edge_case_ids_matches_sentencepiece(spark, model, library):
    id_lists = [
        [],
        [1],
        [1, 261, 2, 261],
        [0, 261],
        [35, 261],
        [200, 261],
        [259, 261],
        [28705, 261],
    ]
    encoded_df = spark.createDataFrame(
        enumerate([*id_lists, None, [None, -1, 32000]]),
        "doc_id long, piece_ids array<int>",
    )
    texts = [
        text for _, text in sorted(count_rows(decode_documents(encoded_df, model)))
    ]
    assert texts == [library.decode(ids) for ids in [*id_lists, [], [0, 0, 0]]]


def test_literal_whitespace_marker_fails_round_trip(spark, model):
    assert count_rows(
        encode_documents(make_documents_df(spark, [(1, "a▁b")]), model), "round_trip"
    ) == {(False,): 1}


def test_all_sample_documents_round_trip(spark, sample_dir):
    assert set(count_rows(sentence_piece_ids(spark, sample_dir), "round_trip")) == {
        (True,)
    }
