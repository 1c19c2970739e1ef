"""End-to-end tests for the corpus pipeline."""

from collections import Counter

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.llm.corpora import (
    make_documents_table,
    count_rows,
    replace_random_words,
    make_documents_df,
    generate_text,
)
from wakeline.llm.encoding import get_tokenizer_path
from wakeline.llm.sentence_pieces import PIECE_MODEL, PieceModel, decode_documents
from wakeline.llm.workspace import Workspace

TEST_ITEM = generate_text(99, 12)


@pytest.fixture
def folder(tmp_path) -> str:
    pq.write_table(
        make_documents_table([(1, TEST_ITEM)], "item_id"),
        tmp_path / "benchmark.parquet",
    )
    return str(tmp_path)


def test_pipeline_applies_all_stages(spark, folder):
    clean_texts = [generate_text(seed, 200) for seed in range(4)]
    documents = [
        (1, clean_texts[0].upper()),
        (2, clean_texts[0]),
        (3, clean_texts[0]),
        (4, replace_random_words(clean_texts[0], 0, 1)),
        (5, f"{clean_texts[1]} {TEST_ITEM}"),
        # The email address is synthetic test data.
        (6, f"{clean_texts[2]} someone@example.org"),
        (7, clean_texts[3]),
        (7, clean_texts[3]),
        (8, None),
    ]
    pq.write_table(make_documents_table(documents), f"{folder}/documents.parquet")
    model = PieceModel(get_tokenizer_path(PIECE_MODEL))
    actual = count_rows(decode_documents(corpus_pipeline.run(spark, folder), model))
    assert actual == Counter(
        [(2, clean_texts[0]), (6, f"{clean_texts[2]} [EMAIL]"), (7, clean_texts[3])]
    )


def test_stages_preserve_schema_and_never_add_rows(spark, folder, documents):
    docs = make_documents_df(spark, documents)
    workspace = Workspace(spark, "test")
    *cleaning_stages, (_, encode) = corpus_pipeline.STAGES
    for _, stage in cleaning_stages:
        input_df = docs
        docs = workspace.store(stage(spark, docs, folder))
        assert docs.dtypes == input_df.dtypes
        assert count_rows(docs.drop("text")) <= count_rows(input_df.drop("text"))
    assert count_rows(
        encode(spark, docs, folder).filter("round_trip"), "doc_id"
    ) == count_rows(docs, "doc_id")
