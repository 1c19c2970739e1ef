"""Pipeline that cleans raw documents and encodes them as training tokens.

Each stage reads the output of the previous one. Stage output is checkpointed as Parquet under
``spark.checkpoint.dir``, so losing an executor never causes an earlier stage to be recomputed.

Every stage accepts arbitrary rows. Null text is treated as empty, long texts are not truncated, and
ids may be null or duplicated. Duplicate rows are processed identically, except that deduplication
keeps only one of them. All stages but the last preserve every input column, regardless of its name,
and empty input produces empty output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from wakeline.llm.corpus import load_benchmark, load_documents
from wakeline.llm.decontamination import drop_contaminated
from wakeline.llm.encoding import get_tokenizer_path
from wakeline.llm.near_duplicates import drop_near_duplicates
from wakeline.llm.personal_data import find_personal_data, redact
from wakeline.llm.quality_rules import filter_by_policy
from wakeline.llm.sentence_pieces import PIECE_MODEL, PieceModel, encode_documents
from wakeline.llm.workspace import Workspace
from wakeline.session import build_session


def filter_by_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the current quality policy, including null and empty ones."""
    return filter_by_policy(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest id per near-duplicate group (80% five-word shingle overlap)."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents containing a word 10-gram from a benchmark item, or an entire shorter item."""
    return drop_contaminated(docs, load_benchmark(spark, sf_dir))


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with placeholders such as ``[EMAIL]``. No rows are dropped."""
    return redact(docs, find_personal_data(docs))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each document as SentencePiece token ids and verify the round trip."""
    return encode_documents(docs, PieceModel(get_tokenizer_path(PIECE_MODEL)))


STAGES = [
    ("quality_rules", filter_by_rules),
    ("near_duplicates", deduplicate),
    ("decontamination", decontaminate),
    ("personal_data", redact_personal_data),
    ("sentence_pieces", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all ``STAGES`` on the documents in ``sf_dir`` and return the encoded corpus."""
    workspace = Workspace(spark, "pipeline")
    stale_checkpoints = []
    docs = load_documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = workspace.store(stage(spark, docs, sf_dir))
        workspace.discard(*stale_checkpoints)
        stale_checkpoints = [docs]
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument(
        "data_dir", help="folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="new Parquet folder for the encoded documents")
    args = parser.parse_args()
    run(build_session("corpus-pipeline"), args.data_dir).write.parquet(args.output)


if __name__ == "__main__":
    main()
