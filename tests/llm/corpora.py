"""Small test corpora. All texts are synthetic."""

import random
from collections import Counter
from collections.abc import Iterable

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

Document = tuple[int | None, str | None]

# Column names that collide with the operators' internal columns or require quoting.
CLASHING_NAMES = (
    "row key n_words kept failure_bits start spans matches item_ids digest set_id place block new"
    " in_target text_hash mentions leader n_tokens _to a.b `c"
).split()


def generate_text(
    seed: int, n_words: int, syllables: str = "ka lo mi nu pe ra si tu vö zé"
) -> str:
    rng = random.Random(seed)
    words = (
        "".join(rng.choices(syllables.split(), k=rng.randint(2, 4)))
        for _ in range(n_words)
    )
    return "".join(word + rng.choice("          \n") for word in words).strip()


def replace_random_words(text: str, seed: int, n_edits: int) -> str:
    """Replace ``n_edits`` randomly chosen words with newly generated ones."""
    rng, words = random.Random(seed), text.split(" ")
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = generate_text(rng.getrandbits(32), 1, "ab ec id of ug yh oj ek")
    return " ".join(words)


def make_edge_case_documents() -> list[Document]:
    """Build documents with nulls, empty and long texts, unusual characters, duplicate rows and ids."""
    base_docs = [(100 + seed, generate_text(seed, 60 + 20 * seed)) for seed in range(8)]
    return [
        *base_docs,
        *base_docs[:2],
        base_docs[0],
        (100, generate_text(20, 70)),
        (-5, base_docs[3][1]),
        (2**62, replace_random_words(base_docs[7][1], 1, 1)),
        (None, generate_text(21, 80)),
        (None, generate_text(22, 80)),
        (None, base_docs[4][1]),
        (None, None),
        (1, None),
        (1, None),
        (2, ""),
        (3, " \t\n\v\f\r "),
        (4, "word"),
        (5, "Two WORDS"),
        (6, "ÄÖÜ ẞ İ ΟΔΟΣ é ́e 😀😀 漢字かな no break line\x85 \0 nul ﻿"),
        (7, generate_text(23, 30_000)),
        (8, "ha " * 5_000),
        (9, "x" * 3_000),
        (10, "a line\n\na line\r\na line\n \n \n" + generate_text(24, 60)),
        (11, 'a ~ b~ <|endoftext|> it\'s ""quoted"" <s> 3.14 #*$%&|<>'),
    ]


def make_documents_table(
    documents: Iterable[Document], id_col: str = "doc_id"
) -> pa.Table:
    schema = pa.schema([(id_col, pa.int64()), ("text", pa.string())])
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row)) for row in documents], schema
    )


def make_documents_df(spark: SparkSession, documents: Iterable[Document]) -> DataFrame:
    """Build a multi-partition DataFrame with a partly null column for each of ``CLASHING_NAMES``."""
    table = make_documents_table(documents)
    for name in CLASHING_NAMES:
        dummy_values = [
            None if doc_id is None or doc_id % 2 else f"{name} {doc_id}"
            for doc_id in table["doc_id"].to_pylist()
        ]
        table = table.append_column(name, pa.array(dummy_values, pa.string()))
    return spark.createDataFrame(table).repartition(3)


def read_texts(
    data_dir: str, table_name: str = "documents", id_col: str = "doc_id"
) -> list[Document]:
    columns = pq.read_table(
        f"{data_dir}/{table_name}.parquet", columns=[id_col, "text"]
    ).to_pydict()
    return list(zip(*columns.values()))


def read_quality(data_dir: str) -> dict[int, int]:
    labels = pq.read_table(f"{data_dir}/labels.parquet").to_pydict()
    return dict(zip(labels["doc_id"], labels["quality"]))


def count_rows(df: DataFrame, *columns) -> Counter:
    """Collect rows into a ``Counter`` of tuples for order-independent comparison."""
    rows = (df.select(*columns) if columns else df).collect()
    return Counter(
        tuple(tuple(v) if isinstance(v, list) else v for v in row) for row in rows
    )
