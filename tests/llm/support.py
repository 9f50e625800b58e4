"""Helpers for building small test corpora. All text, including the toxic and low-quality samples, is synthetic."""

import random
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from reelmart.llm.tokens import get_tokenizer_path

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "x",
    "naïve café 長い 😀\xa0end\0",
    "\n\n  It's   <|endoftext|>!\r\n",
    "z" * 5_000,
]
# Column names that the operators also use internally, included to catch name collisions.
CONFLICTING_COLUMN_NAMES = [
    "_doc",
    "_finding",
    "row",
    "key",
    "label",
    "length",
    "score",
    "identity",
    "size",
    "word",
    "content",
    "a.b",
]


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a (doc_id, text) DataFrame with up to three partitions and the ``CONFLICTING_COLUMN_NAMES`` columns."""
    schema = pa.schema([("doc_id", pa.int64()), ("text", pa.string())])
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    return (
        spark.createDataFrame(table)
        .coalesce(3)
        .withColumns({name: lit(name) for name in CONFLICTING_COLUMN_NAMES})
    )


def make_labels_df(
    spark: SparkSession, rows: Iterable[tuple], label_type: pa.DataType = pa.int32()
) -> DataFrame:
    """Build a (doc_id, label) DataFrame."""
    schema = pa.schema([("doc_id", pa.int64()), ("label", label_type)])
    return spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    )


def random_words(
    rng: random.Random, count: int, syllables: str = "ka lo mi ren tu sa vé ol ni pra"
) -> list[str]:
    return [
        "".join(rng.choices(syllables.split(), k=rng.randint(1, 4)))
        for _ in range(count)
    ]


def random_prose(rng: random.Random, num_sentences: int, **options) -> str:
    sentences = (
        random_words(rng, rng.randint(4, 12), **options) for _ in range(num_sentences)
    )
    return " ".join(" ".join(sentence).capitalize() + "." for sentence in sentences)


def reference_token_ids(
    texts: Iterable[str | None], tokenizer_name: str = "byte_bpe_50k.json"
) -> list[list[int]]:
    """Encode each full text with the reference tokenizer and append the end-of-text token ID (2)."""
    tokenizer = Tokenizer.from_file(get_tokenizer_path(tokenizer_name))
    tokenizer.encode_special_tokens = True
    return [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        for text in texts
    ]
