"""Small test corpora and shared helpers. All texts are synthetic."""

from __future__ import annotations

import random
import struct
from collections import Counter
from functools import cache

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from tallyline.llm import queries

# Column names that the operators also use internally.
CONFLICTING_COLUMN_NAMES = (
    "blob block content digest doc ids kept key node part row score spans start".split()
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r ",
    "x ~ y~",
    "It's 12,345 o'clock;  we'll   go\n\n\n  now ",
    "İstanbul ΟΔΟΣ Straße e\u0301 \u0301 ﬁn"
    " 漢字かな 😀👩\u200d👩\u200d👧 \U00010d50\U0001e6c0a",
    "\ufeffno\u00a0break\u2028space\x85\x1c\x00 end",
    "spelt <|endoftext|> out<|startoftext|> <s> <0x41> ▁mark",
]


def generate_prose(seed: int, num_words: int) -> str:
    """Generate random words from a few syllables, with some capitals, punctuation and newlines."""
    rng = random.Random(seed)
    syllables = "ka to ri en é mu sa ol ne vi ß an the".split()
    words = (
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )
    cased = (word.title() if rng.random() < 0.1 else word for word in words)
    return "".join(
        word + rng.choice([" "] * 12 + [", ", ".\n"]) for word in cased
    ).strip()


def make_edge_case_rows(long_text_words: int = 30_000) -> list[tuple]:
    """Build rows covering null, empty and long texts, duplicates, and shared, null and extreme ids."""
    duplicate_text = generate_prose(1, 150)
    return [
        *enumerate(EDGE_CASE_TEXTS),
        (20, generate_prose(2, long_text_words)),
        (21, duplicate_text),
        (22, duplicate_text),
        (22, duplicate_text),
        (23, generate_prose(3, 90)),
        (23, generate_prose(4, 90)),
        (None, generate_prose(5, 90)),
        (None, duplicate_text),
        (None, None),
        (-(2**63), generate_prose(6, 20)),
        (2**63 - 1, generate_prose(6, 20)),
    ]


def documents(spark, rows, partitions: int = 3) -> DataFrame:
    """Create a ``(doc_id, text)`` DataFrame with extra columns to expose name collisions."""
    schema = pa.schema({"doc_id": pa.int64(), "text": pa.string()})
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    extra_columns = {name: lit("extra") for name in CONFLICTING_COLUMN_NAMES}
    return (
        spark.createDataFrame(table).withColumns(extra_columns).repartition(partitions)
    )


def read_sample_rows(
    data_dir: str, table_name: str = "documents", columns=("doc_id", "text")
) -> list[tuple]:
    """Read the given columns of a sample table as row tuples."""
    table = pq.read_table(f"{data_dir}/{table_name}.parquet", columns=list(columns))
    return list(zip(*table.to_pydict().values()))


def run_documents_sql(data_dir: str, sql: str) -> pa.Table:
    """Run DuckDB SQL over a sample's documents."""
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW documents AS FROM '{data_dir}/documents.parquet'"
        )
        return connection.sql(sql).to_arrow_table()


def count_row_occurrences(df: DataFrame, *columns: str) -> Counter:
    """Count the occurrences of each distinct row, using only ``columns`` if given."""
    return Counter(zip(*df.select(*columns or "*").toArrow().to_pydict().values()))


def pack_token_ids(ids) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


def get_word_tokenizer_file() -> str:
    return queries.resolve_tokenizer_path(queries.WORD_TOKENIZER)


def reference_token_ids(
    text: str | None, tokenizer_file: str | None = None
) -> list[int]:
    """Encode the whole text with the tokenizers library and append the end token id."""
    tokenizer = _tokenizer(tokenizer_file or get_word_tokenizer_file())
    return [*tokenizer.encode(text or "", add_special_tokens=False).ids, queries.END_ID]


@cache
def _tokenizer(file: str) -> Tokenizer:
    return Tokenizer.from_file(file)
