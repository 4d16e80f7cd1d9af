"""Synthetic test documents and helpers for loading them."""

from __future__ import annotations

from collections.abc import Iterable
from functools import cache
from random import Random

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from tokenizers import Tokenizer

from mastwatch.llm.encoding import ID_TYPE, resolve_tokenizer_path
from mastwatch.llm.plans import BYTE_VOCABULARY
from tests.support import make_arrow_table, make_dataframe, to_tuples

DOCUMENTS_SCHEMA = "doc_id bigint, text string"
EDGE_CASE_TEXTS = (
    None,
    "",
    " ",
    " \t\r\n\v\f ",
    "one",
    "  two   words ",
    "line one.\r\n\r\nline one.\r\n",
    "nul\0byte",
    "It's <|endoftext|> and  <|endoftext|>x, <s> </s> <unk> <0x41>",
    "a  b  \n c　 d\u0085 e\x1c f",
    "▁marked ▁▁ text▁",
    "Ünï CÖDÉ İı ß 漢字かな 한글 😀👩‍👩‍👧 \U00010348",
    "x" * 5000,
    " " * 70 + "deep\n\n\n\tindent",
)


def generate_prose(seed: int, n_words: int, line_words: int = 12) -> str:
    """Generate sentences from random syllables, one sentence per line."""
    rng = Random(seed)
    syllables = [onset + vowel for onset in "bdfgklmnprstvz" for vowel in "aeiouä"]
    words = [
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(n_words)
    ]
    return "\n".join(
        " ".join(words[i : i + line_words]).capitalize() + "."
        for i in range(0, n_words, line_words)
    )


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    return make_dataframe(spark, enumerate(texts), DOCUMENTS_SCHEMA)


def write_table(
    data_dir, name: str, rows: Iterable[tuple], schema: str = DOCUMENTS_SCHEMA
) -> str:
    pq.write_table(make_arrow_table(rows, schema), f"{data_dir}/{name}.parquet")
    return str(data_dir)


def read_stored_rows(data_dir: str, name: str, *columns: str) -> list[tuple]:
    return to_tuples(pq.read_table(f"{data_dir}/{name}.parquet", columns=list(columns)))


def run_sql(data_dir: str, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        connection.sql(f"CREATE VIEW documents AS FROM '{data_dir}/documents.parquet'")
        return connection.sql(sql).to_arrow_table()


def get_tokenizer_file() -> str:
    return resolve_tokenizer_path(BYTE_VOCABULARY)


@cache
def library_tokenizer() -> Tokenizer:
    return Tokenizer.from_file(get_tokenizer_file())


def library_ids(text: str | None) -> list[int]:
    return library_tokenizer().encode(text or "", add_special_tokens=False).ids


def unpack(token_ids: bytes) -> list[int]:
    return np.frombuffer(token_ids, ID_TYPE).tolist()
