"""Small test corpora. All texts, including the malformed ones, are synthetic."""

from random import Random

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import create_map, lit
from tokenizers import Tokenizer

from newsdesk.llm.tokens import tokenizer_file
from tests.support import make_df

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "Two  WORDS",
    "It's 12,345.60 — isn't it?\n\n  Yes:\tI'LL go.  ",
    "naïve cafe\u0301 \u0301 ΣΟΦΟΣ İstanbul STRAẞE 日本語のテキスト 🙂🙂 \x00\x1c\x7f\ufffd",
    "a\u00a0 \u2003 b \u3000c \x85 d",
    "end  <|endoftext|> start<|startoftext|>x <|endoftext",
    "1234567890 !!!",
    "z" * 3_000,
    "a very long text, " * 12_000,
]

# Names that collide with the operators' intermediate or output columns.
CONFLICTING_COLUMNS = (
    "all at best bins chunk component_id content digest fingerprint first found ids item kept key "
    "label length matches offset piece rank recipe repeat row score sequence_id shard size start "
    "text_key tiebreak a.b"
).split()


def documents(
    spark: SparkSession, rows: list[tuple], num_partitions: int = 3
) -> DataFrame:
    """Build documents from (doc_id, text) or (doc_id, text, lang), adding conflicting columns."""
    docs = make_df(spark, rows, "doc_id bigint, text string, lang string").repartition(
        num_partitions
    )
    return with_conflicting_columns(docs, CONFLICTING_COLUMNS)


def with_conflicting_columns(df: DataFrame, column_names: list[str]) -> DataFrame:
    return df.withColumns(dict.fromkeys(column_names, create_map(lit("clash"), lit(1))))


def edge_case_rows() -> list[tuple]:
    """Return a row per edge-case text, plus a duplicate row, a duplicate id and a null id."""
    return [
        *enumerate(EDGE_CASE_TEXTS),
        (4, EDGE_CASE_TEXTS[4]),
        (3, "same id, other text"),
        (None, "no id"),
    ]


def random_text(
    random: Random, num_words: int, alphabet: str = "abcdefghijklmnop"
) -> str:
    return " ".join(
        "".join(random.choices(alphabet, k=random.randint(1, 7)))
        for _ in range(num_words)
    )


def reference_token_ids(
    tokenizer_name: str, texts: list[str | None]
) -> list[list[int]]:
    """Encode full texts directly with the tokenizers library."""
    tokenizer = Tokenizer.from_file(tokenizer_file(tokenizer_name))
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


def unpack_ids(ids: bytes) -> list[int]:
    return np.frombuffer(ids, "<u4").tolist()
