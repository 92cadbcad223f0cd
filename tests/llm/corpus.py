"""Small test corpora. All texts are synthetic."""

import random
import re
from functools import cache

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from flightloom.llm.queries import TOKENIZER_FILENAME
from flightloom.llm.tables import DOCUMENTS, resolve_tokenizer_path
from flightloom.sql_forms import build_duckdb_sql
from tests.builders import create_df

SYLLABLES = "ba ke li mo nu pra sté tö vi za der lon".split()

# Characters that exercise the boundaries in the byte-level pre-tokenizer's split pattern.
TRICKY_CHARACTERS = "aZé×東'stld 1٣.!_~\n\t\x1c\x7f\x85\xa0\N{IDEOGRAPHIC SPACE}\N{COMBINING ACUTE ACCENT}  "

# Column names that collide with those the operators generate.
CLASHING_NAMES = """band bucket component_id count digest features fingerprint identity ids kept label length
    licenses measures node offset position previous rank root row score slice start strength task""".split()


def generate_prose(seed: int, n_words: int = 120) -> str:
    """Generate sentences of synthetic words, deterministically for a given seed."""
    rng = random.Random(seed)
    words = (
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    )
    return " ".join(
        word + rng.choice(["", "", "", "", "", "", ",", "."]) for word in words
    )


def generate_tricky_texts(count: int) -> list[str]:
    rng = random.Random(0)
    return [
        "".join(rng.choices(TRICKY_CHARACTERS, k=rng.randrange(40)))
        for _ in range(count)
    ]


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "one",
    "It's 12 o'clock,   isn't it?\r\n\r\n  Yes.  ",
    "naïve 東京 🙂\x00\x1c\N{NO-BREAK SPACE} \N{IDEOGRAPHIC SPACE}é <|endoftext|>",
    "x" * 30_000,
    generate_prose(1, 20_000),
]

# The edge-case texts, a duplicate row, two texts with the same ID, two IDs with the same text, and a null ID.
EDGE_CASE_ROWS = [
    *enumerate(EDGE_CASE_TEXTS),
    (20, generate_prose(2)),
    (20, generate_prose(2)),
    (21, generate_prose(3)),
    (21, generate_prose(4)),
    (22, generate_prose(4)),
    (None, generate_prose(5)),
]


def documents(spark, rows):
    """Create a multi-partition DataFrame of IDs and texts, with extra columns to expose name collisions."""
    return with_clashing_columns(
        create_df(spark, "doc_id bigint, text string", rows).repartition(3)
    )


def with_clashing_columns(df):
    return df.withColumns(dict.fromkeys(CLASHING_NAMES, lit("unrelated")))


def create_labels_df(spark, rows):
    return create_df(spark, "doc_id bigint, quality int, toxic int", rows)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


@cache
def library_tokenizer(name: str = TOKENIZER_FILENAME) -> Tokenizer:
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(name))
    tokenizer.encode_special_tokens = True
    return tokenizer


def library_ids(text: str | None, name: str = TOKENIZER_FILENAME) -> list[int]:
    return library_tokenizer(name).encode(text or "", add_special_tokens=False).ids


def pack_token_ids(token_ids) -> bytes:
    return np.array(token_ids, "<u4").tobytes()


def run_llm_sql(name: str, data_dir: str) -> pa.Table:
    """Run the named LLM query's DuckDB SQL against the documents in ``data_dir``."""
    with duckdb.connect() as connection:
        connection.sql(
            f"CREATE VIEW documents AS SELECT * FROM '{DOCUMENTS.path(data_dir)}'"
        )
        return connection.sql(build_duckdb_sql(name)).to_arrow_table()
