"""Test helpers for building synthetic corpora and querying corpus tables with DuckDB."""

import random
import re
import zlib

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.functions import create_map, lit

from macrotide.operators.rows import create_small_df
from macrotide.sql_equivalents import get_equivalent_sql

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)

# Two synthetic languages with distinct alphabets.
SYLLABLES = {
    "ka": "ka lo mi na po ta ki lu mo ni pa tu".split(),
    "ze": "ze schü br ge ör sw ße dr ve ch eb ür".split(),
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r",
    "one",
    "One  TWO\tthree\n",
    "É\u00a0é \u2028 İß 😀\x00\x1c x",
    "123 ... 456",
]


def generate_text(seed, num_words, lang="ka"):
    """Generate deterministic text of ``num_words`` synthetic words, some of which occur frequently."""
    rng = random.Random(f"{seed} {lang}")
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.choice((1, 2, 2, 3, 4))))
        for _ in range(num_words)
    )


def replace_words(text, *positions):
    """Replace the word at each given position with a new word."""
    return " ".join(
        f"new{i}x{positions[0]}" if i in positions else word
        for i, word in enumerate(text.split())
    )


def documents(spark, rows):
    """Create a documents DataFrame from texts (given sequential IDs) or ``(doc_id, text[, lang[, source]])`` tuples."""
    tuples = [
        row if isinstance(row, tuple) else (doc_id, row)
        for doc_id, row in enumerate(rows)
    ]
    return create_small_df(
        spark, [(*row, *[None] * (5 - len(row))) for row in tuples], DOCUMENTS_SCHEMA
    )


def with_conflicting_columns(df, *column_names):
    """Add columns that operators must tolerate: potentially conflicting names, a dotted name and a map column."""
    extra_columns = {
        name: lit("clash")
        for name in (*column_names, "key", "row", "count", "words", "size", "a.b")
    }
    return df.withColumns(extra_columns | {"tags": create_map(lit("k"), lit(1))})


def split_on_whitespace(text, fold=False):
    """Split text on ASCII whitespace, lowercasing A-Z if ``fold`` is set."""
    text = text or ""
    return re.findall(
        r"[^\x20\x09-\x0D]+", text.encode().lower().decode() if fold else text
    )


def hash_fold(doc_id, num_folds):
    return zlib.crc32(str(doc_id).encode()) % num_folds


def stored(data_dir, table_name):
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pandas()


def run_corpus_sql(query_name, **tables):
    """Run the named query's SQL equivalent in DuckDB against the given Arrow or pandas tables."""
    with duckdb.connect() as connection:
        for table_name, table in tables.items():
            connection.register(table_name, table)
        return pa.table(connection.sql(get_equivalent_sql(query_name)))
