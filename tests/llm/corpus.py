"""Small synthetic corpora for tests."""

import random
import re
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TEXTS_SCHEMA = "doc_id long, text string"
DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

SYLLABLES = {
    "en": ["th", "er", "on", "an", "ing", "ed", "sh", "wh", "ly", "ou"],
    "de": ["sch", "ung", "ein", "ber", "ch", "ü", "ß", "keit", "pf", "zu"],
    "es": ["ción", "ñ", "ado", "ll", "rr", "os", "ja", "í", "que", "mi"],
}
FUNCTION_WORDS = {
    "en": ["the", "of", "and", "to", "a"],
    "de": ["der", "die", "und", "in", "den"],
    "es": ["de", "la", "el", "y", "los"],
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f ",
    "one",
    "  lead and  trail  ",
    "no break   spaces and  　more \u0085 x \x1c y",
    "emoji 🙂 and 中文字符 with é ́marks, İstanbul ΟΔΟΣ and a nul \x00 byte",
    "same line\nsame line\n\n \n \nsame line\r\nother\nsame line",
    "12345 #*$%&|<> !!! ...",
    "it's  <|endoftext|> we'll \n\n <|endoftext|>  end ",
    "go " * 40,
    "tick tock " * 30,
    "x" * 5000,
]

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = [
    *[
        "row",
        "salt",
        "size",
        "count",
        "kept",
        "score",
        "features",
        "digest",
        "start",
        "name",
    ],
    *[
        "word",
        "mask",
        "masks",
        "node",
        "hub",
        "slot",
        "length",
        "taken",
        "held_out",
        "odd.name",
    ],
    *[
        "row_key",
        "leads",
        "variant",
        "text_sha256",
        "was_candidate",
        "address",
        "bucket",
        "draw",
    ],
    *[
        "slice",
        "result",
        "vector",
        "rows",
        "block",
        "number",
        "ruling",
        "domain",
        "tags",
        "base",
    ],
]


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_prose(rng: random.Random, n_words: int, lang: str = "en") -> str:
    """Generate synthetic sentences from the syllables and function words of `lang`."""
    words = []
    for _ in range(n_words):
        word = "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        word = rng.choice(FUNCTION_WORDS[lang]) if rng.random() < 0.3 else word
        word = word.capitalize() if not words or words[-1].endswith(".") else word
        words.append(word + "." * (rng.random() < 0.08))
    return " ".join(words)


def generate_corrupted_text(
    rng: random.Random, corruption_type: int, lang: str = "en"
) -> str:
    """Generate prose with one of four types of corruption."""
    words = split_words(generate_prose(rng, 150, lang))
    return [
        " ".join(word + 3 * rng.choice("#*$%&") for word in words),
        " ".join(word.upper() + "!!" for word in words),
        " | ".join(word for word in words if len(word) > 4),
        " ".join([words[3]] * 150),
    ][corruption_type % 4]


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: F.lit(name) for name in CONFLICTING_COLUMN_NAMES})


def count_column_shuffles(executed_df: DataFrame, column: str) -> int:
    """Count the shuffles that include `column` in the executed plan. Reused shuffles count once."""
    plan = executed_df.sparkSession._jvm.PythonSQLUtils.explainString(
        executed_df._jdf.queryExecution(), "formatted"
    )
    final_exchange_ids = set(
        re.findall(r" Exchange \((\d+)\)", plan.split("== Initial Plan ==")[0])
    )
    exchanges = re.findall(
        r"^\((\d+)\) Exchange\nInput \[\d+\]: (.*)", plan, re.MULTILINE
    )
    matching_ids = {
        node_id for node_id, inputs in exchanges if re.search(rf"\b{column}#", inputs)
    }
    return len(matching_ids & final_exchange_ids)


def query_duckdb(sql: str, data_dir: str, table_name: str = "documents") -> list[tuple]:
    """Run a DuckDB query against one input table and return the rows."""
    connection = duckdb.connect()
    connection.read_parquet(f"{data_dir}/{table_name}.parquet").create_view(table_name)
    return connection.execute(sql).fetchall()


def write_corpus(
    data_dir: Path, documents: Iterable[Sequence], labels: Iterable[Sequence] = ()
) -> str:
    """Write (doc_id, text, lang, source) and (doc_id, quality) rows as input tables."""
    long, string = pa.int64(), pa.string()
    tables = {
        "documents": (
            {
                "doc_id": long,
                "text": string,
                "lang": string,
                "source": string,
                "n_chars": long,
            },
            [(*row, len(row[1] or "")) for row in documents],
        ),
        "labels": ({"doc_id": long, "quality": pa.int32()}, labels),
    }
    for name, (types, rows) in tables.items():
        table = pa.Table.from_pylist(
            [dict(zip(types, row)) for row in rows], pa.schema(types)
        )
        pq.write_table(table, data_dir / f"{name}.parquet")
    return str(data_dir)
