"""Synthetic text data for tests, including adversarial edge cases."""

import random
from collections.abc import Iterable
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymart.sources.tables import literal_table

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n",
    "\x00",
    "1234 !!",
    "one",
    "One  TWO",
    "one\ttwo\x0b",
    "\xc9t\xe9 E\u0301te\u0301 \u0130 \u03a3\u03a3",
    "a\xa0b\u2028c\x85d\x1ce",
    "\U0001f600\u6f22\u5b57",
    "<|endoftext|>",
    "it's <|endoftext|> <|ENDOFTEXT|>'ll\r\n",
    "a" * 3000,
]

# The operators' internal column names, used to test for collisions with callers' columns.
CONFLICTING_COLUMNS = "row lines positions key keep signature node root mask place id site words gram _salt"


def generate_text(
    rng: random.Random, num_words: int, syllables: str = "ka lo mi ne su ta ri po"
) -> str:
    """Generate `num_words` random words, each made of one to three of the given syllables."""
    syllable_list = syllables.split()
    return " ".join(
        "".join(rng.choices(syllable_list, k=rng.randint(1, 3)))
        for _ in range(num_words)
    )


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a DataFrame of the texts, using each text's index as its `doc_id`."""
    return literal_table(spark, enumerate(texts), "doc_id long, text string")


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add a column with the literal "mine" for each name in `CONFLICTING_COLUMNS`."""
    return df.withColumns(dict.fromkeys(CONFLICTING_COLUMNS.split(), F.lit("mine")))


def write_corpus(folder: Path, filled: bool = True) -> str:
    """Write small edge-case `documents`, `pages` and `embeddings` tables, empty unless `filled`."""
    rng = random.Random(1)
    duplicate_text = generate_text(rng, 400)
    texts = [
        *EDGE_CASE_TEXTS * 2,
        duplicate_text,
        duplicate_text,
        duplicate_text + " fin",
        generate_text(rng, 60_000),
    ]
    texts += [
        f"{generate_text(rng, 30)}\n Follow us \n\n{generate_text(rng, 5)}"
        for _ in range(30)
    ]
    texts += ["Follow us", "\u6f22\u5b57" * 20]
    urls = [
        None,
        "",
        "example.com/en/",
        "x://",
        "http://NET",
        "ftp://a.net/es/?b",
        "//com/",
    ]
    urls += [
        "https://WWW.example.com/en/#x",
        "http://m.example.com/en/a",
        "http://\xc9.com:80/",
    ]
    vectors = [[rng.choice([-0.5, 0, 0.25, 0.3]) for _ in range(4)] for _ in range(160)]
    vectors[50:55] = [
        None,
        [1, None, 0, 0],
        [float("nan")] * 4,
        [float("inf")] * 4,
        [1e9] * 4,
    ]
    tables = {
        "documents": {
            "doc_id": range(len(texts)),
            "text": texts,
            "lang": [
                "xx" if i % 7 and i < len(texts) - 1 else None
                for i in range(len(texts))
            ],
            "source": [f"site{i % 13}" if i % 11 else None for i in range(len(texts))],
            "n_chars": [len(text) if text else None for text in texts],
        },
        "pages": {
            "page_id": range(len(urls)),
            "url": urls,
            "html": [None, "", *(f"<p>{generate_text(rng, 9)}" for _ in urls[2:])],
        },
        "embeddings": {
            "vec_id": range(-50, len(vectors) - 50),
            "embedding": pa.array(vectors, pa.list_(pa.float32())),
        },
    }
    for name, columns in tables.items():
        table = pa.table(columns)
        pq.write_table(
            table if filled else table.slice(0, 0), folder / f"{name}.parquet"
        )
    return str(folder)
