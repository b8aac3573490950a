"""Small test corpora and helpers for building them. All text is synthetic."""

import os
import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tallyard.llm.tokenizing import DEFAULT_VOCABULARY

# Column names that the operators use internally.
CONFLICTING_COLUMNS = [
    "row",
    "count",
    "node",
    "score",
    "spans",
    "words",
    "label",
    "draw",
    "found",
    "text_key",
    "size",
    "offset",
]


def random_words(seed, count, alphabet="abcdefghijklmnopqrstuvwxyz"):
    """Return a list of `count` random words, deterministic for a given `seed`."""
    rng = random.Random(seed)
    return ["".join(rng.choices(alphabet, k=rng.randint(2, 9))) for _ in range(count)]


EDGE_CASE_ROWS = [
    (9001, None),
    (9002, ""),
    (9003, " \t\r\n "),
    (9004, "one"),
    (9005, "12345 !?"),
    (9006, "ÄÖ 漢字 🙂 non\xa0breaking nul\x00 İ"),
    (9007, "x" * 50_000),
    (9008, "again " * 400),
    (9009, " ".join(random_words("very long", 200_000))),
    (9010, " ".join(random_words("repeated row", 60))),
    (9010, " ".join(random_words("repeated row", 60))),
    (None, " ".join(random_words("no id", 60))),
    (None, None),
    (-(2**63), " ".join(random_words("least id", 60))),
]


def documents(spark, rows, num_partitions=3, **extra_columns):
    """Build a DataFrame from (`doc_id`, `text`) rows, adding `extra_columns` and columns that test for name collisions."""
    data = {
        "doc_id": pa.array([row[0] for row in rows], pa.int64()),
        "text": [row[1] for row in rows],
    }
    data |= {name: [name] * len(rows) for name in CONFLICTING_COLUMNS} | extra_columns
    schema = pa.schema(
        {name: pa.int64() if name == "doc_id" else pa.string() for name in data}
    )
    return spark.createDataFrame(pa.table(data, schema)).repartition(num_partitions)


def make_numbered_rows(texts):
    """Convert strings or word lists to (`doc_id`, `text`) rows with sequential IDs starting at 0."""
    return [
        (doc_id, text if isinstance(text, str) else " ".join(text))
        for doc_id, text in enumerate(texts)
    ]


def stored(data_dir, table_name="documents"):
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pandas()


def read_vocabulary(name=DEFAULT_VOCABULARY):
    return Path(os.environ["TOKENIZER_DIR"], name).read_text(encoding="utf-8")
