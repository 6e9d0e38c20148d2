"""Small synthetic corpora and naive reference implementations shared across tests."""

from __future__ import annotations

import random
import re
import string

import pyarrow as pa
import pyarrow.parquet as pq

_ASCII_LOWERCASE_MAP = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n",
    "x",
    "Two Words",
    "tabs\tand\x0bother\x0cspaces\r\n no break \x1c\x85here ",
    "ÉCOLE école école İstanbul ΟΔΟΣ straße ﬁn",
    "数据处理不需要空格 🙂🙂 𐀀\x00\x01 \x01 ▁marked▁▁blank <s></s><unk> <|endoftext|> <0x41>",
    "o" * 30_000,
    " " * 3000 + "padded" + " " * 19,
    "again and " * 12_000,
]


def prose(seed: int, words: int = 120) -> str:
    rng = random.Random(seed)
    syllables = "ba de fi go hu ka le mi no pu ra se ti vo wu".split()
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(words)
    )


def apply_random_edits(text: str, num_edits: int, seed: int) -> str:
    rng, words = random.Random(seed), text.split(" ")
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"edit{rng.randrange(10**6)}"
    return " ".join(words)


def documents(spark, rows, num_partitions: int = 3):
    """Build a DataFrame from ``(doc_id, text)`` pairs or bare texts, which use their zero-based index as the ID."""
    pairs = [
        row if isinstance(row, tuple) else (index, row)
        for index, row in enumerate(rows)
    ]
    ids = [pair[0] for pair in pairs]
    texts = [pair[1] for pair in pairs]
    table = pa.table(
        {"doc_id": pa.array(ids, pa.int64()), "text": pa.array(texts, pa.string())}
    )
    return spark.createDataFrame(table).repartition(num_partitions)


def collect_by_id(df, key: str = "doc_id") -> dict:
    return {row[key]: row for row in df.collect()}


def read_column_by_id(
    data_dir: str, table_name: str = "documents", column: str = "text"
) -> dict:
    table = pq.read_table(f"{data_dir}/{table_name}.parquet")
    return dict(zip(table[0].to_pylist(), table[column].to_pylist()))


def split_words(text: str | None) -> list[str]:
    return re.findall(
        r"[^\x20\x09-\x0D]+", (text or "").translate(_ASCII_LOWERCASE_MAP)
    )


def find_connected_components(nodes, edges) -> dict:
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}
