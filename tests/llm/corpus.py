"""Helpers for building small test corpora. All texts are synthetic."""

import re
from random import Random

import pyarrow as pa

SCHEMA = pa.schema({"doc_id": pa.int64(), "text": pa.string(), "source": pa.string()})

# Names that collide with the operators' intermediate and output columns.
CONFLICTING_COLUMNS = "rank row key count copies size text_hash measures spans words value hash scores kept length piece".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "a b \x1f \x00 c",
    "É 😀 İK",
    "x" * 70_000,
    "\n\nend\n",
]


def words_of(text):
    return re.findall(r"[^ \t\n\x0b\x0c\r]+", text or "")


def generate_words(seed, count, vocabulary=50_000):
    """Return a list of `count` random synthetic words."""
    rng = Random(seed)
    return [f"w{rng.randrange(vocabulary)}" for _ in range(count)]


def replace_random_words(words, seed, num_edits):
    """Return a copy of `words` with new words at `num_edits` random positions."""
    rng, words = Random(seed), list(words)
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"edit{rng.randrange(10**9)}"
    return words


def make_documents_df(spark, records, partitions=3):
    """Build a documents DataFrame that also includes `CONFLICTING_COLUMNS`.

    Each record is (id, text), (id, text, source), or a bare text whose id is its zero-based index.
    """
    tuples = [
        record if isinstance(record, tuple) else (index, record)
        for index, record in enumerate(records)
    ]
    table = pa.Table.from_pylist(
        [dict(zip(SCHEMA.names, record)) for record in tuples], SCHEMA
    )
    extra_columns = (f"'mine' as {name}" for name in CONFLICTING_COLUMNS)
    return (
        spark.createDataFrame(table)
        .repartition(partitions)
        .selectExpr("*", *extra_columns)
    )


def collect_by_id(df):
    """Collect rows into a dict keyed by the first column, asserting that the keys are unique."""
    collected_rows = df.collect()
    assert len({row[0] for row in collected_rows}) == len(collected_rows)
    return {row[0]: row for row in collected_rows}


def reference_components(nodes, edges):
    """Map each node to the smallest node in its connected component, using union-find."""
    parent = {node: node for node in nodes}

    def find(node):
        while parent[node] != node:
            node = parent[node]
        return node

    for a, b in edges:
        low, high = sorted((find(a), find(b)))
        parent[high] = low
    return {node: find(node) for node in nodes}
