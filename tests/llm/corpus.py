"""Synthetic documents and brute-force reference implementations for the corpus operators."""

import random
import re
from contextlib import contextmanager
from itertools import combinations
from unittest.mock import patch

import duckdb
import pyarrow as pa
from pyspark.sql.functions import lit

from careroster.llm.staging import Scratch
from tests.support import get_physical_plan

# Column names that collide with the operators' intermediate and output columns.
CLASHING_COLUMNS = (
    *(
        "row",
        "_row",
        "key",
        "KEY_",
        "size",
        "number",
        "copies",
        "run",
        "fields",
        "score",
        "count",
    ),
    *(
        "firsts",
        "counts",
        "set_id",
        "digest",
        "locator",
        "pool",
        "draw",
        "lot",
        "a.b",
        "toxic",
    ),
    *("id", "content"),
)


def documents(spark, rows, *extra_cols, partitions=3):
    """Create a DataFrame with `doc_id`, `text` and any extra string columns."""
    schema = pa.schema(
        {"doc_id": pa.int64(), **dict.fromkeys(["text", *extra_cols], pa.string())}
    )
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    return spark.createDataFrame(table).repartition(partitions)


def with_clashing_columns(df):
    return df.withColumns({name: lit("mine") for name in CLASHING_COLUMNS})


@contextmanager
def recorded_steps():
    """Capture the physical plan of each `Scratch.write` call in the context, keyed by step name."""
    plans, original_write = {}, Scratch.write

    def recording_write(scratch, name, df):
        plans[name] = get_physical_plan(df)
        return original_write(scratch, name, df)

    with patch.object(Scratch, "write", recording_write):
        yield plans


def random_words(seed, count, vocabulary=5000):
    """Generate a reproducible list of `count` random words."""
    rng = random.Random(seed)
    return [f"w{rng.randrange(vocabulary)}" for _ in range(count)]


def replace_words(words, seed, num_edits):
    """Return a copy of `words` with `num_edits` random substitutions applied."""
    rng, words = random.Random(seed), list(words)
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = f"x{rng.randrange(10**9)}"
    return words


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").encode().lower().decode())


def shingles(text, width=5):
    words = split_words(text)
    starts = range(max(len(words) - width + 1, bool(words)))
    return frozenset(tuple(words[start : start + width]) for start in starts)


def links(sets, percent=80):
    """Return key pairs whose non-empty sets have a Jaccard similarity of at least `percent`%."""
    return [
        (a, b)
        for (a, set_a), (b, set_b) in combinations(sorted(sets.items()), 2)
        if set_a and 100 * len(set_a & set_b) >= percent * len(set_a | set_b)
    ]


def find_component_roots(nodes, edges):
    roots = {node: node for node in nodes}
    while unmerged_edges := [(a, b) for a, b in edges if roots[a] != roots[b]]:
        for a, b in unmerged_edges:
            roots[a] = roots[b] = min(roots[a], roots[b])
    return roots


def run_sql(data_dir, sql):
    connection = duckdb.connect()
    for table in ("documents", "embeddings", "labels"):
        connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
    return connection.sql(sql).fetchall()
