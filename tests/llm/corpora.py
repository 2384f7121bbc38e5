"""Builders of small corpora. Every text, insult and label here is made up for the tests."""

import random

from pyspark import TaskContext
from pyspark.sql import functions as F

from tests.comparing import table

SYLLABLES = "ba ko mi tu ne ra so li fe du ga pe".split()
TOXIC_WORDS = ("blorgwit", "snuvhead", "qwyzzik")
# Column names that the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    "row",
    "version",
    "spans",
    "anchor",
    "count",
    "node",
    "ticket",
    "rank",
    "label",
    "_salt",
    "odd.name",
)


def words(rng: random.Random, num_words: int) -> list[str]:
    return [
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    ]


def make_line(rng: random.Random, num_words: int = 12) -> str:
    return " ".join(words(rng, num_words)).capitalize() + "."


def make_text(rng: random.Random, num_lines: int = 5) -> str:
    return "\n".join(make_line(rng) for _ in range(num_lines))


def insert_toxic_word(rng: random.Random, text: str, toxic_word: str) -> str:
    parts = text.split(" ")
    parts.insert(rng.randrange(len(parts)), toxic_word)
    return " ".join(parts)


def documents(spark, rows):
    """Create a DataFrame of ``doc_id`` and ``text`` from pairs, or from plain texts using their index as the id."""
    pairs = [
        row if isinstance(row, tuple) else (index, row)
        for index, row in enumerate(rows)
    ]
    return table(spark, "doc_id bigint, text string", pairs)


def with_conflicting_columns(df, *extra_cols):
    return df.withColumns(
        {name: F.lit("mine") for name in (*CONFLICTING_COLUMNS, *extra_cols)}
    )


def conflicting_columns_preserved(rows) -> bool:
    return all(row[name] == "mine" for row in rows for name in CONFLICTING_COLUMNS)


def inject_task_failures(df):
    """Return the same rows, but force a retry by failing each task's first attempt after it emits its output."""

    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("this failure is made up for the test")

    return df.coalesce(2).mapInArrow(fail_first_attempt, df.schema)


def find_connected_components(nodes, edges) -> dict:
    """Map each node to the smallest node in its connected component, by brute force."""
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}
