"""Small synthetic corpora for tests."""

import random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SCHEMA = pa.schema(
    [
        ("doc_id", pa.int64()),
        ("text", pa.string()),
        ("lang", pa.string()),
        ("source", pa.string()),
    ]
)

SYLLABLES = {
    "aa": ["th", "er", "ing", "ou", "an", "wh", "ly", "ed", "st", "on"],
    "bb": ["sch", "ung", "ei", "ü", "en", "keit", "ver", "ß", "st", "er"],
    "cc": ["ción", "os", "ñ", "ado", "ll", "ez", "an", "que", "í", "ra"],
    "dd": ["ов", "ра", "ст", "ия", "но", "ка", "ли", "те", "щ", "ы"],
}

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "row document key size kept score label lot digest node length start rank member rate found content value "
    "kind domain copies spans first group quality"
).split()


def generate_text(seed: object, word_count: int, lang: str = "aa") -> str:
    rng = random.Random(str(seed))
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(word_count)
    )


def documents(spark: SparkSession, rows: list[tuple], partitions: int = 3) -> DataFrame:
    """Create a DataFrame from `(doc_id, text[, lang, source])` tuples, with extra columns to expose name collisions."""
    table = pa.Table.from_pylist([dict(zip(SCHEMA.names, row)) for row in rows], SCHEMA)
    extra_columns = {
        name: F.lit(f"my {name}") for name in [*CONFLICTING_COLUMNS, "odd.name"]
    }
    return (
        spark.createDataFrame(table).repartition(partitions).withColumns(extra_columns)
    )


def make_edge_case_rows() -> list[tuple]:
    """Return rows covering nulls in every column, blank and very long texts, duplicate rows and duplicate ids."""
    duplicate_row = (9004, generate_text("repeated", 120), "aa", "web")
    return [
        (9000, None, None, None),
        (9001, "", "aa", "web"),
        (9002, " \n\t ", None, "web"),
        (9003, generate_text("long", 200_000), "aa", None),
        duplicate_row,
        duplicate_row,
        (9005, generate_text("one", 90), "aa", "web"),
        (9005, generate_text("other", 90), "aa", "web"),
        (None, generate_text("unnamed", 90), "aa", "web"),
        (None, duplicate_row[1], "aa", "web"),
        (None, None, None, None),
    ]


def sort_rows(rows) -> list[tuple]:
    return sorted(
        map(tuple, rows), key=lambda row: [(value is None, value) for value in row]
    )


def find_connected_components(ids: list, adjacency) -> list[tuple]:
    """Return `(id, degree, minimum id in component)` per node by depth-first search of a symmetric adjacency matrix."""
    neighbours = [
        [j for j, has_edge in enumerate(row) if has_edge and i != j]
        for i, row in enumerate(adjacency)
    ]
    component_ids = {}
    for root in sorted(range(len(ids)), key=lambda i: (ids[i] is None, ids[i])):
        stack = [root]
        while stack:
            if (node := stack.pop()) not in component_ids:
                component_ids[node] = ids[root]
                stack += neighbours[node]
    return sort_rows(
        (ids[i], len(neighbours[i]), component_ids[i]) for i in range(len(ids))
    )
