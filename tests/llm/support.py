"""Helpers for building small test corpora. All generated text is synthetic."""

import random

import pyarrow.parquet as pq

from tests.support import make_df

DOCUMENTS_SCHEMA = "doc_id bigint, text string, source string"
# Names that collide with the operators' internal columns.
CONFLICTING_COLUMNS = (
    "key",
    "row",
    "node",
    "bucket",
    "site",
    "line",
    "lines",
    "score",
    "_slice",
    "a.b",
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "Two WORDS",
    "ÉCOLE école naïve İ ß 漢字 🙂   end\x1c\x85",
    "nul\x00byte <|endoftext|> it's   42\n\n\n",
    "same " * 300,
    "x" * 70_000,
]


def generate_text(seed, num_words):
    rng = random.Random(seed)
    syllables = "ka lo mi ne ru ta vo shi zé pa qu den".split()
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def mutate_text(text, seed, num_changes):
    rng, words = random.Random(seed), text.split()
    for index in rng.sample(range(len(words)), num_changes):
        words[index] = f"new{rng.randrange(1000)}"
    return " ".join(words)


def edge_case_rows(first_id=9000):
    """Return edge-case texts, a very long text, a duplicate row, a duplicate id and null ids."""
    rows = list(enumerate([*EDGE_CASE_TEXTS, generate_text("long", 120_000)], first_id))
    duplicate = (first_id + 50, generate_text("twice", 90))
    invalid_id_rows = [
        (duplicate[0], generate_text("other", 90)),
        (None, duplicate[1]),
        (None, generate_text("nameless", 90)),
    ]
    return [
        *rows,
        duplicate,
        duplicate,
        *invalid_id_rows,
        (None, None),
        (-(2**63), generate_text("lowest", 60)),
    ]


def documents(spark, rows, partitions=3):
    """Build a documents DataFrame with extra columns that collide with internal column names."""
    extra_columns = (f"7 AS `{name}`" for name in CONFLICTING_COLUMNS)
    return (
        make_df(spark, rows, DOCUMENTS_SCHEMA)
        .repartition(partitions)
        .selectExpr("*", *extra_columns)
    )


def read_texts(data_dir, table="documents"):
    columns = pq.read_table(f"{data_dir}/{table}.parquet").columns
    return list(zip(columns[0].to_pylist(), columns[1].to_pylist()))


def min_component_ids(ids, edges):
    """Return the minimum non-null id in each row's connected component."""
    components = [{row} for row in range(len(ids))]
    for left, right in edges:
        if components[left] is not components[right]:
            components[left] |= components[right]
            for row in components[right]:
                components[row] = components[left]
    return [
        min({ids[row] for row in component} - {None}, default=None)
        for component in components
    ]
