"""Helpers for building small test corpora. All texts are synthetic."""

import random

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

# Names that the operators use for their intermediate and output columns.
CONFLICTING_COLUMNS = tuple(
    "doc variant fact fact_doc group size lines score ids spans node copy row".split()
)


def documents(spark, rows, columns=("doc_id", "text"), clashing=False):
    """Build a multi-partition DataFrame from ``rows``, adding ``CONFLICTING_COLUMNS`` if ``clashing`` is set."""
    schema = pa.schema(
        [(name, pa.int64() if name == "doc_id" else pa.string()) for name in columns]
    )
    table = pa.Table.from_pylist([dict(zip(columns, row)) for row in rows], schema)
    for name in CONFLICTING_COLUMNS * clashing:
        table = table.append_column(name, pa.array(["mine"] * len(table), pa.string()))
    return spark.createDataFrame(table)


def read_rows(data_dir, table_name, *columns):
    return list(
        zip(
            *pq.read_table(f"{data_dir}/{table_name}.parquet", columns=list(columns))
            .to_pydict()
            .values()
        )
    )


def random_text(seed, n_words):
    """Generate ``n_words`` random words. Texts from different seeds share no phrases."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices("abcdefghijklmnopé", k=rng.randint(2, 7)))
        for _ in range(n_words)
    )


def with_typos(text, seed, count):
    """Return ``text`` with ``count`` randomly chosen words replaced."""
    rng, words = random.Random(seed), text.split(" ")
    for index in rng.sample(range(len(words)), count):
        words[index] = f"typo{rng.randrange(3)}"
    return " ".join(words)


def with_edits(text, seed, edit_rate):
    """Apply an insertion, deletion or substitution to a random ``edit_rate`` fraction of the characters in ``text``."""
    rng, characters = random.Random(seed), list(text)
    for index in rng.sample(range(len(text)), int(edit_rate * len(text))):
        new_char = rng.choice("qrstuvwxyz")
        characters[index] = rng.choice(["", new_char, new_char + text[index]])
    return "".join(characters)


def id_key(doc_id):
    return (doc_id is None, doc_id)


def sorted_rows(rows):
    return sorted(map(tuple, rows), key=repr)


def sql_rows(data_dir, query):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{data_dir}/documents.parquet").create_view(
            "documents"
        )
        return sorted_rows(connection.sql(query).fetchall())
