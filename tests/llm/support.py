"""Helpers for building and checking small test corpora. All text is synthetic."""

import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from sunledger.sources.arrow import arrow_schema, create_small_dataframe

SCHEMAS = {
    "benchmark": "item_id long, text string",
    "documents": "doc_id long, text string",
    "embeddings": "vec_id long, embedding array<double>",
    "labels": "doc_id long, quality int, toxic int",
    "pages": "page_id long, url string, html string",
}
# Schema of stored documents: ID and text plus the metadata columns.
DOCUMENT_METADATA_SCHEMA = (
    f"{SCHEMAS['documents']}, source string, lang string, n_chars long"
)
# Column names that the operators use internally, added to inputs to test for name collisions.
CONFLICTING_COLUMNS = (
    "row_key",
    "row",
    "id",
    "count",
    "score",
    "label",
    "spans",
    "kept",
    "ids",
    "payload",
    "digest",
    "length",
    "start",
    "kind",
    "fingerprint",
    "_salt",
    "path",
    "tree",
    "rank",
    "shard",
    "items",
    "x",
)
SYLLABLES = (
    "ka",
    "lo",
    "mi",
    "ren",
    "tu",
    "sa",
    "vel",
    "on",
    "é",
    "dar",
    "ni",
    "pe",
    "th",
    "us",
)


def words(count, seed):
    rng = random.Random(seed)
    return ["".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(count)]


def random_text(count, seed):
    return " ".join(words(count, seed))


def create_corpus_df(spark, name, rows):
    """Create a multi-partition DataFrame of `rows` with `CONFLICTING_COLUMNS` added."""
    df = create_small_dataframe(spark, rows, SCHEMAS[name]).repartition(3)
    return df.withColumns(dict.fromkeys(CONFLICTING_COLUMNS, F.lit("extra")))


def documents(spark, rows):
    return create_corpus_df(spark, "documents", rows)


def write_corpus(folder, schemas=SCHEMAS, **tables):
    """Write `tables` as Parquet with `CONFLICTING_COLUMNS` added. Omitted tables are empty."""
    Path(folder).mkdir(parents=True, exist_ok=True)
    for name, ddl in schemas.items():
        schema = arrow_schema(
            ", ".join([ddl, *(f"`{column}` string" for column in CONFLICTING_COLUMNS)])
        )
        rows = [dict(zip(schema.names, row)) for row in tables.get(name, [])]
        pq.write_table(pa.Table.from_pylist(rows, schema), f"{folder}/{name}.parquet")
    return str(folder)


def read_stored_rows(folder, name, *columns):
    table = pq.read_table(f"{folder}/{name}.parquet", columns=list(columns))
    return [tuple(row.values()) for row in table.to_pylist()]


def sort_rows(rows):
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def brute_force_components(ids, is_linked):
    """Return each row's ID, degree and minimum ID in its connected component, testing all pairs."""
    nodes = range(len(ids))
    neighbors = [[b for b in nodes if a != b and is_linked(a, b)] for a in nodes]
    results = []
    for node in nodes:
        visited, frontier = {node}, {node}
        while frontier := {b for a in frontier for b in neighbors[a]} - visited:
            visited |= frontier
        member_ids = [ids[member] for member in visited if ids[member] is not None]
        results.append((ids[node], len(neighbors[node]), min(member_ids, default=None)))
    return sort_rows(results)


def class_accuracies(predictions, folder, name):
    """Return the accuracy on held-out documents for class 0 and for class 1."""
    labels = dict(read_stored_rows(folder, "labels", "doc_id", name))
    held_out = [
        (labels.get(row.doc_id), row.predicted) for row in predictions if row.held_out
    ]
    correct_by_class = [
        [label == predicted for label, predicted in held_out if label == class_label]
        for class_label in (0, 1)
    ]
    return [sum(correct) / len(correct) for correct in correct_by_class]
