"""Helpers for building small corpora. All texts, names and numbers in these tests are synthetic."""

import random
import re

import pyarrow as pa
import pyarrow.parquet as pq

SYLLABLES = "ba ce di fo gu ha je ki lo mu na pe qui ro su ta ve wi xo zu än ño".split()
# Extra column names that collide with the operators' internal or output columns.
CONFLICTING_COLUMN_NAMES = "row doc_key line root fingerprint surplus ids shard slot count result label".split()


def generate_text(seed, num_words: int, line_words: int = 30) -> str:
    """Generate sentences of synthetic words, deterministic for a given seed."""
    rng = random.Random(seed)
    parts = []
    for position in range(1, num_words + 1):
        parts.append("".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))))
        parts.append(
            ".\n" if position % line_words == 0 else ". " if position % 10 == 0 else " "
        )
    return "".join(parts).strip()


EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\n\v\f\r\n "),
    (4, "one"),
    (5, "Two  WORDS"),
    (6, "It's ΟΔΟΣ İstanbul é   日本語 🙂🙂 x\x00y\x1cz <|endoftext|>'ll ½ 12,5%"),
    (7, generate_text("long", 30_000)),
    (8, "ab" * 20_000),
    (9, "la la la la\n\nla la la la\nend"),
    (10, generate_text("twice", 80)),
    (10, generate_text("twice", 80)),
    (-(2**63), generate_text("least", 70)),
    (2**63 - 1, generate_text("greatest", 70)),
    (None, generate_text("anonymous", 90)),
    (None, None),
]


def documents(spark, rows, add_conflicting_columns: bool = True):
    """Build a documents DataFrame from ``(doc_id, text)`` rows, with some NULL metadata values."""
    extra_columns = CONFLICTING_COLUMN_NAMES if add_conflicting_columns else []
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    records = [
        (
            doc_id,
            text,
            ["en", "de", None][n % 3],
            ["a", None][n % 2],
            text and len(text) or None,
        )
        + ("mine",) * len(extra_columns)
        for n, (doc_id, text) in enumerate(rows)
    ]
    return spark.createDataFrame(
        records, ", ".join([schema, *(f"{name} string" for name in extra_columns)])
    )


def write_corpus(input_dir, rows, labels=()) -> str:
    """Write ``documents`` and ``labels`` as Parquet. Labels are ``(doc_id, quality, toxic)``."""
    tables = {
        "documents": (
            [(doc_id, text, None, "a", None) for doc_id, text in rows],
            {
                "doc_id": "int64",
                "text": "str",
                "lang": "str",
                "source": "str",
                "n_chars": "int64",
            },
        ),
        "labels": (labels, {"doc_id": "int64", "quality": "int32", "toxic": "int32"}),
    }
    for name, (records, fields) in tables.items():
        batch = pa.RecordBatch.from_struct_array(pa.array(records, pa.struct(fields)))
        pq.write_table(pa.Table.from_batches([batch]), input_dir / f"{name}.parquet")
    return str(input_dir)


def stored(input_dir: str, table: str) -> list[dict]:
    return pq.read_table(f"{input_dir}/{table}.parquet").to_pylist()


def read_stored_texts(input_dir: str) -> list[tuple]:
    return [(row["doc_id"], row["text"]) for row in stored(input_dir, "documents")]


def ascii_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def sort_rows(rows) -> list[tuple]:
    """Sort rows deterministically to compare tables that may contain NULLs."""
    return sorted(map(tuple, rows), key=repr)


def connected_components(num_nodes: int, has_edge) -> list[int]:
    """Label each node with the smallest index in its component, using brute-force pair checks."""
    labels = list(range(num_nodes))
    for b in range(num_nodes):
        for a in range(b):
            if labels[a] != labels[b] and has_edge(a, b):
                low, high = sorted((labels[a], labels[b]))
                labels = [low if label == high else label for label in labels]
    return labels


def get_executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
