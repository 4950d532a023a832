"""Helpers for building small synthetic test corpora."""

import random
import zlib

import numpy as np
import pyarrow.parquet as pq

from lakesift.sources.tables import table_path

SYLLABLES = {
    "aa": "ka lo mi nu ta re so vi pa de".split(),
    "bb": "schw erz ung keit ach ber pf ö ich gen".split(),
    "cc": "да ру ко ли ны ше мо ть вы за".split(),
}


def prose(seed, n_words, lang="aa"):
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(n_words)
    )


# Covers null, empty, blank and very long texts, a duplicate row, and duplicate, null and boundary IDs.
EDGE_CASE_ROWS = [
    (9001, None),
    (9002, ""),
    (9003, " \t\n"),
    (9004, prose("long", 70_000)),
    (9005, prose("repeated", 90)),
    (9005, prose("repeated", 90)),
    (9006, prose("shared id", 30)),
    (9006, "Ünïcode İ 漢字 😀 é\x00\xa0it's <|endoftext|>"),
    (None, prose("no id", 40)),
    (None, None),
    (-(2**63), "x" * 3000),
    (2**63 - 1, "X" * 3000),
]
# Extra columns whose names collide with the operators' output or internal columns.
CONFLICTING_COLUMN_NAMES = [
    "key",
    "row",
    "score",
    "label",
    "start",
    "bytes",
    "fingerprint",
    "kept",
    "ids",
    "count",
    "repeat",
    "a.b",
]


def corpus(spark, rows, partitions=3):
    """Build a documents DataFrame from ``(doc_id, text[, lang])``, adding a null source and conflicting columns."""
    padded_rows = [
        (*row, None)[:3] + (None,) + ("extra",) * len(CONFLICTING_COLUMN_NAMES)
        for row in rows
    ]
    extra_fields = "".join(f", `{name}` string" for name in CONFLICTING_COLUMN_NAMES)
    docs = spark.createDataFrame(
        padded_rows,
        f"doc_id long, text string, lang string, source string{extra_fields}",
    )
    return docs.repartition(partitions)


def table(data_dir, name):
    return pq.read_table(table_path(data_dir, name)).to_pylist()


def load_sample_rows(data_dir):
    return [(row["doc_id"], row["text"]) for row in table(data_dir, "documents")]


def sort_rows(rows):
    return sorted(map(tuple, rows), key=repr)


def assign_fold(doc_id, n_folds):
    return zlib.crc32(str(doc_id).encode()) % n_folds


def token_ids_to_bytes(token_ids):
    return np.array(token_ids, "<u4").tobytes()
