"""Synthetic texts and documents, and reference implementations shared by the operator tests."""

import random

from pyspark.sql.functions import lit

from tests.helpers import create_dataframe

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)

# Names that collide with the operators' output or intermediate columns.
CONFLICTING_COLUMNS = """id node result row fingerprint component_id score language mentions digest surrogates spans kind
    value words start size shard count cluster n_tokens document toxic label predicted event part""".split()


def generate_text(seed, n_words):
    """Generate a text of ``n_words`` random words, nearly all of them unique."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices("abcdefghiklmnoprstu", k=rng.randint(3, 8)))
        for _ in range(n_words)
    )


LONG_TEXT = generate_text("long", 80_000)


def documents(spark, texts):
    return create_dataframe(
        spark,
        DOCUMENTS_SCHEMA,
        [
            (doc_id, text, "en", "web", len(text or ""))
            for doc_id, text in enumerate(texts)
        ],
    )


def with_conflicting_columns(df):
    return df.withColumns(
        {
            name: lit(f"own {name}")
            for name in CONFLICTING_COLUMNS
            if name not in df.columns
        }
    )


def make_edge_case_documents(spark):
    """Build documents with nulls in each column, empty and very long texts, a duplicate row, and an ID with two texts."""
    rows = [
        (1, None, "en", "web", None),
        (2, "", None, "web", 0),
        (3, " \t\n", "en", None, 3),
        (4, "12 + 34 = 46 🙂", None, None, None),
        (5, generate_text(5, 40), "en", "web", 1),
        (5, generate_text(5, 40), "en", "web", 1),
        (6, generate_text(6, 40), "en", "books", 1),
        (6, generate_text(7, 40), "en", "books", 1),
        (None, generate_text(8, 40), "en", "news", 1),
        (9, LONG_TEXT, "en", "books", len(LONG_TEXT)),
        (10, "x" * 5000 + "\0漢字 ÄÖ", "en", "web", 1),
    ]
    return with_conflicting_columns(
        create_dataframe(spark, DOCUMENTS_SCHEMA, rows).coalesce(2)
    )


def reference_connected_components(keys, is_linked):
    """Map each key to the smallest key in its connected component, using brute-force pairwise comparison."""
    component_ids = {}
    for start in sorted(keys):
        frontier = [] if start in component_ids else [start]
        component_ids.setdefault(start, start)
        while frontier:
            current = frontier.pop()
            neighbours = [
                other
                for other in keys
                if other not in component_ids and is_linked(current, other)
            ]
            component_ids |= dict.fromkeys(neighbours, start)
            frontier += neighbours
    return component_ids
