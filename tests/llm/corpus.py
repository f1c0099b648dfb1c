"""Small corpora for the tests. All texts here are made up for the tests."""

import random
import re

from pyspark.sql import functions as F

from evenmeans.sources.small import small_frame

DOCUMENT_SCHEMA = "doc_id bigint, text string, lang string, source string"

# Column names that the operators use internally.
CLASHING_NAMES = (
    "_hashed _key _pieces _salt a ahead b base bucket budget component_id content copies count "
    "digest doc draw fingerprint id ids lang_pred length n n_tokens n_words node offset origin "
    "page payload pii_kinds queue record Record_ root row score signatures size start target vector"
).split()


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def random_text(
    rng, num_words, syllables=("ta", "re", "on", "ing", "er", "st", "ou", "an")
):
    stop_words = ["the", "of", "and", "is", "a"]

    def generate_word():
        if rng.random() < 0.3:
            return rng.choice(stop_words)
        return "".join(rng.choices(syllables, k=rng.randint(1, 4)))

    return " ".join(generate_word() for _ in range(num_words))


def edge_case_rows():
    """Return rows with nulls in each column, empty and very long texts, and duplicate rows/IDs."""
    rng = random.Random(5)
    base_text = random_text(rng, 60)
    return [
        (1, base_text, "en", "web"),
        (1, base_text, "en", "web"),
        (1, random_text(rng, 40), "en", "books"),
        (2, base_text, None, None),
        (None, base_text, "en", "web"),
        (None, random_text(rng, 30), "en", None),
        (None, None, None, None),
        (3, None, "en", "web"),
        (4, "", "en", ""),
        (5, " \t\r\n\x0b\x0c ", "en", "web"),
        (6, "One", "en", "Web"),
        (7, "12 34 !!", "en", "web"),
        (-8, "ÉCOLE École école a b   日本語 😀 ΟΔΟΣ İ \x00 x\x1fy", "fr", "é"),
        (9, random_text(rng, 30_000), "en", "books"),
        (10, "ab" * 3_000, "en", "books"),
        (11, "same " * 500, "en", "😀"),
        (2**63 - 1, f"  {base_text.upper()}\n", "en", "web"),
    ]


def documents(spark, rows, partitions=3):
    """Build a documents DataFrame, padding missing trailing columns with nulls."""
    padded_rows = [(*row, *[None] * (4 - len(row))) for row in rows]
    return small_frame(spark, padded_rows, DOCUMENT_SCHEMA).repartition(partitions)


def with_clashing_columns(df):
    extra_columns = [
        name for name in [*CLASHING_NAMES, "odd.name"] if name not in df.columns
    ]
    return df.select("*", *(F.lit("extra").alias(name) for name in extra_columns))


def sorted_rows(rows):
    """Return rows as sorted tuples, for order-insensitive comparisons that preserve duplicates."""
    return sorted((tuple(row) for row in rows), key=repr)


def connected_component_ids(ids, has_edge):
    """Return the smallest non-null ID in each node's component. `has_edge` takes two indices."""
    component_ids, unvisited = {}, set(range(len(ids)))
    while unvisited:
        component = [unvisited.pop()]
        for node in component:
            neighbors = {other for other in unvisited if has_edge(node, other)}
            unvisited -= neighbors
            component.extend(neighbors)
        min_id = min(
            (ids[node] for node in component if ids[node] is not None), default=None
        )
        component_ids.update(dict.fromkeys(component, min_id))
    return [component_ids[index] for index in range(len(ids))]


def physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def uses_python_workers(df):
    return bool(re.search("Python|Pandas|Arrow", physical_plan(df)))
