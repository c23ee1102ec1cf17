"""Small synthetic corpora and single-machine reference implementations for testing the corpus operators."""

import random
import re
from itertools import combinations

from pyspark.sql import functions as F

from loadbay.frames import create_local_dataframe

DOCUMENT_SCHEMA = "doc_id long, text string, source string"
# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "_metadata _range _salt block bucket component count digest document family file keeper kept lot member node "
    "number order part position rank row size unit usable value weight words"
).split()


def documents(spark, records):
    """Create a DataFrame of documents from texts (IDs start at 0), (doc_id, text) or (doc_id, text, source) tuples."""
    rows = [
        (*row, "web")[:3] if isinstance(row, tuple) else (n, row, "web")
        for n, row in enumerate(records)
    ]
    return create_local_dataframe(spark, rows, DOCUMENT_SCHEMA)


def with_conflicting_columns(df):
    return df.withColumns(
        {name: F.lit(f"my {name}") for name in CONFLICTING_COLUMN_NAMES}
    )


def generate_text(seed, n_words, vocabulary=400):
    """Generate sentences of synthetic words with a Zipf-like frequency distribution."""
    rng = random.Random(seed)
    word_ids = rng.choices(
        range(vocabulary), [1 / (rank + 6) for rank in range(vocabulary)], k=n_words
    )
    words = [
        "".join("bdklmnrstv"[int(digit)] + "aeiou"[int(digit) % 5] for digit in str(n))
        for n in word_ids
    ]
    return " ".join(
        " ".join(words[start : start + 9]).capitalize() + "."
        for start in range(0, n_words, 9)
    )


def replace_random_words(text, n_edits, seed):
    """Return the text with ``n_edits`` randomly chosen words replaced by random strings."""
    words, rng = text.split(), random.Random(seed)
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = "".join(rng.choices("aeiklmnost", k=8))
    return " ".join(words)


def words_of(text):
    lowercased = re.sub("[A-Z]+", lambda match: match[0].lower(), text or "")
    return re.findall(r"[^\x20\x09-\x0D]+", lowercased)


def find_connected_components(items, has_edge):
    """Label each item with the smallest index in its connected component, with edges defined by ``has_edge``."""
    labels = list(range(len(items)))
    for i, j in combinations(range(len(items)), 2):
        if labels[i] != labels[j] and has_edge(items[i], items[j]):
            low, high = sorted((labels[i], labels[j]))
            labels = [low if label == high else label for label in labels]
    return labels


def collect_by_id(df):
    """Collect rows into a dict that maps the first column to a tuple of the remaining columns."""
    return {row[0]: tuple(row[1:]) for row in df.collect()}
