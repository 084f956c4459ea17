"""Helpers for building small test corpora. All texts are synthetic."""

import random

SYLLABLES = "ba ke lo mi nu ra si to vé zü the and".split()
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "x",
    "\n\nä\n",
    "a b c\x00d\x1ce",
    "😀 ▁▁ 中文，标点。",
    "İSTANBUL ẞ ǅ",
]


def random_text(seed, num_words, words_per_line=12):
    """Generate a text of random words, split into lines."""
    rng = random.Random(seed)
    words = [
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    ]
    return "\n".join(
        " ".join(words[start : start + words_per_line])
        for start in range(0, num_words, words_per_line)
    )


def replace_words(text, seed, num_replacements):
    """Return the text with ``num_replacements`` randomly chosen words replaced."""
    rng, words = random.Random(seed), text.split(" ")
    for position in rng.sample(range(len(words)), num_replacements):
        words[position] = f"new{rng.randrange(10**6)}"
    return " ".join(words)


def documents(spark, texts, ids=None, partitions=3):
    """Create a documents DataFrame, with IDs starting at 0 unless ``ids`` is given."""
    rows = list(zip(range(len(texts)) if ids is None else ids, texts))
    return spark.createDataFrame(rows, "doc_id long, text string").coalesce(partitions)


def collect_by_id(df, *columns):
    """Collect one column as values, or several as tuples, ordered by ``doc_id`` with nulls first."""
    rows = sorted(
        df.select("doc_id", *columns).collect(),
        key=lambda row: (row[0] is not None, row[0] or 0),
    )
    return [row[1] if len(columns) == 1 else tuple(row[1:]) for row in rows]


def get_physical_plan(df):
    """Return the physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()
