"""A small synthetic labelled dataset for bootstrapping the PII tagger. All values are randomly generated."""

from __future__ import annotations

import random
import re
import string

from pyspark.sql import DataFrame, SparkSession

EXAMPLE_SCHEMA = "text string, spans array<struct<kind: string, start: int, end: int>>"

# Template placeholders: 9 = digit, h = hex digit, z = alphanumeric, w = word. H, Z and W are the uppercase variants.
_FORMATS = {
    "email": [
        "w@w.w",
        "w.w@w.w",
        "w.99@w9.w.w",
        "W@W.W",
        "wéw@w.w",
        "w_w+w@w-w.w",
        "W.99@W9.W.W",
        "w9999@wüw.w",
    ],
    "ip": [
        "19.9.9.99",
        "199.199.9.9",
        "99.199.99.199",
        "hhhh:hhh:hhhh::hhhh",
        ":".join(["hhhh"] * 8),
    ],
    "card": [
        "9" * 16,
        "9" * 15,
        "9999 9999 9999 9999",
        "9999-9999-9999-9999",
        "9999.9999.9999.9999",
    ],
    "phone": [
        "+9 (999) 999-9999",
        "(999) 999-9999",
        "999-999-9999",
        "999.999.9999",
        "9-999-999-9999",
        "+99 99 9999 9999",
        "+99 999 9999999",
        "99 99 99 99 99",
        "9999/9999999",
    ],
    "ssn": ["999-99-9999"],
    "secret": [
        "h" * 32,
        "h" * 40,
        "H" * 40,
        "z" * 32,
        "w_w_" + "z" * 24,
        "w-" + "z" * 40,
        "W" + "Z9" * 8,
    ],
}
_NON_PII_FORMATS = [
    "9",
    "99",
    "999",
    "9999",
    "99999",
    "9999999",
    "9" * 10,
    "9" * 12,
    "9.9",
    "9.99.9",
    "99.99",
    "9,999",
    "999,999,999",
    "99%",
    "$99.99",
    "+9",
    "9 + 99",
    "(9999)",
    "(999)",
    "[99]",
    "99 99",
    "9 99 999",
    "9999 9999",
    "999-9-99-999999-9",
    "9999-99-99",
    "99/99/9999",
    "99.99.9999",
    "99:99",
    "99:99:99",
    "9999-99-99T99:99:99",
    "9999-9999",
    "999-999",
    "w9",
    "W99",
    "W-9999",
    "w-w",
    "w-w-w-w",
    "w_w",
    "w.w",
    "w.w.w",
    "w/w",
    "@w",
    "#w",
    '"w"',
    "(w)",
    "w = 9",
    'w = "w"',
    "w://w.w/w/9999",
    "w_w_9999_w.w",
    "/w/w9/w/w.w",
    "wwww",
    "wwwwwww",
    "WWWWW",
    "wéw",
    "wßww",
    "é",
]
_PREFIXES = {
    "email": ["", "Mail: ", "write to "],
    "ip": ["", "from ", "host = "],
    "card": ["", "card ", "Card no. "],
    "phone": ["", "call ", "Tel.: "],
    "ssn": ["", "SSN: "],
    "secret": [
        'token = "',
        "key: ",
        "API_KEY=",
        "Bearer ",
        'SECRET = "',
        '"password": "',
    ],
}
_SUFFIXES = ["", "", "", "", "", "", ",", ".", ":", "?", "!!", "***", " |", " -"]
_ALPHABETS = {
    "9": string.digits,
    "h": "0123456789abcdef",
    "H": "0123456789ABCDEF",
    "z": string.ascii_letters + string.digits,
    "Z": string.ascii_uppercase + string.digits,
    "w": string.ascii_lowercase,
    "W": string.ascii_uppercase,
}


def generate_synthetic_examples(
    spark: SparkSession, count: int = 1500, seed: int = 0
) -> DataFrame:
    """Generate lines that mix labelled PII with words, dates, prices and other non-PII numbers.

    The tagger uses only word shapes, so the words are random. Add rows from your own corpus to cover other formats.
    """
    rng = random.Random(seed)
    return spark.createDataFrame(
        [_generate_example(rng) for _ in range(count)], EXAMPLE_SCHEMA
    )


def _generate_example(rng: random.Random) -> tuple[str, list[tuple[str, int, int]]]:
    text, spans = "", []
    for _ in range(rng.randint(1, 12)):
        random_value = rng.random()
        if random_value < 0.12:
            kind = rng.choice(list(_FORMATS))
            prefix = rng.choice(_PREFIXES[kind])
            value = _fill_template(rng, rng.choice(_FORMATS[kind]))
            spans.append((kind, len(text + prefix), len(text + prefix + value)))
            text += prefix + value + '"' * prefix.endswith('"')
        elif random_value < 0.4:
            text += _fill_template(rng, rng.choice(_NON_PII_FORMATS))
        else:
            text += rng.choice([str.lower, str.lower, str.capitalize, str.upper])(
                _fill_template(rng, "w")
            )
        text += rng.choice(_SUFFIXES) + " "
    return text, spans


def _fill_template(rng: random.Random, template: str) -> str:
    def fill_placeholder(match: re.Match) -> str:
        return "".join(
            rng.choices(
                _ALPHABETS[match[0]], k=rng.randint(1, 9) if match[0] in "wW" else 1
            )
        )

    return re.sub(f"[{''.join(_ALPHABETS)}]", fill_placeholder, template)
