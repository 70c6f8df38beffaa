"""Synthetic text generators and edge cases that every operator must handle."""

import random

from riskframe.session import create_literal_df

SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo zu ñe ßa 語".split()
COMMON_WORDS = "the of and to in".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \n\t ",
    "one",
    "two words",
    "\0\0\0",
    "é" * 300,
    "𝔘 😀 " * 40,
    "same " * 3000,
    "x" * 70_000,
]


def generate_words(seed, count):
    rng = random.Random(seed)
    synthetic_words = (
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 3))) for _ in range(count)
    )
    return [
        rng.choice(COMMON_WORDS) if rng.random() < 0.3 else word
        for word in synthetic_words
    ]


def generate_text(seed, count):
    return " ".join(generate_words(seed, count))


def apply_random_edits(text, seed, n_edits):
    """Randomly replace, insert or delete words in the text."""
    rng, words = random.Random(seed), text.split(" ")
    for _ in range(n_edits):
        index = rng.randrange(len(words))
        words[index : index + rng.randint(0, 1)] = generate_words(
            rng.random(), rng.randint(0, 1)
        )
    return " ".join(words)


def generate_low_quality_text(seed, count):
    """Generate text with one of four kinds of noise, selected by the seed."""
    add_noise = [
        "{}***".format,
        lambda word: f"{word.upper()}!!",
        "{} |".format,
        "{0} {0}".format,
    ][seed % 4]
    return " ".join(map(add_noise, generate_words(seed, count)))


def create_documents_df(spark, rows, schema="doc_id long, text string"):
    return create_literal_df(spark, rows, schema).repartition(3)


def with_clashing_columns(df, *names):
    """Add string columns with the given names, plus two whose names need quoting or escaping."""
    escaped_names = (name.replace("`", "``") for name in (*names, "a.b", "tick`ed"))
    return df.selectExpr("*", *(f"'extra' AS `{name}`" for name in escaped_names))


def assert_no_python_udfs(plans):
    assert plans and not [
        plan
        for plan in plans
        if any(keyword in plan for keyword in ("Python", "Pandas", "Arrow"))
    ]
