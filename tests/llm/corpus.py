"""Small test corpora. All text is synthetic."""

import random

from tillhouse.operators.frames import create_local_df

DOCUMENT_SCHEMA = "doc_id long, text string"
SYLLABLES = ["ka", "lo", "mi", "ré", "su", "ten", "vo", "ñu", "Bra", "梦"]
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n\n\n",
    "one",
    "\0" * 80,
    "a" * 300,
    "ha " * 200,
    "É\tb\vC\fd\re\xa0f g\x1ch",
    "😀" * 40,
]

# Column names that the operators use internally.
CONFLICTING_COLUMNS = [
    "row_key",
    "own_key",
    "Note",
    "lines",
    "removed",
    "spans",
    "found",
    "fields",
    "chosen",
    "copy",
    "a.b",
]


def random_text(rng: random.Random, num_words: int) -> str:
    return " ".join(
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def make_overlapping_documents(seed: int = 0) -> list[tuple]:
    """Generate documents with shared passages, exact and near duplicates, and edge cases. A third include boilerplate."""
    rng = random.Random(seed)
    boilerplate = random_text(rng, 30)
    texts = [random_text(rng, 4_000), *EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS]
    for i in range(240):
        source = rng.choice(texts) or ""
        start = rng.randrange(len(source) + 1)
        excerpt = source[start : start + rng.choice([49, 50, 51, 80, 100, 700])]
        footer = boilerplate if i % 3 == 0 else ""
        texts.append(
            " ".join(
                [
                    random_text(rng, 20),
                    excerpt,
                    random_text(rng, 5),
                    footer,
                    random_text(rng, 9),
                ]
            )
        )
    texts += [
        texts[0],
        texts[0][7:9_000] + "!" + texts[0][9_000:],
        *rng.choices(texts, k=20),
    ]
    rows = list(zip(rng.sample(range(-100, 900), len(texts)), texts))
    repeated_text = random_text(rng, 40)
    return [
        *rows,
        rows[30],
        rows[31],
        (None, texts[40]),
        (None, None),
        (950, repeated_text),
        (950, repeated_text + " more"),
    ]


def frame(spark, rows, schema=DOCUMENT_SCHEMA):
    return create_local_df(spark, rows, schema).coalesce(2)


def with_conflicting_columns(df):
    return df.selectExpr("*", *[f"7 as `{name}`" for name in CONFLICTING_COLUMNS])
