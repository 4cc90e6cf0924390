"""Small synthetic corpora for tests. None of the text is real."""

import random
from pathlib import Path

from mailsieve.llm.tables import SCHEMAS
from mailsieve.runtime import create_small_dataframe
from mailsieve.sources.tables import table_path

_SYLLABLES = "ba ke li mo nu pa re si to vu é ñan ößt".split()


def words(rng: random.Random, n_words: int) -> list[str]:
    return [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    ]


def generate_prose(rng: random.Random, n_sentences: int) -> str:
    return " ".join(
        " ".join(words(rng, rng.randint(4, 12))).capitalize() + "."
        for _ in range(n_sentences)
    )


def generate_junk(rng: random.Random) -> str:
    tokens = words(rng, rng.randint(20, 80))
    return rng.choice(
        [
            " | ".join(tokens),
            "### ".join(tokens),
            "!! ".join(tokens).upper(),
            " ".join(sorted(tokens[:5] * 9)),
        ]
    )


def documents(spark, rows, extra_columns=()):
    """Create a three-partition DataFrame from (id, text) rows, filling each of ``extra_columns`` with 'extra'."""
    schema = ", ".join(
        ["doc_id long", "text string", *(f"`{name}` string" for name in extra_columns)]
    )
    return create_small_dataframe(
        spark, [(*row, *["extra"] * len(extra_columns)) for row in rows], schema
    ).repartition(3)


def write_corpus(spark, folder: Path, **tables) -> str:
    """Write the given tables to ``folder`` and return its path. Unspecified tables are written empty."""
    for name, schema in SCHEMAS.items():
        create_small_dataframe(spark, tables.get(name, []), schema).coalesce(
            1
        ).write.parquet(table_path(str(folder), name))
    return str(folder)
