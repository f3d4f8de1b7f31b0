"""Small corpus fixtures. All texts are synthetic."""

import os
import random
from collections.abc import Callable

import pytest
from pyspark.sql import DataFrame

from tests.llm.brute_force import generate_text

SCHEMA = "doc_id bigint, text string, lang string, source string"


@pytest.fixture(scope="session")
def corpus(table) -> Callable[..., DataFrame]:
    """Return a factory that builds a single-language, single-source corpus from texts, with sequential ids from 0."""
    return lambda *texts: table(
        SCHEMA, *((doc_id, text, "en", "web") for doc_id, text in enumerate(texts))
    )


@pytest.fixture(scope="session")
def odd_texts() -> list[str | None]:
    """Return null, blank, tiny, repetitive and very long texts, covering whitespace variants and multibyte characters."""
    return [
        None,
        "",
        " ",
        " \t\n\x0b\x0c\r",
        "a",
        "A",
        "one two",
        " one\t\ttwo\n",
        "one  two ",
        "no break　wide   line\x85next \x1c \x00 end",
        "ÉÈ ß İstanbul 😀😀 漢字 é é it's  we'll\n\n  x",
        "same line\nsame line\r\nsame line\n\n \nsame line",
        "la " * 400,
        "z" * 3_000,
        "1" * 20_000,
        "#*$%&|<> " * 60,
        generate_text(random.Random(1), 30_000),
    ]


@pytest.fixture(scope="session")
def data_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def stored_texts(spark, data_dir) -> dict[int, str]:
    """Return the texts of the stored `documents` table, keyed by id."""
    return dict(
        spark.read.parquet(f"{data_dir}/documents.parquet")
        .select("doc_id", "text")
        .collect()
    )
