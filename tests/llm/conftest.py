"""Rows made up for the text operators, odd ones included."""

from __future__ import annotations

import random

import pytest

SYLLABLES = "an be co da er fi go ha in ja ko li mo na or pe qu ra so ti".split()


def made_up_words(seed: int, n: int) -> list[str]:
    r = random.Random(seed)
    return ["".join(r.choices(SYLLABLES, k=r.randint(1, 3))) for _ in range(n)]


def made_up_text(seed: int, n: int) -> str:
    return " ".join(made_up_words(seed, n))


@pytest.fixture(scope="session")
def odd_texts() -> list[str | None]:
    """NULL, empty, blank, unusual white space and case, other scripts, one very long text."""
    return [
        None,
        "",
        "  \n\t ",
        "1 2 3 !!",
        "a",
        "two words",
        "Tab\tand\x0bvertical\x0cfeed no-break  em",
        "ÀÉ İstanbul STRASSE ß K",
        "日本語のテキスト です",
        "\U0001f600 smile \U0001f600",
        made_up_text(1, 60_000),
    ]
