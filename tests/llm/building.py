"""Helpers for building small test corpora. All texts are synthetic."""

from collections import Counter
from random import Random

from pyspark.sql import DataFrame

_SYLLABLES = "ba do fi gu ha ke lo mi nu pa re si to vu wa zé ño ßa 字 𝐀".split()


def generate_text(rng: Random, n_words: int, syllables: list[str] = _SYLLABLES) -> str:
    """Generate random words. The default syllables include 2-, 3- and 4-byte UTF-8 characters."""
    words = (rng.choices(syllables, k=rng.randint(1, 3)) for _ in range(n_words))
    return " ".join(map("".join, words))


def apply_random_edits(rng: Random, text: str, n_edits: int) -> str:
    """Return the text with random word substitutions, deletions and insertions."""
    words = text.split(" ")
    for _ in range(n_edits):
        pos = rng.randrange(len(words))
        words[pos : pos + 1] = rng.choice(
            [[], [generate_text(rng, 1)], [words[pos], generate_text(rng, 1)]]
        )
    return " ".join(words)


def build_edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Build edge cases: null, empty, long and repetitive texts; null, duplicate and extreme ids;
    and duplicate rows.
    """
    rng = Random(0)
    base_text = generate_text(rng, 120)
    other_text = generate_text(rng, 90)
    return [
        (1, None),
        (2, ""),
        (3, " \t\r\n\v\f "),
        (4, "One"),
        (5, "one\n"),
        (6, "12 34 !!"),
        (7, base_text),
        (7, base_text),
        (7, other_text),
        (8, "\n".join(base_text.split()).upper()),
        (9, base_text.replace(" ", " \t")),
        (None, other_text),
        (None, None),
        (None, None),
        (-(2**63), f"{generate_text(rng, 30)} {other_text}"),
        (2**63 - 1, "no break\x1cor\x85split \0 é ́x <|endoftext|> İ ſ"),
        (10, "x" * 30_000),
        (11, "la la\n" * 3_000),
        (12, generate_text(rng, 30_000)),
    ]


def to_multiset(df: DataFrame, *columns: str) -> Counter:
    """Collect the given columns (all by default) into a Counter for order-independent comparison."""
    return Counter(map(tuple, df.select(*columns or "*").collect()))
