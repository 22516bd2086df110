"""Naive reference implementations of the operators, written for clarity rather than speed."""

import re
from collections import Counter, defaultdict
from itertools import combinations, groupby
from math import log10
from string import ascii_lowercase, ascii_uppercase

_LOWER = str.maketrans(ascii_uppercase, ascii_lowercase)
START, END = ("start",), ("end",)


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lowercase_words(text: str | None) -> list[str]:
    return words((text or "").translate(_LOWER))


def windows(sequence, width: int) -> list:
    return [
        sequence[start : start + width] for start in range(len(sequence) - width + 1)
    ]


def text_counts(text: str | None) -> tuple[int, int, int, int, int]:
    """Count words, word characters, symbols, duplicate lines and words in repeated trigrams."""
    tokens = tuple(words(text))
    lines = [line for line in (text or "").split("\n") if words(line)]
    trigrams = windows(tokens, 3)
    counts = Counter(trigrams)
    repeated = {
        pos + offset
        for pos, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    n_symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    return (
        len(tokens),
        len("".join(tokens)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated),
    )


def shingles(text: str | None, width: int = 5) -> frozenset:
    tokens = tuple(lowercase_words(text))
    return frozenset(windows(tokens, min(width, len(tokens))) if tokens else ())


def similar(left: frozenset, right: frozenset, percent: int = 80) -> bool:
    return bool(left) and 100 * len(left & right) >= percent * len(left | right)


def cluster_by_similarity(rows: list[tuple], percent: int = 80) -> list[tuple]:
    """Return each row's id, its shingle count and the minimum id in its connected component."""
    shingle_sets = [shingles(text) for _, text in rows]
    labels = list(range(len(rows)))
    for i, j in combinations(range(len(rows)), 2):
        if labels[i] != labels[j] and similar(
            shingle_sets[i], shingle_sets[j], percent
        ):
            old, new = labels[j], labels[i]
            labels = [new if label == old else label for label in labels]
    members = defaultdict(set)
    for (doc_id, _), label in zip(rows, labels):
        members[label] |= {doc_id} - {None}
    return [
        (doc_id, len(doc_shingles), min(members[label], default=None))
        for (doc_id, _), doc_shingles, label in zip(rows, shingle_sets, labels)
    ]


def remove_seen_ngrams(rows: list[tuple], width: int) -> list[list[str]]:
    """Return each row's words after removing n-grams that also occur in a row with a smaller id."""
    first_doc_ids = {}
    for doc_id, text in sorted(
        (row for row in rows if row[0] is not None), key=lambda row: row[0]
    ):
        for ngram in windows(tuple(words(text)), width):
            first_doc_ids.setdefault(ngram, doc_id)
    results = []
    for doc_id, text in rows:
        tokens, removed_positions = tuple(words(text)), set()
        for pos, ngram in enumerate(windows(tokens, width)):
            if doc_id is not None and first_doc_ids[ngram] < doc_id:
                removed_positions.update(range(pos, pos + width))
        results.append(
            [word for pos, word in enumerate(tokens) if pos not in removed_positions]
        )
    return results


def remove_duplicate_substrings(
    texts: list[str | None], length: int
) -> list[tuple[bytes, int]]:
    """Return each text's bytes with all repeated substrings removed, and its removed span count."""
    encoded = [(text or "").encode() for text in texts]
    counts = Counter(
        window for data in encoded for window in map(hash, windows(data, length))
    )
    results = []
    for data in encoded:
        duplicate_mask = bytearray(len(data))
        for pos, window in enumerate(windows(data, length)):
            if counts[hash(window)] > 1:
                duplicate_mask[pos : pos + length] = b"\1" * length
        remaining = bytes(
            byte for byte, is_duplicate in zip(data, duplicate_mask) if not is_duplicate
        )
        results.append(
            (
                remaining,
                sum(is_duplicate for is_duplicate, _ in groupby(duplicate_mask)),
            )
        )
    return results


def wordpiece_tokenize(
    word: str, initial_vocab, continuation_vocab
) -> list[str] | None:
    pieces = []
    while word:
        vocab = continuation_vocab if pieces else initial_vocab
        piece = next(
            (word[:end] for end in range(len(word), 0, -1) if word[:end] in vocab), None
        )
        if piece is None:
            return None
        pieces.append(piece)
        word = word[len(piece) :]
    return pieces


def distance_within(pattern: str, text: str) -> int:
    row = [0] * (len(text) + 1)
    for i, pattern_char in enumerate(pattern, 1):
        prev_row, row = row, [i]
        for j, text_char in enumerate(text):
            row.append(
                min(
                    prev_row[j] + (pattern_char != text_char),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return min(row)


class KneserNey:
    """Dictionary-based n-gram model with interpolated modified Kneser-Ney smoothing."""

    def __init__(self, texts: list[str | None], order: int) -> None:
        self.order = order
        self.counts = {
            order: Counter(ngram for text in texts for ngram in self.grams(text))
        }
        for n in range(order - 1, 0, -1):
            self.counts[n] = Counter(ngram[1:] for ngram in self.counts[n + 1])
        self.discounts = {
            n: self._discounts(counts) for n, counts in self.counts.items()
        }
        self.totals, self.freed = Counter(), Counter()
        for n, counts in self.counts.items():
            for ngram, count in counts.items():
                self.totals[ngram[:-1]] += count
                self.freed[ngram[:-1]] += self.discounts[n][min(count, 3)]

    @staticmethod
    def _discounts(counts: Counter) -> list[float]:
        n = Counter(counts.values())
        if n[1] and n[2] and n[3] and n[4]:
            estimates = [
                k - (k + 1) * n[1] / (n[1] + 2 * n[2]) * n[k + 1] / n[k]
                for k in (1, 2, 3)
            ]
            if min(estimates) > 0:
                return [0, *estimates]
        return [0, 0.5, 1.0, 1.5]

    def grams(self, text: str | None) -> list[tuple]:
        return windows(
            (*[START] * (self.order - 1), *lowercase_words(text), END), self.order
        )

    def probability(self, ngram: tuple) -> float:
        if not ngram:
            return 1 / (len(self.counts[1]) + 1)
        lower_order_prob = self.probability(ngram[1:])
        count = self.counts[len(ngram)][ngram]
        if not self.totals[ngram[:-1]]:
            return lower_order_prob
        discounted_count = count - self.discounts[len(ngram)][min(count, 3)]
        return (
            discounted_count + self.freed[ngram[:-1]] * lower_order_prob
        ) / self.totals[ngram[:-1]]

    def score(self, text: str | None) -> float:
        return sum(log10(self.probability(ngram)) for ngram in self.grams(text))
