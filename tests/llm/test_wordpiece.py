"""Tests for the linear-time automaton against longest-match-first and Hugging Face WordPiece."""

from collections import Counter
from itertools import product
from random import Random

from tokenizers.models import WordPiece

from matchlake.llm.queries import COUNTING_VOCABULARY, tokenizer_file
from matchlake.llm.wordpiece import Automaton, Vocabulary, count_tokens
from tests.llm import brute_force
from tests.llm.building import to_multiset, build_edge_case_rows


def test_short_word_token_counts_match_brute_force_for_random_vocabularies():
    rng = Random(6)
    words = [
        "".join(letters)
        for length in range(1, 8)
        for letters in product("ab", repeat=length)
    ]
    for _ in range(200):
        vocabulary = Vocabulary(
            *(set(rng.sample(words[:40], rng.randrange(9))) for _ in "ab")
        )
        automaton = Automaton.of(vocabulary)
        for word in words:
            assert automaton.count(word) == len(
                brute_force.wordpiece_tokenize(word, *vocabulary) or []
            )


def test_long_partial_match_does_not_backtrack():
    automaton = Automaton.of(Vocabulary.of(["a", "##a", "##" + "a" * 50_000 + "b"]))
    assert automaton.count("a" * 500_000) == 500_000


def test_loads_vocabulary_file_with_one_piece_per_line(tmp_path):
    (tmp_path / "vocab.txt").write_text("[UNK]\nun\n##fold\n##ed\n")
    assert Automaton.of(Vocabulary.load(tmp_path / "vocab.txt")).count("unfolded") == 3


def test_token_counts_match_reference_tokenizer(docs_of):
    vocabulary = Vocabulary.load(tokenizer_file(COUNTING_VOCABULARY))
    pieces = [
        "[UNK]",
        *vocabulary.starting,
        *(f"\t{piece}" for piece in vocabulary.following),
    ]
    tokenizer = WordPiece(
        {piece: token_id for token_id, piece in enumerate(pieces)},
        continuing_subword_prefix="\t",
        max_input_chars_per_word=1_000,
    )
    # The reference tokenizer takes cubic time in word length, so shorten the longest word.
    rows = [
        (doc_id, text and text.replace("x" * 100, "x"))
        for doc_id, text in build_edge_case_rows()
    ]
    expected = []
    for doc_id, text in rows:
        token_ids = [
            token.id
            for word in brute_force.words(text)
            for token in tokenizer.tokenize(word)
        ]
        expected.append(
            (doc_id, len(brute_force.words(text)), len(token_ids), token_ids.count(0))
        )
    assert to_multiset(count_tokens(docs_of(rows), vocabulary)) == Counter(expected)
