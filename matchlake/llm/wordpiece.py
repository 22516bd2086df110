"""Count greedy WordPiece tokens in linear time, without materializing the tokens.

Naive WordPiece tries successively shorter prefixes, which is quadratic in word length. Here the
vocabulary is a trie in which each node stores a failure link and the number of pieces to emit when
the next character does not match, so no backtracking is needed. See Song et al., "Fast WordPiece
tokenization" (EMNLP 2021).
"""

from collections import deque
from collections.abc import Collection, Iterator
from pathlib import Path
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from matchlake.llm.arrays import row_sums
from matchlake.llm.steps import select_corpus_columns
from matchlake.llm.texts import TextBuffer, map_distinct_words, split_batches

UNKNOWN_TOKEN_ID = 0

_WORD_START, _WITHIN_WORD, _DEAD_END = 0, 1, -1


class Vocabulary(NamedTuple):
    """A WordPiece vocabulary, split into word-initial and continuation pieces."""

    starting: Collection[str]
    following: Collection[str]

    @classmethod
    def of(cls, pieces: Collection[str]) -> Self:
        """Build a vocabulary from BERT-style pieces, where ``##`` marks a continuation."""
        continuation_pieces = {piece for piece in pieces if piece.startswith("##")}
        return cls(
            set(pieces) - continuation_pieces,
            {piece[2:] for piece in continuation_pieces},
        )

    @classmethod
    def load(cls, path: str) -> Self:
        """Load a SentencePiece ``.model`` file, or a text file with one BERT-style piece per line.

        SentencePiece can emit the word boundary marker as a separate piece. WordPiece cannot, so
        every single-character piece in a SentencePiece model is also allowed to start a word.
        """
        if Path(path).suffix != ".model":
            return cls.of(Path(path).read_text(encoding="utf-8").split("\n"))
        model = SentencePieceProcessor(model_file=str(path))
        pieces = {
            model.id_to_piece(piece_id)
            for piece_id in range(model.get_piece_size())
            if not (
                model.is_control(piece_id)
                or model.is_unknown(piece_id)
                or model.is_byte(piece_id)
            )
        }
        continuation_pieces = {piece for piece in pieces if not piece.startswith("▁")}
        initial_pieces = {piece[1:] for piece in pieces - continuation_pieces}
        return cls(
            initial_pieces
            | {piece for piece in continuation_pieces if len(piece) == 1},
            continuation_pieces,
        )


class Automaton(NamedTuple):
    """A vocabulary trie with a failure link and a failure pop count for each node."""

    children: list[dict[str, int]]
    failure: list[int]
    pops: list[int]

    @classmethod
    def of(cls, vocabulary: Vocabulary) -> Self:
        """Build the trie, then compute its failure links breadth-first."""
        children, terminal_nodes = [{}, {}], set()
        for root, pieces in zip((_WORD_START, _WITHIN_WORD), vocabulary):
            for piece in filter(None, pieces):
                node = root
                for character in piece:
                    node = children[node].setdefault(character, len(children))
                    if node == len(children):
                        children.append({})
                terminal_nodes.add(node)

        failure = [_DEAD_END] * len(children)
        pops = [0] * len(children)
        queue = deque([_WORD_START, _WITHIN_WORD])
        while queue:
            parent = queue.popleft()
            for character, node in children[parent].items():
                queue.append(node)
                if node in terminal_nodes:
                    failure[node], pops[node] = _WITHIN_WORD, 1
                    continue
                fallback, n_pops = failure[parent], pops[parent]
                while fallback != _DEAD_END and character not in children[fallback]:
                    fallback, n_pops = failure[fallback], n_pops + pops[fallback]
                if fallback != _DEAD_END:
                    failure[node], pops[node] = children[fallback][character], n_pops
        return cls(children, failure, pops)

    def count(self, word: str) -> int:
        """Count longest-match-first pieces in ``word``; return ``UNKNOWN_TOKEN_ID`` on failure."""
        children, failure, pops = self
        node, n_pieces = _WORD_START, 0
        for character in word:
            while (child := children[node].get(character)) is None:
                node, n_pieces = failure[node], n_pieces + pops[node]
                if node == _DEAD_END:
                    return UNKNOWN_TOKEN_ID
            node = child
        while node != _WITHIN_WORD:
            node, n_pieces = failure[node], n_pieces + pops[node]
            if node == _DEAD_END:
                return UNKNOWN_TOKEN_ID
        return n_pieces


def count_tokens(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``n_tokens`` and ``n_unknown`` for each document.

    Requires no shuffle. Words are not normalized or length-limited. A word that cannot be tokenized
    counts as a single unknown token. All counts are 0 for null or empty text.
    """
    broadcast_state = docs.sparkSession.sparkContext.broadcast(
        (tuple(Automaton.of(vocabulary)), {})
    )

    def count_partition_tokens(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        automaton = Automaton(*broadcast_state.value[0])
        cache = broadcast_state.value[1]
        for batch in split_batches(batches, limit=4 * 2**20):
            texts = TextBuffer.of(batch["text"])
            words = texts.words()
            word_bytes = texts.pick(words.starts, words.stops)
            counts, indices = map_distinct_words(
                word_bytes, lambda uncached: list(map(automaton.count, uncached)), cache
            )
            pieces_per_word = np.array(counts, np.int64)[indices]
            n_unknown = row_sums(pieces_per_word == UNKNOWN_TOKEN_ID, words.bounds)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_words": np.diff(words.bounds),
                    "n_tokens": row_sums(pieces_per_word, words.bounds) + n_unknown,
                    "n_unknown": n_unknown,
                }
            )

    schema = "doc_id long, n_words long, n_tokens long, n_unknown long"
    return (
        select_corpus_columns(docs)
        .drop("row_key")
        .mapInArrow(count_partition_tokens, schema)
    )
