"""Token counts by greedy longest match, in time linear in the text and without building pieces.

A word is cut from the left into the longest vocabulary entries that fit. The trie of the
vocabulary gets failure links: where no edge fits the next character, the link leads to the state
that remains after the pieces found so far are popped, and the number of pieces popped on the way
is stored with it. Counting then needs one step for each character and link followed. Where no
entry fits, a character counts by its bytes, and matching goes on behind it.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterable, Iterator
from functools import lru_cache

import pyarrow as pa
import sentencepiece
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cartwright.llm.text import Memo

#: Marks the start of a word in the vocabulary's entries.
WORD_START = "▁"
#: Words each worker remembers.
REMEMBERED_WORDS = 300_000


class LongestMatchCounter:
    """Counts greedy longest-match pieces of words over ``vocabulary``.

    Entries that begin with ``WORD_START`` match only at the start of a word, the others only
    inside it. A character where no entry fits counts as one token for each of its UTF-8 bytes.
    """

    def __init__(self, vocabulary: Iterable[str]):
        self.edges: list[dict[str, int]] = [{}]
        tokens: dict[int, int] = {}
        for entry in vocabulary:
            state = 0
            for character in entry:
                if character not in self.edges[state]:
                    self.edges[state][character] = len(self.edges)
                    self.edges.append({})
                state = self.edges[state][character]
            if entry:
                tokens[state] = 1
        for character in {character for edges in self.edges for character in edges}:
            if character not in self.edges[0]:
                self.edges[0][character] = len(self.edges)
                self.edges.append({})
            tokens.setdefault(self.edges[0][character], len(character.encode()))
        self.failure: list[int | None] = [None] * len(self.edges)
        self.popped = [0] * len(self.edges)
        queue = deque([0])
        while queue:
            parent = queue.popleft()
            for character, state in self.edges[parent].items():
                queue.append(state)
                if state in tokens:
                    self.failure[state], self.popped[state] = 0, tokens[state]
                    continue
                at, popped = self.failure[parent], self.popped[parent]
                while character not in self.edges[at]:
                    popped += self.popped[at]
                    at = self.failure[at]
                self.failure[state], self.popped[state] = self.edges[at][character], popped

    def count(self, word: str) -> int:
        """The number of pieces of one word, which holds no white space."""
        edges, failure, popped = self.edges, self.failure, self.popped
        state = pieces = 0
        for character in WORD_START + word:
            while state and character not in edges[state]:
                pieces += popped[state]
                state = failure[state]
            if character in edges[state]:
                state = edges[state][character]
            else:
                pieces += len(character.encode())
        while state:
            pieces += popped[state]
            state = failure[state]
        return pieces


def load_pieces(path: str) -> list[str]:
    """The text entries of a public piece model; control, unknown and single-byte entries are left out."""
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    return [model.id_to_piece(i) for i in range(model.get_piece_size())
            if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]


@lru_cache(maxsize=2)
def _word_counts(path: str) -> Memo:
    return Memo(LongestMatchCounter(load_pieces(path)).count, REMEMBERED_WORDS)


def token_count(text: Column | str, pieces: str) -> Column:
    """The number of tokens in each text; null and empty texts have none.

    ``pieces`` is the path of a piece model that every worker can open. Words are the runs
    between white space.
    """
    @F.arrow_udf(T.LongType())
    def count_tokens(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        words = _word_counts(pieces)
        for batch in texts:
            yield pa.array([sum(map(words.__getitem__, (value.as_py() or "").split())) for value in batch],
                           pa.int64())

    return count_tokens(text)
