"""Token counts of whole texts, from a transducer compiled out of a subword vocabulary.

A byte-pair encoder merges the best-scored pair again and again, which needs the whole
word. Its token count does not: after every character, the last token of the text so
far is fixed, and it follows from a bounded amount of context. The transducer's states
hold that context, and each transition carries the change in the number of tokens.
Transitions are compiled when first taken and kept.

Where two neighbouring characters stand together in no vocabulary entry, no token can
span them, and the transducer is back in its start state. Texts are cut into chunks at
such places (before the white space that opens a word). A chunk's state map then takes
the start state to the start state and adds a number of tokens, so maps compose by
addition, and one prefix sum over the chunks of a whole batch gives all totals.
"""

from __future__ import annotations

import gc
from functools import lru_cache
from itertools import chain

import numpy as np
import pandas as pd
import regex
import sentencepiece
from pyspark.sql import DataFrame, functions as F

SPACE = "▁"
# Entries kept before the tables are started afresh, so that a task's memory is bounded.
MAX_STATES, MAX_CHUNKS = 100_000, 400_000


class State(dict):
    """Transitions by character: the next state and the change in the number of tokens.

    `places` holds (prefix, last token, tokens) for every place where a token that is
    still being read may have started: what has been read of it, the last token before
    it, and the tokens up to there less those up to now."""

    __slots__ = ("owner", "places")

    def __init__(self, owner: CountingTransducer, places: tuple):
        super().__init__()
        self.owner, self.places = owner, places

    def __missing__(self, char: str) -> tuple[State, int]:
        step = self[char] = self.owner.compile(self, char)
        return step


class CountingTransducer:
    START = (("", None, 0),)

    def __init__(self, scores: dict[str, float]):
        self.scores = scores
        self.prefixes = {piece[:n] for piece in scores for n in range(len(piece))}
        self.joined = {piece[i:i + 2] for piece in scores for i in range(len(piece) - 1)}
        self.follows: dict[tuple, bool] = {}
        self.reset()

    def reset(self) -> None:
        for state in getattr(self, "states", {}).values():
            state.clear()  # states refer to each other in circles
        self.states: dict[tuple, State] = {}
        self.start = self.state(self.START)

    def state(self, places: tuple) -> State:
        if places not in self.states:
            self.states[places] = State(self, places)
        return self.states[places]

    def merged(self, text: str) -> list[str]:
        """The encoder's own merges, for the short texts that the compiler asks about."""
        parts = list(text)
        while True:
            found = [(-self.scores[pair], i) for i in range(len(parts) - 1)
                     if (pair := parts[i] + parts[i + 1]) in self.scores]
            if not found:
                return parts
            i = min(found)[1]
            parts[i:i + 2] = [parts[i] + parts[i + 1]]

    def may_follow(self, last: str | None, piece: str) -> bool:
        if last is None or last[-1] + piece[0] not in self.joined:
            last = ""
        key = (last, piece)
        if key not in self.follows:
            self.follows[key] = self.merged(last + piece) == [*filter(None, key)]
        return self.follows[key]

    def compile(self, state: State, char: str) -> tuple[State, int]:
        """The state after `char` and the change in the number of tokens."""
        if char not in self.scores:  # spelled out in bytes
            return self.start, len(char.encode("utf-8", "surrogatepass"))
        last = state.places[-1][1]
        if last and last[-1] + char not in self.joined:
            return self.start[char]
        read, piece, tokens = [], None, 0
        for prefix, last, before in state.places:
            longer = prefix + char
            if piece is None and longer in self.scores and self.may_follow(last, longer):
                piece, tokens = longer, before + 1
            if longer in self.prefixes:
                read.append((longer, last, before))
        return self.state((*((p, last, n - tokens) for p, last, n in read),
                           ("", piece, 0))), tokens

    def count(self, chunk: str) -> int:
        """Tokens of a chunk that is read from the start state."""
        if len(self.states) > MAX_STATES:
            self.reset()
        state, total = self.start, 0
        for char in chunk:
            state, tokens = state[char]
            total += tokens
        return total


class ChunkCounts(dict):
    """Tokens by chunk; chunks that are words come again and again."""

    def __init__(self, transducer: CountingTransducer):
        super().__init__()
        self.transducer = transducer

    def __missing__(self, chunk: str) -> int:
        tokens = self.transducer.count(chunk)
        if len(chunk) <= 64:
            if len(self) >= MAX_CHUNKS:
                self.clear()
            self[chunk] = tokens
        return tokens


class TokenCounter:
    """Counts what the sentencepiece library returns for a byte-pair model, without begin
    or end tokens. `model` holds the bytes of the model file."""

    def __init__(self, model: bytes):
        self.library = sentencepiece.SentencePieceProcessor(model_proto=model)
        transducer = CountingTransducer({
            self.library.id_to_piece(i): self.library.get_score(i)
            for i in range(self.library.get_piece_size())
            if not (self.library.is_byte(i) or self.library.is_control(i)
                    or self.library.is_unknown(i))})
        self.chunks = ChunkCounts(transducer)
        letter = regex.compile(r"\p{L}").match
        if any(b == SPACE != a or letter(a) and not letter(b) for a, b in transducer.joined):
            self.split = regex.compile("(?s).+").findall  # tokens may span words
        else:
            self.split = regex.compile(
                rf"{SPACE}*+(?:[^\p{{L}}{SPACE}]*+\p{{L}}++|[^\p{{L}}{SPACE}]++)|{SPACE}++"
            ).findall

    def count(self, texts: list[str]) -> np.ndarray:
        """Tokens of each text."""
        chunks = [self.split(self.library.normalize(text)) for text in texts]
        ends = np.cumsum([len(c) for c in chunks], dtype=np.int64)
        tokens = np.fromiter(map(self.chunks.__getitem__, chain.from_iterable(chunks)),
                             np.int64, ends[-1] if len(ends) else 0)
        upto = np.concatenate([[0], np.cumsum(tokens)])
        return np.diff(upto[ends], prepend=0)


@lru_cache(1)
def token_counter(model: bytes) -> TokenCounter:
    """The counter of a Python worker, kept from task to task with what it has compiled."""
    return TokenCounter(model)


def with_token_counts(df: DataFrame, model_path: str, text: str = "text",
                      name: str = "n_tokens") -> DataFrame:
    """`df` with the number of tokens of each whole text in column `name`, which replaces
    a column of that name. Nulls count as empty texts and have no tokens; repeated rows
    are counted each. The model file is read once, where the query is built."""
    with open(model_path, "rb") as file:
        model = file.read()

    @F.pandas_udf("long")
    def count(texts: pd.Series) -> pd.Series:
        counter, counts = token_counter(model), [np.zeros(0, np.int64)]
        for i in range(0, len(texts), 256):
            counts.append(counter.count(list(texts[i:i + 256])))
            gc.freeze()  # the tables only grow; collections need not walk them again
        return pd.Series(np.concatenate(counts))

    return df.withColumn(name, count(F.coalesce(F.col(text), F.lit(""))))
