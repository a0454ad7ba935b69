"""Token counts under a unigram vocabulary, without building the tokens.

An Aho-Corasick automaton reports every vocabulary piece that ends at each character, and a
dynamic program carries the best score and its number of pieces. Among equal scores the longest
last piece wins, as in unigram tokenizers, which only replace a path by a strictly better one.
"""

from __future__ import annotations

import re
from collections.abc import Iterable

import ahocorasick
import pandas as pd
import sentencepiece
from pyspark.sql import Column
from pyspark.sql import functions as F

SPACE = "▁"
UNKNOWN_PENALTY = 10.0
# Words whose counts a task remembers; a word beyond them is counted anew, with the same result.
REMEMBERED_WORDS = 500_000


def read_vocabulary(model_file: str) -> list[tuple[str, float]]:
    """The scored pieces of a sentencepiece model file, without control, unknown and byte pieces."""
    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    return [(model.id_to_piece(i), model.get_score(i)) for i in range(model.get_piece_size())
            if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))]


class PieceCounter:
    """Counts a text's pieces. A character that no piece covers falls back to its UTF-8 bytes."""

    def __init__(self, vocabulary: Iterable[tuple[str, float]]):
        self.automaton = ahocorasick.Automaton()
        lowest = 0.0
        for piece, score in vocabulary:
            self.automaton.add_word(piece, (len(piece), score))
            lowest = min(lowest, score)
        self.automaton.make_automaton()
        self.unknown = lowest - UNKNOWN_PENALTY
        self.words: dict[str, int] = {}

    def word_pieces(self, word: str) -> int:
        """The number of pieces on the best path through one word, its space mark included."""
        ends: list[list[tuple[int, float]]] = [[] for _ in word]
        for end, match in self.automaton.iter(word):
            ends[end].append(match)
        best, pieces = [0.0], [0]
        for end, matches in enumerate(ends):
            top, count, single = None, 0, False
            for length, score in sorted(matches, reverse=True):
                single |= length == 1
                if top is None or best[end + 1 - length] + score > top:
                    top, count = best[end + 1 - length] + score, pieces[end + 1 - length] + 1
            if not single and (top is None or best[end] + self.unknown > top):
                top, count = best[end] + self.unknown, pieces[end] + len(word[end].encode("utf-8", "surrogatepass"))
            best.append(top)
            pieces.append(count)
        return pieces[-1]

    def count(self, text: str | None) -> int:
        """Pieces of a whole text. Every space starts a word, and so does the text itself; an empty one has none."""
        total, text = 0, (text or "").replace(" ", SPACE)
        for word in re.findall(f"{SPACE}[^{SPACE}]*", text if text.startswith(SPACE) else SPACE + text) if text else ():
            found = self.words.get(word)
            if found is None:
                found = self.word_pieces(word)
                if len(self.words) < REMEMBERED_WORDS and len(word) < 40:
                    self.words[word] = found
            total += found
        return total


def token_count(text: Column, vocabulary: list[tuple[str, float]]) -> Column:
    counters: list[PieceCounter] = []  # one per task process, built on first use

    @F.pandas_udf("long")
    def of(texts: pd.Series) -> pd.Series:
        if not counters:
            counters.append(PieceCounter(vocabulary))
        return pd.Series([counters[0].count(t) for t in texts], dtype="int64")

    return of(text)
