"""Count a text's tokens under a unigram vocabulary without building the tokens.

An Aho-Corasick automaton lists every vocabulary piece that ends at each position; dynamic programming
carries the best score and its number of pieces. Ties keep the segmentation found first when starts
are visited in order, as unigram tokenizers do. No piece crosses from a word into a following space
mark, so a text's best segmentation is that of its words, and equal words are counted once.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

SPACE = "▁"
UNKNOWN_PENALTY = 10.0
_CHUNK = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")
_BYTE_PIECE = re.compile(r"<0x[0-9A-F]{2}>")
_MEMO = 200_000


@dataclass(frozen=True)
class UnigramVocabulary:
    """Pieces with scores; unknown characters cost ``byte_fallback`` bytes or one piece a run."""

    scores: dict[str, float]
    byte_fallback: bool = True

    @classmethod
    def from_sentencepiece(cls, model_path: str) -> UnigramVocabulary:
        """The pieces of a sentencepiece model, scored as the file scores them."""
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=model_path)
        ids = [i for i in range(model.vocab_size()) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))]
        fallback = any(model.is_byte(i) for i in range(model.vocab_size()))
        return cls({model.id_to_piece(i): model.get_score(i) for i in ids}, fallback)


class TokenCounter:
    def __init__(self, vocabulary: UnigramVocabulary):
        import ahocorasick

        crossing = re.compile(f"[^{SPACE}]{SPACE}")
        if bad := next((p for p in vocabulary.scores if crossing.search(p)), None):
            raise ValueError(f"piece {bad!r} crosses a word's end")
        self.automaton = ahocorasick.Automaton()
        for piece, score in vocabulary.scores.items():
            self.automaton.add_word(piece, (len(piece), score))
        self.automaton.make_automaton()
        self.unknown = min(vocabulary.scores.values()) - UNKNOWN_PENALTY
        self.byte_fallback = vocabulary.byte_fallback
        self.memo: dict[str, tuple[int, bool, bool]] = {}

    def _best(self, chunk: str) -> tuple[int, bool, bool]:
        """Pieces of the best segmentation, and whether it starts and ends with unknown characters."""
        n = len(chunk)
        ends: list[list[tuple[int, float]]] = [[] for _ in range(n + 1)]
        for last, (size, score) in self.automaton.iter(chunk):
            ends[last + 1].append((size, score))
        best: list[tuple[float, int, bool, bool]] = [(0.0, 0, False, False)]
        for end in range(1, n + 1):
            pick = None
            matches = sorted(ends[end], reverse=True)
            if not matches or matches[-1][0] > 1:
                matches.append((1, None))
            for size, score in matches:
                before = best[end - size]
                total = before[0] + (self.unknown if score is None else score)
                if pick is None or total > pick[0]:
                    pick = total, size, score is None
            total, size, unknown = pick
            _, count, head, tail = best[end - size]
            if not unknown:
                count += 1
            elif self.byte_fallback:
                count += len(chunk[end - 1].encode())
            elif not tail:
                count += 1
            best.append((total, count, unknown if end == size else head, unknown))
        return best[n][1:]

    def count(self, text: str) -> int:
        """Number of pieces of ``text``, with a space mark before its first word."""
        if not text:
            return 0
        total, tail = 0, False
        for chunk in _CHUNK.findall(SPACE + text.replace(" ", SPACE)):
            if (found := self.memo.get(chunk)) is None:
                found = self._best(chunk)
                if len(self.memo) < _MEMO and len(chunk) < 64:
                    self.memo[chunk] = found
            count, head, end = found
            total += count - (head and tail and not self.byte_fallback)
            tail = end
        return total


def _count(batches: Iterator[pa.RecordBatch], vocabulary: UnigramVocabulary) -> Iterator[pa.RecordBatch]:
    counter = TokenCounter(vocabulary)
    for batch in batches:
        counts = [counter.count(text.as_py() or "") for text in batch.column("text")]
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(counts, pa.int64())], ["doc_id", "n_tokens"])


def count_tokens(docs: DataFrame, vocabulary: UnigramVocabulary) -> DataFrame:
    """``doc_id`` and ``n_tokens`` of every document; null and empty texts have no tokens.

    Repeated rows are counted one by one. The vocabulary travels to the tasks with the function.
    """
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(lambda batches: _count(batches, vocabulary), "doc_id long, n_tokens long")
