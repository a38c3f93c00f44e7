"""Token counts of a unigram tokenizer, without making the tokens.

A unigram tokenizer splits a text into the pieces of its vocabulary with the
highest total score. An Aho-Corasick automaton finds all pieces in one pass, and
a dynamic programme carries, for every position, only the best score so far and
its number of pieces. Ties are settled as the tokenizer settles them: scores add
up in double precision, and of equal ones the longer last piece wins.

Pieces never reach over the start of a word, so words are counted one by one and
their counts remembered for the task.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import ahocorasick
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Stands for a space within pieces.
SPACE = "▁"
#: What an unknown character scores below the worst piece.
UNKNOWN = 10.0
#: Words whose counts a task remembers at a time.
REMEMBERED = 500_000


@dataclass
class UnigramCounter:
    """Counts pieces by a vocabulary of (piece, score); characters it lacks count one piece for each UTF-8 byte."""

    pieces: list[tuple[str, float]]
    known: dict[str, int] = field(default_factory=dict)

    def __post_init__(self) -> None:
        self.found = ahocorasick.Automaton()
        for piece, score in self.pieces:
            self.found.add_word(piece, (len(piece), score))
        self.found.make_automaton()
        self.unknown = min(score for _, score in self.pieces) - UNKNOWN

    def word(self, word: str) -> int:
        """The number of pieces of one word."""
        best, count, single = [0.0], [0], True

        def open_until(end: int) -> None:
            """Settle the last position, which an unknown character may end, and add positions up to ``end``."""
            nonlocal single
            while True:
                if not single and (total := best[-2] + self.unknown) > best[-1]:
                    best[-1], count[-1] = total, count[-2] + len(word[len(best) - 2].encode("utf-8", "surrogatepass"))
                if len(best) > end:
                    return
                best.append(-math.inf)
                count.append(0)
                single = False
                if len(best) > end:
                    return

        # Pieces that end at one position come longest first, so a tie leaves the longer one in place.
        for last, (length, score) in self.found.iter(word):
            end = last + 1
            if len(best) <= end:
                open_until(end)
            single = single or length == 1
            if (total := best[end - length] + score) > best[end]:
                best[end], count[end] = total, count[end - length] + 1
        while len(best) <= len(word):
            open_until(len(best))
        open_until(len(word))
        return count[-1]

    def text(self, text: str | None) -> int:
        """The number of pieces of a whole text; an empty one has none."""
        if not text:
            return 0
        total, known = 0, self.known
        for word in re.findall(f"{SPACE}+[^{SPACE}]*", SPACE + text.replace(" ", SPACE)):
            if (count := known.get(word)) is None:
                if len(known) >= REMEMBERED:
                    known.clear()
                count = known[word] = self.word(word)
            total += count
        return total


def zipf_pieces(model_file: str) -> list[tuple[str, float]]:
    """A unigram vocabulary from a tokenizer file that only ranks its pieces: scores are log-probabilities by Zipf's law.

    Control, unknown and byte pieces are left out. Single characters are ranked last
    in such files and keep their ranks.
    """
    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    ids = [i for i in range(model.get_piece_size()) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]
    whole = math.log(sum(1 / rank for rank in range(1, len(ids) + 1)))
    return [(model.id_to_piece(i), -math.log(rank) - whole) for rank, i in enumerate(ids, 1)]


def count_tokens(docs: DataFrame, pieces: list[tuple[str, float]], id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(doc_id, n_tokens)`` for every row; null and empty texts have no tokens, and repeated rows stay apart."""
    shared = docs.sparkSession.sparkContext.broadcast(pieces)  # the vocabulary, of fixed size

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = UnigramCounter(shared.value)
        for batch in batches:
            yield pa.record_batch([batch["doc_id"], pa.array([counter.text(t.as_py()) for t in batch["text"]], pa.int64())], ["doc_id", "n_tokens"])

    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(count, "doc_id long, n_tokens long")
