"""Number of unigram tokens in each text, without building the tokens.

An Aho-Corasick automaton enumerates the vocabulary pieces in a text, and dynamic programming over
their end points carries only the best score and its number of pieces. Ties go to the piece that
starts first, as in the tokenizer. Pieces never reach over the start of a word, so words are counted
one by one and remembered.
"""

from __future__ import annotations

import os
import re

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshift.sources.tables import load

MODEL = "piece_bpe_32k.model"
SPACE = "▁"
UNKNOWN_PENALTY = 10.0
REMEMBERED = 200_000  # words that a task remembers
WORD = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")


def vocabulary(model: str | None = None) -> dict[str, float]:
    """The pieces and scores of a SentencePiece model file, without control, byte and unknown pieces.

    `model` defaults to a public vocabulary in the folder that TOKENIZER_DIR names.
    """
    import sentencepiece

    read = sentencepiece.SentencePieceProcessor(model_file=model or os.path.join(os.environ["TOKENIZER_DIR"], MODEL))
    return {read.id_to_piece(i): read.get_score(i) for i in range(read.get_piece_size())
            if not (read.is_control(i) or read.is_byte(i) or read.is_unknown(i))}


class Counter(dict):
    """Tokens per word of a unigram vocabulary; counts words it has not met when they are asked for."""

    def __init__(self, pieces: dict[str, float]):
        super().__init__()
        if any(SPACE in p.lstrip(SPACE) for p in pieces):
            raise ValueError("a piece of the vocabulary reaches over the start of a word")
        self.unknown = min(pieces.values()) - UNKNOWN_PENALTY
        self.automaton = ahocorasick.Automaton()
        for piece, score in pieces.items():
            self.automaton.add_word(piece, (len(piece), score))
        self.automaton.make_automaton()

    def __missing__(self, word: str) -> int:
        if len(self) >= REMEMBERED:
            self.clear()
        found = self.count(word)
        if len(word) < 100:
            self[word] = found
        return found

    def count(self, word: str) -> int:
        """Pieces of the best segmentation. A character without a piece counts as its UTF-8 bytes."""
        scores, counts = [0.0], [0]
        matches = self.automaton.iter(word)
        end, piece = next(matches, (len(word), None))
        for at, char in enumerate(word):
            best, count, single = float("-inf"), 0, False
            while end == at:  # longest first, so on ties the earliest start stays
                size, score = piece
                single |= size == 1
                if scores[-size] + score > best:
                    best, count = scores[-size] + score, counts[-size] + 1
                end, piece = next(matches, (len(word), None))
            if not single and scores[-1] + self.unknown > best:
                best, count = scores[-1] + self.unknown, counts[-1] + len(char.encode("utf-8", "surrogatepass"))
            scores.append(best)
            counts.append(count)
        return counts[-1]

    def text(self, text: str | None) -> int:
        """Tokens of a whole text, which starts with a space mark as in the tokenizer."""
        return sum(map(self.__getitem__, WORD.findall(SPACE + text.replace(" ", SPACE)))) if text else 0


def count_tokens(docs: DataFrame, pieces: dict[str, float]) -> DataFrame:
    """doc_id and n_tokens of every row of `docs` (doc_id, text); NULL and empty texts have none.

    Repeated rows give repeated rows; further columns are not read. The vocabulary is broadcast.
    """
    shared = docs.sparkSession.sparkContext.broadcast(pieces)

    def count(batches):
        counter = Counter(shared.value)
        for batch in batches:
            found = pa.array([counter.text(t.as_py()) for t in batch.column(1)], pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column(0), found], ["doc_id", "n_tokens"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(count, "doc_id long, n_tokens long")


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of tokens in every document."""
    return count_tokens(load(spark, data_dir, "documents"), vocabulary())
