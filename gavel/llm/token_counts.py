"""Counts the tokens that a unigram tokenizer makes of each text.

The words of a batch go into a trie. A node's forward score is the best sum of
log-probabilities of pieces that spell the path to it, so words with a common
beginning share the work; the number of pieces at a word's last node is its
count, which later words look up.

The vocabulary file ranks its pieces but holds no probabilities; by Zipf's law
a piece of rank r gets 1 / (r + 10). Letters without a piece cost one token a
byte. Null and empty texts have no words and no tokens.
"""

from __future__ import annotations

import math
import os

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gavel.llm.tables import read_table

SPACE = "▁"
#: The trie starts anew beyond so many nodes.
MOST_NODES = 1_500_000


class TokenTrie:
    def __init__(self, weights: dict[str, float]):
        self.weights = weights
        self.longest = max(map(len, weights), default=1)
        self.unknown = min(weights.values(), default=-1.0) - 10
        self.clear()

    def clear(self) -> None:
        self.moves: dict[tuple[int, str], int] = {}
        self.scores, self.counts = [0.0], [0]
        self.known: dict[str, int] = {}

    def insert(self, word: str) -> int:
        """The number of pieces in the best way to spell the word."""
        text, path = SPACE + word, [0]
        for end, letter in enumerate(text, 1):
            node = self.moves.get((path[-1], letter))
            if node is None:
                node = self.moves[path[-1], letter] = len(self.scores)
                size = len(letter.encode())
                best, count = self.scores[path[-1]] + size * self.unknown, self.counts[path[-1]] + size
                for start in range(max(0, end - self.longest), end):
                    weight = self.weights.get(text[start:end])
                    if weight is not None and self.scores[path[start]] + weight > best:
                        best, count = self.scores[path[start]] + weight, self.counts[path[start]] + 1
                self.scores.append(best)
                self.counts.append(count)
            path.append(node)
        self.known[word] = self.counts[path[-1]]
        return self.known[word]

    def count(self, words: list[str]) -> int:
        for word in set(words).difference(self.known):
            self.insert(word)
        total = sum(map(self.known.__getitem__, words))
        if len(self.scores) > MOST_NODES:
            self.clear()
        return total


def zipf_weights(model_file: str) -> dict[str, float]:
    """Log-probabilities of the pieces of a sentencepiece vocabulary, by rank."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    plain = (i for i in range(model.get_piece_size()) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i)))
    ranked = sorted(plain, key=lambda i: (-model.get_score(i), i))
    return {model.id_to_piece(i): -math.log(rank + 10) for rank, i in enumerate(ranked, 1)}


def token_counts(text: str | Column, model_file: str | None = None) -> Column:
    """A struct (n_words, n_tokens); ``model_file`` as on the executors, by default in the folder TOKENIZER_DIR."""
    tries: list[TokenTrie] = []

    @F.arrow_udf("struct<n_words: bigint, n_tokens: bigint>")
    def count(texts: pa.Array) -> pa.Array:
        if not tries:
            tries.append(TokenTrie(zipf_weights(model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))))
        words = [(t.as_py() or "").split() for t in texts]
        counts = [pa.array(map(f, words), pa.int64(), size=len(words)) for f in (len, tries[0].count)]
        return pa.StructArray.from_arrays(counts, ["n_words", "n_tokens"])

    return count(text)


def document_tokens(spark: SparkSession, location: str) -> DataFrame:
    """Words and tokens of every document."""
    return read_table(spark, location, "documents").select("doc_id", token_counts("text").alias("c")).select("doc_id", "c.*")
