"""Token counts of documents under a unigram vocabulary: one forward pass over a trie of distinct words.

A unigram tokenizer splits a word into the pieces with the greatest total log-probability. The best score of a
prefix doesn't depend on what follows, so words that share a prefix share its scores. The distinct words of some
hundred documents form a trie; walking it depth first, each node gets the best score of its prefix and the number of
pieces behind it, once, however many words pass through it. The counts at terminal nodes are stored and added up
for the documents. Words in sorted order visit the nodes of their trie depth first, so the trie itself takes no
memory beyond the path to the current node.

Pieces come from a SentencePiece model file, whose order is by falling frequency; a piece's log-probability is that
of its rank by Zipf's law. A character that no piece covers takes its UTF-8 bytes as pieces, each at
``BYTE_RANK_FACTOR`` times the last rank. Among equal scores the fewer pieces win, then the longer last piece.

Defined results: a null or empty text has no words and no tokens. Repeated rows each keep a row. Other columns are
ignored. An empty table gives an empty result.
"""

from __future__ import annotations

import math
import os

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.tables import read_table

VOCABULARY = "piece_bpe_32k.model"
# Stands for the space before a word, as in SentencePiece's pieces.
SPACE = "▁"
BYTE_RANK_FACTOR = 10
# Counts that a worker process keeps between batches.
KNOWN_WORDS = 600_000
# Texts whose words share a trie.
TEXTS = 1_000


def read_scores(path: str) -> dict[str, float]:
    """The log-probability of each piece of a SentencePiece model file; control and byte pieces are left out."""
    import sentencepiece
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    names = [model.id_to_piece(i) for i in range(model.get_piece_size())
             if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))]
    total = math.log(sum(1 / rank for rank in range(1, len(names) + 1)))
    return {name: -math.log(rank) - total for rank, name in enumerate(names, 1)}


class TrieCounter:
    def __init__(self, scores: dict[str, float]):
        # The endings of all pieces: their scores, or None for those that are no pieces themselves.
        self.endings = dict.fromkeys((piece[i:] for piece in scores for i in range(1, len(piece)))) | scores
        self.byte_score = min(scores.values(), default=0.0) - math.log(BYTE_RANK_FACTOR)
        self.known: dict[str, int] = {}

    def learn(self, words: list[str]) -> None:
        """Store the piece counts of distinct words."""
        ending, byte_score, known = self.endings.get, self.byte_score, self.known
        # best[i] and count[i] belong to the first i characters of the current path.
        path, best, count = "", [0.0], [0]
        for word in sorted(words):
            text = SPACE + word
            shared = 0
            for a, b in zip(path, text):
                if a != b:
                    break
                shared += 1
            del best[shared + 1:], count[shared + 1:]
            for end in range(shared + 1, len(text) + 1):
                last = text[end - 1]
                n_bytes = 1 if last < "\x80" else len(last.encode("utf-8", "surrogatepass"))
                top, pieces = best[end - 1] + n_bytes * byte_score, count[end - 1] + n_bytes
                for start in range(end - 1, -1, -1):
                    score = ending(text[start:end], 1)
                    if score == 1:  # no piece ends like this, nor with more before it
                        break
                    if score is not None:
                        score += best[start]
                        if score > top or score == top and count[start] + 1 < pieces:
                            top, pieces = score, count[start] + 1
                best.append(top)
                count.append(pieces)
            path = text
            known[word] = count[-1]

    def count(self, texts: list[list[str]]) -> list[int]:
        """The number of tokens of each text, given as its words."""
        new = {w for words in texts for w in words if w not in self.known}
        if len(self.known) + len(new) > KNOWN_WORDS:
            self.known.clear()
            new = {w for words in texts for w in words}
        self.learn(new)
        return [sum(map(self.known.__getitem__, words)) for words in texts]


_COUNTERS: dict[str, TrieCounter] = {}


def count_tokens(docs: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """doc_id, n_words and n_tokens of every document's whole text.

    ``vocabulary`` is a SentencePiece model file; it defaults to the one in the folder that the variable
    ``TOKENIZER_DIR`` names.
    """
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)

    @F.pandas_udf("n_words long, n_tokens long")
    def counts(texts: pd.Series) -> pd.DataFrame:
        if path not in _COUNTERS:
            _COUNTERS[path] = TrieCounter(read_scores(path))
        n_words, n_tokens = [], []
        for i in range(0, len(texts), TEXTS):
            words = [(t or "").split() for t in texts[i:i + TEXTS]]
            n_words += map(len, words)
            n_tokens += _COUNTERS[path].count(words)
        return pd.DataFrame({"n_words": n_words, "n_tokens": n_tokens}, dtype="int64")

    return docs.select("doc_id", counts.asNondeterministic()("text").alias("counts")).select("doc_id", "counts.*")


def document_token_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Token counts of every document of a tables folder."""
    return count_tokens(read_table(spark, tables, "documents"))
