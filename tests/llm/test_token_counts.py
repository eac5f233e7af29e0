import math
import os

from hypothesis import given, settings
from hypothesis import strategies as st

from tidemark.llm import token_counts as t

PIECES = {"▁": -3.0, "a": -2.5, "b": -2.6, "ab": -3.1, "▁a": -2.9, "aba": -4.0, "bb": -5.5, "▁ab": -4.4}


def slow_count(word, counter):
    """The piece count of the best split, by trying all splits."""
    def best(rest):
        if not rest:
            return 0.0, 0
        n = len(rest[0].encode())
        options = [(n * counter.byte_score, n, 1)] + [(s, 1, len(p)) for p, s in PIECES.items() if rest.startswith(p)]
        return max(((score + best(rest[k:])[0], -(n + -best(rest[k:])[1])) for score, n, k in options))
    return best(t.SPACE + word)


@settings(deadline=None)
@given(st.lists(st.text("abé", min_size=1, max_size=7), max_size=12))
def test_counts_equal_those_of_the_best_split(words):
    counter = t.TrieCounter(PIECES)
    counter.learn(list(dict.fromkeys(words)))
    for word in words:
        assert counter.known[word] == -slow_count(word, counter)[1]


def test_scores_are_probabilities(odd_docs, no_docs):
    scores = t.read_scores(os.path.join(os.environ["TOKENIZER_DIR"], t.VOCABULARY))
    assert math.isclose(sum(map(math.exp, scores.values())), 1, rel_tol=1e-6)
    rows = {r.doc_id: r for r in t.count_tokens(odd_docs).collect()}
    assert len(rows) == 10 and rows[0].n_tokens == rows[1].n_tokens == rows[2].n_tokens == 0
    assert rows[5].n_tokens >= rows[5].n_words == 18 and rows[7].n_words == 18 * 3000
    assert t.count_tokens(no_docs).count() == 0
