import math
import random
import re
from collections import Counter

import pytest

from tests.llm.helpers import documents
from tripflow.llm import jobs, language_model
from tripflow.llm.language_model import discounts

END = None


def split(text):
    lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    return re.findall(r"[^\x20\x09-\x0D]+", lowered) + [END]


class Plain:
    """The same model by its textbook formulas, over dictionaries."""

    def __init__(self, texts):
        self.words, self.pairs = Counter(), Counter()
        for text in texts:
            found = split(text)
            self.words.update(found)
            self.pairs.update(zip([END, *found], found))
        self.ends = Counter(w for _, w in self.pairs)
        times, endings = Counter(self.pairs.values()), Counter(self.ends.values())
        self.pair_off = discounts([times[i] for i in (1, 2, 3, 4)])
        self.word_off = discounts([endings[i] for i in (1, 2, 3, 4)])
        self.total = sum(self.words.values())

    def single(self, word):
        spare = sum(self.word_off[min(n, 3)] for n in self.ends.values()) / len(self.pairs)
        own = self.ends[word] - self.word_off[min(self.ends[word], 3)]
        return own / len(self.pairs) + spare / (len(self.words) + 1)

    def chance(self, before, word):
        if before not in self.words:
            return self.single(word)
        follow = [n for (u, _), n in self.pairs.items() if u == before]
        left = sum(self.pair_off[min(n, 3)] for n in follow) / sum(follow)
        own = self.pairs[before, word]
        return (own - self.pair_off[min(own, 3)]) / sum(follow) + left * self.single(word)

    def score(self, text):
        found = split(text)
        return sum(math.log10(self.chance(u, w)) for u, w in zip([END, *found], found))

    def base(self, text):
        return sum(math.log10((self.words[w] + 1) / (self.total + len(self.words) + 1))
                   for w in split(text))


@pytest.fixture(scope="module")
def texts():
    draw = random.Random(9)
    words = [f"w{int(draw.paretovariate(0.7)) % 300}" for _ in range(4000)]
    made = [" ".join(words[i:i + 40]) for i in range(0, 4000, 40)]
    return made + [None, "", "w1", "w1", "W1 \t unseen\n w2 ", "w7 " * 30_000]


def rows_of(frame):
    return {r.doc_id: r for r in frame.collect()}


def test_equals_the_textbook_formulas(spark, texts):
    docs = documents(spark, texts)
    plain = Plain(texts[:103])
    model = language_model.train(docs.where("doc_id < 103"))
    assert model.total == plain.total
    rows = rows_of(language_model.score_documents(docs, model))
    assert len(rows) == len(texts)
    for i, text in enumerate(texts):
        assert rows[i].n_tokens == len(split(text))
        assert rows[i].n_known == sum(w in plain.words for w in split(text))
        assert rows[i].base_score == pytest.approx(plain.base(text))
        assert rows[i].score == pytest.approx(plain.score(text))
        assert rows[i].perplexity == pytest.approx(10 ** (-plain.score(text) / len(split(text))))
    for before in ("w1", END, "never seen"):
        assert sum(plain.chance(before, w) for w in [*plain.words, "x"]) == pytest.approx(1)


def test_no_training_texts_and_no_documents(spark, texts):
    empty = language_model.train(documents(spark, []))
    rows = rows_of(language_model.score_documents(documents(spark, ["a b", None]), empty))
    assert [(rows[i].n_tokens, rows[i].n_known, rows[i].score) for i in (0, 1)] == [(3, 0, 0), (1, 0, 0)]
    assert language_model.score_documents(documents(spark, []), empty).collect() == []


def test_folder_must_be_mounted(spark):
    with pytest.raises(ValueError, match="mounted"):
        language_model.train(documents(spark, ["a"]), folder="hdfs://somewhere/model")


def test_held_out_texts_are_likelier_than_by_unigrams(spark, small_dir):
    rows = jobs.text_probabilities(spark, small_dir).collect()
    held_out = [r for r in rows if r.held_out]
    assert 0 < len(held_out) < len(rows)
    assert sum(r.score for r in held_out) > sum(r.base_score for r in held_out)
    assert {r.train_tokens for r in rows} == {sum(r.n_tokens for r in rows if not r.held_out)}
