"""The marked words and labels here are made up for the tests."""
import random

import pytest

from tests.llm.helpers import documents
from tripflow.llm import jobs, language_id, quality, toxicity
from tripflow.llm.scoring import score_documents

SYLLABLES = {"aa": "ra no ti le sou ma".split(), "bb": "krz ösch unt berg ist ei".split()}


def text_of(draw, lang="aa", words=80):
    return " ".join("".join(draw.choices(SYLLABLES[lang], k=draw.randint(1, 3)))
                    for _ in range(words))


@pytest.fixture(scope="module")
def marked(spark):
    """Texts of which every third holds one word of a kind that only they use."""
    draw = random.Random(3)
    texts = []
    for i in range(600):
        words = text_of(draw).split()
        if i % 3 == 0:
            words.insert(draw.randrange(len(words)), "vexxo" + draw.choice(SYLLABLES["aa"]))
        texts.append(" ".join(words))
    return texts


def labels(spark, values, name):
    return spark.createDataFrame(list(enumerate(values)), f"doc_id BIGINT, {name} INT")


def test_one_toxic_word_decides(spark, marked):
    docs = documents(spark, marked)
    known = labels(spark, [int(i % 3 == 0) if i < 400 else None for i in range(600)], "toxic")
    scores = {r.doc_id: r.score for r in score_documents(docs, toxicity.train(docs, known)).collect()}
    assert len(scores) == 600
    right = sum((scores[i] >= toxicity.THRESHOLD) == (i % 3 == 0) for i in range(400, 600))
    assert right >= 190


@pytest.mark.parametrize("train", [toxicity.train, quality.train])
def test_labels_without_texts_do_not_count(spark, train):
    docs = documents(spark, [f"clean text number {i}" for i in range(20)])
    known = spark.createDataFrame([(i, int(i >= 20), int(i >= 20)) for i in range(22)],
                                  "doc_id BIGINT, toxic INT, quality INT")
    assert max(r.score for r in score_documents(docs, train(docs, known)).collect()) < 0.01
    nothing = documents(spark, [])
    assert score_documents(nothing, train(nothing, known)).collect() == []


def test_repetition_and_marks_are_poor_quality(spark):
    draw = random.Random(4)
    texts = []
    for i in range(400):
        text = text_of(draw)
        if i % 4 == 0:
            text = " ".join(w for w in text.split()[:20] for _ in range(6))
        elif i % 4 == 1:
            text = text.replace(" ", "%%% ")
        texts.append(text)
    docs = documents(spark, texts)
    known = labels(spark, [int(i % 4 > 1) if i < 250 else None for i in range(400)], "quality")
    scores = {r.doc_id: r.score for r in score_documents(docs, quality.train(docs, known)).collect()}
    right = sum((scores[i] >= 0.5) == (i % 4 > 1) for i in range(250, 400))
    assert right >= 145


@pytest.mark.parametrize("model, name", [(toxicity, "toxic"), (quality, "quality")])
def test_scores_for_odd_texts_and_labels(spark, model, name):
    docs = documents(spark, [None, "", "ab", "ab", "word " * 100_000, "\n"])
    for values, same in (([], 0.0), ([1, 1, None], 1.0), ([0, 0], 0.0)):
        trained = model.train(docs, labels(spark, values, name))
        scores = [r.score for r in score_documents(docs, trained).collect()]
        assert len(scores) == 6 and all(abs(s - same) < 1e-6 for s in scores)
    trained = model.train(docs, labels(spark, [0, 1, 0, 1, 1], name))
    scores = {r.doc_id: r.score for r in score_documents(docs, trained).collect()}
    assert all(0 <= s <= 1 for s in scores.values())
    assert scores[0] == scores[1] and scores[2] == scores[3]
    assert score_documents(documents(spark, []), trained).collect() == []


def test_languages_of_seen_and_unseen_words(spark):
    draw = random.Random(6)
    langs = [("aa", "bb")[i % 2] for i in range(200)]
    texts = [text_of(draw, lang) for lang in langs]
    docs = documents(spark, texts + [None, " 12 !\n", "", "ösch", "Krzuntkrzuntkrz", "世"])
    known = spark.createDataFrame([(i, x if i < 120 else None) for i, x in enumerate(langs)],
                                  "doc_id BIGINT, lang STRING")
    model = language_id.train(docs, known)
    rows = {r.doc_id: (r.language, r.score) for r in language_id.identify(docs, model).collect()}
    assert all(rows[i][0] == langs[i] for i in range(200))
    assert rows[200] == rows[201] == rows[202] == ("und", 0.0)
    assert rows[203][0] == rows[204][0] == "bb"   # the second was never seen as a word
    assert rows[205][0] in ("aa", "bb") and 0 <= rows[205][1] <= 1
    untrained = language_id.train(docs, known.where("lang = 'none'"))
    assert {r.language for r in language_id.identify(docs, untrained).collect()} == {"und"}
    assert language_id.identify(documents(spark, []), model).collect() == []


def test_jobs_score_every_document(spark, small_dir):
    ids = {r.doc_id for r in spark.read.parquet(f"{small_dir}/documents.parquet").collect()}
    for job in (jobs.toxicity_scores, jobs.quality_scores, jobs.languages):
        rows = job(spark, small_dir).collect()
        assert len(rows) == len(ids) and {r.doc_id for r in rows} == ids
        assert all(0 <= r.score <= 1 for r in rows)
        assert 0 < sum(r.held_out for r in rows) < len(rows)
