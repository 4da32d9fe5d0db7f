"""The questions here are made up for the tests."""
import random

from tests.llm.helpers import documents
from tripflow.llm import jobs
from tripflow.llm.decontamination import find_leaks

QUESTION = ("A shop sold 12 boxes to Anna on Monday, and later Anna returned 5 boxes of 3 kg each. "
            "How many boxes did she keep in the end?")
OTHER = ("A shop sold 40 boxes to Peter on Friday, and later Peter returned 7 boxes of 9 lb each. "
         "How many boxes did she keep in the end?")
MIXED = OTHER.replace("later Peter", "later Robert")
LONG = " ".join(f"word{i}x" for i in range(40))


def benchmark(spark, texts):
    return spark.createDataFrame(list(enumerate(texts)), "item_id BIGINT, text STRING")


def filler(seed, n=60):
    draw = random.Random(seed)
    return " ".join("".join(draw.choices("aeioustrn", k=draw.randint(2, 8))) for _ in range(n))


def leaks(spark, texts, items):
    rows = find_leaks(documents(spark, texts), benchmark(spark, items)).collect()
    found = {(r.doc_id, r.item_id): r.altered for r in rows}
    assert len(found) == len(rows)
    return found


def test_exact_and_reparameterised_items(spark):
    texts = [f"{filler(1)} {QUESTION} {filler(2)}", f"{filler(3)}\n{OTHER}", MIXED, filler(4),
             QUESTION.upper().replace("KG", "kg"), None, "", QUESTION + " " + OTHER]
    found = leaks(spark, texts, [QUESTION, None, "too short"])
    assert found[0, 0] is False and found[1, 0] is True and found[7, 0] is True
    assert {doc for doc, _ in found} == {0, 1, 4, 7}   # 2 turns one name into two


def test_names_that_begin_sentences_and_spelled_out_numbers(spark):
    names = ("Anna walked to the market before noon. Anna bought some bread and a little cheese there. "
             "Anna then went home to eat with her friends.")
    pens = ("In the drawer of the old desk lie three pens and in the bag next to it are four books "
            "that nobody has read")
    found = leaks(spark, [names.replace("Anna", "Boris"), pens.replace("three", "five").replace("four", "six")],
                  [names, pens])
    assert found == {(0, 0): True, (1, 1): True}


def test_most_questions_with_other_values_are_found(spark):
    draw = random.Random(12)
    people, things = "Anna Boris Clara Dimitri Elena Farid".split(), "apples coins marbles stamps".split()
    items, changed = [], []
    for _ in range(120):
        plain = [filler(draw.random(), draw.randint(3, 9)) for _ in range(5)]
        # Names and numbers, some at the start of a sentence and some spelled out.
        form = draw.choice(["{n} {0} {a} {t}. {n} {1} {b} {2}. {3} {m} {4} {c}?",
                            "{0} {n} {a} {t} {1}, {2} {b} kg {3}. {m} {4} {n}?",
                            "{m} {0} {1} {c} {2} {a}. {n} {3} {4} {b} {t}?"])
        for texts in (items, changed):
            n, m = draw.sample(people, 2)
            a, b = draw.sample(range(2, 90), 2)
            texts.append(form.format(*plain, n=n, m=m, a=a, b=b, t=things[len(plain[0]) % 4],
                                     c=draw.choice(["two", "three", "seven"])))
    texts = [f"{filler(i)}. {text} {filler(-i)}" for i, text in enumerate(changed)]
    found = leaks(spark, texts + [filler(1000 + i, 300) for i in range(100)], items)
    assert sum((i, i) in found for i in range(120)) >= 108
    assert all(doc == item for doc, item in found)


def test_capitals_make_no_difference(spark):
    item = "Él vio cómo la niña y su señor Ñáñez iban a la calle Άλφας ayer por la mañana"
    found = leaks(spark, [item.upper(), item.lower(), item.title()], [item])
    assert found == {(0, 0): False, (1, 0): False, (2, 0): False}


def test_a_conflict_only_costs_the_windows_that_hold_it(spark):
    ending = (" Then a neighbour with 20 baskets came along the road and asked the old man "
              "whether he could fill 8 of them before the evening bell rang")
    item = "On the table lay 5 apples and 5 pears from the garden." + ending
    other = item.replace("5 apples", "7 apples").replace("5 pears", "3 pears")
    texts = [item.replace("5 pears", "6 pears"), other,
             other.replace("20 baskets", "30 baskets").replace("fill 8", "fill 9")]
    assert leaks(spark, texts, [item]) == {(0, 0): True, (1, 0): True, (2, 0): True}


def test_half_of_the_windows_decide(spark):
    words = LONG.split()
    # Two quotes of twelve words hold ten of an item's windows: half of 20, but not of 21.
    texts = [" ".join([*words[:12], "and", *words[12:24]]), " ".join(reversed(words))]
    assert set(leaks(spark, texts, [" ".join(words[:27]), " ".join(words[:28])])) == {(0, 0)}


def test_long_quotes_count_whatever_their_share(spark):
    words = LONG.split()
    texts = [" ".join(words[:n]) for n in (40, 24, 23, 22)]
    texts += [f"{filler(5)} {' '.join(words[20:n])} {filler(6)}" for n in (33, 32)]
    assert set(leaks(spark, texts, [LONG])) == {(i, 0) for i in range(5)}


def test_one_changed_word_does_not_hide_a_short_item(spark):
    for size in (15, 22, 23):
        words = LONG.split()[:size]
        texts = [" ".join([*words[:i], "changed", *words[i + 1:]]) for i in range(size)]
        texts.append(" ".join(["changed" if i % 4 == 3 else w for i, w in enumerate(words)]))
        assert set(leaks(spark, texts, [" ".join(words)])) == {(i, 0) for i in range(size)}


def test_tables_of_numbers_are_no_question(spark):
    items = ["row 1 2 has 3 and row 4 5 has 6 and row 7 8 has 9 and"]
    assert leaks(spark, ["1 2 3 4 5 6 7 8 9 " * 500], items) == {}


def test_repeated_rows_and_empty_tables(spark):
    docs, items = documents(spark, [QUESTION]), benchmark(spark, [QUESTION])
    assert find_leaks(docs.union(docs), items.union(items)).count() == 1
    assert find_leaks(documents(spark, []), items).count() == 0
    assert find_leaks(docs, benchmark(spark, [])).count() == 0


def test_job_finds_whole_passages(spark, small_dir):
    texts = {r.doc_id: r.text or "" for r in
             spark.read.parquet(f"{small_dir}/documents.parquet").collect()}
    items = {r.item_id: r.text for r in
             spark.read.parquet(f"{small_dir}/benchmark.parquet").collect()}
    wanted = {(d, i) for d, text in texts.items() for i, item in items.items() if item in text}
    found = {(r.doc_id, r.item_id) for r in jobs.benchmark_leaks(spark, small_dir).collect()}
    assert wanted <= found and len(wanted) > 0
