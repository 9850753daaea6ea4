"""The search for benchmark items against a plain scan of every document, item and place."""

from collections import Counter

import numpy as np

from pulseboard.llm import decontamination
from pulseboard.llm.decontamination import PASSAGE, STEP


def longest_common(a, b):
    row = [0] * (len(b) + 1)
    for x in a:
        last = row
        row = [0]
        for j, y in enumerate(b):
            row.append(last[j] + 1 if x == y else max(last[j + 1], row[j]))
    return row[-1]


def is_leak(item, words, overlap=0.7, answer=5, copy=0.85):
    for start in range(0, max(1, len(words)), STEP):
        around = words[max(0, start - len(item)) : start + PASSAGE + len(item)]
        answered = 2 * (Counter(item[-answer:]) & Counter(around)).total() >= min(answer, len(item))
        question = item[:-answer]
        if not answered and (not question or longest_common(question, around) < copy * len(question)):
            continue
        if longest_common(item, around) >= overlap * len(item):
            return True
    return False


def test_leaks_equal_a_scan_of_all_pairs(spark):
    # Made-up prose: frequent words with some rare ones. Items have 20 words or more, since frequent
    # words alone can follow a shorter one by chance, which the cosine rightly rejects.
    rng = np.random.default_rng(11)
    words = [f"{a}{b}{c}" for a in "kmnprst" for b in "aeiou" for c in "lmnrstv"]
    chance = 1 / np.arange(1, len(words) + 1)

    def prose(n):
        return rng.choice(words, n, p=chance / chance.sum()).tolist()

    items = [prose(n) for n in (25, 20, 30, 45, 60, 20)]
    texts = [prose(n) for n in (0, 3, 40, 90, 150, 150)]
    for item in items:
        for keep in (1.0, 0.9, 0.8, 0.7, 0.6, 0.5):
            changed = [w if rng.random() < keep else prose(1)[0] for w in item]
            texts.append(prose(rng.integers(0, 70)) + changed + prose(rng.integers(0, 70)))
        texts.append(prose(20) + sorted(item) + prose(20))
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    bench = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(items)], "item_id long, text string")
    got = decontamination.benchmark_leaks(spark, docs, bench).collect()
    want = {(i, j) for i, text in enumerate(texts) for j, item in enumerate(items) if is_leak(item, text)}
    assert {(r["doc_id"], r["item_id"]) for r in got} == want
    assert 10 < len(want) < len(texts)


def test_shared_words_around_a_passage():
    rng = np.random.default_rng(12)
    stops = np.array([0, 0, 5, 90, 300, 301])
    words = rng.integers(-1, 12, 301).astype(np.int32)
    some = decontamination.Passages(list(range(5)), words, stops)
    item = rng.integers(0, 12, 25)
    passages = np.arange(int(some.steps.sum()))
    got = some.shared_around(passages, np.bincount(item, minlength=13), 25, cells=200)
    plain = [(Counter(item.tolist()) & Counter(some.around(p, 25)[2])).total() for p in passages]
    assert got.tolist() == plain
