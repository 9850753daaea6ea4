"""Runs found on the grammar equal those of a search through all periods."""

import hashlib
import random

from pulseboard.llm.periodic_runs import periodic_runs, run_digests, runs_of


def plain_runs(words):
    found = {}
    for period in range(1, len(words) // 4 + 1):
        i = 0
        while i + period < len(words):
            start = i
            while i + period < len(words) and words[i] == words[i + period]:
                i += 1
            if i - start + period >= max(6, 4 * period):
                found.setdefault((start, i + period), period)
            i += 1
    return sorted(((s, e, p) for (s, e), p in found.items()), key=lambda r: (r[0], r[2]))


def test_runs_equal_a_search_through_all_periods():
    rng = random.Random(5)
    for _ in range(400):
        texts = []
        for _ in range(rng.randint(1, 6)):
            kinds, words = rng.choice([1, 2, 3, 5, 20]), []
            for _ in range(rng.randint(0, 6)):
                unit = [b"%d" % rng.randrange(kinds) for _ in range(rng.randint(1, 9))]
                words += (unit * rng.randint(1, 9))[: rng.randint(1, 60)]
            texts.append(words)
        found = runs_of(texts)
        assert [found.get(i, []) for i in range(len(texts))] == [plain_runs(words) for words in texts]


def test_texts_with_odd_rows(spark):
    texts = [None, "", " \n", "a a a a a", "x " * 5000, "a b\tc\n" * 4 + "d", "no break " * 6, "é " * 6 + "y y y y y y"]
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)] + [(None, "z " * 6, 0)], "doc_id long, text string, runs int")
    got = {r["doc_id"]: r for r in periodic_runs(docs).collect()}
    kept = {0: "", 1: "", 2: "", 3: "a a a a a", 4: "x", 5: "a b c d", 6: "no break", 7: "é y", None: "z"}
    assert {i: r["collapsed"] for i, r in got.items()} == kept
    assert got[4]["runs"] == [(0, 5000, 1)] and got[5]["runs"] == [(0, 12, 3)]
    assert periodic_runs(docs.limit(0)).count() == 0


def test_digests_name_the_most_repeated_run(spark):
    docs = spark.createDataFrame([(1, "a b " * 4 + "c c c c c c d d d d d d"), (2, "a")], "doc_id long, text string")
    one, two = run_digests(periodic_runs(docs)).orderBy("doc_id").collect()
    assert one[1:6] == (3, 8, 6, 1, 6000)
    assert one["runs_sha256"] == hashlib.sha256(b"0,8,2\n8,6,1\n14,6,1\n").hexdigest()
    assert two[1:6] == (0, None, None, None, None) and two["runs_sha256"] == hashlib.sha256(b"").hexdigest()
