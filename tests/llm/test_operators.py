"""Each operator against a plain version of itself on small made-up tables with odd rows."""

import hashlib
import os
import re
import zlib

import numpy as np
import pandas as pd
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from pulseboard.llm import chat, decontamination, embeddings, licenses, packing, quality, sequence_files, sharding, simhash, token_counts

DOCS = "doc_id long, text string, lang string, source string, length int"
ODD = [None, "", " ", "a", "a  b\n\n c", "<|endoftext|> x  <|endoftext|>", "it's 'super ''s", "é漢字 ² 23² x", "🙂🙂 🙂", "ab" * 3000, "x " * 5000, "ΟΔΟΣ İI"]


@pytest.fixture(scope="module")
def docs(spark):
    """Odd texts, repeated ones, ties, and a column with a clashing name."""
    rng = np.random.default_rng(3)
    words = [f"{a}{b}" for a in "the of ran blue stone river light".split() for b in ("", "s", "ing", "est")]
    texts = ODD + [" ".join(rng.choice(words, rng.integers(3, 400))) for _ in range(60)]
    rows = [(i, t, ["en", None, "de"][i % 3], "src0", 1) for i, t in enumerate(texts + texts[10:20])]
    return spark.createDataFrame(rows, DOCS).repartition(5)


def texts_of(docs):
    return {r["doc_id"]: r["text"] or "" for r in docs.collect()}


def tokenizer(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def ids_of(docs, name):
    library = Tokenizer.from_file(tokenizer(name))
    return {k: library.encode(t, add_special_tokens=False).ids for k, t in texts_of(docs).items()}


def crc(ids):
    return zlib.crc32(np.array(ids, dtype="<u4").tobytes())


def components(ids, links):
    lowest = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(lowest[a], lowest[b])
            changed |= lowest[a] != low or lowest[b] != low
            lowest[a] = lowest[b] = low
    return lowest


def test_token_counts_equal_the_librarys(docs):
    own = ids_of(docs, "byte_bpe_50k.json")
    got = token_counts.token_counts(docs, tokenizer("byte_bpe_50k.json")).collect()
    assert {r["doc_id"]: r["n_tokens"] for r in got} == {k: len(v) for k, v in own.items()}


def test_packing_places_every_piece_once(spark, docs):
    own = ids_of(docs, "byte_bpe_50k.json")
    pieces = packing.token_pieces(docs, tokenizer("byte_bpe_50k.json"), 0, 2048)
    got = packing.best_fit_packing(spark, pieces, 2048, block=20).toPandas()
    for r in got.itertuples():
        assert crc((own[r.doc_id] + [0])[r.start : r.start + r.length]) == r.ids_crc32
    assert got["length"].sum() == sum(len(v) + 1 for v in own.values())
    got = got.sort_values(["sequence_id", "offset"])
    by = got.groupby("sequence_id")["length"]
    assert (got["offset"] == by.cumsum() - got["length"]).all() and by.sum().max() <= 2048
    assert packing.best_fit_packing(spark, pieces.limit(0)).count() == 0


def test_crossover_keeps_every_document_once():
    packings = packing.Packings(np.random.default_rng(1).integers(1, 700, 300), 1000, seed=1)
    child = packings.cross(packings.first(0.5), packings.first(0.5))
    assert sorted(x for s in child for x in s) == list(range(300)) and max(map(packings.fill, child)) <= 1000


def test_sequence_files_read_back(spark, docs, scratch):
    own = ids_of(docs, "word_bpe_49k.json")
    files = sequence_files.write_sequences(spark, docs, tokenizer("word_bpe_49k.json"), 2, f"{scratch}/ids", length=64)
    got = {r["doc_id"]: (r["start"], r["n_tokens"], r["ids_crc32"]) for r in sequence_files.read_documents(files).collect()}
    start, want = 0, {}
    for key in sorted(own):
        want[key] = start, len(own[key]) + 1, crc([*own[key], 2])
        start += len(own[key]) + 1
    assert got == want
    reader = sequence_files.open_sequences(files.first()["file"])
    assert len(reader.get_batch(0)["ids"][0]) == 64


@pytest.mark.parametrize("law", ["rows", "bytes"])
def test_shards_have_no_gaps(spark, docs, law):
    got = sharding.shard_places(sharding.hilbert_shards(spark, docs, 5, law), law).toPandas()
    assert len(got) == docs.count()
    by = got.groupby("shard")
    assert (by["slot"].nunique() == by.size()).all() and (by["slot"].max() + 1 == by.size()).all()
    if law == "rows":
        assert by.size().max() - by.size().min() <= 1


@pytest.mark.parametrize("piece_bytes", [2000, 64_000_000])
def test_shards_hold_the_whole_documents(spark, docs, piece_bytes):
    own = [tuple(r) for r in docs.collect()]
    rows = spark.createDataFrame(own + own[:9] + [(None, *r[1:]) for r in own[:3]], DOCS).repartition(3)
    got = sharding.hilbert_shards(spark, rows, 5, piece_bytes=piece_bytes)
    assert sorted(map(repr, got.select("document.*").collect())) == sorted(map(repr, rows.collect()))
    slots = got.groupBy("shard").agg(F.sort_array(F.collect_list("slot")).alias("slots")).collect()
    assert len(slots) == 5 and all(r["slots"] == list(range(len(r["slots"]))) for r in slots)
    assert max(len(r["slots"]) for r in slots) - min(len(r["slots"]) for r in slots) <= 1
    assert all(os.path.basename(os.path.dirname(file)).startswith("shard=") for file in got.inputFiles())


def test_shards_tell_long_texts_apart(spark):
    rows = [(i, "x" * (i % 7), f"https://example.org/{i % 8}") for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").repartition(5)
    got = sharding.hilbert_shards(spark, docs, 8, dimensions=("source",)).select("shard", "document.source")
    assert got.groupBy("shard").agg(F.countDistinct("source").alias("n")).where("n > 1").count() == 0
    assert sharding.hilbert_shards(spark, docs.limit(0), 8, dimensions=("source", "size")).count() == 0


def test_neighbours_on_the_curve_are_neighbours_in_space(spark):
    cells = spark.range(512).select(*(F.floor(F.col("id") / 8**i % 8).alias(c) for i, c in enumerate("xyz")))
    rows = sharding.with_hilbert_index(cells, [F.col(c) for c in "xyz"], 3).orderBy("curve").collect()
    assert [r["curve"] for r in rows] == list(range(512))
    assert all(sum(abs(a[c] - b[c]) for c in "xyz") == 1 for a, b in zip(rows, rows[1:], strict=False))


def test_latent_basis_covers_every_document(spark):
    rng = np.random.default_rng(6)
    texts = [rng.choice(12, 9, replace=False).astype(np.int32) for _ in range(200)]  # one passage each
    counts = np.bincount(np.concatenate(texts), minlength=12)
    space = decontamination.Space([[0, 1, 2, 3], [4, 5, 6, 7]], counts, len(texts), terms=4)
    rows = spark.createDataFrame([(i, t.tolist()) for i, t in enumerate(texts)], "doc_id long, words array<int>").repartition(7)
    got = decontamination.latent_basis(rows, space, 3, extra=2)

    found = np.zeros((len(texts), 8))
    for row, text in zip(found, texts, strict=True):
        own = space.number[text][space.number[text] >= 0]
        if len(own) >= 3:
            row[own] = space.weights[own]
    found /= np.maximum(np.linalg.norm(found, axis=1, keepdims=True), 1e-12)
    start = np.vstack([space.items, np.random.default_rng(5).normal(size=(2, 8))]).T
    want = np.linalg.svd(found.T @ found @ start, full_matrices=False)[0]
    assert np.allclose(got @ got.T, want @ want.T, atol=1e-3)


def test_simhash_groups_match_all_pairs(spark, docs):
    def plain(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", "".join(c.lower() if c.isascii() else c for c in text))
        runs = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(r.encode(), 42) for r in runs]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    prints = {k: plain(t) for k, t in texts_of(docs).items()}
    lowest = components(prints, [(a, b) for a in prints for b in prints if a < b and (prints[a] ^ prints[b]).bit_count() <= 2])
    got = {r["doc_id"]: (r["fingerprint"], r["component_id"]) for r in simhash.simhash_groups(spark, docs).collect()}
    assert got == {k: (f"{v:016x}", lowest[k]) for k, v in prints.items()}


def test_trie_join_loses_no_link_in_a_crowd(spark):
    rng = np.random.default_rng(2)
    crowd = {int(1 << 63 | 5) ^ (1 << int(a)) ^ (1 << int(b)) for a, b in rng.integers(0, 64, (400, 2))}
    prints = np.array(sorted(crowd | {int(x) for x in rng.integers(0, 2**63, 200)}), dtype=np.uint64)
    rows = spark.createDataFrame([(i, int(p)) for i, p in enumerate(prints.view(np.int64))], "id long, print long")
    links = [(r["a"], r["b"]) for r in simhash.close_prints(spark, rows, 2, crowd=50, rows=100).collect()]
    a, b = np.nonzero(np.bitwise_count(prints[:, None] ^ prints[None, :]) <= 2)
    assert components(range(len(prints)), links) == components(range(len(prints)), list(zip(a.tolist(), b.tolist(), strict=True)))
    assert len(links) < 10 * len(prints)


def test_vector_links_match_all_pairs(spark):
    rng = np.random.default_rng(4)
    base = rng.normal(size=(300, 16))
    near = base[:200] + rng.normal(size=(200, 16)) * 0.25
    x = np.vstack([base, near, np.repeat(base[:1], 50, axis=0)]).astype(np.float32)
    odd = [(9000, None), (9001, [0.0] * 16), (9002, [float("nan")] * 16), (9003, [1.0, None]), (9004, [1.0])]
    rows = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)] + odd, "vec_id long, embedding array<float>")
    unit = x.astype(float) / np.linalg.norm(x.astype(float), axis=1, keepdims=True)
    close = unit @ unit.T >= 0.95
    np.fill_diagonal(close, False)
    lowest = components(range(len(x)), list(zip(*(n.tolist() for n in np.nonzero(close)), strict=True)))
    got = {r["vec_id"]: r for r in embeddings.duplicate_vectors(spark, rows).collect()}
    assert [got[i]["n_links"] for i in range(len(x))] == close.sum(axis=1).tolist()
    assert [got[i]["component_id"] for i in range(len(x))] == [lowest[i] for i in range(len(x))]
    assert all(got[i]["n_links"] == 0 and got[i]["kept"] for i, _ in odd)


def test_vector_links_of_unevenly_spread_vectors(spark):
    rng = np.random.default_rng(8)
    scale = np.r_[np.ones(3), np.full(253, 0.01)]
    base = rng.normal(size=(1500, 256)) * scale
    x = np.vstack([base, base + rng.normal(size=base.shape) * scale * 0.15])
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    rows = spark.createDataFrame([(i, v.tolist(), 1) for i, v in enumerate(x)], "id long, embedding array<double>, copies long")
    links = embeddings.vector_links(spark, rows, 0.995, per_cell=60).groupBy("a").agg(F.sum("n").alias("n")).collect()
    got = {r["a"]: r["n"] for r in links}
    assert [got.get(i, 0) for i in range(len(x))] == ((x @ x.T >= 0.995).sum(axis=1) - 1).tolist()


@pytest.mark.parametrize("home_bytes", [32_000_000, 40_000])
def test_vector_links_in_parts_of_cells(spark, home_bytes):
    rng = np.random.default_rng(3)
    x = rng.normal(size=(3000, 24)).astype(np.float32)
    x[2000:] = x[:1000] + rng.normal(size=(1000, 24)) * 0.3
    table = pd.DataFrame({"id": range(len(x)), "embedding": x.tolist(), "copies": 1})
    rows = spark.createDataFrame(table, "id long, embedding array<float>, copies long")
    links = embeddings.vector_links(spark, rows, 0.95, home_bytes=home_bytes).groupBy("a").agg(F.sum("n").alias("n")).collect()
    unit = x.astype(float) / np.linalg.norm(x.astype(float), axis=1, keepdims=True)
    got = {r["a"]: r["n"] for r in links}
    assert [got.get(i, 0) for i in range(len(x))] == ((unit @ unit.T >= 0.95).sum(axis=1) - 1).tolist()


def test_each_vector_is_sent_to_half_the_cells_at_most():
    cells = np.arange(32)
    visits = embeddings.visitor(cells[:, None], cells)
    assert (visits ^ visits.T)[~np.eye(32, dtype=bool)].all() and not visits.diagonal().any()
    assert visits.sum(axis=0).max() <= 16 and visits.sum(axis=1).max() <= 16


def test_vectors_of_every_length_are_compared(spark):
    rows = [(1, [1.0, 0.0]), (2, [1.0, 0.1]), (3, [0.0, 1.0]), (4, [1.0, 0.0, 0.0]), (5, [1.0, 0.0, 0.1]), (6, [1.0])]
    got = embeddings.duplicate_vectors(spark, spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()
    assert {r["vec_id"]: (r["n_links"], r["component_id"]) for r in got} == {1: (1, 1), 2: (1, 1), 3: (0, 3), 4: (1, 4), 5: (1, 4), 6: (0, 6)}


def test_license_phrases_and_templates(spark):
    rows = [
        (0, "Released under the MIT License. under the mit license"), (1, None), (2, "x CC BY-NC 4.0, cc by nc"),
        (3, "This work is licensed under the GNU General Public License version 3"), (4, "the license of mit"),
    ]
    got = licenses.license_scan(spark, spark.createDataFrame(rows, "doc_id long, text string")).collect()
    got = {r["doc_id"]: (r["n_words"], r["n_base"], r["first_word"], r["last_word"], r["base_labels"], r["labels"]) for r in got}
    assert got == {
        0: (9, 2, 1, 5, "mit", "mit"), 1: (0, 0, None, None, "", ""), 2: (9, 2, 1, 6, "cc-by-nc", "cc-by-nc"),
        3: (12, 0, None, None, "", "gpl-3"), 4: (4, 0, None, None, "", ""),
    }


def template_labels(spark, texts):
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r["doc_id"]: r["labels"] for r in licenses.license_scan(spark, rows, phrases={"no such phrase": "none"}).collect()}
    return [got[i] for i in range(len(texts))]


def test_license_notices_wrapped_over_lines(spark):
    texts = [
        "x = 1\n# Redistribution and use in source and binary forms, with or without\n# modification, are permitted provided that",
        "/* This Source Code Form is subject to the terms of the Mozilla Public\n * License, v. 2.0. If a copy of the MPL was not\n * distributed",
        "Permission is hereby granted, free of charge, to any\nperson obtaining a copy\nof this software and associated files",
    ]
    assert template_labels(spark, texts) == ["bsd", "mpl-2", "mit"]


def test_license_notices_name_their_license(spark):
    notice = "This work is licensed under "
    texts = {
        "Licensed under CC BY 4.0.": "", "Licensed under the Eclipse Public License, Version 2.0": "",
        "Released under the Apache license": "", "released " + "and so on " * 9 + "under the stars " + "and so on " * 9 + "mit license": "",
        notice + "the GNU General Public License, version 2.": "", notice + "the GNU Lesser General Public License, version 3.": "",
        notice + "a Creative Commons Attribution-ShareAlike 4.0 International License": "cc-by-sa",
        notice + "a Creative Commons Attribution 4.0 International License": "cc-by",
        notice + "a Creative Commons Attribution-NonCommercial 4.0 International License": "cc-by-nc",
        notice + "a Creative Commons Attribution-NoDerivatives 4.0 International License": "cc-by-nd",
        notice + "a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License": "cc-by-nc-sa",
        notice + "a Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 International License": "cc-by-nc-nd",
        "modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation": "lgpl",
        "modify it under the terms of the GNU Affero General Public License as published by the Free Software Foundation": "agpl",
        "modify it under the terms of the GNU General Public License as published by the Free Software Foundation": "gpl",
        "Released under the terms of the MIT License. Licensed under the Apache License, Version 2.0": "apache-2,mit",
    }
    assert template_labels(spark, texts) == list(texts.values())


def test_chat_events_fold_and_read_back(spark):
    # Made-up events: a streamed answer that is regenerated, and an edited question.
    events = [
        (1, 0, 0, "message", "user", "hi"), (1, 1, 1, "delta", "assistant", "wro"), (1, 2, 1, "regenerate", "assistant", None),
        (1, 3, 1, "delta", "assistant", "</s>[INST] o"), (1, 4, 1, "delta", None, r"k <\s>"), (1, 5, 0, "edit", "user", "hello"),
    ]
    log = spark.createDataFrame(events, "conv_id long, seq long, turn long, kind string, role string, text string")
    got = chat.read_chats(chat.format_chats(log)).first()
    assert [tuple(t) for t in got["turns"]] == [("user", "hello"), ("assistant", r"</s>[INST] ok <\s>")]
    assert got["loss_text"] == r"</s>[INST] ok <\s>" and got["formatted"].count("</s>") == 2


def test_chat_digests(spark):
    # Made-up turns with a missing role, a missing text and a repeated row.
    rows = [(1, 0, "user", "a"), (1, 0, "user", "a"), (1, 1, "assistant", "b🙂"), (2, 0, None, None), (2, 1, "assistant", "")]
    got = {r["conv_id"]: r for r in chat.chat_digests(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()}
    assert (got[1]["n_turns"], got[1]["loss_chars"]) == (3, 2)
    assert got[1]["turns_sha256"] == hashlib.sha256("user\na\nuser\na\nassistant\nb🙂\n".encode()).hexdigest()
    assert got[2]["turns_sha256"] == hashlib.sha256(b"\n\nassistant\n\n").hexdigest()


def test_quality_rules_learn_from_labels_that_are_not_held_out(spark):
    rows = [(i, ("good plain words here. " if i % 2 else "### $$$ &&& | ") * (5 + i % 7), i % 2) for i in range(600)]
    docs = spark.createDataFrame([r[:2] for r in rows] + [(9999, None)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, q) for i, _, q in rows], "doc_id long, quality int")
    got = {r["doc_id"]: r for r in quality.quality_scores(spark, docs, labels).collect()}
    held = [i for i, *_ in rows if zlib.crc32(str(i).encode()) % 3 == 1]
    assert {i for i, r in got.items() if r["held_out"]} - {9999} == set(held)
    assert np.mean([got[i]["predicted"] == i % 2 for i in held]) > 0.95
    none = quality.quality_scores(spark, docs, labels.limit(0)).select("score").distinct().collect()
    assert [r["score"] for r in none] == [0.5]


def test_decontamination_finds_copies_and_paraphrases(spark):
    rng = np.random.default_rng(6)
    words = np.array([f"{a}{b}{c}" for a in "kmnprst" for b in "aeiou" for c in "lmnrstv"])

    def prose(n):
        return rng.choice(words, n).tolist()

    items = [[f"q{i}x{w}" if k % 2 else w for k, w in enumerate(prose(30))] for i in range(8)]
    changed = [w for k, w in enumerate(items[1]) if k % 8]
    texts = [prose(200) for _ in range(30)] + [prose(70) + items[0] + prose(50), prose(33) + changed + prose(90), []]
    docs = spark.createDataFrame([(i, " ".join(t) or None) for i, t in enumerate(texts)], "doc_id long, text string")
    bench = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(items)] + [(99, None)], "item_id long, text string")
    got = decontamination.benchmark_leaks(spark, docs, bench, block=3).collect()
    assert {(r["doc_id"], r["item_id"]) for r in got} == {(30, 0), (31, 1)}
    assert decontamination.benchmark_leaks(spark, docs.limit(0), bench).count() == 0


def test_decontamination_finds_copies_without_the_answer(spark):
    rng = np.random.default_rng(9)
    words = [f"{a}{b}{c}" for a in "kmnprst" for b in "aeiou" for c in "lmnrstv"]
    short, long, around = words[:25], words[25:85], words[85:]
    paraphrase = [w for k, w in enumerate(long[:-5]) if k % 5]
    texts = [[*rng.choice(around, 50), *some, *rng.choice(around, 50)] for some in (short[:-5], long[:-5], paraphrase, [])]
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    bench = spark.createDataFrame([(7, " ".join(short)), (8, " ".join(long))], "item_id long, text string")
    assert {(r["doc_id"], r["item_id"]) for r in decontamination.benchmark_leaks(spark, docs, bench).collect()} == {(0, 7), (1, 8)}


def test_decontamination_finds_long_items(spark):
    common = [f"w{i}" for i in range(400)]
    rare = [f"r{i}" for i in range(16)]  # too far apart for three in a passage
    item = [rare[i // 60] if i % 60 == 0 else common[i * 7 % 400] for i in range(960)]
    others = [" ".join(common[i * 5 : i * 5 + 40]) for i in range(72)]
    docs = spark.createDataFrame(list(enumerate([" ".join(item), *others])), "doc_id long, text string")
    bench = spark.createDataFrame([(7, " ".join(item))], "item_id long, text string")
    assert [(r["doc_id"], r["overlap"]) for r in decontamination.benchmark_leaks(spark, docs, bench).collect()] == [(0, 1.0)]


def test_pipeline_removes_rows_and_not_ids(spark, scratch):
    copied, other, item = ("".join(f"{a}{i} " for i in range(40)) for a in ("copied", "other", "item"))
    rows = [(1, copied), (2, copied), (2, other), (3, item), (3, "plain words"), (None, copied), (None, item), (4, "again"), (4, "again")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = corpus_pipeline.simhash_near_dedup(spark, docs, scratch).collect()
    assert sorted(map(tuple, kept)) == [(1, copied), (2, other), (3, item), (3, "plain words"), (4, "again")]
    spark.createDataFrame([(7, item)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    clean = corpus_pipeline.benchmark_decontamination(spark, docs, scratch).collect()
    assert sorted(r["text"] for r in clean) == sorted(text for _, text in rows if text != item)
