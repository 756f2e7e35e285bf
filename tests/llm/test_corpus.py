"""The corpus operators on small made-up tables, against brute force and exact properties."""

from __future__ import annotations

import itertools
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from starloom.llm import (
    benchmark_overlap,
    chat_roles,
    contexts,
    guess_cost,
    language_id,
    licence_scan,
    near_duplicates,
    nearest_neighbours,
    sampling,
    secret_spans,
    sharding,
    source_mixing,
)
from starloom.llm.bytes_of_text import flat

DOCS = "doc_id long, text string, lang string, source string, copies string"


def made_up_docs() -> list[tuple]:
    """Prose of random words with exact and near copies, and odd rows."""
    rng = random.Random(4)
    words = [a + b for a, b in itertools.product("bdfglmnprst", ["an", "ir", "ole", "umi"])]
    texts = [" ".join(rng.choices(words, k=rng.choice([3, 40, 120]))) for _ in range(60)]
    for k in range(25):
        edited = texts[k].split(" ")
        edited[rng.randrange(len(edited))] = "changed"
        texts += [texts[k], " ".join(edited).upper()]
    texts += [None, "", " \n ", "?!", "word", "é" * 3000, "long " * 50_000]
    return [(k, t, rng.choice(["aa", "bb", None]), rng.choice(["s1", "s1", "s2", None]), "own") for k, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(made_up_docs(), DOCS).repartition(3).cache()


def test_near_duplicates_match_all_pairs(docs):
    got = {r.doc_id: r for r in near_duplicates.near_duplicates(docs, width=4).collect()}
    sets = {}
    for k, text, *_ in made_up_docs():
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        sets[k] = {tuple(words[i : i + 4]) for i in range(max(1, len(words) - 3))} if words else set()
    group = {k: k for k in sets}
    for a, b in itertools.combinations(sets, 2):
        both = len(sets[a] & sets[b])
        if both and 100 * both >= 80 * len(sets[a] | sets[b]):
            low, high = sorted((group[a], group[b]))
            group = {k: low if g == high else g for k, g in group.items()}
    assert {k: r.component_id for k, r in got.items()} == group
    assert all(r.n_shingles == len(sets[k]) and r.kept == (group[k] == k) for k, r in got.items())


def test_large_families_are_compared_in_blocks(docs, monkeypatch):
    whole = near_duplicates.near_duplicates(docs).collect()
    monkeypatch.setattr(near_duplicates, "BLOCK_DOCUMENTS", 1)
    assert sorted(near_duplicates.near_duplicates(docs).collect()) == sorted(whole)


def test_neighbours_reach_recall_and_ignore_odd_vectors(spark):
    rng = np.random.default_rng(3)
    x = rng.normal(size=(900, 16)).round(3)
    x[100:140] = x[7]
    rows = [(k, v.tolist()) for k, v in enumerate(x)] + [(900, None), (901, [0.0] * 16), (902, [float("nan")] * 16), (903, [None] * 16)]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = nearest_neighbours.nearest_neighbours(frame, F.col("vec_id") % 10 == 0, shard_vectors=300).toPandas()
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    hits = 0
    for query, own in found.groupby("query_id"):
        scores = unit @ unit[query]
        scores[query] = -2
        assert sorted(own["rank"]) == [1, 2, 3, 4, 5] and np.allclose(own["score"], scores[own["vec_id"]])
        hits += len(set(own["vec_id"]) & set(np.lexsort((np.arange(900), -scores.round(12)))[:5]))
    assert found["query_id"].nunique() == 90 and hits >= 0.95 * 450


def test_mix_reaches_targets_and_repeats(docs):
    first = source_mixing.mix_sources(docs)
    assert "own" not in {r.copies for r in first.select("copies").collect()}
    rows = first.toPandas()
    per = rows.assign(taken=rows["size"] * rows["copies"], source=rows["source"].fillna("~")).groupby("source").agg({"target": "first", "taken": "sum", "size": "sum"})
    assert abs(per["target"].sum() - per["size"].sum()) < 1e-6 and (rows["copies"] <= 3).all()
    assert (per["target"] <= 3 * per["size"] + 1e-6).all()
    again = source_mixing.mix_sources(docs.repartition(5)).toPandas()
    assert dict(zip(rows["doc_id"], rows["copies"])) == dict(zip(again["doc_id"], again["copies"]))


def test_targets_stop_at_the_limit_and_share_the_excess(spark):
    sizes = spark.createDataFrame([("0a", 100), ("0b", 10), ("1", 290)], "source string, source_size long")
    got = {r.source: r.target for r in source_mixing.word_targets(sizes, [1.0, 2.0, 3.0], 3).collect()}
    assert got == {"0a": pytest.approx(92.5), "0b": 30, "1": pytest.approx(277.5)}


def test_base_rates_tilt_the_mix(spark):
    rows = [(k, "w " * 10, "s", 1.0 if k % 2 else 0.2) for k in range(400)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, source string, liked double")
    mixed = source_mixing.mix_sources(frame, base_rate=F.col("liked")).groupBy("liked").agg(F.sum("copies").alias("n")).collect()
    taken = {r.liked: r.n for r in mixed}
    assert abs(sum(taken.values()) - 400) <= 1 and taken[1.0] > 4 * taken[0.2]


def test_shards_are_even_gapless_and_move_little(spark):
    frame = spark.range(20_003).withColumnRenamed("id", "doc_id")
    eight = sharding.assign_shards(frame, shards=8).toPandas()
    for _, own in eight.groupby("shard"):
        assert sorted(own["slot"]) == list(range(len(own)))
    assert eight["shard"].value_counts().agg(["min", "max"]).tolist() == [2500, 2501]
    nine = sharding.assign_shards(frame, shards=9).toPandas().merge(eight, on="doc_id")
    assert (nine["shard_x"] != nine["shard_y"]).mean() < 0.35  # dealing by remainder moves eight ninths


def test_rows_that_share_an_id_are_ranked_in_parts(spark, monkeypatch):
    monkeypatch.setattr(sharding, "CROWDED", 100)
    frame = spark.range(5003).select(F.when(F.col("id") % 3 == 0, F.col("id")).when(F.col("id") % 3 == 1, -1).alias("doc_id"), F.col("id").alias("row"))
    cells = frame.withColumn("__cell", F.coalesce(F.when(F.col("doc_id") < 0, 1), F.when(F.col("doc_id").isNull(), 2), F.lit(3)).cast("long"))
    parts = sharding._in_parts(cells, {r["__cell"]: r["count"] for r in cells.groupBy("__cell").count().collect()})
    assert parts.groupBy("__cell", "__part").count().agg(F.max("count")).first()[0] < 200
    placed = sharding.assign_shards(frame, shards=8)
    assert placed.columns == ["doc_id", "row", "shard", "slot"]
    rows = placed.toPandas()
    assert sorted(rows["row"]) == list(range(5003)) and rows["shard"].value_counts().agg(["min", "max"]).tolist() == [625, 626]
    assert all(sorted(own["slot"]) == list(range(len(own))) for _, own in rows.groupby("shard"))
    again = sharding.assign_shards(frame.repartition(5), shards=8).toPandas()
    assert len(again.merge(rows, on=["row", "shard", "slot"])) == 5003


def test_context_is_the_longest_known_one():
    texts = [b"abracadabra", b"", b"abcabc", b"cab"]
    data, bounds = np.frombuffer(b"".join(texts), np.uint8), np.cumsum([0, *map(len, texts)])
    made = contexts.build_contexts(*contexts.count_contexts(data, bounds, 3), 3, 1000)
    codes, starts = contexts.read(made, data, bounds)
    whole = [contexts.read(made, np.frombuffer(t, np.uint8), np.array([0, len(t)]))[0] for t in texts]
    assert np.array_equal(codes, np.concatenate(whole)) and starts.tolist() == [0, 12, 13, 20]


def test_languages_are_told_apart_on_held_out_texts(spark):
    rng = random.Random(1)
    kinds = {"x": ["lom", "rak", "tun"], "y": ["eia", "oue", "ria"], "z": ["lom", "eia", "zzt"]}
    rows = [(k, " ".join("".join(rng.choices(kinds[lang], k=2)) for _ in range(12)), lang) for k in range(300) for lang in [rng.choice("xyz")]]
    frame = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language_id.fit_languages(frame.where("doc_id < 150"))
    assert language_id.identify_languages(frame.where("doc_id >= 150"), model).where("lang_pred = lang").count() >= 147
    odd = spark.createDataFrame([(None,), ("",), ("12 ?!",), ("ж",)], "text string")
    assert [r.lang_pred == "und" for r in language_id.identify_languages(odd.coalesce(1), model).collect()] == [True, True, True, False]


def test_languages_with_long_texts_fill_their_share_of_the_sample(spark):
    # Made-up texts: one language has nothing but a few long ones, another rows without an id.
    rows = [(k, "lom rak tun " * 9000, "x") for k in range(4)] + [(None, f"eia oue ria {k} " * 9, "y") for k in range(3000)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    samples = sampling.sample_texts(frame, "doc_id", "text", "lang", 80_000)
    assert all(20_000 < bounds[-1] - bounds[0] < 60_000 for _, bounds in samples.values())
    model = language_id.fit_languages(frame, sample_bytes=80_000)
    assert language_id.identify_languages(frame, model).where("lang_pred = lang").count() == len(rows)


def test_passages_lead_back_to_the_original_text(spark):
    item = "One two, three FOUR five six seven eight nine ten eleven"
    texts = ["Zero -- " + item.upper().replace(" ", "\n") + "! é end", "one two three four five six seven eight nine", None, "so ÉTÉ, là"]
    frame = spark.createDataFrame([(k, t) for k, t in enumerate(texts)], "doc_id long, text string")
    bench = spark.createDataFrame([("q1", item), ("q1", item), ("q2", "ÉTÉ là"), (None, "zero"), ("q3", None)], "item_id string, text string")
    got = {r.doc_id: r for r in benchmark_overlap.benchmark_overlap(frame, bench).collect()}
    assert [(got[k].n_hit, got[k]["items"]) for k in range(4)] == [(11, ["q1"]), (0, []), (0, []), (2, ["q2"])]
    span = got[0].spans[0]
    assert texts[0][span.start : span.end].split() == item.upper().split()


def test_roles_are_recovered_whatever_the_part_size(spark, monkeypatch):
    rng = random.Random(2)
    rows = []
    for conversation in [1] * 60 + [2, None]:  # conversation 1 is very long
        for role, marker in (("user", "Human: "), ("assistant", "AI: ")):
            for k in range(rng.randint(1, 3)):
                rows.append((conversation, len(rows), marker * (k == 0) + "some made-up words", role, k == 0))
    frame = spark.createDataFrame(rows, "conv_id long, position long, line string, role string, begins boolean")
    model = chat_roles.fit_roles(frame)
    one = {r.position: (r.role, r.begins) for r in chat_roles.recover_roles(frame, model).collect()}
    assert one == {r[1]: (r[3], r[4]) for r in rows}
    monkeypatch.setattr(chat_roles, "PART_LINES", 20)
    assert {r.position: (r.role, r.begins) for r in chat_roles.recover_roles(frame, model).collect()} == one


def test_guess_costs_tell_keys_from_placeholders(spark):
    words = {"password": 2, "change": 300, "your": 50}
    cost = lambda value: guess_cost.log10_guesses(value, words)
    assert cost("") == 0 and cost("Password") < cost("password1987") < cost("hJ8#kd02LLpq")  # made-up values
    assert cost("qwertyuiop") < 6 and cost("aaaaaaaaaaaa") < 6
    text = "é pwd: hJ8kd02LLpqZ and token=abcdef"  # made up for this test
    frame = spark.createDataFrame([(text,), (None,), ("",)], "text string").coalesce(1)
    found = [[(s.kind, text[s.start : s.end]) for s in r.secrets] for r in secret_spans.secret_spans(frame, words).collect()]
    assert found == [[("guess", "hJ8kd02LLpqZ"), ("assign", "token=abcdef")], [], []]


def test_long_fillers_stay_cheap():
    cost = lambda value: guess_cost.log10_guesses(value, {})
    assert cost("0" * 300) < 6 and cost("ab1" * 5000) < 10 and cost("qwertyuiopoiuytrew" * 40) < 35
    assert cost("0" * 300 + "hJ8#kd02LLpq") > 15  # made-up value


def test_assigned_values_without_a_digit_are_priced(spark):
    # Made-up values, written for this test.
    texts = ["pwd: qTzVhWkLmXrB", "password: $Qx!zT&kP", "secret token: qTzVhWkLmXrB", "passphrase=changeyourpassword", "the secret qTzVhWkLmXrB", "the secret qTzVhWkLmXr7"]
    words = {"password": 2, "change": 300, "your": 50}
    found = [[text[s["start"] : s["end"]] for s in secret_spans.find_secrets(text, words) if s["kind"] == "guess"] for text in texts]
    assert found == [["qTzVhWkLmXrB"], ["$Qx!zT&kP"], ["qTzVhWkLmXrB"], [], [], ["qTzVhWkLmXr7"]]


def test_licence_phrases_need_their_words_in_place(spark):
    texts = ["Released under the MIT License.", "mit the under license", "Apache-License, (Version 2)", None, "CC BY-NC cc by nc"]
    frame = spark.createDataFrame([(k, t) for k, t in enumerate(texts)], "doc_id long, text string")
    got = {r.doc_id: [(n.label, n.start) for n in r.notices] for r in licence_scan.licence_notices(frame).collect()}
    assert got == {0: [("mit", 1)], 1: [], 2: [("apache-2", 0)], 3: [], 4: [("cc-by-nc", 0), ("cc-by-nc", 3)]}


def test_notices_of_gnu_source_files_are_found(spark):
    notice = "# it under the terms of the GNU {} License as published by\n# the Free Software Foundation{} version {} of the License, or\n# (at your option) any later version."
    texts = {
        notice.format("General Public", ", either", 3): "gpl-3",
        notice.format("General Public", "; either", 2): "gpl-2",
        notice.format("General Public", ";", 2): "gpl-2",
        notice.format("Affero General Public", ", either", 3): "agpl-3",
        notice.format("Lesser General Public", "; either", "2.1"): "lgpl",
        notice.format("Library General Public", "; either", 2): "lgpl",
        "under version 3 of the GNU General Public License": "gpl-3",
        "GNU General Public License, version 3.": "gpl-3",
        "as published by the Free Software Foundation, either version 3": None,
    }
    frame = spark.createDataFrame([(t,) for t in texts], "text string")
    got = {r.text: [n.label for n in r.notices] for r in licence_scan.licence_notices(frame).collect()}
    assert got == {text: [label] if label else [] for text, label in texts.items()}


def test_without_known_languages_texts_stay(spark, scratch_dir):
    import corpus_pipeline

    docs = spark.createDataFrame([(1, "some words", None, "s", ""), (2, "?!", None, "s", ""), (3, None, "aa", "s", "")], DOCS)
    assert {r.lang_pred for r in language_id.identify_languages(docs, language_id.fit_languages(docs)).collect()} == {"und"}
    for name, rows, ids in (("unlabelled", docs, [1]), ("empty", docs.limit(0), [])):
        folder = f"{scratch_dir}/{name}"
        rows.write.parquet(f"{folder}/documents.parquet")
        spark.createDataFrame([], "item_id string, text string").write.parquet(f"{folder}/benchmark.parquet")
        assert [r.doc_id for r in corpus_pipeline.run(spark, folder).collect()] == ids


def test_pipeline_stage_keeps_one_of_each_group_and_documents_without_id(spark):
    # Made-up texts: a repeated row, an id with two texts, a copy under another id, and no id at all.
    import corpus_pipeline

    text = lambda k: " ".join(f"w{k}x{n}" for n in range(30))
    rows = [(1, text(1)), (1, text(1)), (2, text(2)), (2, text(3)), (4, text(1)), (None, text(5)), (6, None), (7, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = corpus_pipeline.drop_near_duplicates(spark, docs, "").collect()
    key = lambda r: (r[0] or 0, r[1] or "")
    assert sorted(map(tuple, got), key=key) == sorted([(1, text(1)), (2, text(2)), (2, text(3)), (None, text(5)), (6, None), (7, "")], key=key)


def test_licence_titles_and_identifiers_are_found(spark):
    # Made-up heads of files.
    labels = {
        "// SPDX-License-Identifier: Apache-2.0": {"apache-2"},
        "# SPDX-License-Identifier: MIT\nimport os": {"mit"},
        "SPDX-License-Identifier: GPL-2.0-or-later": {"gpl-2"},
        "SPDX-License-Identifier: LGPL-2.1-only": {"lgpl"},
        "SPDX-License-Identifier: BSD-3-Clause": {"bsd"},
        "The MIT License (MIT)\n\nCopyright": {"mit"},
        "MIT License\n\nCopyright (c) 2020": {"mit"},
        "released as GPLv3, see COPYING": {"gpl-3"},
        "BSD 3-Clause License": {"bsd"},
        "GNU GENERAL PUBLIC LICENSE\n   Version 3, 29 June 2007": {"gpl-3"},
        "Apache License\n  Version 2.0, January 2004": {"apache-2"},
        "wir fahren mit dem Zug; the license identifier of the car": set(),
        "Apache 2 helicopters and 3 clauses": set(),
    }
    frame = spark.createDataFrame([(x,) for x in labels], "text string")
    assert {r.text: {n.label for n in r.notices} for r in licence_scan.licence_notices(frame).collect()} == labels


def test_samples_of_all_groups_come_from_one_draw(spark):
    rows = [(k, f"text {k} " * 40, "many") for k in range(3000)] + [(k, "one few", "few") for k in range(3)] + [(1, "none", None), (2, "", "empty"), (3, None, "null")]
    rows += [(k, "", "many") for k in range(50)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, lang string").where("lang IS NOT NULL")
    samples = sampling.sample_texts(frame, "doc_id", "text", "lang", 60_000)
    assert set(samples) == {"many", "few", "empty"}
    assert bytes(samples["few"][0]) == b"one few" * 3
    assert 10_000 < len(samples["many"][0]) < 30_000
    assert {len(bounds) - 1 for name, (_, bounds) in samples.items() if name == "empty"} == {1}
    tiny = sampling.sample_texts(frame.where("lang = 'many'"), "doc_id", "text", "lang", 1)
    assert len(tiny["many"][1]) > 1
