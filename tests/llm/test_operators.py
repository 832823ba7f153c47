"""Each operator against a plain version, on small rows made up for the test: nulls, empty and long texts, repeats."""

from __future__ import annotations

import hashlib
import os
import random
import re

import numpy as np
import pytest

from tickwise.llm import (chat_format, language_id, lattice_score, license_scan, mixing, pieces, pivot_index, shingle_join,
                          token_files, vector_groups)
from tickwise.llm.components import connected_components
from tickwise.llm.words import SpanCodes, word_hashes, word_spans

WORDS = [a + b for a in ("ka", "lo", "mi", "ru", "te") for b in ("na", "so", "ve", "du", "pi", "xo")]
SCHEMA = "doc_id long, text string, source string, lang string, id string, size string, label string"


def prose(random_source, count):
    return " ".join(random_source.choices(WORDS, k=count))


@pytest.fixture(scope="module")
def rows():
    draw = random.Random(3)
    base = prose(draw, 80)
    texts = [None, "", " \n ", "Kana", "kana", "a b c d", base, base + " end", base.replace("so", "zz", 1), base.upper(), prose(draw, 60_000), "é√😀 12"]
    texts += [prose(draw, draw.randint(1, 90)) for _ in range(30)]
    made = [(k, text, [None, "a", "b"][k % 3], [None, "xx"][k % 2], "x", "x", "x") for k, text in enumerate(texts)]
    return made + [made[6]]


@pytest.fixture(scope="module")
def documents(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def split(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def components(nodes, links):
    parent = {node: node for node in nodes}

    def root(node):
        while parent[node] != node:
            node = parent[node]
        return node

    for a, b in links:
        a, b = root(a), root(b)
        parent[max(a, b)] = min(a, b)
    return {node: root(node) for node in nodes}


def test_components_of_chains_and_stars(spark):
    links = [(k, k + 1) for k in range(40)] + [(100, k) for k in range(101, 120)] + [(7, 7)]
    found = dict(connected_components(spark.createDataFrame(links, "a long, b long")).collect())
    assert found == components({x for pair in links for x in pair}, links)


def test_similar_documents(rows, documents, nothing):
    sets = {}
    for number, text, *_ in rows:
        words = [word.lower() for word in split(text)]
        sets[number] = {tuple(words[k:k + 5]) for k in range(max(len(words) - 4, 1))} if words else set()
    links = [(a, b) for a in sets for b in sets if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    expected = components(sets, links)
    found = shingle_join.similar_documents(documents).collect()
    assert len(found) == len(rows) and links
    assert all((row["n_shingles"], row["component_id"]) == (len(sets[row["doc_id"]]), expected[row["doc_id"]]) for row in found)
    assert shingle_join.similar_documents(nothing).count() == 0


def test_sketches_never_exceed_the_true_difference():
    draw = np.random.default_rng(1)
    for size in (3, 40, 700):
        a = np.unique(draw.integers(0, 2 ** 63, size).astype(np.uint64))
        b = np.unique(np.concatenate([a[size // 5:], draw.integers(0, 2 ** 63, size // 5).astype(np.uint64)]))
        one, two = (np.frombuffer(shingle_join.parity_sketch(s), np.uint8) for s in (a, b))
        assert len(one) == len(two) and np.bitwise_count(one ^ two).sum() <= len(np.setxor1d(a, b))


def test_mix_meets_targets(rows, documents, nothing):
    found = mixing.mix_sources(documents).toPandas()
    assert list(found.sort_values("doc_id")["size"]) == [len(split(text)) for _, text, *_ in sorted(rows)]
    for _, group in found.groupby("source", dropna=False):
        assert abs(group["taken"].sum() - group["target"].iloc[0]) <= group["size"].max()
        assert (group["taken"] <= 2 * group["size"]).all()
    assert abs(found.groupby("source", dropna=False)["target"].first().sum() - 1.5 * found["size"].sum()) < 1
    assert mixing.mix_sources(nothing).count() == 0


def test_pieces_equal_the_library(rows, documents, nothing):
    import sentencepiece

    path = f"{os.environ['TOKENIZER_DIR']}/piece_bpe_32k.model"
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    texts = {number: text or "" for number, text, *_ in rows}
    for row in pieces.decode_texts(pieces.encode_texts(documents, path), path).collect():
        assert row["ids"] == library.encode(texts[row["doc_id"]]) and row["text"] == library.decode(row["ids"])
    assert pieces.encode_texts(nothing, path).count() == 0
    model, draw = pieces.PieceModel(path), random.Random(5)
    for letters in ("ab ", "aaab", "  a\n", "0123 ab", "日本 の", "the ing"):
        text = "".join(draw.choices(letters, k=70))
        assert model.encode_words([" " + text])[0].tolist() == library.encode(text)


def test_token_files_round_trip(rows, documents, nothing, scratch):
    from tokenizers import Tokenizer

    path = f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json"
    library, start = Tokenizer.from_file(path), 0
    files = token_files.write_token_files(documents, scratch, path, end_id=1)
    found = sorted(token_files.read_token_files(files).collect(), key=lambda row: row["start"])
    for row, (number, text, *_) in zip(found, sorted(rows, key=lambda row: row[0]), strict=True):
        ids = library.encode(text or "", add_special_tokens=False).ids + [1]
        assert (row["doc_id"], row["start"], np.frombuffer(row["ids"], "<u4").tolist()) == (number, start, ids)
        start += len(ids)
    damaged = files.first()["path"]
    with open(damaged, "r+b") as target:
        target.seek(12)
        target.write(b"\0\0\0\0")
    with pytest.raises(Exception):
        token_files.read_token_files(files).collect()
    assert token_files.read_token_files(token_files.write_token_files(nothing, scratch, path, 1)).count() == 0


def test_case_counts_where_marks_join_letters():
    from tokenizers import Tokenizer

    path = f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json"
    library, encoder = Tokenizer.from_file(path), token_files.WordEncoder(path)
    for text in ("J\u030c H\u0331a Kana", "j\u030c h\u0331a kana", "J\u030c, H\u0331a. \u00c9t\u00e9"):
        data = np.frombuffer(text.encode(), np.uint8)
        assert encoder(data, np.array([0, len(data)]))[0].tolist() == library.encode(text, add_special_tokens=False).ids


def test_lattice_sums_all_segmentations():
    lattice, weights = lattice_score.Lattice([b" ", b"a", b"b", b"ab", b" a"]), np.log([0.3, 0.2, 0.2, 0.2, 0.1])
    score, usage = lattice.score([b"ab", b"b"], weights, np.array([1, 2]))
    assert np.allclose(np.exp(score), [0.3 * 0.2 * 0.2 + 0.3 * 0.2 + 0.1 * 0.2, 0.3 * 0.2])
    assert np.isclose(usage[0] + usage[4], 3)  # every word begins with a space piece


def test_scores_of_odd_texts(rows, documents, nothing):
    from pyspark.sql import functions as F

    path = f"{os.environ['TOKENIZER_DIR']}/piece_bpe_32k.model"
    found = lattice_score.score_texts(documents, F.col("doc_id") % 2 == 0, path).toPandas()
    assert len(found) == len(rows) and (found["score"] < 0).all() and np.isfinite(found["score"]).all()
    assert lattice_score.score_texts(nothing, F.lit(True), path).count() == 0


def test_language_of_held_out_texts(spark, nothing):
    draw, texts = random.Random(2), []
    for k in range(300):
        letters = "aeiklmnops" if k % 2 else "bcdfghtuwz"
        texts.append((k, " ".join("".join(draw.choices(letters, k=5)) for _ in range(30)), ["left", "right"][k % 2]))
    labelled = spark.createDataFrame(texts, "doc_id long, text string, lang string")
    network = language_id.train_network(labelled.where("doc_id % 3 != 0"))
    odd = spark.createDataFrame([(900, None, None), (901, "12 !", None), (902, "", None)], labelled.schema)
    found = {row["doc_id"]: row for row in language_id.label_languages(labelled.unionByName(odd), network).collect()}
    assert np.mean([found[k]["lang_pred"] == lang for k, _, lang in texts if k % 3 == 0]) > 0.95
    assert [found[k]["lang_pred"] for k in (900, 901, 902)] == ["und"] * 3
    assert language_id.train_network(nothing) is None


def test_gradients_match_differences():
    network, draw = language_id.ByteNetwork(["a", "b"], states=3), np.random.default_rng(0)
    windows, labels = draw.integers(97, 100, (6, 4)), np.array([0, 1, 1, 0])

    def loss():
        return -np.log(network.probabilities(windows)[:, np.arange(4), labels].astype(float)).mean()

    slopes = network.gradients(windows, labels)
    for name, place in (("statef", (1, 2)), ("stateb", (0, 4)), ("bytef", (98, 1)), ("outb", (2, 1))):
        network.weights[name][place] += 0.01
        above = loss()
        network.weights[name][place] -= 0.02
        below = loss()
        network.weights[name][place] += 0.01
        assert abs((above - below) / 0.02 - slopes[name][place]) < 2e-4


def test_near_equal_vectors(spark):
    draw = np.random.default_rng(4)
    base = draw.standard_normal((12, 16))
    vectors = [(k, (base[k % 12] + 0.04 * draw.standard_normal(16) * (k % 5)).tolist(), k % 2) for k in range(80)]
    odd = [(90, None, 1), (91, [0.0] * 16, 1), (92, [float("nan")] * 16, 1), (93, vectors[0][1], None), (94, vectors[0][1], 0), (95, [1.0, None], 1)]
    units = {k: np.array(v) / np.linalg.norm(v) for k, v, _ in vectors + [odd[4]]}
    label = {k: x for k, _, x in vectors + odd}
    links = [(a, b) for a in units for b in units if a < b and label[a] == label[b] and units[a] @ units[b] >= 0.98]
    expected = components(label, links)
    table = spark.createDataFrame(vectors + odd, "vec_id long, embedding array<double>, label int")
    for row in vector_groups.near_equal_vectors(table).collect():
        assert (row["n_links"], row["component_id"]) == (sum(row["vec_id"] in pair for pair in links), expected[row["vec_id"]])
    assert vector_groups.near_equal_vectors(table.limit(0)).count() == 0


def test_exact_search_with_ties(spark):
    draw = np.random.default_rng(6)
    vectors = [(k, draw.integers(-3, 4, 6).tolist()) for k in range(300)] + [(400, None)]
    table = spark.createDataFrame(vectors, "id long, vector array<long>")
    found = pivot_index.nearest_by_product(table, table.where("id % 50 = 0"), k=5).collect()
    expected = {(q, rank, k, -score) for q, v in vectors[::50] if v for rank, (score, k) in enumerate(
        sorted((-int(np.dot(v, w)), k) for k, w in vectors if w and k != q)[:5], 1)}
    assert {tuple(row) for row in found} == expected


def test_license_alignment(spark):
    texts = ["x " * 50 + "licensed under the apache License, version 2.0." + " y" * 9, "license version apache the under", None, "",
             "Permission is granted, free of charge, to any person obtaining a copy of this software and the associated documentation"
             " files, to deal in the Software without restriction"]
    found = dict(license_scan.scan_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).select("doc_id", "license").collect())
    assert found == {0: "Apache-2.0", 1: None, 2: None, 3: None, 4: "MIT"}


def licenses_in(spark, texts, notices=None):
    rows = license_scan.scan_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), notices).collect()
    return [sorted(found["license"] for found in row["found"]) for row in sorted(rows)]


def test_licenses_with_nearly_the_same_notice(spark):
    header = ("you can redistribute it and/or modify it under the terms of the GNU{} General Public License as published by the Free"
              " Software Foundation; either version {} of the License, or (at your option) any later version.")
    clauses = ("Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following"
               " conditions are met: 1. Redistributions of source code must retain the above copyright notice, this list of conditions and"
               " the following disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice, this list of"
               " conditions and the following disclaimer in the documentation and/or other materials provided with the distribution. ")
    neither = ("3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products"
               " derived from this software without specific prior written permission. ")
    disclaimer = "THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS \"AS IS\""
    expected = {
        header.format("", 2): "GPL-2.0", header.format("", 3): "GPL-3.0", header.format(" Lesser", 3): "LGPL-3.0",
        header.format(" Lesser", 2.1): "LGPL-2.1", header.format(" Affero", 3): "AGPL-3.0", header.format("", 4): None,
        "Licensed under CC BY-ND 4.0": "CC-BY-ND-4.0", "Licensed under CC BY-SA 2.5.": "CC-BY-SA-2.5", "Licensed under CC BY-SA 2.7.": None,
        clauses + disclaimer: "BSD-2-Clause", clauses + neither + disclaimer: "BSD-3-Clause", clauses[:150]: "BSD",
        "Licensed under the Educational Community License, Version 2.0": None}
    assert licenses_in(spark, list(expected)) == [[name] if name else [] for name in expected.values()]


def test_a_notice_inside_another_does_not_hide_a_later_one(spark):
    notices = {"short": ["free to use by all people"], "long": ["free to use by all people today"]}
    assert licenses_in(spark, ["Free to use by all people today. " + "x " * 20 + "Free to use by all people."], notices) == [["long", "short"]]
    assert licenses_in(spark, ["Licensed under CC BY-NC 4.0. Text. Licensed under CC BY 4.0."]) == [["CC-BY-4.0", "CC-BY-NC-4.0"]]


def test_chat_texts_come_back(spark):
    texts = ["</s>[INST] ok [/INST]", "<\\/s> <|end|> <\\\\|role|>", None, "", "plain"]
    rows = [(1, k, ["user", "assistant", None][k % 3], text) for k, text in enumerate(texts)]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    row = chat_format.conversation_digests(table).first()
    turns = "".join(f"{role or ''}\n{text or ''}\n" for _, _, role, text in rows)
    assert row["turns_sha256"] == hashlib.sha256(turns.encode()).hexdigest() and row["loss_chars"] == len(texts[1] + texts[4])
    assert chat_format.conversation_digests(table.limit(0)).count() == 0
    assert chat_format.canonical_turns('{"instruction": "a", "output": "b"}') == [("user", "a"), ("assistant", "b")]
    assert chat_format.canonical_turns('{"conversations": [{"from": "human", "value": "hi"}]}') == [("user", "hi")]
    assert chat_format.canonical_turns('{"other": 1}') is None and chat_format.canonical_turns("{") is None


def test_chat_records_with_metadata_and_missing_fields():
    for record, turns in [  # made-up turns
            ('{"id": 1, "conversations": [{"from": "human", "value": "hi", "time": 3}]}', [("user", "hi")]),
            ('{"messages": [{"role": "user", "content": "hi"}, {"role": "assistant"}, {"content": "a"}]}', [("user", "hi"), ("assistant", ""), ("", "a")]),
            ('{"prompt": "hi", "messages": [{"role": "user", "content": "hi"}]}', [("user", "hi")]),
            ('{"system": "s", "conversations": [{"from": "gpt", "value": "a"}]}', [("system", "s"), ("assistant", "a")]),
            ('{"system": "s", "instruction": "a", "output": "b", "id": 2}', [("system", "s"), ("user", "a"), ("assistant", "b")]),
            ('{"question": "a", "score": 0.5}', [("user", "a"), ("assistant", "")]),
            ('{"system": "s"}', None), ('{"messages": ["a", {"role": "user"}]}', None), ('[{"prompt": "a"}]', None)]:
        assert chat_format.canonical_turns(record) == turns


def test_kept_span_codes_equal_fresh_ones():
    codes = SpanCodes(lambda spans: [np.frombuffer(span.encode(), np.uint8) for span in spans], most=3)
    for text in (b"a bb a", b"ccc bb", b"dd e f g", b"a g ccc", b""):
        data, offsets = np.frombuffer(text, np.uint8), np.array([0, len(text)])
        starts, ends, _ = word_spans(data, offsets)
        ids, before = codes(data, starts, ends, word_hashes(data, starts, ends, fold_case=False))
        assert ids.astype(np.uint8).tobytes() == text.replace(b" ", b"")
        assert before.tolist() == [0, *np.cumsum(ends - starts)]


def test_short_notices_and_links(spark):
    expected = {
        "SPDX-License-Identifier: MIT": "MIT", "SPDX-License-Identifier: MIT-0": "MIT-0", "SPDX-License-Identifier: LGPL-2.1-only": "LGPL-2.1",
        "SPDX-License-Identifier: CC-BY-SA-4.0": "CC-BY-SA-4.0", "SPDX-License-Identifier: Nothing": None,
        "This tool is licensed under the GPLv2.": "GPL-2.0", "Version 2 of the GNU General Public License is older than version 3.": None,
        "under the terms of version 2 of the GNU General Public License": "GPL-2.0",
        "distributed under the terms of the Creative Commons Attribution-NonCommercial 4.0 International License": "CC-BY-NC-4.0",
        "See https://creativecommons.org/licenses/by-nc/4.0/ for more.": "CC-BY-NC-4.0", "This Font Software is licensed under the SIL Open Font License, Version 1.1.": "OFL-1.1",
        "This software is provided 'as-is', without any express or implied warranty. In no event will the authors be held liable for any damages"
        " arising from the use of this software. Permission is granted to anyone to use this software for any purpose,": "Zlib"}
    assert licenses_in(spark, list(expected)) == [[name] if name else [] for name in expected.values()]
