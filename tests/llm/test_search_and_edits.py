"""Lexical search, fill-in-the-middle texts and edit fingerprints against plain versions, on rows made up for the test."""

from __future__ import annotations

import hashlib
import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from tickwise.llm import edit_walks, fill_middle, lexical_search

WORDS = [a + b for a in ("ka", "lo", "mi", "ru", "te") for b in ("na", "so", "ve", "du", "pi", "xo")]
SCHEMA = "doc_id long, text string, id string, score double, form string, rank int"
TERM = re.compile("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+")


def prose(draw, count, end=" "):
    return end.join(" ".join(draw.choices(WORDS, k=5)) for _ in range(count))


@pytest.fixture(scope="module")
def rows():
    draw = random.Random(5)
    texts = [None, "", "\n", "...", "Kana loso", "kana LOSO", "a<M>b\nc", "é\U0001f600\nnaïve 12\n\n", prose(draw, 30_000, "\n"), "kana " * 4000]
    texts += [prose(draw, draw.randint(1, 40), draw.choice(" \n")) for _ in range(80)]
    texts += [texts[20]] * 30  # many copies with equal scores
    return [(k, text, "x", 0.5, "y", k) for k, text in enumerate(texts)] + [(20, texts[20], "x", 0.5, "y", 1)]


@pytest.fixture(scope="module")
def documents(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def lower(text):
    return re.sub("[A-Z]", lambda letter: letter[0].lower(), text or "")


@pytest.mark.parametrize("terms_at_once", [500_000, 20])
def test_search_finds_the_best_documents(spark, rows, documents, nothing, terms_at_once, monkeypatch):
    monkeypatch.setattr(lexical_search, "TERMS_AT_ONCE", terms_at_once)
    asked = [(1, "Kana, loso?", 0.1), (2, rows[20][1], 0.1), (3, None, 0.1), (4, "zzz", 0.1), (5, "é\U0001f600 NAïVE", 0.1), (1, "mive", 0.2), (None, "teso 12", 0.3)]
    items = spark.createDataFrame(asked, "item_id long, text string, score double")
    counts = [(number, Counter(TERM.findall(lower(text)))) for number, text, *_ in rows]
    total, everything = sum(1 for _, found in counts if found), sum(sum(found.values()) for _, found in counts)
    holding = Counter(term for _, found in counts for term in found)
    queries = defaultdict(set)
    for number, text, _ in asked:
        queries[number] |= set(TERM.findall(lower(text)))
    expected = set()
    for number, terms in queries.items():
        scores = []
        for document, found in counts:
            damping = 100 - 90 + 90 * sum(found.values()) * total // everything
            score = sum(math.floor(1000 * math.log((2 * total + 2) / (2 * holding[term] + 1))) * (10**9 * found[term] // (1000 * found[term] + 8 * damping))
                        for term in terms if found[term])
            scores += [(-score, document)] if score else []
        expected |= {(number, place + 1, document, -score) for place, (score, document) in enumerate(sorted(scores)[:10])}
    found = lexical_search.search_documents(documents, items)
    assert {tuple(row) for row in found.collect()} == expected and len(expected) > 20
    if terms_at_once > 20:
        assert lexical_search.search_documents(nothing, items).count() == lexical_search.search_documents(documents, items.limit(0)).count() == 0


def test_middles_move_to_the_end_and_back(rows, documents, nothing):
    moved = fill_middle.move_middles(documents, seed=7, percent=90, suffix_first_percent=40)
    forms = Counter()
    originals = {row["doc_id"]: row["text"] for row in fill_middle.restore_texts(moved).collect()}
    texts = {number: text or "" for number, text, *_ in rows}
    assert originals == texts
    for row in moved.collect():
        text, lines = texts[row["doc_id"]], re.findall(r"[^\n]*\n|[^\n]+", texts[row["doc_id"]])
        digest = hashlib.sha256(f"7:{row['doc_id']}".encode()).hexdigest()
        one, two, chance, order = (int(digest[k:k + 8], 16) for k in range(0, 32, 8))
        low, high = sorted((one % (len(lines) + 1), two % (len(lines) + 1)))
        prefix, middle, suffix = "".join(lines[:low]), "".join(lines[low:high]), "".join(lines[high:])
        if not text or "<M>" in text or chance % 100 >= 90:
            expected = ("plain", None, None, text)
        elif order % 100 < 40:
            expected = ("spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}")
        else:
            expected = ("psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}")
        assert (row["n_lines"], row["form"], row["prefix_chars"], row["middle_chars"], row["output"]) == (len(lines), *expected)
        forms[row["form"]] += 1
    assert len(forms) == 3
    assert fill_middle.restore_texts(fill_middle.move_middles(nothing, seed=7)).count() == 0


def test_marks_that_could_arise_by_chance_are_refused():
    for marks in (("<P>", "<P>x", "<M>"), ("aa", "b", "c"), ("", "b", "c")):
        with pytest.raises(ValueError):
            fill_middle.Marks(*marks).encoded()
    named = fill_middle.Marks("<|prefix|>", "<|suffix|>", "<|middle|>").encoded()
    text = "<|pre\nfix|>\n<".encode()
    assert fill_middle.restore(fill_middle.move_middle(text, 6, 12, "psm", named), "psm", named) == text


def test_fingerprints_follow_the_edit(spark, documents, nothing):
    draw = random.Random(8)
    whole = prose(draw, 120)
    words = whole.split(" ")
    words[300] = "other"
    texts = [whole, whole, " ".join(words), whole[:len(whole) // 2] + prose(draw, 60), prose(draw, 120), "", None, "a\x00b" * 50, "a\x00c" * 50]
    given = spark.createDataFrame([(k, text, text) for k, text in enumerate(texts)], "doc_id long, carried string, text string")
    found = {row["doc_id"]: row for row in edit_walks.fingerprint_texts(given).collect()}
    prints = [None if found[k]["text"] is None else np.frombuffer(found[k]["text"], np.uint8) for k in range(len(texts))]
    assert all(found[k]["carried"] == texts[k] for k in found) and prints[6] is None and not prints[5].any()
    same = [(prints[0] == other).mean() for other in prints[:5]]
    assert same[1] == 1 and same[2] > 0.6 and 0.35 < same[3] < 0.65 and same[4] < 0.15
    assert (prints[7] == prints[8]).mean() < 0.5  # a control character does not end a text
    assert edit_walks.fingerprint_texts(nothing.select("doc_id", "text")).count() == 0


def test_similar_fingerprints_make_groups(spark, rows, documents, nothing):
    printed = edit_walks.fingerprint_texts(documents.select("doc_id", "score", F.col("text").alias("fingerprint")), ["fingerprint"])
    given = {row["doc_id"]: np.frombuffer(row["fingerprint"], np.uint8) if row["fingerprint"] is not None else np.zeros(edit_walks.SLOTS, np.uint8)
             for row in printed.collect()}
    root = {number: number for number in given}
    for a in sorted(given):
        for b in sorted(given):
            if a < b and given[a].any() and (given[a] == given[b]).mean() >= 0.8:
                old, new = max(root[a], root[b]), min(root[a], root[b])
                root = {number: new if top == old else top for number, top in root.items()}
    found = edit_walks.similar_texts(printed).collect()
    assert len(found) == len(rows) and all(row["component_id"] == root[row["doc_id"]] for row in found)
    assert len(set(root.values())) < len(root) - 25
    assert edit_walks.similar_texts(edit_walks.fingerprint_texts(nothing.select("doc_id", F.col("text").alias("fingerprint")), ["fingerprint"])).count() == 0
