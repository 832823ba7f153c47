"""Each run over a data folder against a plain version, value by value; the tables are made up for the test."""

from __future__ import annotations

import hashlib
import math
import os
import random
import re
import zlib
from collections import Counter, defaultdict

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tickwise.llm import queries

ENGLISH, GERMAN = "the cat and the dog went over the hill with".split(), "der hund und die katze gehen über den berg mit".split()


@pytest.fixture(scope="module")
def texts():
    draw = random.Random(12)
    made = {k: " ".join(draw.choices(GERMAN if k % 3 else ENGLISH, k=draw.randint(5, 60))) for k in range(450)}
    copied = " ".join(draw.choices(ENGLISH, k=60))
    return made | {3: None, 4: "", 5: " \n12 ", 21: copied, 24: copied, 27: copied.upper() + " end", 9: "a b", -1: "é√😀 Á \t x"}


@pytest.fixture(scope="module")
def vectors():
    draw = random.Random(13)
    made = {k: [draw.gauss(0, 1) for _ in range(8)] for k in range(160)}
    near = {k: [x + draw.gauss(0, 0.05) for x in made[k - 1]] for k in range(1, 160, 4)}
    return made | near | {50: None, 51: [0.0] * 8, 52: [None] + [1.0] * 7, 53: [float("nan")] * 8, 60: made[62]}


@pytest.fixture(scope="module")
def folder(tmp_path_factory, texts, vectors):
    path = tmp_path_factory.mktemp("tables")
    documents = {"doc_id": pa.array(texts, pa.int64()), "text": list(texts.values()), "source": [source(k) for k in texts],
                 "lang": [None if k % 7 == 0 else "de" if k % 3 else "en" for k in texts]}
    pq.write_table(pa.table(documents), path / "documents.parquet")
    pq.write_table(pa.table({"vec_id": pa.array(vectors, pa.int64()), "embedding": pa.array(vectors.values(), pa.list_(pa.float32())),
                             "label": pa.array([None if k % 10 == 9 else k // 80 for k in vectors], pa.int32())}), path / "embeddings.parquet")
    return str(path)


def source(k):
    return None if k % 5 == 0 else "web" if k % 5 < 4 else "books"


def remainder(k, parts):
    return zlib.crc32(str(k).encode()) % parts


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower(text):
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")


def groups(nodes, links):
    least = {node: node for node in nodes}
    for _ in nodes:
        for a, b in links:
            least[a] = least[b] = min(least[a], least[b])
    return least


def test_languages(spark, folder, texts):
    rows = queries.languages_of_documents(spark, folder).collect()
    assert {row.doc_id: row.held_out for row in rows} == {k: remainder(k, 3) == 1 for k in texts} and len(rows) == len(texts)
    assert {row.doc_id for row in rows if row.lang_pred == "und"} == {3, 4, 5}
    judged = [(row.lang_pred, "de" if row.doc_id % 3 else "en") for row in rows if row.held_out and row.doc_id > 9]
    assert sum(a == b for a, b in judged) >= 0.9 * len(judged) and all(0 <= row.score <= 1 for row in rows)


def test_mix(spark, folder, texts):
    sizes = Counter()
    for k, text in texts.items():
        sizes[source(k)] += len(words(text))
    weights, left, targets = {"books": 5, "web": 2, None: 1}, 1.5 * sum(sizes.values()), {}
    while len(targets) < 3:  # sources above twice their size stop there, and the others share the rest
        open_weight = sum(w for s, w in weights.items() if s not in targets)
        full = [s for s in weights if s not in targets and left * weights[s] / open_weight > 2 * sizes[s]]
        if not full:
            targets |= {s: left * w / open_weight for s, w in weights.items() if s not in targets}
        for s in full:
            targets[s] = 2.0 * sizes[s]
        left = 1.5 * sum(sizes.values()) - sum(targets.values())
    taken = Counter()
    rows = queries.mixed_documents(spark, folder).collect()
    for row in rows:
        name = source(row.doc_id)
        assert (row.size, row.source_size) == (len(words(texts[row.doc_id])), sizes[name]) and row.target == pytest.approx(targets[name])
        assert 0 <= row.taken <= 2 * row.size
        taken[name] += row.taken
    assert len(rows) == len(texts) and all(abs(taken[name] - targets[name]) <= 60 for name in targets)


def test_scores(spark, folder, texts):
    tokens = {k: [*words(lower(text)), None] for k, text in texts.items()}
    counts = Counter(token for k in texts if remainder(k, 7) != 2 for token in tokens[k])
    total = sum(counts.values())
    rows = queries.scored_documents(spark, folder).collect()
    assert len(rows) == len(texts)
    for row in rows:
        own = tokens[row.doc_id]
        assert (row.held_out, row.n_tokens, row.train_tokens) == (remainder(row.doc_id, 7) == 2, len(own), total)
        assert row.n_known == sum(counts[token] > 0 for token in own) and row.score < 0
        assert row.base_score == pytest.approx(sum(math.log10((counts[token] + 1) / (total + len(counts) + 1)) for token in own))


def test_near_copies(spark, folder, texts):
    sets = {}
    for k, text in texts.items():
        own = words(lower(text))
        sets[k] = {tuple(own[i:i + 5]) for i in range(max(len(own) - 4, 1))} if own else set()
    links = [(a, b) for a in sets for b in sets if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    least = groups(sets, links)
    rows = queries.near_duplicate_documents(spark, folder).collect()
    assert len(links) > 1 and sorted((r.doc_id, r.n_shingles, r.component_id) for r in rows) == sorted((k, len(s), least[k]) for k, s in sets.items())


def single(value):
    return pa.scalar(value, pa.float32()).as_py()


def usable(vectors):
    return {k: [single(x) for x in v] for k, v in vectors.items() if v and all(x is not None and math.isfinite(x) for x in v)}


def test_near_vectors(spark, folder, vectors):
    able = {k: v for k, v in usable(vectors).items() if any(v) and k % 10 != 9}
    links = [(a, b) for a in able for b in able if a < b and a // 80 == b // 80
             and sum(x * y for x, y in zip(able[a], able[b])) >= 0.98 * math.hypot(*able[a]) * math.hypot(*able[b])]
    least, degree = groups(vectors, links), Counter(k for link in links for k in link)
    rows = queries.near_duplicate_vectors(spark, folder).collect()
    assert len(links) > 10 and sorted((r.vec_id, r.n_links, r.component_id, r.kept) for r in rows) == sorted((k, degree[k], least[k], least[k] == k) for k in vectors)


def test_nearest_vectors(spark, folder, vectors):
    steps = {k: [math.floor(256 * x) for x in v] for k, v in usable(vectors).items()}
    expected = set()
    for q in (k for k in steps if k % 50 == 0):
        best = sorted((-sum(x * y for x, y in zip(steps[q], v)), k) for k, v in steps.items() if k != q)[:5]
        expected |= {(q, rank, k, -score) for rank, (score, k) in enumerate(best, 1)}
    rows = queries.nearest_vectors(spark, folder).select("query_id", "rank", "vec_id", "score").collect()
    assert len(rows) == 15 and {tuple(row) for row in rows} == expected


def test_token_files(spark, folder, texts):
    from tokenizers import Tokenizer

    library, start, expected = Tokenizer.from_file(f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json"), 0, []
    for k in sorted(texts):
        ids = [*library.encode(texts[k] or "", add_special_tokens=False).ids, 1]
        expected.append((k, start, len(ids), zlib.crc32(b"".join(i.to_bytes(4, "little") for i in ids))))
        start += len(ids)
    assert sorted(map(tuple, queries.token_files_of_documents(spark, folder).select("doc_id", "start", "n_tokens", "ids_crc32").collect())) == expected


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_pieces(spark, folder, texts):
    from sentencepiece import SentencePieceProcessor

    library = SentencePieceProcessor(model_file=f"{os.environ['TOKENIZER_DIR']}/piece_bpe_32k.model")
    ids = {k: library.encode(text or "") for k, text in texts.items()}
    expected = sorted((k, len(own), digest(",".join(map(str, own))), digest(library.decode(own))) for k, own in ids.items())
    assert sorted(map(tuple, queries.pieces_of_documents(spark, folder).collect())) == expected


def test_moved_middles(spark, folder, texts):
    forms = defaultdict(int)
    for row in queries.rearranged_documents(spark, folder).collect():
        text = texts[row.doc_id] or ""
        lines, seed = re.findall(r"[^\n]*\n|[^\n]+", text), digest(f"7:{row.doc_id}")
        first, second, _, form = (int(seed[k:k + 8], 16) for k in range(0, 32, 8))
        a, b = sorted((first % (len(lines) + 1), second % (len(lines) + 1)))
        prefix, middle, suffix = "".join(lines[:a]), "".join(lines[a:b]), "".join(lines[b:])
        name = "plain" if not text else "spm" if form % 100 < 50 else "psm"
        output = {"plain": text, "psm": f"<P>{prefix}<S>{suffix}<M>{middle}", "spm": f"<S>{suffix}<P>{prefix}<M>{middle}"}[name]
        sizes = (None, None) if name == "plain" else (len(prefix), len(middle))
        assert tuple(row) == (row.doc_id, len(lines), name, *sizes, digest(output), digest(text))
        forms[name] += 1
    assert sum(forms.values()) == len(texts) and len(forms) == 3
