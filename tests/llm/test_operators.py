"""Each operator against a brute-force version or a round trip, on small tables with odd rows.

All texts, pages, vectors and personal data below are made up for the tests.
"""

from __future__ import annotations

import gc
import hashlib
import math
import os
import random
import re
import time
import zlib
from collections import Counter

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from quoteflow.llm import (
    decontaminate, graph, jaccard, language, neighbors, packing, recurrent, repeats, surrogates, urls,
    warc,
)
from quoteflow.session import WORK_DIR_CONF

DOCS = "doc_id long, text string, lang string, n int, component_id string"
WORDS = [f"{a}{b}" for a in "ba ko mi tu re sol fen gar".split() for b in "ta no li ru s".split()]


def _texts(seed=3, n=60):
    rng = random.Random(seed)
    texts = [" ".join(rng.choices(WORDS, k=rng.randint(12, 90))) for _ in range(n)]
    for i in range(0, n, 4):  # edited copies
        words = texts[i].split(" ")
        words[rng.randrange(len(words))] = "changed"
        texts.append(" ".join(words))
    texts += [texts[1]] * 5 + [texts[1].upper(), None, "", " \t\n", "one", "ONE", "one  two", "x" * 5000,
                               "ab" * 900, "é ñ 你好   z", texts[2] + " " + texts[3]]
    return texts


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "en", None, "clash") for i, t in enumerate(_texts())]
    return spark.createDataFrame(rows, DOCS).repartition(3).cache()


@pytest.fixture(scope="module")
def empty(docs):
    return docs.limit(0)


def _groups(ids, links):
    parent = {i: i for i in ids}

    def root(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in links:
        a, b = root(a), root(b)
        parent[max(a, b)] = min(a, b)
    return {i: root(i) for i in ids}


def test_components_follow_long_chains(spark):
    pairs = [(i, i + 1) for i in range(1, 40)] + [(50, 60), (60, 50), (70, 70), (None, 3)]
    got = {r.id: r.component for r in graph.components(spark.createDataFrame(pairs, "a long, b long")).collect()}
    assert got == {**{i: 1 for i in range(2, 41)}, 60: 50}


def test_similar_documents_equal_brute_force(docs, empty):
    sets = {}
    for r in docs.collect():
        low = re.sub("[A-Z]", lambda m: m[0].lower(), r.text or "")
        words = re.findall(r"[^\x20\x09-\x0D]+", low)
        sets[r.doc_id] = {tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    links = [(a, b) for a in sets for b in sets if a < b and sets[a]
             and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    expected = _groups(sets, links)
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard.similar_documents(docs).collect()}
    assert got == {i: (len(s), expected[i]) for i, s in sets.items()}
    assert len(set(expected.values())) < len(expected) - 10
    assert jaccard.similar_documents(empty).count() == 0


def test_documents_near_a_large_group_do_not_meet_all_its_members(spark):
    # Made up for the test: 60 copies of one text with one word changed, and 30 with four.
    rng, text = random.Random(5), [f"w{k}" for k in range(150)]
    texts = [text]
    for k in range(90):
        words = list(text)
        for at in range(10 + rng.randrange(20), 150, 35) if k >= 60 else [rng.randrange(150)]:
            words[at] = f"new{k}-{at}"
        texts.append(words)
    sets = {i: {tuple(w[k:k + 5]) for k in range(146)} for i, w in enumerate(texts)}
    links = [(a, b) for a in sets for b in sets if a < b and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    docs = spark.createDataFrame([(i, " ".join(w)) for i, w in enumerate(texts)], "doc_id long, text string")
    assert {r.doc_id: r.component_id for r in jaccard.similar_documents(docs).collect()} == _groups(sets, links)

    order = tuple(spark.sparkContext.broadcast(x) for x in jaccard.frequent_shingles(docs))
    asked = spark.createDataFrame([(i, 146, 0) for i in range(61, 91)], "a long, n long, h long")
    members = spark.createDataFrame([(0, i, 146) for i in range(61)], "h long, b long, m long")
    pairs = {(r.a, r.b) for r in jaccard._near_large_groups(asked, members, docs, order, 5, 80).collect()}
    assert pairs >= {(b, a) for a, b in links if a < 61 <= b}
    assert len(pairs) < 100  # of 30 * 61


def test_small_groups_and_large_ones_give_the_same_components(docs, monkeypatch):
    expected = sorted(jaccard.similar_documents(docs, percent=40).collect())
    monkeypatch.setattr(jaccard, "FEW_MEMBERS", 0)
    assert sorted(jaccard.similar_documents(docs, percent=40).collect()) == expected


def test_suffix_array_sorts_all_suffixes():
    rng = random.Random(1)
    for k in range(200):
        texts = [bytes(rng.choices(b"ab" if k % 2 else b"abc\x00\xff", k=rng.randint(0, 14))) for _ in range(3)]
        got = [texts[f][i:] for f, i in repeats.suffix_array(texts)]
        assert got == sorted(t[i:] for t in texts for i in range(len(t)))


def test_repeats_equal_brute_force(docs, empty, monkeypatch):
    monkeypatch.setattr(repeats, "SORTED_FRAGMENTS", 3)  # spread large groups over several tasks
    seen, expected = set(), {}
    for r in docs.orderBy("doc_id").collect():
        data = (r.text or "").encode()
        gone = np.zeros(len(data), bool)
        for p in range(len(data) - 99):
            if data[p:p + 100] in seen:
                gone[p:p + 100] = True
            seen.add(data[p:p + 100])
        runs = int((gone & ~np.concatenate([[False], gone[:-1]])).sum()) if len(data) else 0
        expected[r.doc_id] = (len(data), int(gone.sum()), runs, bytes(b for b, g in zip(data, gone) if not g))
    got = {r[0]: (*r[1:4], bytes(r[4])) for r in repeats.without_repeats(docs).collect()}
    assert got == expected
    assert repeats.without_repeats(empty).count() == 0


def test_packing_round_trip(docs, empty):
    from tokenizers import Tokenizer

    folder = os.environ["TOKENIZER_DIR"]
    path = os.path.join(folder, packing.TOKENIZER_FILE)
    tokenizer = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    pieces = packing.pack_documents(docs, path, window=64).toPandas().sort_values(["sequence_id", "offset"])
    sizes = pieces.groupby("sequence_id")["length"].sum()
    assert (sizes.iloc[:-1] == 64).all() and (pieces["length"] > 0).all()
    assert (pieces.groupby("sequence_id")["length"].cumsum() - pieces["length"] == pieces["offset"]).all()
    by_doc = {i: b"".join(p.sort_values("start")["ids"].map(bytes)) for i, p in pieces.groupby("doc_id")}
    for r in docs.collect():
        ids = tokenizer.encode(r.text or "", add_special_tokens=False).ids + [1]
        assert np.frombuffer(by_doc[r.doc_id], "<u4").tolist() == ids
    assert packing.pack_documents(empty, path).count() == 0


def test_cutting_keeps_nothing_of_past_batches():
    ids = [np.arange(n, dtype="<u4").tobytes() for n in (5, 90, 1, 32)]
    batch = pa.RecordBatch.from_arrays(
        [pa.array([7, 8, 9, 9]), pa.array(ids), pa.array([30, 35, 125, 126])], ["doc_id", "ids", "at"])
    pieces = pa.Table.from_batches(packing.cut([batch, batch.slice(1), batch.slice(4)], 32)).to_pylist()
    assert [(p["doc_id"], p["start"], p["length"], p["sequence_id"], p["offset"]) for p in pieces[:8]] == [
        (7, 0, 2, 0, 30), (7, 2, 3, 1, 0), (8, 0, 29, 1, 3), (8, 29, 32, 2, 0), (8, 61, 29, 3, 0), (9, 0, 1, 3, 29),
        (9, 0, 2, 3, 30), (9, 2, 30, 4, 0)]
    assert pieces[8:] == pieces[2:8] and all(zlib.crc32(p["ids"]) == p["ids_crc32"] for p in pieces)
    assert b"".join(p["ids"] for p in pieces[:8]) == b"".join(ids)
    gc.collect()
    before = len(gc.get_objects())
    for _ in packing.cut([batch] * 200, 32):
        pass
    gc.collect()
    assert len(gc.get_objects()) < before + 200


def test_packing_knows_added_tokens_inside_texts(spark):
    from tokenizers import Tokenizer

    folder = os.environ["TOKENIZER_DIR"]
    tokenizer = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    texts = ["a <|endoftext|> b", "<|endoftext|>", "x  <|endoftext|><|endoftext|>\n\n y", "<|endoftext| >", "é<|endoftext|>'s"]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    pieces = packing.pack_documents(table, os.path.join(folder, packing.TOKENIZER_FILE)).collect()
    got = {p.doc_id: np.frombuffer(p.ids, "<u4").tolist() for p in pieces}
    assert got[0] == [64, 220, 50256, 275, 1]
    assert got == {i: tokenizer.encode(t, add_special_tokens=False).ids + [1] for i, t in enumerate(texts)}


def test_a_filter_on_the_score_does_not_compute_languages_twice(docs, capsys):
    language.identify(docs, language.learn_profiles(docs)).where("score >= 0.2").explain()
    assert capsys.readouterr().out.count("ArrowEvalPython") == 1


def test_languages_are_told_apart_on_held_out_texts(spark, docs, empty):
    kinds = {"aa": "lom dur ekka ponti sarel".split(), "bb": "шув крон дэла мисто".split(), "cc": "quix jaz wopp yxel".split()}
    rng = random.Random(2)
    rows = [(i, " ".join(rng.choices(kinds[k], k=20)), k) for i in range(90) for k in [rng.choice(list(kinds))]]
    rows += [(100, None, "aa"), (101, "12 !? \U0001F600", None), (102, "", "bb")]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string").withColumn("score", F.lit("x"))
    found = language.identify(table, language.learn_profiles(table.where("doc_id < 60"))).collect()
    assert all(r.lang_pred == r.lang and 0 < r.score <= 1 for r in found if r.doc_id < 90)
    assert {(r.lang_pred, r.score) for r in found if r.doc_id >= 100} == {("und", 0.0)}
    nothing = language.learn_profiles(empty)
    assert {r.lang_pred for r in language.identify(docs, nothing).collect()} == {"und"}


def test_vector_links_equal_brute_force(spark):
    rng = np.random.default_rng(4)
    base = rng.normal(size=(40, 8))
    vectors = np.concatenate([base, base[:25] + rng.normal(size=(25, 8)) * 0.15, base[:3], base[:3] * 7.0])
    rows = [(i, [float(x) for x in v], int(i % 2)) for i, v in enumerate(vectors)]
    rows += [(200, None, 0), (201, [0.0] * 8, 0), (202, [1.0, None] + [0.0] * 6, 0), (203, rows[0][1], None),
             (204, [float("nan")] * 8, 0), (205, [], 1), (206, [float("inf")] * 8, 1)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    unit = vectors / np.linalg.norm(vectors, axis=1)[:, None]
    links = [(a, b) for a in range(len(unit)) for b in range(len(unit))
             if a != b and a % 2 == b % 2 and unit[a] @ unit[b] >= 0.93]
    groups, counts = _groups([r[0] for r in rows], links), Counter(a for a, _ in links)
    old = neighbors.CELL_ROWS
    neighbors.CELL_ROWS = 6  # several cells even for a small table
    try:
        got = neighbors.similar_vectors(table).collect()
    finally:
        neighbors.CELL_ROWS = old
    assert {r.vec_id: (r.n_links, r.component_id, r.kept) for r in got} == {
        i: (counts[i], g, i == g) for i, g in groups.items()}
    assert links and neighbors.similar_vectors(table.limit(0)).count() == 0


def test_edited_benchmark_copies_are_found_and_clean_texts_left(spark, docs):
    rng = random.Random(9)
    item = [f"item{k}" for k in rng.sample(range(900), 40)]
    edited = item[:8] + ["new"] + item[9:20] + item[22:33] + ["other", "words"] + item[33:]
    around = " ".join(rng.choices(WORDS, k=200))
    rows = [(1, f"{around} {' '.join(item)} {around}"), (2, f"{around} {' '.join(edited).title()}, {around}"),
            (3, around), (4, None), (5, ""), (6, " ".join(item[:6]) + " " + around)]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    items = spark.createDataFrame([(7, " ".join(item)), (8, None), (9, "two words")], "item_id long, text string")
    found = {r.doc_id: r for r in decontaminate.contaminated(table, items).collect()}
    assert set(found) == {1, 2} and found[1].score == 1 and found[1].item_id == 7
    assert around.split() == table.where("doc_id = 1").first().text.split()[:found[1].start_word]
    assert {r.doc_id for r in decontaminate.without_items(table, items).collect()} == {3, 4, 5, 6}
    assert decontaminate.contaminated(table, items.limit(0)).count() == 0
    assert decontaminate.without_items(docs, items).count() == docs.count()


def test_every_edited_copy_that_scores_enough_is_found(spark):
    rng = random.Random(12)
    item = [f"item{k}" for k in rng.sample(range(900), 40)]
    fifth = [f"new{k}" if k % 5 == 2 else w for k, w in enumerate(item)]
    pairs = [w for k in range(0, 40, 2) for w in (*item[k:k + 2], f"new{k}")][:-1]  # no three words intact
    copies = [fifth, pairs]
    for k in range(150):
        share = rng.choice((0.1, 0.2, 0.25))
        copies.append([x for w in item for x in ([w] if rng.random() > share else
                                                 rng.choice(([], ["new"], [w, "new"])))])
    texts = [rng.choices(WORDS, k=30) + c + rng.choices(WORDS, k=30) for c in copies]
    items = spark.createDataFrame([(7, " ".join(item))], "item_id long, text string")
    code = {w: k + 2 for k, w in enumerate(sorted({w for t in [item, *texts] for w in t}))}
    expected = {}
    for i, text in enumerate(texts):
        score = decontaminate.align(*(np.array([[code[w] for w in t]]) for t in (item, text)))[0][0] / 40
        if score >= 0.5:
            expected[i] = score
    assert expected[0] == 0.6 and 1 in expected and 50 < len(expected) < len(texts)

    def found(rows):
        table = spark.createDataFrame([(i, " ".join(texts[i])) for i in rows], "doc_id long, text string")
        return {r.doc_id: r.score for r in decontaminate.contaminated(table, items).collect()}

    assert found([0]) == {0: 0.6} and found([0] * 500) == {0: 0.6}  # alone, and its own seeds frequent
    assert found(range(len(texts))) == expected


def test_surrogates_keep_format_and_distinctness(spark):
    text = ("Write to jo.lim34@mail7.example.com or +1 (068) 555-2748 from 97.51.17.173, card 4550829304294745. "
            "Dr. Anna Schmidt met Peter Jones. Later Schmidt left.")
    table = spark.createDataFrame([(1, text), (2, text), (3, None), (4, "clean text of 3 words"), (5, "")],
                                  "doc_id long, text string")
    got = {r.doc_id: r for r in surrogates.with_surrogates(table, "key").collect()}
    new = got[1].text
    assert new == got[2].text and got[1].n_entities == 7
    assert re.fullmatch(r"Write to [a-z]{2}\.[a-z]{3}\d\d@[a-z]{4}\d\.[a-z]{7}\.com or \+1 \(\d{3}\) \d{3}-\d{4} from "
                        r"[\d.]+, card \d{16}\. Dr\. (\w+) (\w+) met (\w+) \w+\. Later \2 left\.", new)
    for private in ("jo.lim34", "555-2748", "97.51.17.173", "4550829304294745", "Schmidt", "Jones"):
        assert private not in new
    assert (got[3].text, got[4].text, got[5].text) == (None, "clean text of 3 words", "")
    own = surrogates.Surrogates("key")
    assert len({own.surrogate("phone", f"555-{i:04d}") for i in range(3000)}) == 3000
    female = surrogates.GIVEN_NAMES["latin", "female"].split()
    assert sorted(own.name(n) for n in female) == sorted(female)
    assert surrogates.Surrogates("other").replace(text)[0] != new


@pytest.mark.parametrize("private", [
    # Made-up people and numbers.
    "+33 1 23 45 67 89", "06 12 34 56 78", "+12025550123", "+33612345678", "+49 151 12345678", "030/1234567",
    "612 34 56 78", "+34 612 345 678", "+1 (202) 555-0123", "Jennifer Smith", "Jürgen Müller", "Chloé Lefèvre",
    "Javier Hernández", "Éric Dupont", "my name is Quorra Zimbel", "ich heiße Torvin Kelbach", "je m'appelle Ysolde Brunet",
    "me llamo Xiomar Tellez"])
def test_phones_and_names_of_every_language_are_replaced(private):
    new, n = surrogates.Surrogates("key").replace(f"so {private}, then")
    assert n == 1 and new.startswith("so ") and new.endswith(", then") and len(new.split()) == len(private.split()) + 2
    if private[-1].isdigit():
        assert re.sub(r"\d", "0", new) == re.sub(r"\d", "0", f"so {private}, then") and private not in new
    else:
        assert not set(private.split()[-2:]) & set(re.findall(r"[\w']+", new))


def test_archives_round_trip(spark):
    rows = [(1, "http://a.example/x y\n", "<p>é</p>\r\n\r\nend"), (2, None, None), (3, "no scheme", ""),
            (4, "https://b.example/" + "p" * 3000, "<p>é</p>\r\n\r\nend"), (5, "http://a.example/x y\n", "q" * 100_000)]
    rows += [(10 + i, "http://same.example/", f"page {i % 40}") for i in range(90)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").withColumn("key", F.lit("clash"))
    last = {h or "": i for i, _, h in rows}
    got = {r.page_id: r for r in warc.archived_pages(pages).collect()}
    assert set(got) == {r[0] for r in rows}
    for i, _, html in rows:
        data, first = (html or "").encode(), last[html or ""]
        assert (got[i].payload_bytes, got[i].payload_digest) == (len(data), warc.payload_digest(data))
        assert (got[i].record_type, got[i].refers_to) == (("response", None) if i == first else ("revisit", first))
    assert warc.archived_pages(pages.limit(0)).count() == 0


def test_url_rules_and_templates(spark):
    rules = (("shop.test", "/sale/1", "block"), ("shop.test", "/help/", "allow"), ("test", "/x/", "allow"))
    rows = [(i, f"http://WWW.shop.test/sale/1{i}") for i in range(40)] + [(100 + i, f"http://www.shop.test/help/{i}?q") for i in range(40)]
    rows += [(200, "http://www.shop.test/sale/77"), (201, "https://other.test/a/b#c"), (202, None), (203, "mailto:a"),
             (204, "http://shop.test.evil/sale/1"), (205, "http://m.test/x/" + "d/" * 500), (206, "http://h.test")]
    got = {r.page_id: r for r in urls.judge_urls(spark.createDataFrame(rows, "page_id long, url string"), rules).collect()}
    assert len(got) == len(rows)
    assert (got[0].host, got[0].path, got[0].rule, got[0].verdict) == ("www.shop.test", "/sale/10", "shop.test/sale/1", "block")
    assert (got[100].path, got[100].verdict) == ("/help/0", "allow")
    assert (got[200].rule, got[200].verdict) == (None, "block")  # learned from its template
    assert got[201].verdict == "allow" and (got[202].host, got[202].path, got[203].host) == ("", "", "")
    assert (got[204].rule, got[205].rule, got[206].path) == (None, "test/x/", "")
    assert urls.judge_urls(spark.createDataFrame(rows, "page_id long, url string").limit(0)).count() == 0


def test_model_is_a_distribution_and_beats_word_counts(spark, docs):
    top = pd.DataFrame({"word": np.arange(10, 60), "n": np.arange(50, 0, -1)})
    lexicon = recurrent.Lexicon(top, 1500, 80, vocabulary=30)
    model = recurrent.RecurrentModel(lexicon.frequencies, lexicon.end)
    for context in ([], [3], [5, 9]):
        whole = [np.array([*context, w]) for w in range(len(lexicon.frequencies))]
        given = model.score([np.array(context)])[0] if context else 0.0
        assert np.exp(model.score(whole) - given).sum() == pytest.approx(1, abs=1e-4)
    rng = random.Random(6)
    kinds = [[f"{k}{i}" for i in range(30)] for k in ("p", "q")]
    rows = [(i, " ".join(rng.choices(kinds[i % 2], k=60))) for i in range(400)] + [(900, None), (901, "unseen")]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    got = recurrent.score_documents(table, table.where("doc_id < 300")).toPandas().set_index("doc_id").sort_index()
    assert got.loc[900, "n_tokens"] == 1 and got.loc[901, "n_known"] == 1 and (got["score"] < 0).all()
    held = got.loc[300:399]
    assert (held["score"] > held["base_score"]).mean() > 0.9
    nothing = recurrent.score_documents(table.limit(3), table.limit(0)).collect()
    assert {(r.train_tokens, r.n_known, r.base_score) for r in nothing} == {(0, 0, 0.0)}


def test_copies_are_reported_from_their_first_to_their_last_word(spark):
    item = [f"item{i}" for i in range(20)]
    copies = [item, item[:8] + item[11:], item[:8] + ["new", "words", "here"] + item[8:], item[3:],
              item[:15] + ["other"] + item[16:]]
    rows = [(i, " ".join([f"w{k}" for k in range(50)] + copy + ["end"] * i)) for i, copy in enumerate(copies)]
    found = decontaminate.contaminated(spark.createDataFrame(rows, "doc_id long, text string"),
                                       spark.createDataFrame([(7, " ".join(item))], "item_id long, text string"))
    assert {r.doc_id: (r.start_word, r.end_word) for r in found.collect()} == {
        i: (50, 50 + len(copy)) for i, copy in enumerate(copies)}


def test_items_of_one_and_two_words(spark):
    texts = ["we saw Blue Heron, twice", "a heron is blue", "Heron", "", None, "blue"]
    found = decontaminate.contaminated(
        spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"),
        spark.createDataFrame([(1, "blue heron"), (2, "heron"), (3, ""), (4, None)], "item_id long, text string"))
    assert sorted(tuple(r) for r in found.collect()) == [(0, 1, 1.0, 2, 4), (2, 2, 1.0, 0, 1)]


def _plain_templates(shapes, most):
    """Templates of one host's ``{shape: (labelled, bad)}`` by plain recursion from the root."""
    out = {}

    def grow(members, depth, above):
        below = {}
        for shape in members:
            if len(shape) == depth:
                out[shape] = "/".join(above)
            else:
                below.setdefault(shape[depth], []).append(shape)
        sums = {s: [sum(shapes[m][k] for m in own) for k in (0, 1)] for s, own in below.items()}
        runs, head = [], None
        for share, s, n in sorted(((bad + 0.5) / (n + 1), s, n) for s, (n, bad) in sums.items() if n):
            if head:
                pooled = (share * (n + 1) + head[0] * (head[1] + 1)) / (n + head[1] + 2)
                spread = math.sqrt(pooled * (1 - pooled) * (1 / (n + 1) + 1 / (head[1] + 1)))
            if not head or share - head[0] > urls.SAME_BELOW_Z * spread:
                runs, head = [*runs, []], (share, n)
            runs[-1].append(s)
        runs.append([s for s, (n, _) in sums.items() if not n])
        if len(below) > most:
            runs = [list(below)]
        for run in filter(None, runs):
            name = "*" if len(below) > most else "|".join(sorted(run))
            grow([m for s in run for m in below[s]], depth + 1, [*above, name])

    grow(list(shapes), 0, [])
    return out


def test_templates_equal_a_plain_path_tree(spark, monkeypatch):
    monkeypatch.setattr(urls, "MOST_BRANCHES", 4)
    rng = random.Random(8)
    hosts = {}
    for host in ("a.org", "b.org", ""):
        shapes = hosts[host] = {("",): (3, 1), ("a",) * 10: (1, 0), ("a",) * 9 + ("b",): (9, 9), ("x" * 3000,): (0, 0)}
        for _ in range(60):
            shape = tuple(rng.choice("abcdef"[:rng.randint(2, 6)]) for _ in range(rng.randint(1, 5)))
            n = rng.choice([0, 2, 40])
            shapes[shape] = (n, rng.choice([0, n // 2, n]))
    rows = [(h, list(s), *n) for h, shapes in hosts.items() for s, n in shapes.items()]
    got = urls.path_templates(spark.createDataFrame(rows, "host string, shape array<string>, n long, bad long"))
    found = {(r.host, tuple(r["shape"])): r.template for r in got.collect()}
    assert len(found) == len(rows)
    for host, shapes in hosts.items():
        assert {s: found[host, s] for s in shapes} == _plain_templates(shapes, 4)


def test_word_counts_score_as_their_formula_says(spark, monkeypatch):
    monkeypatch.setattr(recurrent, "COUNTED_WORDS", 3)  # the other words are joined
    texts = [(1, "a b A c d"), (2, "a\tb e"), (2, "a\tb e"), (3, None), (4, ""), (5, "f f a"), (6, "G c g")]
    table = spark.createDataFrame(texts, "doc_id long, text string")
    tokens = [(i, [*(t or "").lower().split(), None]) for i, t in texts]
    counts = Counter(w for i, words in tokens if i < 5 for w in words)
    total = sum(counts.values())
    want = sorted((i, len(words), sum(counts[w] > 0 for w in words), total, pytest.approx(sum(
        math.log10((counts[w] + 0.5) / (total + 0.5 * (len(counts) + 1))) for w in words)))
        for i, words in tokens)
    got = recurrent.score_documents(table, table.where("doc_id < 5")).orderBy("doc_id").collect()
    assert [tuple(r)[:5] for r in got] == want and got[1] == got[2]


def test_texts_of_many_batches_are_scored_together():
    words = np.sort(recurrent.tx.word_hashes(*recurrent.tx.utf8(pa.array(["a b"])))[0])
    lexicon = recurrent.Lexicon(pd.DataFrame({"word": words.view(np.int64), "n": [3, 2]}), 9, 5)
    batch = pa.RecordBatch.from_arrays([pa.array([1, None, 3]), pa.array(["a b c", None, "b"])], ["doc_id", "text"])
    (tables, texts), = recurrent.counted_texts([batch] * 4, lexicon)
    assert [len(t) for t in texts] == [4, 1, 2] * 4 and all(t[-1] == lexicon.end for t in texts)
    rows = pa.Table.from_batches(tables).to_pylist()
    assert [(r["doc_id"], r["n_tokens"], r["n_known"], len(r["rare"])) for r in rows] == [
        (1, 4, 2, 1), (None, 1, 0, 0), (3, 2, 1, 0)] * 4
    assert [len(t) for _, t in recurrent.counted_texts([batch] * 4, lexicon, size=8)] == [6, 6]


def test_model_learns_from_every_training_document(spark, monkeypatch):
    monkeypatch.setattr(recurrent, "WARM_UP_DOCUMENTS", 0)
    rows = [(i, " ".join(WORDS[i:i + 9])) for i in range(8)]
    schema = "doc_id long, text string"
    top = recurrent.word_counts(spark.createDataFrame(rows, schema)).orderBy("word").toPandas()
    lexicon = recurrent.Lexicon(top, int(top["n"].sum()), len(top))

    def learned(texts):
        return recurrent.train_model(spark.createDataFrame(texts, schema).coalesce(1), lexicon).p["embed"]

    whole = learned(rows)
    for i in (0, 3, 7):
        assert not np.array_equal(whole, learned(rows[:i] + [(i, "")] + rows[i + 1:]))


def test_checksum_of_kept_bytes(docs):
    kept = repeats.without_repeats(docs.where("doc_id = 0")).select(F.sha2("kept", 256)).first()[0]
    assert kept == hashlib.sha256(docs.where("doc_id = 0").first().text.encode()).hexdigest()


def test_texts_without_a_repeat_leave_no_rows_on_storage(spark, tmp_path):
    rng = random.Random(5)
    rows = [(i, rng.randbytes(200).hex()) for i in range(40)]
    spark.conf.set(WORK_DIR_CONF, str(tmp_path))
    try:
        assert repeats.repeated_spans(spark.createDataFrame(rows, "doc_id long, text string")).count() == 0
    finally:
        spark.conf.unset(WORK_DIR_CONF)
    written = [spark.read.parquet(str(folder)).count() for folder in tmp_path.iterdir()]
    assert written and not any(written)


@pytest.mark.parametrize("text, gone", [
    ("Dr. Anna Schmidt came. Later Anna left.", ["Anna", "Schmidt"]),
    ("Anna came. It was Anna Schmidt.", ["Anna", "Schmidt"]),
    ("Señor Javier Hernández López vive. López.", ["Javier", "Hernández", "López"]),
    ("Signed JOHN SMITH here", ["JOHN", "SMITH"]),
    ("call 06 12 34 56 78 or +33 1 23 45 67 89", ["12 34", "23 45"]),
])
def test_every_mention_of_a_person_is_replaced(text, gone):
    new, _ = surrogates.Surrogates("key").replace(text)
    assert len(new) > 5 and not any(part in new for part in gone), new


@pytest.mark.parametrize("text", [
    "12.500.000 euro", "10 000 000 people", "from 1999 2000 2001 on", "at Victoria Station", "100.000.000 a year"])
def test_amounts_years_and_places_stay(text):
    assert surrogates.Surrogates("key").replace(text) == (text, 0)


def test_unbroken_text_takes_time_in_proportion():
    own = surrogates.Surrogates("key")
    for filler in ("a", "0", "A", "a.", "f-", "x@", "1 "):
        took = []
        for size in (100_000, 400_000):
            start = time.process_time()
            own.replace(filler * (size // len(filler)))
            took.append(time.process_time() - start)
        assert took[1] < 12 * took[0] + 0.5, filler


def test_keys_are_drawn_unless_set(spark):
    assert surrogates.session_key(spark) != surrogates.session_key(spark)

