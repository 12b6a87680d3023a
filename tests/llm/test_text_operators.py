"""Operators that classify, match, score and search texts, against brute force on small made-up rows."""

from __future__ import annotations

import math
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from corpus_pipeline import drop_contaminated, drop_near_duplicates
from folio.llm.decontamination import find_contamination
from folio.llm.katz import discounts, score_texts
from folio.llm.language_id import fit_languages, identify_language
from folio.llm.near_duplicates import near_duplicates
from folio.llm.search import build_index, search, text_queries
from folio.llm.storage import stored
from folio.llm.toxicity import fit_toxicity, score_toxicity
from folio.llm.wordhash import words

SCHEMA = "doc_id long, text string, lang string, score double"


def made_up_docs(spark, rows: int = 60):
    """Invented words, with near copies, exact copies, odd texts and a column that clashes with results."""
    r = np.random.default_rng(3)
    names = ["ba", "ke", "li", "mo", "nu", "pa", "ri", "so"]
    texts = [" ".join("".join(r.choice(names, 2)) for _ in range(r.integers(8, 60))) for _ in range(rows)]
    texts += [texts[0], texts[1] + " end", "start " + texts[1], texts[2].upper(), None, "", "  ", "one two", "One  two", "Ü" * 9000]
    return [(i, t, "aa", 0.5) for i, t in enumerate(texts)]


def split(text):
    return (text or "").encode().lower().split()


def test_words_follow_the_byte_rule():
    texts = ["A b\x0bc", None, "", " x ", "É é", "y" * 10000 + " y"]
    found = words(pa.array(texts))
    assert np.diff(found.bounds).tolist() == [len(split(t)) for t in texts]
    seen = {}
    for word, value in zip([w for t in texts for w in split(t)], found.hashes.tolist()):
        assert seen.setdefault(word, value) == value
    assert len(set(seen.values())) == len(seen)


def test_hashing_words_takes_little_memory():
    texts = pa.array(["some plain words " * 500] * 500)
    tracemalloc.start()
    found = words(texts)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert len(found.hashes) == 500 * 500 * 3 and peak < 16 * texts.nbytes


def test_near_duplicates_equal_brute_force(spark):
    rows = made_up_docs(spark)
    sets = {}
    for i, text, *_ in rows:
        w = split(text)
        sets[i] = {tuple(w[k : k + 5]) for k in range(len(w) - 4)} or ({tuple(w)} if w else set())
    lead = {i: i for i in sets}
    for a in sets:
        for b in sets:
            shared = len(sets[a] & sets[b])
            if a < b and shared and 100 * shared >= 80 * len(sets[a] | sets[b]):
                old, new = max(lead[a], lead[b]), min(lead[a], lead[b])
                lead = {k: new if v == old else v for k, v in lead.items()}
    got = near_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == {i: (len(sets[i]), lead[i]) for i in sets}
    assert near_duplicates(spark.createDataFrame([], SCHEMA)).count() == 0


def test_near_duplicates_with_missing_and_repeated_ids(spark):
    passage, rest, other, third = (" ".join(f"{c}{k}" for k in range(40)) for c in "prot")
    # The repeated row shares only a passage with document 3.
    rows = [(5, f"{passage} {rest}"), (5, f"{passage} {rest}"), (3, f"{passage} {other}"), (7, third), (None, third)]
    rows += [(None, "all alone"), (None, "two of a kind"), (None, "two of a kind"), (9, rest), (9, other)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = Counter((r.doc_id, r.component_id) for r in near_duplicates(docs).collect())
    assert got == {(5, 5): 2, (3, 3): 1, (7, 7): 1, (None, 7): 1, (None, None): 3, (9, 9): 2}
    kept = Counter(tuple(r) for r in drop_near_duplicates(spark, stored(docs, "docs"), "").collect())
    assert kept == Counter({row: 1 for row in rows if row != (None, third)})


def katz_by_hand(texts):
    """Word and pair probabilities from plain dictionaries: returns P(word), P(word | history) and the unseen words' share."""
    tokens = [[*split(t), "</s>"] for t in texts]
    words_seen = Counter(w for t in tokens for w in t)
    pairs_seen = Counter(p for t in tokens for p in zip(["<s>", *t], t))
    total = sum(words_seen.values())

    def reduced(counts):
        often = np.bincount([c for c in counts.values() if c <= 6], minlength=7)
        factor = discounts(often)
        return {k: c * factor[c] if c <= 5 else c for k, c in counts.items()}

    single = {w: c / (total + 1) for w, c in reduced(words_seen).items()}
    unknown = 1 - sum(single.values())
    after = {}
    for (h, w), c in reduced(pairs_seen).items():
        after.setdefault(h, {})[w] = c
    events = Counter(h for h, _ in pairs_seen.elements())
    weight = {
        h: (1 - sum(known.values()) / (events[h] + 1)) / max(unknown, 1 - sum(single[w] for w in known)) for h, known in after.items()
    }

    def pair(h, w):
        if w in after.get(h, {}):
            return after[h][w] / (events[h] + 1)
        return weight.get(h, 1) * single.get(w, unknown)

    return single, pair, unknown, after


def test_language_model_equals_plain_dictionaries(spark, monkeypatch):
    rows = made_up_docs(spark)
    learned = [r[1] for r in rows if r[0] % 3]
    single, pair, unknown, after = katz_by_hand(learned)
    for history in after:
        assert math.isclose(sum(pair(history, w) for w in single) + pair(history, "never seen"), 1, abs_tol=1e-9)
    counts = Counter(w for t in learned for w in [*split(t), "</s>"])
    total = sum(counts.values())
    # Chunks of a few texts, so that words and pairs are spread over many of them.
    for size in (1, 1 << 21):
        monkeypatch.setattr("folio.llm.katz.CHUNK_TOKENS", size)
        docs = spark.createDataFrame(rows, SCHEMA).repartition(5)
        got = {r.doc_id: r for r in score_texts(docs, F.col("doc_id") % 3 != 0).collect()}
        assert len(got) == len(rows)
        for i, text, *_ in rows:
            t = [*split(text), "</s>"]
            assert (got[i].n_tokens, got[i].n_known, got[i].train_tokens) == (len(t), sum(w in counts for w in t), total)
            assert math.isclose(got[i].base_score, sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in t))
            assert math.isclose(got[i].score, sum(math.log10(pair(h, w)) for h, w in zip(["<s>", *t], t)), abs_tol=1e-9)


def test_language_model_without_texts_or_anything_learned(spark):
    assert score_texts(spark.createDataFrame([], SCHEMA), F.lit(True)).count() == 0
    odd = spark.createDataFrame([(None, "one two", "aa", 0.5), (1, None, "aa", 0.5), (1, None, "aa", 0.5)], SCHEMA)
    got = score_texts(odd, F.lit(None).cast("boolean")).collect()
    assert sorted((r.doc_id or 0, r.n_tokens, r.n_known, r.train_tokens, r.score) for r in got) == [(0, 3, 0, 0, 0), (1, 1, 0, 0, 0), (1, 1, 0, 0, 0)]


@pytest.mark.parametrize("long", [0, 1000])
def test_search_equals_scoring_every_document(spark, monkeypatch, long):
    monkeypatch.setattr("folio.llm.search.LONG", long)
    rows = made_up_docs(spark)
    docs = spark.createDataFrame(rows, SCHEMA)
    index = build_index(docs)
    queries = text_queries(docs.where("doc_id % 20 = 0"), index)
    found = words(pa.array([r[1] for r in rows]))
    held = [Counter(found.hashes[a:b].view(np.int64).tolist()) for a, b in zip(found.bounds[:-1], found.bounds[1:])]
    sizes = np.diff(found.bounds)
    wanted = {}
    for q in queries.collect():
        wanted.setdefault(q["query"], {})[q["word"]] = q["idf"]
    assert {i: set(terms) for i, terms in wanted.items()} == {i: set(h) for i, h in enumerate(held) if i % 20 == 0 and h}
    got = {}
    for r in search(index, queries, 5).orderBy("query", "rank").collect():
        got.setdefault(r["query"], []).append(round(r["score"], 9))
    for query, terms in wanted.items():
        scores = [
            sum(idf * h[w] * 2.2 / (h[w] + 1.2 * (0.25 + 0.75 * n / sizes.mean())) for w, idf in terms.items() if w in h)
            for h, n in zip(held, sizes)
        ]
        assert got[query] == [round(s, 9) for s in sorted(scores, reverse=True)[:5] if s > 0]


def test_benchmark_items_are_found_inside_documents(spark):
    item = " ".join(f"word{k}" for k in range(30))
    rows = [(0, "before it " + item.upper() + " after it"), (1, "nothing of the kind here at all"), (2, None), (3, item[6:])]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    items = spark.createDataFrame([(7, item), (8, None), (9, "")], "item_id long, text string")
    got = {(r.doc_id, r.item_id): r for r in find_contamination(docs, items).collect()}
    assert set(got) == {(0, 7), (3, 7)} and got[0, 7].similarity == 1 and got[0, 7].first_word == 2
    assert find_contamination(docs, items.limit(0)).count() == 0


def test_contaminated_documents_without_an_id_are_dropped(spark, scratch):
    item = " ".join(f"word{k}" for k in range(30))
    spark.createDataFrame([(7, item)], "item_id long, text string").write.parquet(scratch + "/benchmark.parquet")
    docs = spark.createDataFrame([(None, item), (None, "clean"), (4, item), (4, "clean too")], "doc_id long, text string")
    assert {r.text for r in drop_contaminated(spark, docs, scratch).collect()} == {"clean", "clean too"}


def test_languages_and_rejection(spark):
    # Two made-up languages with different syllables.
    r = np.random.default_rng(5)
    kinds = {"xx": ["ba", "ke", "li"], "yy": ["zor", "thu", "wex"]}
    rows = [(i, " ".join("".join(r.choice(kinds[k], 3)) for _ in range(20)), k) for i, k in enumerate(["xx", "yy"] * 40)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = fit_languages(docs.where("doc_id < 60"))
    odd = spark.createDataFrame([(100, None, "xx"), (101, "12 34", "xx"), (102, "", None)], docs.schema)
    got = {x.doc_id: x for x in identify_language(docs.union(odd), model).collect()}
    assert all(got[i].lang_pred == k and got[i].accepted for i, _, k in rows)
    assert all(got[i].lang_pred == "und" and got[i].score == 0 and not got[i].accepted for i in (100, 101, 102))


def test_toxicity_on_held_out_texts(spark):
    # Invented texts; "grobnik" stands for an insult.
    r = np.random.default_rng(6)
    names = ["ba", "ke", "li", "mo", "nu"]
    rows = [(i, " ".join(["".join(r.choice(names, 3)) for _ in range(15)] + ["grobnik"] * (i % 4 == 0))) for i in range(400)]
    docs = spark.createDataFrame([*rows, (900, None), (901, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(300)], "doc_id long, toxic int")
    got = {x.doc_id: x for x in score_toxicity(docs, fit_toxicity(docs, labels)).collect()}
    assert all(got[i].predicted == int(i % 4 == 0) for i in range(300, 400))
    assert got[900].predicted == got[901].predicted == 0
    assert score_toxicity(docs, fit_toxicity(docs, labels.limit(0))).where("predicted = 1").count() == 0


def test_search_in_blocks_of_queries_equals_one_block(spark, monkeypatch):
    docs = spark.createDataFrame(made_up_docs(spark, 300), SCHEMA).repartition(3)
    index = build_index(docs)
    queries = text_queries(docs.where("doc_id % 20 = 0"), index)
    whole = sorted(search(index, queries, 5).collect())
    monkeypatch.setattr("folio.llm.search.QUERY_WORDS", 40)
    assert sorted(search(index, queries, 5).collect()) == whole
    assert len(whole) > 40


def test_search_without_documents_or_queries(spark):
    index = build_index(spark.createDataFrame([], SCHEMA))
    queries = text_queries(spark.createDataFrame([(1, "one two", "aa", 0.5)], SCHEMA), index)
    assert search(index, queries).count() == 0
    wordless = build_index(spark.createDataFrame([(1, None, "aa", 0.5), (2, " ", "aa", 0.5)], SCHEMA))
    unknown = spark.createDataFrame([(1, 5, 1.0)], "query long, word long, idf double")
    assert search(wordless, unknown).count() == 0
