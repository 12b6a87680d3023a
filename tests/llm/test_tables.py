"""The queries over whole tables, against plain Python on a folder of small made-up tables."""

from __future__ import annotations

import hashlib
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest

import corpus_pipeline
from folio.llm import queries as q
from folio.llm.token_ids import encoder, tokenizer_path
from folio.llm.wordhash import shingle_sets, words

WORDS = "the plain river runs under a stone bridge while seven birds watch two boats pass slowly toward town".split()


def sentence(rng: np.random.Generator, n: int) -> str:
    return " ".join(rng.choice(WORDS, n)) + "."


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    path, rng = str(tmp_path_factory.mktemp("tables")), np.random.default_rng(5)
    texts = [sentence(rng, int(rng.integers(1, 300))) for _ in range(120)]
    texts += [None, "", " \n", "one two three", "one two THREE", "x", "a<|endoftext|>. İ. b", texts[3], texts[4] + " more"]
    texts += [texts[5].replace("river", "stream", 1), "The  " + texts[6][4:]]
    # Repeated and missing ids, and columns that share their names with columns used inside.
    docs = [(i, t, "en", f"s{i % 3}", len(t or ""), i * 5, "key") for i, t in enumerate(texts)]
    docs += [(3, texts[3], "en", "s0", 1, 555, None), (None, texts[9], None, None, None, 777, "k")]
    types = "doc_id long, text string, lang string, source string, n_chars long, id long, key string"
    spark.createDataFrame(docs, types).coalesce(2).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([(i, i % 2, int(i % 7 == 0)) for i in range(100)], "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    spark.createDataFrame([(1, texts[8]), (2, None)], "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    pages = [(i, f"u{i}", None if i == 3 else "<p>é " * (i % 5) * 400) for i in range(40)] + [(7, "u", "x"), (None, None, "<b>" * 30000)]
    spark.createDataFrame(pages, "page_id long, url string, html string").write.parquet(f"{path}/pages.parquet")
    return path


def documents(spark, folder) -> list:
    return spark.read.parquet(f"{folder}/documents.parquet").collect()


@pytest.mark.parametrize("count", range(7))
def test_batches_of_few_words(count):
    text = " ".join(WORDS[:count])
    assert np.diff(shingle_sets(words(pa.array([text, None])), 5).bounds).tolist() == [max(count > 0, count - 4), 0]


def test_near_duplicates_equal_brute_force(spark, folder):
    rows = documents(spark, folder)

    def shingles(text: str | None) -> set:
        found = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        return {tuple(found[i : i + 5]) for i in range(max(len(found) - 4, 1))} if found else set()

    sets, group = [shingles(r.text) for r in rows], list(range(len(rows)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 80 * len(a | b):
                group = [group[j] if g == group[i] else g for g in group]
    least = {g: min((r.doc_id for r, h in zip(rows, group) if h == g and r.doc_id is not None), default=None) for g in group}
    wanted = sorted((str(r.doc_id), len(s), str(least[g])) for r, s, g in zip(rows, sets, group))
    found = q.near_duplicate_documents(spark, folder).collect()
    assert sorted((str(r.doc_id), r.n_shingles, str(r.component_id)) for r in found) == wanted


def test_stored_and_packed_ids_are_the_library_s(spark, folder):
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(tokenizer_path())

    def ids(text: str | None, end: int) -> np.ndarray:
        return np.array([*library.encode(text or "", add_special_tokens=False).ids, end], "<u4")

    rows = documents(spark, folder)
    stored = q.stored_token_ids(spark, folder).collect()
    assert sorted((str(r.doc_id), r.ids_crc32) for r in stored) == sorted((str(r.doc_id), zlib.crc32(ids(r.text, 2).tobytes())) for r in rows)
    packed = q.packed_documents(spark, folder).collect()
    assert sorted((str(r.doc_id), r.length, r.ids_crc32) for r in packed) == sorted(
        (str(r.doc_id), len(own := ids(r.text, 1)), zlib.crc32(own.tobytes())) for r in rows
    )


@pytest.mark.parametrize("text", ["<|endoftext|>", "a <|endoftext|>. b", "x<|startoftext|>", "İ.", "İ's İ, I.", "(İ) ẞ! ǅ."])
def test_special_tokens_and_letters_that_lower_to_two(text):
    from tokenizers import Tokenizer

    wanted = Tokenizer.from_file(tokenizer_path()).encode(text, add_special_tokens=False).ids
    assert np.frombuffer(encoder(tokenizer_path())(text), "<u4").tolist() == wanted


def test_archived_pages_keep_their_payloads(spark, folder):
    pages = spark.read.parquet(f"{folder}/pages.parquet").collect()
    payloads = [(p.page_id, (p.html or "").encode()) for p in pages]
    wanted = []
    for page, body in payloads:
        best = max((p or -1 for p, other in payloads if other == body), default=page)
        revisit = len(body) >= 1000 and best != (page or -1)
        wanted.append((page, len(body), hashlib.sha1(body).hexdigest(), "revisit" if revisit else "response", best if revisit else None))
    assert sorted(map(str, map(tuple, q.archived_pages(spark, folder).collect()))) == sorted(map(str, wanted))


def test_search_equals_scoring_every_document(spark, folder):
    rows = documents(spark, folder)
    texts = [re.findall(r"[^\x20\x09-\x0D]+", (r.text or "").lower()) for r in rows]
    mean = sum(map(len, texts)) / len(texts)
    idf = {w: np.log(1 + (len(texts) - n + 0.5) / (n + 0.5)) for w in set().union(*texts) for n in [sum(w in t for t in texts)]}

    def score(query: list[str], text: list[str]) -> float:
        counts = {w: text.count(w) for w in set(query) & set(text)}
        return sum(idf[w] * 2.2 * c / (c + 1.2 * (0.25 + 0.75 * len(text) / mean)) for w, c in counts.items())

    hits = q.similar_documents(spark, folder).collect()
    asked = [i for i, r in enumerate(rows) if r.doc_id is not None and r.doc_id % 20 == 0 and texts[i]]
    assert {r.query for r in hits} == {rows[i].doc_id for i in asked}
    for i in asked:
        found = sorted((r.score for r in hits if r.query == rows[i].doc_id), reverse=True)
        assert np.allclose(found, sorted((s for t in texts if (s := score(texts[i], t))), reverse=True)[:10])


def test_pipeline_stages_keep_other_columns(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[2:4]:
        kept = stage(spark, docs, folder)
        assert kept.columns == docs.columns
        assert {tuple(r) for r in kept.collect()} <= {tuple(r) for r in docs.collect()}
    kept = {r.doc_id for r in corpus_pipeline.drop_contaminated(spark, docs, folder).collect()}
    assert 8 not in kept and {0, 1, 2} <= kept
    assert corpus_pipeline.run(spark, folder).columns[:2] == ["doc_id", "piece"]
