"""The secret scan against regular expressions applied one text at a time.

All credentials here are made up for the test.
"""

from __future__ import annotations

import hashlib
import re

from folio.llm.secret_scan import find_secrets, secret_report

ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII
)
KEY, HEX, RANDOM = "AKIA" + "Q7" * 8, "0123456789abcdef" * 2, "aB3dE5gH7jK9lM1nO3pQ5rS7tU9vW1xY3zA5bC7d"


def strong_spans(text: str | None) -> list[str]:
    text = text or ""
    found = [(m.start(), 0, f"assign:{m.start()}:{m.end()}") for m in ASSIGN.finditer(text) if len(m[2]) >= 8]
    found += [(m.start(), 1, f"access:{m.start()}:{m.end()}") for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 16]
    found += [(m.start(), 2, f"hex:{m.start()}:{m.end()}") for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 32]
    return [span for *_, span in sorted(found)]


def scan(spark, folder: str, texts: list[str | None]) -> dict:
    rows = [(i, t, "x") for i, t in enumerate(texts)]
    spark.createDataFrame(rows, "doc_id long, text string, kind string").write.parquet(folder)
    return {r.doc_id: r for r in secret_report(find_secrets(spark.read.parquet(folder))).collect()}


def test_telling_spans_equal_one_by_one_matching(spark, scratch):
    texts = [
        None, "", "no secrets here", f'API_KEY = "{HEX}" and {KEY}', "token: secret: abcdefghij", "Password:short",
        f"é\U0001f600 {HEX}f {KEY}{KEY} AKIAAKIA AKIA", f"token={HEX}\n" * 300, f"toKen=Kaaaaaaaa {HEX.upper()}", "\U0001f600" * 5000 + KEY,
    ]
    found = scan(spark, scratch + "/docs", texts)
    for i, text in enumerate(texts):
        own = strong_spans(text)
        assert found[i].base_sha256 == hashlib.sha256(",".join(own).encode()).hexdigest()
        assert set(own) <= set(found[i].spans.split(",")) | {""} and found[i].n_hex == sum(s.startswith("hex") for s in own)


def test_weak_parts_need_their_counterparts(spark, scratch):
    texts = [
        "user = bob",
        f"a random string {RANDOM} alone",
        f"user = bob\nsecret_key = {'hunter' * 3}",
        f"user = bob\n\nsecret_key = {'hunter' * 3}",
        f"user = bob {'.' * 400} secret_key = {'hunter' * 3}",
        f"https://db.example.com/x {KEY} {RANDOM}",
        "https://db.example.com/x user = bob",
    ]
    found = scan(spark, scratch + "/docs", texts)
    kinds = [re.findall("[a-z]+", found[i].spans) for i in range(len(texts))]
    assert kinds == [[], [], ["user", "key"], [], [], ["server", "access", "random"], []]


def test_repeated_and_missing_ids_stay_apart(spark, scratch):
    spark.createDataFrame([(1, KEY), (1, KEY), (None, HEX)], "doc_id long, text string").write.parquet(scratch + "/docs")
    rows = secret_report(find_secrets(spark.read.parquet(scratch + "/docs"))).collect()
    assert sorted((str(r.doc_id), r.n_access, r.n_hex) for r in rows) == [("1", 1, 0), ("1", 1, 0), ("None", 0, 1)]
