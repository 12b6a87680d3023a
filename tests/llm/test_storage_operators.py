"""Operators that store, pack and render, checked by exact round trips on small made-up rows."""

from __future__ import annotations

import itertools
import re

import numpy as np
import pytest

from folio.llm.chat import INSERT, NEXT, RELABEL, ROLES, block_costs, cheapest_states, format_conversations
from folio.llm.packing import fractional_patterns, full_patterns, pack_pieces, plan_patterns
from folio.llm.simple8b import pack, read_token_files, unpack, write_token_files
from folio.llm.token_ids import WordIds, encoder, id_encoder, tokenizer_path
from folio.llm.warc import ARCHIVE_RECORDS, decode_payload, plan_records, read_records, reassemble, write_archives


@pytest.mark.parametrize("count", [0, 1, 1023, 1024, 1025, 5000])
@pytest.mark.parametrize("top", [1, 2, 300, 49408, 1 << 33, 1 << 63])
def test_packed_ids_come_back(count, top):
    ids = np.random.default_rng(count).integers(0, top, count, dtype=np.uint64)
    ids[count // 3 : count // 2] = 0
    words, first = pack(ids)
    assert (unpack(words, first, count) == ids).all()


def test_token_files_round_trip(spark, scratch):
    from tokenizers import Tokenizer

    # Odd texts made up for the test: no-break spaces, ligatures, a special token's name, many spaces.
    texts = ["It's we'll <|endoftext|>x", None, "", "É é b \x1cd", "a\n\n  b,c.", "ΑΣ. ﬁ 中文。", "w " * 5000]
    whole = Tokenizer.from_file(tokenizer_path())
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1)
    write_token_files(docs, scratch + "/ids", id_encoder(spark, tokenizer_path(), 2))
    start = 0
    for row in read_token_files(spark, scratch + "/ids").orderBy("doc_id").collect():
        wanted = [*whole.encode(texts[row.doc_id] or "", add_special_tokens=False).ids, 2]
        assert np.frombuffer(row.ids, "<u4").tolist() == wanted and row.start == start
        start += len(wanted)
    assert encoder(tokenizer_path())("") == b""


def test_words_of_a_large_vocabulary_are_encoded_once():
    from tokenizers import Tokenizer

    known, asked = WordIds(Tokenizer.from_file(tokenizer_path()), lambda word: b""), []
    known.model = lambda word: asked.append(word) or []
    letters = "abcdefghijklmnopqrst"
    vocabulary = ["".join(w) for w in itertools.islice(itertools.product(letters, repeat=5), 500_000)]
    for word in vocabulary * 2:
        known[word]
    assert asked == vocabulary


def test_fractional_patterns_solve_the_linear_program():
    # Three lengths that fill a sequence only together: the best fraction uses that one pattern alone.
    sizes, counts = np.array([20, 30, 50]), np.array([1000, 1000, 1000])
    amounts = fractional_patterns(sizes, counts, 100, 400)
    used = sum(amount * np.bincount(pattern, minlength=3) for pattern, amount in amounts.items())
    assert (used <= counts + 1e-6).all() and (used > counts - 5).all()
    assert all(sizes[list(pattern)].sum() <= 100 for pattern in amounts)
    assert sum(amounts.values()) == pytest.approx(1000, rel=0.01)
    # Longest first, best fit fills pairs of 45 and leaves the 28s in threes; the program mixes them.
    plan = plan_patterns(np.array([45, 28, 27]), np.array([900, 900, 900]), 100)
    assert all(sum(pattern) <= 100 for pattern, _ in plan)
    assert sum(times for _, times in plan) <= 905


def test_many_lengths_with_small_counts_are_packed_by_price():
    sizes, counts = np.unique(np.random.default_rng(1).lognormal(7.2, 0.5, 20_000).astype(int).clip(1, 4096), return_counts=True)
    full, left = full_patterns(sizes, counts, 4096)
    assert all(sum(pattern) == 4096 for pattern, _ in full) and left.sum() < 0.1 * counts.sum()
    plan = plan_patterns(sizes, counts, 4096)
    packed = np.bincount(np.concatenate([p for p, _ in plan]), np.repeat([n for _, n in plan], [len(p) for p, _ in plan]), 4097)
    assert (packed[sizes] == counts).all() and packed.sum() == counts.sum() and all(sum(p) <= 4096 for p, _ in plan)
    # Best fit alone leaves gaps in half a percent of the sequences.
    assert sum(n for _, n in plan) <= 1.003 * (sizes * counts).sum() / 4096


def test_packing_is_gapless_and_tight(spark):
    lengths = np.random.default_rng(2).integers(1, 101, 3000).tolist() + [100] * 50 + [60] * 500
    pieces = spark.createDataFrame([(i, n, 1) for i, n in enumerate(lengths)], "id long, length long, offset int")
    rows = pack_pieces(pieces, 100, ["id"]).toPandas().sort_values(["sequence_id", "offset"])
    assert sorted(rows["id"]) == list(range(len(lengths)))
    for _, own in rows.groupby("sequence_id"):
        assert own["offset"].tolist() == [0, *np.cumsum(own["length"])[:-1]] and own["length"].sum() <= 100

    def bound(k: int) -> int:
        """Sequences needed at least: pieces over half stay apart, and only some have room for pieces from ``k`` on."""
        alone, roomy = sum(n > 100 - k for n in lengths), [n for n in lengths if 50 < n <= 100 - k]
        rest = sum(n for n in lengths if k <= n <= 50) - sum(100 - n for n in roomy)
        return alone + len(roomy) + max(0, -(-rest // 100))

    fewest = max(bound(k) for k in range(51))
    assert fewest <= rows["sequence_id"].nunique() <= fewest + 2
    assert plan_patterns(np.array([]), np.array([]), 100) == []


def test_archives_give_every_page_back(spark, scratch):
    # Pages made up for the test: copies, a record end inside a page, one of several segments.
    pages = ["<p>short</p>", "x" * 1500, "x" * 1500, None, "a\r\n\r\nWARC/1.1\r\nb", "é" * 200_000, "<p>short</p>"]
    rows = spark.createDataFrame([(i, "http://a.example/\r\n", h) for i, h in enumerate(pages)], "page_id long, url string, html string")
    write_archives(plan_records(rows), scratch + "/archives")
    got = {r.page_id: r for r in reassemble(read_records(spark, scratch + "/archives")).collect()}
    assert got[1].kind == "revisit" and got[1].refers_to == got[2].record_id and got[1].payload is None
    assert all(bytes(got[i].payload) == (h or "").encode() for i, h in enumerate(pages) if i != 1) and len(got) == len(pages)
    assert decode_payload(b"HTTP/1.1 200 OK\r\n\r\nplain") == b"plain"


def test_archives_end_after_so_many_records(spark, scratch):
    rows = spark.range(2 * ARCHIVE_RECORDS + 1).coalesce(1).selectExpr("id as page_id", "'u' as url", "cast(id as string) as html")
    write_archives(plan_records(rows), scratch + "/archives")
    there = read_records(spark, scratch + "/archives")
    assert len(there.inputFiles()) >= 3
    got = {r.page_id: bytes(r.payload).decode() for r in reassemble(there).collect()}
    assert got == {i: str(i) for i in range(2 * ARCHIVE_RECORDS + 1)}


def test_archives_keep_pages_with_missing_and_repeated_ids(spark, scratch):
    # Pages made up for the test: one row twice, one id with two pages, pages without an id.
    long = "z" * 150_000
    pages = [(1, long), (1, long), (2, "a" * 70_000), (2, "b" * 70_000), (None, "c" * 70_000), (None, "short"), (None, long)]
    rows = spark.createDataFrame([(i, "u", h) for i, h in pages], "page_id long, url string, html string")
    write_archives(plan_records(rows), scratch + "/archives")
    got = reassemble(read_records(spark, scratch + "/archives")).collect()
    there = {r.record_id: r.payload for r in got}
    found = [(r.page_id, bytes(r.payload or there[r.refers_to]).decode()) for r in got]
    assert sorted(found, key=str) == sorted(pages, key=str) and len(there) == len(pages)
    assert sorted(str(r.page_id) for r in got if r.kind == "revisit") == ["1", "None"]


def test_a_missing_segment_is_an_error(spark, scratch):
    rows = spark.createDataFrame([(1, "u", "y" * 300_000)], "page_id long, url string, html string")
    write_archives(plan_records(rows), scratch + "/archives")
    with pytest.raises(Exception, match="incomplete segments"):
        reassemble(read_records(spark, scratch + "/archives").where("segment <> 2")).collect()


def test_repair_costs_equal_trying_every_relabelling():
    """With merges priced out, the cheapest repair of short runs equals a search over all legal role sequences."""
    for roles in itertools.product([1, 2, 3], repeat=3):
        states = cheapest_states([block_costs([role]) for role in roles])
        assert len(states) == 4 and states[0] == 0
        total = sum(block_costs([role])[a, b] for role, a, b in zip(roles, states, states[1:]))
        total += {1: 2 * INSERT, 2: INSERT, 3: 0}[states[-1]]
        for way in itertools.product([1, 2, 3], repeat=3):
            if all(b in NEXT[a] for a, b in zip((0, *way), way)) and way[-1] == 3:
                assert total <= RELABEL * sum(a != b for a, b in zip(way, roles))


def test_cut_conversations_cost_as_little_as_whole_ones(spark, monkeypatch):
    # Roles made up for the test: many turns in few conversations, most of them without a number.
    r = np.random.default_rng(5)
    roles = ["user", "assistant", "system", "tool", None]
    turns = [(int(r.integers(4)) or None, int(n) if n % 3 else None, roles[r.integers(5)], f"{n} <|user|>") for n in range(400)]
    rows = spark.createDataFrame(turns, "conv_id int, turn int, role string, text string")
    known = {text: role for *_, role, text in turns}

    def total(parts: int) -> dict:
        monkeypatch.setattr("folio.llm.chat.TURNS", parts)
        got = format_conversations(rows).orderBy("conv_id", "position").collect()
        assert len(got) == len(turns)
        costs, state = {}, {}
        for row in got:
            own = row.rendered.replace("<\\|", "").count("<|") - (row.action != "merge")
            text = next(line for line in row.rendered.split("\n") if "<\\|" in line).replace("<\\|", "<|")
            changed = known[text] != row.repaired_role
            assert row.action == "merge" or changed == (row.action == "relabel")
            costs[row.conv_id] = costs.get(row.conv_id, 0) + INSERT * own + RELABEL * changed + (row.action == "merge")
            for name in re.findall(r"<\|(\w+)\|>", row.rendered):
                assert ROLES[name] in NEXT[state.get(row.conv_id, 0)]
                state[row.conv_id] = ROLES[name]
        assert set(state.values()) == {ROLES["assistant"]}
        return costs

    assert total(7) == total(1000)


def test_chats_are_repaired_and_rendered(spark):
    # Chat turns made up for the test.
    turns = [("a", 0, "user", "hi"), ("a", 1, "user", "there"), ("a", 2, "assistant", "yes"), ("b", 0, "assistant", "hello"),
             (None, 0, None, None), ("c", 0, " System ", "s"), ("c", 1500, "user", "u")]
    got = format_conversations(spark.createDataFrame(turns, "conv_id string, turn int, role string, text string"))
    texts = {}
    for r in got.orderBy("turn", "position").collect():
        texts[r.conv_id] = texts.get(r.conv_id, "") + r.rendered
    assert texts["a"] == "<|user|>\nhi\nthere\n<|assistant|>\nyes\n"
    assert texts["b"] == "<|user|>\n\n<|assistant|>\nhello\n"
    assert texts["c"] == "<|system|>\ns\n<|user|>\nu\n<|assistant|>\n\n"
    assert None in texts and set(ROLES) == {"system", "user", "assistant"}
