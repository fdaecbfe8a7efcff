"""Benchmark search, secret scan and quotation linking on small built rows."""

from __future__ import annotations

import hashlib
import os
import random
import re
import time

from pyspark.sql import functions as F

from issuelens.llm import contamination
from issuelens.llm.contamination import find_contamination
from issuelens.llm.quotations import link_quotations
from issuelens.llm.secrets import KINDS, labelled_tokens, redact, scan, scan_secrets, secrets_of, train_markov
from tests.llm.conftest import by_id


def test_contamination_matches_brute_force(spark, documents, monkeypatch):
    draw = random.Random(4)
    prose = lambda n: [draw.choice("ab cd ef gh Ij é1".split()) for _ in range(n)]
    items = [(f"i{k}", " ".join(prose(n))) for k, n in enumerate([3, 9, 10, 14, 25, 2, 0, 10, 12])]
    items += [items[2], ("i9", None), (None, "only here"), ("i10", "solo")]
    texts = [", ".join(prose(n)) for n in (0, 1, 5, 40, 200, 3000)] + [items[4][1].upper(), None, "", "Only-here, solo"]
    split = lambda t: re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    windows: dict[tuple, set] = {}
    for name, text in items:
        words = split(text)
        for i in range(len(words) - min(10, len(words)) + 1) if words else ():
            windows.setdefault(tuple(words[i : i + 10]), set()).add(name)
    expected = {}
    for i, text in enumerate(texts):
        words, hit, names = split(text), set(), set()
        for window, owners in windows.items():
            for s in range(len(words) - len(window) + 1):
                if tuple(words[s : s + len(window)]) == window:
                    hit |= set(range(s, s + len(window)))
                    names |= owners
        expected[i] = (len(hit), sorted(n for n in names if n))

    benchmark = spark.createDataFrame(items, "item_id string, text string")
    for block in (2_000_000, 12):  # also with the items searched in several blocks
        monkeypatch.setattr(contamination, "BLOCK_WORDS", block)
        found = find_contamination(documents(*texts), benchmark).select("doc_id", "contamination.*")
        rows = by_id(found, "hit_runs", "items")
        assert {i: (sum(b - a for a, b in runs), names) for i, (runs, names) in rows.items()} == expected
    assert find_contamination(documents("some text"), benchmark.limit(0)).first()["contamination"]["items"] == []


#: Made up for the tests: none of these is a real credential.
KEYS = [hashlib.sha256(str(i).encode()).hexdigest() for i in range(300)]
TEXTS = [
    f'é api_key = "{KEYS[0][:20]}" and PASSWORD:short, then password: token: abcdefgh12',
    f"key AKIA{KEYS[1][:16].upper()} or AKIASHORT, hex {KEYS[2]} " + "g" * 40,
    "token=secret=abcdefghijk " * 40,
    "nothing here but internationalization_of_identifiers and ordinary words",
    "",
    None,
]


def test_secrets_match_python_patterns(documents):
    assign = re.compile(
        r"(password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)", re.IGNORECASE | re.ASCII
    )
    expected = {}
    for i, text in enumerate(TEXTS):
        text = text or ""
        spans = [(m.start(), 0, m.end()) for m in assign.finditer(text) if len(m[2]) >= 8]
        spans += [(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 16]
        spans += [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 32]
        expected[i] = sorted(spans)
    found = documents(*TEXTS).select("doc_id", secrets_of(scan(F.col("text"), [0.0] * 67**2)).alias("spans"))
    fixed = {i: [(s["start"], s["rank"], s["end"]) for s in spans if s["rank"] < 3] for i, spans in by_id(found, "spans").items()}
    assert fixed == expected


def test_secrets_are_counted_by_kind(spark, documents, tmp_path):
    """Made-up credentials, with another number of each kind."""
    key = lambda i: f"AKIA{KEYS[i][:16].upper()}"
    text = f"é token={KEYS[0][:9]}~, {key(1)}, {key(2)}, {KEYS[3]}, {KEYS[4]}, {KEYS[5]}, {KEYS[6]}"
    documents(text, key(7), "", None).write.parquet(f"{tmp_path}/documents.parquet")
    found = by_id(scan_secrets(spark, str(tmp_path)), "n_assign", "n_access", "n_hex", "base_sha256")
    assert [found[i][:3] for i in range(4)] == [(1, 2, 4), (0, 1, 0), (0, 0, 0), (0, 0, 0)]
    assert [found[i][3] for i in (1, 2)] == [hashlib.sha256(spans).hexdigest() for spans in (b"access:0:20", b"")]


def test_markov_models_tell_random_strings_from_identifiers(spark, documents):
    draw = random.Random(9)
    letters = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789"
    random_strings = ["".join(draw.choices(letters, k=40)) for _ in range(600)]  # made up for the test
    parts = "user account request handler service config value index table column stream".split()
    names = ["_".join(draw.choices(parts, k=4)) for _ in range(600)]
    samples = [(t, True) for t in random_strings[:500]] + [(t, False) for t in names[:500]]
    ratios = train_markov(spark.createDataFrame(samples, "token string, random boolean"))
    found = documents(" ".join(random_strings[500:]), " ".join(names[500:])).select(
        "doc_id", scan(F.col("text"), ratios).alias("spans"), "text"
    )
    spans = by_id(found.select("doc_id", secrets_of(F.col("spans")).alias("all")), "all")
    kinds = {i: [KINDS[s["rank"]] for s in all_] for i, all_ in spans.items()}
    assert kinds[0].count("random") >= 95 and len(kinds[1]) <= 5
    clean = by_id(found.select("doc_id", redact(F.col("text"), F.col("spans")).alias("clean")), "clean")
    assert clean[0].split().count("[REDACTED]") == len(kinds[0])


def test_redaction_keeps_everything_else(documents):
    found = documents(*TEXTS).withColumn("spans", scan(F.col("text"), [-1.0] * 67**2))
    clean = by_id(found.select("doc_id", redact(F.col("text"), F.col("spans")).alias("clean")), "clean")
    assert clean[0] == 'é [REDACTED]" and PASSWORD:short, then password: token: abcdefgh12'
    assert clean[1] == "key [REDACTED] or AKIASHORT, hex [REDACTED] " + "g" * 40
    assert clean[2] == "[REDACTED] " * 40
    assert [clean[i] for i in (3, 4, 5)] == TEXTS[3:]


def test_long_lists_of_hashes_take_seconds(documents):
    """A made-up checksum list of 640 KB, one per line, and the same on one line, with an accent to shift bytes."""
    hashes = [f"{n:064x}" for n in range(10_000)]
    texts = ["é\n" + "\n".join(hashes), "é " + " ".join(hashes), "é" + ",".join(hashes)]
    started = time.monotonic()
    found = documents(*texts).withColumn("spans", scan(F.col("text"), [0.0] * 67**2))
    found = by_id(found.select("doc_id", secrets_of(F.col("spans")).alias("spans"), redact(F.col("text"), F.col("spans")).alias("clean")), "spans", "clean")
    assert time.monotonic() - started < 60
    for (spans, clean), text, mark in zip((found[i] for i in range(3)), texts, ("\n", " ", ",")):
        assert [text[s["start"] : s["end"]] for s in spans] == hashes
        assert clean == text[: len(text) - 65 * 10_000 + 1] + mark.join(["[REDACTED]"] * 10_000)


def test_no_chunk_cuts_a_secret(documents, monkeypatch):
    """Made-up assignments with spaces, at every distance from the start of a chunk."""
    texts = ["x" * n + " y" * 1990 + " password  =  'abcdefgh12' z, " + "w " * 3000 for n in range(0, 60, 3)]
    found = by_id(documents(*texts).select("doc_id", secrets_of(scan(F.col("text"), [0.0] * 67**2)).alias("spans")), "spans")
    for i, text in enumerate(texts):
        assert [text[s["start"] : s["end"]] for s in found[i]] == ["password  =  'abcdefgh12"]


def test_ordinary_tokens_with_digits_stay(spark, data_root):
    """Made-up tokens; only the last two are random."""
    corpus = spark.read.parquet(os.path.join(data_root, "sf0.01", "documents.parquet"))
    ratios = train_markov(labelled_tokens(corpus))
    ordinary = ["/news/world-europe-56789012", "1234567890123456789012", "img_20240115_123456_large", "2024-01-15_2024-02-20"]
    tokens = [*ordinary, "q9ZxK2vB7mWp4LtR8nYc3F", "f3a9c07be2d415860fa7"]
    table = spark.createDataFrame(list(enumerate(tokens)), "doc_id long, text string")
    found = by_id(table.select("doc_id", secrets_of(scan(F.col("text"), ratios)).alias("spans")), "spans")
    assert [len(found[i]) for i in range(6)] == [0, 0, 0, 0, 1, 1]


def test_quotations_give_reply_order(spark):
    # Invented mails.
    rows = [
        (1, 0, "ann", "Shall we meet?\nFriday suits me."),
        (1, 1, "bob", "> shall  we MEET?\nYes.\n> Friday suits me.\nMe too."),
        (1, 2, "cat", ">> Shall we meet?\n> Yes.\n\nWhere?"),
        (1, 3, "dan", "> Shall we meet?\nNo."),
        (1, 4, "eve", "> never said\nWhat?"),
        (1, 4, "eve", "> never said\nWhat?"),
        (2, 0, "ann", "Shall we meet?"),
        (2, 1, "bob", None),
        (None, None, "fay", "> Shall we meet?"),
        (None, 3, None, ""),
    ]
    found = link_quotations(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")).collect()
    assert len(found) == 9
    place = {(r["conv_id"], r["turn"]): r for r in found}
    first = place[1, 0]["message_id"]
    assert [(place[1, t]["depth"], place[1, t]["conversation_id"] == first) for t in range(5)] == [
        (0, True), (1, True), (2, True), (1, True), (0, False)
    ]
    assert [place[1, t]["text"] for t in (1, 2, 3)] == ["Yes.\nMe too.", "Where?", "No."]
    assert place[2, 0]["depth"] == place[2, 1]["depth"] == 0


def test_long_reply_chains(spark):
    rows = [(1, t, "a", (f"> line {t - 1}\n" if t else "") + f"line {t}") for t in range(70)]
    found = link_quotations(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")).collect()
    assert all(r["depth"] == r["turn"] for r in found) and len({r["conversation_id"] for r in found}) == 1


def test_a_repeated_line_is_linked_to_its_latest_speaker(spark):
    # Invented mails.
    rows = [
        (1, 0, "ann", "Shall we meet?"),
        (1, 1, "bob", "> Shall we meet?\nYes."),
        (1, 2, "ann", "On Friday?"),
        (1, 3, "bob", "> On Friday?\nYes."),
        (1, 4, "ann", "> Yes.\nSee you."),
    ]
    rows += [(2, t, "cat", "> Yes.\nYes.") for t in range(300)]  # one wording through a long thread
    mails = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")
    found = {(r["conv_id"], r["turn"]): r for r in link_quotations(mails).collect()}
    assert found[1, 4]["reply_to"] == found[1, 3]["message_id"]
    assert [found[2, t]["depth"] for t in range(300)] == list(range(300))


def test_deeper_quotes_bridge_a_missing_message(spark):
    # Invented mails; the one of turn 2 is lost, that of turn 5 has no text.
    rows = [
        (1, 0, "ann", "Shall we meet?"),
        (1, 1, "bob", "> Shall we meet?\nYes."),
        (1, 3, "bob", ">>> Shall we meet?\n>> Yes.\n> On Friday?\nFriday suits me."),
        (1, 4, "cat", "> Shall we meet?\n>> Friday suits me.\nNo."),
        (1, 5, "ann", None),
        (1, 6, "bob", ">> No.\n> Why not?\nI am away."),
    ]
    mails = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")
    found = {r["turn"]: r for r in link_quotations(mails).collect()}
    turn_of = {r["message_id"]: t for t, r in found.items()}
    assert {t: turn_of.get(r["reply_to"]) for t, r in found.items()} == {0: None, 1: 0, 3: 1, 4: 0, 5: None, 6: 4}


def test_a_common_closing_line_does_not_decide(spark):
    # Invented mails.
    rows = [
        (1, 0, "ann", "Can you send the report?\nI need it by noon.\nThanks,"),
        (1, 1, "bob", "Who has the keys?\nThanks,"),
        (1, 2, "cat", "> Can you send the report?\n> I need it by noon.\n> Thanks,\nHere it is."),
        (1, 3, "dan", "Thanks,\nI need it by noon.\nNever mind.\nCan you send the report?"),
        (1, 4, "eve", "> Can you send the report?\n> I need it by noon.\n> Thanks,\nMe too."),
    ]
    mails = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")
    found = {r["turn"]: r for r in link_quotations(mails).collect()}
    assert found[2]["reply_to"] == found[4]["reply_to"] == found[0]["message_id"]


def test_no_message_is_lost_where_keys_are_null(spark):
    # Invented rows that differ only in which value is missing.
    rows = [(None, 7, "a", "b"), (7, None, "a", "b"), (7, 7, "a", None), (7, 7, None, "a"), (7, 7, "a", ""), (7, 7, "a", "")]
    mails = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")
    assert link_quotations(mails).count() == 5
