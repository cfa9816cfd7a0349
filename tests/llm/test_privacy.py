"""Personal data against the plain patterns, and terms that give it away in a made-up corpus."""

from __future__ import annotations

import hashlib
import random
import re

from hypothesis import given, settings
from hypothesis import strategies as st

from qualis.llm import privacy
from qualis.llm.queries import personal_data
from tests.conftest import write_tables

DOCS = "doc_id bigint, text string, lang string, source string, n_chars bigint"
PATTERNS = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def plain_spans(text: str) -> list[tuple]:
    found = []
    for order, (kind, pattern) in enumerate(PATTERNS.items()):
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m[0])
            luhn = sum(sum(map(int, str(int(d) * (1 + i % 2)))) for i, d in enumerate(reversed(digits))) % 10 == 0
            if (kind == "ip" and any(int(p) > 255 for p in m[0].split(".")) or kind == "card" and not (14 <= len(digits) <= 19 and luhn)
                    or kind == "phone" and not 10 <= len(digits) <= 15):
                continue
            found.append((m.start(), order, kind, m.end()))
    return [(kind, start, end) for start, _, kind, end in sorted(found)]


# Made-up numbers and addresses; the card number is a published test number.
PIECES = st.sampled_from(["4111111111111111", "4111-1111 1111 1111", "1", "23", ".", "..", "@", "a", "b-c", "+", "+1 (555) 010-9999", " ",
                          "-", "(", "192.168.0.1", "256", "0255", "é", "x.y@example.com", "_%", "00000000000000", "٣"])


@settings(max_examples=600, deadline=None)
@given(st.lists(PIECES, max_size=14).map("".join))
def test_spans_equal_the_plain_patterns(text):
    assert privacy.personal_data(text) == plain_spans(text)


def test_long_runs_are_read_once():
    for run in ("1" * 300_000, "a" * 300_000, "1." * 150_000, "@a" * 150_000, "+1(" * 100_000, "a@" * 150_000, "1 2-" * 75_000):
        assert [s for s in privacy.personal_data(run) if s[0] != "ip"] == []


def corpus() -> list[tuple]:
    """Made-up letters: one person signs with an address that appears nowhere else, a town with another one and without."""
    rng = random.Random(3)

    def filler(n: int) -> str:
        return " ".join("".join(rng.choices("abcdefghij", k=4)) for _ in range(n))

    texts = [f"{filler(30)} yours, Zebedee zeb@example.com {filler(20)}" for _ in range(6)]
    texts += [f"{filler(20)} office, Quimper +33 555 010 9999 {filler(20)}" for _ in range(6)]
    texts += [f"{filler(20)} a week near Quimper {filler(20)}" for _ in range(2)]
    texts += [f"{filler(30)} {filler(30)}" for _ in range(300)]
    texts += ["the very same Xanthippe writes from xan@example.com here"] * 9
    return [(i, t, None, "a", 0) for i, t in enumerate(texts)]


def test_terms_that_give_data_away_are_taken_out(spark, monkeypatch):
    docs = spark.createDataFrame([*corpus(), (900, "Zebedee was here, QUIMPER too", None, "a", 0), (901, None, None, "a", 0), (902, "", None, "a", 0)], DOCS)
    docs = docs.withColumnsRenamed({"lang": "terms", "source": "row"})
    terms = {r["term"]: r["disclosure"] for r in privacy.revealing_terms(docs).collect()}
    assert terms.keys() == {"zebedee", "yours", "quimper", "office"} and terms["office"] == 1 > terms["quimper"]
    cleaned = privacy.sanitise(docs)
    assert cleaned.columns == [*docs.columns, "spans"]
    rows = {r["doc_id"]: r for r in cleaned.collect()}
    assert rows[900]["text"] == " was here, Q* too" and [s["kind"] for s in rows[900]["spans"]] == ["removed", "generalised"]
    assert "[email]" in rows[0]["text"] and "Zebedee" not in rows[0]["text"] and "[phone]" in rows[6]["text"]
    assert rows[320]["text"] == "the very same Xanthippe writes from [email] here"  # one passage copied tells nothing
    assert rows[901]["text"] is None and rows[901]["spans"] == rows[902]["spans"] == [] and rows[50]["text"] == corpus()[50][1]
    monkeypatch.setattr(privacy, "BROADCAST_TERMS", 1)  # more terms than are sent to every task
    assert {r["doc_id"]: r for r in privacy.sanitise(docs).collect()} == rows
    assert privacy.sanitise(docs.limit(0)).count() == 0


def test_registered_columns(spark, tmp_path):
    texts = ["a card 4111 1111 1111 1111, mail É x@y.example.com", None, "none", "10.0.0.1 +1 555 010 9999 10.0.0.1"]
    folder = write_tables(spark, tmp_path, {"documents": ([(i, t, None, None, None) for i, t in enumerate(texts)], DOCS)})
    for r in personal_data(spark, folder).collect():
        spans = plain_spans(texts[r["doc_id"]] or "")
        listed = ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)
        assert tuple(r)[1:5] == tuple(sum(s[0] == kind for s in spans) for kind in PATTERNS)
        assert r["spans"] == listed and r["base_sha256"] == hashlib.sha256(listed.encode()).hexdigest()
