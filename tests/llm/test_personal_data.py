"""Personal data in texts, against plain patterns in Python. All data here is made up for the test."""

from __future__ import annotations

import re

from tidemark.llm.personal_data import find_personal_data

EMAIL = r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+"
IP = r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)"
CARD = r"[0-9]([\x20-]?[0-9])+"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"


def luhn(digits: str) -> bool:
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


def plain_spans(text: str) -> dict[str, list[str]]:
    digits = lambda m: re.sub("[^0-9]", "", m[0])
    holds = {
        "email": (EMAIL, lambda m: True),
        "ip": (IP, lambda m: all(int(p) <= 255 for p in m[0].split("."))),
        "card": (CARD, lambda m: 13 <= len(digits(m)) <= 19 and luhn(digits(m))),
        "phone": (PHONE, lambda m: 9 <= len(digits(m)) <= 15),
    }
    return {k: [f"{k}:{m.start()}:{m.end()}" for m in re.finditer(p, text) if f(m)] for k, (p, f) in holds.items()}


TEXTS = [
    "Write to ann@x.org, bob.b@mail.x.org.", "a@b.c_x@d.e@f.g.h", "é😀 ann@x.org 1.2.3.4.5.6.7.8", "@@..@a.b a@b a@.b",
    "1.2.3.256 01.002.3.0255 0000000001.2.3.4 12345.1.1.1", "4111 1111 1111 1111 and 4111-1111-1111-1112, 4111  1111", "4111111111111111" * 3,
    "+1 (212) 555-0100 +1 2 +49 30 1234567890123456", "+1 (212) 555-0100.+1 (212) 555-0101", "", None, "no data " * 2000 + "z@z.zz",
    "x" * 3000, "1" * 3000, "a-" * 1000, "a@" + "b." * 1000 + "c", "1.1.1.1," * 300,
]


def test_known_forms(spark):
    documents = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(TEXTS)] + [(0, TEXTS[0], "x"), (None, TEXTS[0], "x"), (0, "c@c.cc", "")], "doc_id long, text string, spans string")
    rows = find_personal_data(documents).collect()
    expected = []
    for doc_id, text in [*enumerate(TEXTS), (0, TEXTS[0]), (None, TEXTS[0]), (0, "c@c.cc")]:
        spans = plain_spans(text or "")
        expected.append((doc_id, *map(len, spans.values()), ",".join(s for k in spans.values() for s in k)))
    assert sorted((tuple(r)[:6] for r in rows), key=str) == sorted(expected, key=str)
    assert all(r.spans == r.known_spans for r in rows)
    assert find_personal_data(documents.limit(0)).count() == 0


def test_long_texts(spark):
    texts = ["x" * 300_000 + "@x", "1" * 300_000, "a-" * 100_000, "a@" + "b." * 50_000 + "c", "1.1.1.1," * 3000]
    got = {r.doc_id: r for r in find_personal_data(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}
    assert [got[i].spans for i in range(4)] == ["", "", "", "email:0:100003"]
    assert got[4].n_ip == 3000 and got[4].spans.endswith(",ip:23992:23999")


def test_contexts_discover_other_identifiers(spark):
    texts = [f"Bye. Call me at +1 (212) 555-{1000 + i}. Order no {700000 + i} of host 10.0.0.{i}, see page {900000 + i}" for i in range(20)]
    texts += ["Please call me at 212-555-9999 now", "My desk: 212-555-9999.", "Order no 123456-99 was sent", "see page 555-12345678"]
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r for r in find_personal_data(documents).collect()}
    assert (got[20].spans, got[20].n_phone) == ("phone:18:30", 0) and got[21].spans == "phone:9:21"
    assert got[22].spans == got[23].spans == ""
    assert all(got[i].spans == got[i].known_spans and got[i].n_phone == got[i].n_ip == 1 for i in range(20))
