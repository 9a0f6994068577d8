"""Jobs over a small folder of tables made up for the tests, by value."""

from __future__ import annotations

import hashlib
import re

from ridelens.llm import jobs

EMAIL = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
IP = re.compile(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")


def passes_luhn(digits: str) -> bool:
    doubled = [int(d) * (2 if i % 2 else 1) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 if d > 9 else d for d in doubled) % 10 == 0


def plain_spans(text: str) -> list[tuple[int, int, str]]:
    """(start, place of the kind, entry) of all personal data that the plain patterns find."""
    digits = lambda m: re.sub(r"\D", "", m.group())
    rules = [
        ("email", EMAIL, lambda m: True),
        ("ip", IP, lambda m: all(int(p) <= 255 for p in m.group().split("."))),
        ("card", CARD, lambda m: 14 <= len(digits(m)) <= 19 and passes_luhn(digits(m))),
        ("phone", PHONE, lambda m: 10 <= len(digits(m)) <= 15),
    ]
    return sorted((m.start(), i, f"{k}:{m.start()}:{m.end()}") for i, (k, p, ok) in enumerate(rules) for m in p.finditer(text) if ok(m))


def test_personal_data_counts_each_kind(spark, scratch):
    texts = [  # invented addresses and numbers
        "Write to ann@example.org or bob.b@mail.example.com, host 10.0.0.1.",
        "é 🙂 card 4111 1111 1111 1111, not 4111 1111 1111 1112; 192.168.0.300 is no address",
        "Call +44 555 123 4567 or +1 (555) 123-4567. Servers 8.8.8.8, 1.1.1.1 and 9.9.9.9",
        "",
        None,
        "nothing here " * 2000 + "c@d.ef",
    ]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    docs.write.parquet(f"{scratch}/documents.parquet")
    got = {r.doc_id: r for r in jobs.personal_data(spark, scratch).collect()}
    assert len(got) == len(texts)
    for i, text in enumerate(texts):
        found = plain_spans(text or "")
        counts = [sum(kind == k for _, kind, _ in found) for k in range(4)]
        r = got[i]
        assert [r.n_email, r.n_ip, r.n_card, r.n_phone] == counts
        entries = [entry for *_, entry in found]
        assert r.base_sha256 == hashlib.sha256(",".join(entries).encode()).hexdigest()
        assert set(entries) <= set(r.spans.split(",") if r.spans else [])
