from __future__ import annotations

import hashlib
import re

from larkspur.llm.personal_data import PATTERNS, document_personal_data, estimate_reliability, personal_spans, redact

PLAIN = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
         "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", "card": r"[0-9]([\x20-]?[0-9])+",
         "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def holds(kind, value):
    digits = re.sub("[^0-9]", "", value)
    if kind == "ip":
        return all(int(p) <= 255 for p in value.split("."))
    if kind == "card":
        twice = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
        return 16 <= len(digits) <= 19 and sum(d - 9 * (d > 9) for d in twice) % 10 == 0
    return kind == "email" or 8 <= len(digits) <= 15


def plain(text):
    return [(kind, m.start(), m.end()) for kind, p in PLAIN.items() for m in re.finditer(p, text or "") if holds(kind, m[0])]


# Addresses and numbers below are made up for these tests.
TEXTS = [None, "", "mail a.b@c.example.org, x@y, _d@e.f a@b.c_d@e.f @@ a@b..c 😀 é@x.y z@q.w",
         "1.2.3.4 256.1.1.1 1.2.3.4.5.6.7.8 0001.000.02.255 1.2.3", "4111 1111 1111 1111 and 4111-1111-1111-1112",
         "+1 (555) 010-9999, +49 30 12345, +1 555 + 2", "é😀 +44 20 7946 0958 😀 4111111111111111",
         "7 " * 20_000, "9" * 30_000, "a" * 100_000 + "@b.c", "x@" + "a." * 5_000 + "b", "same 1.1.1.1", "same 1.1.1.1"]


def test_exact_spans_equal_plain_patterns(spark, docs_of, mid_dir):
    for docs in (docs_of(TEXTS), spark.read.parquet(f"{mid_dir}/documents.parquet")):
        texts = {r.doc_id: r.text for r in docs.collect()}
        for r in personal_spans(docs).collect():
            assert [tuple(s) for s in r.exact] == plain(texts[r.doc_id]), texts[r.doc_id][:80]


def test_digest_and_spans_of_the_job(spark, small_dir):
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{small_dir}/documents.parquet").collect()}
    rows = document_personal_data(spark, small_dir).collect()
    assert len(rows) == len(texts)
    for r in rows:
        base = [":".join(map(str, s)) for s in plain(texts[r.doc_id])]
        assert r.base_sha256 == hashlib.sha256(",".join(base).encode()).hexdigest()
        assert r.spans.split(",")[:len(base)] == base or not base
        assert [r.n_email, r.n_ip, r.n_card, r.n_phone] == [sum(b.startswith(k) for b in base) for k in PATTERNS]


def test_learned_spans_and_redaction(spark, docs_of):
    phones = [f"word word phone: 555-{i:03}-{i * 7 % 10_000:04} and more" for i in range(100, 160)]
    keys = [f"the token = sk_{hashlib.md5(str(i).encode()).hexdigest()} here" for i in range(40)]
    plain_numbers = [f"on page 1234567{i} 8" for i in range(60)]
    docs = docs_of([*phones, *keys, *plain_numbers, "mail a@b.example now", None, "words only"])
    texts = [r.text for r in redact(docs).orderBy("doc_id").collect()]
    assert sum("[number]" in t for t in texts[:60]) == 60 and sum("[secret]" in t for t in texts[60:100]) == 40
    assert texts[100:160] == plain_numbers and texts[160:] == ["mail [email] now", None, "words only"]
    assert redact(docs.limit(0)).count() == 0 and redact(docs).columns == docs.columns


def test_repeated_rows_and_missing_keys_are_redacted_once(spark):
    # Made-up addresses.
    rows = [(1, "mail a@b.example now")] * 3 + [(1, "or c@d.example"), (None, "to e@f.example")]
    got = redact(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(r.text for r in got) == ["mail [email] now"] * 3 + ["or [email]", "to [email]"]


def test_reliability_follows_agreement():
    likely = estimate_reliability({"111": 40, "110": 5, "000": 50, "001": 25, "-1-": 2, "---": 3})
    assert likely["111"] > 0.95 and likely["000"] < 0.05 and likely["001"] < 0.5 < likely["-1-"]
