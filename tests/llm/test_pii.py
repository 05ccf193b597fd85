"""Personal data: plain patterns against their regular expressions, and what the votes add. All data here is made up."""

from __future__ import annotations

import random
import re
import time

import numpy as np

from lakewatch.llm import jobs, pii

#: The plain patterns word for word, tried from every place by the regex engine.
PATTERNS = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def by_regex(text: str) -> set:
    found = set()
    for kind, pattern in PATTERNS.items():
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m[0])
            doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
            good = {"email": True, "ip": all(int(p) <= 255 for p in m[0].split(".")) if kind == "ip" else False,
                    "card": 14 <= len(digits) <= 19 and sum(d // 10 + d % 10 for d in doubled) % 10 == 0, "phone": 10 <= len(digits) <= 15}[kind]
            if good:
                found.add((*m.span(), kind))
    return found


def test_plain_patterns():
    rng = random.Random(3)
    samples = ["a@b.c%x@d.e", "x@@y.z", "é.a@b-c.de.", "1.2.3.4.5.6.7.8", "001.002.3.256", "4111 1111-1111 1111", "+1 (017) 555-7713 ", "4111111111111111", "+", "@"]
    for _ in range(3000):
        text = "".join(rng.choice([*samples, *"0123456789.@+- ()aZ%é"]) for _ in range(rng.randint(1, 25)))
        assert set(pii.plain_spans(text)) == by_regex(text), text


def test_long_texts_take_linear_time():
    for unit in ("a", "1", "@", "a.", "1.", "+1", "1 ", "(at)", "-"):
        began = time.process_time()
        text = unit * (300_000 // len(unit))
        list(pii.proposals(text, pii.plain_spans(text)))
        assert time.process_time() - began < 10, unit


def test_votes_show_who_is_reliable():
    rng = np.random.default_rng(1)
    truth = rng.random(20_000) < 0.4
    right = np.array([0.9, 0.8, 0.7, 0.85, 0.6])
    votes = np.where(rng.random((len(truth), 5)) < right, truth[:, None] * 2 - 1, 1 - truth[:, None] * 2)
    chance, learned = pii.estimate(np.full(len(truth), "card"), votes, np.ones(len(truth), int))
    assert ((chance > 0.5) == truth).mean() > 0.93
    assert learned["card"]["form"][0] > learned["card"]["place"][0]


def test_what_is_found_beyond_the_patterns(spark):
    personal = ["my card 5500 1234 5678 9012 is here", "token = \"04dbebab91ab85687d33eeaaf9ac699e1188f962\" done", "write to jo.doe (at) example (dot) org today",
                "call me (030) 555-0199 tonight", "signed by Maria Lopez yesterday"]
    other = ["see page 12 of version 3.0", "in 1999 and 2001, 15 of 20", "The the of and.", "isbn 12", None, ""]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(personal * 20 + other * 20)], "doc_id long, text string")
    rows = pii.find(docs, pii.learn(docs)).collect()
    assert all(bool(r.spans) == (r.text in personal) for r in rows), [r for r in rows if bool(r.spans) != (r.text in personal)][:3]
    assert {s.kind for r in rows for s in r.spans} == {"card", "secret", "email", "phone", "name"}


def test_odd_documents_and_none(spark, odd_documents, no_documents, tmp_path):
    for docs in (odd_documents, no_documents):
        found = pii.find(docs, pii.learn(docs))
        assert found.columns == [*docs.columns, "spans"] and found.count() == docs.count()
    text = "a@b.cd 1.2.3.4é +1 (017) 555-7713"
    spark.createDataFrame([(1, text), (2, None)], "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    rows = {r.doc_id: r for r in jobs.personal_data(spark, str(tmp_path)).collect()}
    import hashlib
    expected = "email:0:6,ip:7:14,phone:16:33"
    assert (rows[1].n_email, rows[1].n_ip, rows[1].n_card, rows[1].n_phone, rows[1].spans) == (1, 1, 0, 1, expected)
    assert rows[1].base_sha256 == hashlib.sha256(expected.encode()).hexdigest()
    assert (rows[2].n_email, rows[2].spans, rows[2].base_sha256) == (0, "", hashlib.sha256(b"").hexdigest())
