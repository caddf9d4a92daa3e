"""Personal data: the fixed patterns against plain regular expressions, the classifier on
held-out rows. All names, numbers and secrets here are made up for the test."""

from __future__ import annotations

import hashlib
import re

import numpy as np
from tidepool.llm import private_data as private

SCHEMA = "doc_id BIGINT, text STRING, lang STRING, spans INT, kind STRING"


def _luhn(digits: str) -> bool:
    total = 0
    for i, d in enumerate(reversed(digits)):
        total += sum(divmod(int(d) * (1 + i % 2), 10))
    return total % 10 == 0


def _fixed(text: str | None) -> list[tuple[str, int, int]]:
    text, out = text or "", []
    for kind, pattern in (("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+"), ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)"),
                          ("card", r"[0-9]([\x20-]?[0-9])+"), ("phone", r"\+[0-9][\x20().0-9-]+[0-9]")):
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m[0])
            if {"email": True, "ip": all(int(p) <= 255 for p in m[0].split(".")) if kind == "ip" else False,
                    "card": 13 <= len(digits) <= 19 and _luhn(digits), "phone": 9 <= len(digits) <= 15}[kind]:
                out.append((kind, m.start(), m.end()))
    return out


TEXTS = [None, "", "write to a.b+c@mail.example.com, or b@c.d@e.f", "@b.c@d.e", "x@y", "@@a@b.c-", "é.ß@host.example ÿ1.2.3.4",
         "1.2.3.4.5.6.7.8.9", "300.1.1.1 0001.02.3.255 1.2.3", "4111 1111 1111 1111", "4111-1111-1111-1112", "4111111111111111 +1 (555) 010-9999",
         "+1 (555) 010-9999 10.20.30.40", "+49 30 901820 and +1", "7" * 5000, "a" * 5000 + "@" + "b.c" * 2000, "5500005555555559 5500005555555559", "1 2 3", "😀 1.1.1.1"]


def test_fixed_patterns_match_plain_expressions(spark):
    table = spark.createDataFrame([(i, t, "en", 1, "kept") for i, t in enumerate(TEXTS)] + [(None, TEXTS[2], None, None, None)], SCHEMA)
    got = private.private_data_report(table).collect()
    assert len(got) == len(TEXTS) + 1
    for r in got:
        expected = _fixed(TEXTS[2 if r.doc_id is None else r.doc_id])
        listed = ",".join(f"{k}:{s}:{e}" for k, s, e in expected)
        assert r.base_sha256 == hashlib.sha256(listed.encode()).hexdigest()
        assert [r.n_email, r.n_ip, r.n_card, r.n_phone] == [sum(k == kind for k, _, _ in expected) for kind in private.KINDS[:4]]
        assert set(listed.split(",")) - {""} <= set(r.spans.split(","))
    assert private.private_data_report(table.limit(0)).count() == 0


def test_classifier_on_held_out_rows(spark):
    rng = np.random.default_rng(1)

    def digits(n: int) -> str:
        return "".join(map(str, rng.integers(0, 10, n)))

    def card() -> str:
        while not _luhn(number := "4" + digits(15)):
            pass
        return number

    def other() -> str:
        while _luhn(number := digits(16)):
            pass
        return number

    def phone() -> str:
        return f"+1 ({rng.integers(200, 999)}) 555-{digits(4)}"

    def secret() -> str:
        return rng.bytes(12).hex() + "7"

    makers = [  # text before, what is sought or not, text after, and whether it is personal data
        lambda: ("my card is ", card(), " thanks", True), lambda: ("call ", phone(), " today", True), lambda: ("server ", "10.1.2." + str(rng.integers(9, 250)), "", True),
        lambda: ("", card(), f" {card()} both", True), lambda: ("reach me: ", phone(), f" {digits(11)}", True), lambda: ('token = "', secret(), '" end', True),
        lambda: ("order no ", other(), " shipped", False), lambda: ("serial ", other(), "", False), lambda: ("password: ", "please", " change it", False)]
    rows = [makers[i % len(makers)]() for i in range(900)]
    table = spark.createDataFrame([(i, a + b + c, "en", 1, "") for i, (a, b, c, _) in enumerate(rows)], SCHEMA)
    right = 0
    for r in private.find_private_data(table).collect():
        before, found, _, is_private = rows[r.doc_id]
        right += ((len(before), len(before) + len(found)) in {(s.start, s.end) for s in r.spans}) == is_private
    assert right >= 0.95 * len(rows)
