"""All personal data here is made up for the tests."""

from __future__ import annotations

import re
from datetime import date, datetime, timedelta

from sessionflow.llm.pseudonyms import pseudonymize

SCHEMA = "doc_id long, text string, n_private string"


def luhn(number: str) -> bool:
    digits = [int(c) for c in number if c.isdigit()][::-1]
    return sum(d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(digits)) % 10 == 0


def run(spark, texts):
    rows = pseudonymize(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), "key").collect()
    return {r.doc_id: (r.text, r.n_private) for r in rows}


def test_formats_stay_valid_and_linked(spark):
    text = "Card 4539 5787 6362 1486, call +1 (664) 555-8578 or mail a.b@x.example.com; ip 10.0.0.255, born 2001-02-28 or 28/02/2001, ssn 123-45-6789."
    (one, n), (two, _), (other, _) = run(spark, [text, "again: 10.0.0.255 4539578763621486", "10.0.0.254"]).values()
    assert n == 7
    card, phone, mail, ip, born, again, ssn = re.fullmatch(
        r"Card (4\d{3} \d{4} \d{4} \d{4}), call (\+1 \([2-9]\d\d\) [2-9]\d\d-\d{4}) or mail (u[0-9a-f]{12}@x\.example\.com); "
        r"ip ([\d.]+), born ([\d-]+) or ([\d/]+), ssn (\d{3}-\d\d-\d{4})\.", one
    ).groups()
    assert luhn(card) and card != "4539 5787 6362 1486"
    assert all(0 <= int(x) < 256 for x in ip.split("."))
    assert date.fromisoformat(born).strftime("%d/%m/%Y") == again
    assert ssn[:3] not in ("000", "666")
    assert two == f"again: {ip} {card.replace(' ', '')}"
    assert other != ip


def test_permutation_has_no_collisions(spark):
    texts = [" ".join(str(date.fromordinal(730_000 + i)) for i in range(k, k + 500)) for k in range(0, 3000, 500)]
    days = " ".join(t for t, _ in run(spark, texts).values()).split()
    assert len(set(days)) == 3000 and all(date.fromisoformat(d) for d in days)


def test_dates_with_slashes(spark):
    texts = ["on 12/19/2020.", "on 12/25/1990.", "on 31/02/2020, 02/30/2020 and 31/31/2020.", "on 05/04/2020."]
    (one, n), (two, m), kept, (day_first, _) = run(spark, texts).values()
    assert n == m == 1 and one not in (texts[0], two) and two != texts[1]
    for text in (one, two):
        assert datetime.strptime(text, "on %m/%d/%Y.").day > 12
    assert kept == (texts[2], 0)
    assert datetime.strptime(day_first, "on %d/%m/%Y.")


def test_month_first_dates_have_no_collisions(spark):
    days = [date(1700, 1, 1) + timedelta(i) for i in range(146_097)]
    days = [d for d in days if d.day > 12]
    texts = [" ".join(f"{d:%m/%d/%Y}" for d in days[k::200]) for k in range(200)]
    found = " ".join(t for t, _ in run(spark, texts).values()).split()
    assert {datetime.strptime(d, "%m/%d/%Y").date() for d in found} == set(days)


def test_phone_numbers_with_any_area_code(spark):
    numbers = [f"({a:03}) {b:03}-1352" for a in (0, 132, 199, 200, 999) for b in (0, 55, 199, 200, 999)]
    found = run(spark, numbers)
    assert all(n == 1 for _, n in found.values()) and len({t for t, _ in found.values()}) == len(numbers)
    for number, (text, _) in zip(numbers, found.values(), strict=True):
        assert text != number and re.fullmatch(r"\(\d{3}\) \d{3}-\d{4}", text)
        assigned = re.compile(r"\([2-9]\d\d\) [2-9]")
        assert bool(assigned.match(text)) == bool(assigned.match(number))


def test_odd_rows(spark):
    kept = [None, "", "number 4539578763621487 and 999.1.1.1, 2001-02-30, 123456789", "word " * 100_000]
    assert run(spark, kept) == {i: (t, 0) for i, t in enumerate(kept)}
    clash = spark.createDataFrame([(None, "10.0.0.1", "old"), (None, "10.0.0.1", "old")], SCHEMA)
    found = pseudonymize(clash, "key").collect()
    assert len(found) == 2 and found[0] == found[1] and found[0].n_private == 1
    assert pseudonymize(clash.limit(0), "key").collect() == []
