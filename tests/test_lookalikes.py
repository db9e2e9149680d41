"""Lookalike accounts against comparing all pairs. All names are made up."""

import random

from markflow.plans.lookalikes import new_account_lookalikes, plain_name


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_no_pair_within_two_edits_is_missed(spark):
    pick = random.Random(3)
    word = lambda low, high: "".join(pick.choice("abÀé ") for _ in range(pick.randint(low, high)))
    firms = ["Acme", " ACME ", "acme", "Other", "", " ", None]
    users = [(k, word(0, 5), word(0, 6), pick.choice(firms), int(k % 9 == 0)) for k in range(400)]
    users += [(900 + k, "Ana", "Tipa", "Acme", 0) for k in range(30)] + [(950, "Éna  ", "TIPA", "acme", 0), (951, None, "Tipa", "acme", 0)]
    new = [(k, f"P{k}", word(0, 5), word(0, 6), pick.choice(firms)) for k in range(60)] + [(99, "P99", "Anna", "Tipa", "acme"), (98, "P98", "", "", "acme")]
    firm = lambda text: (text or "").strip(" ").lower()
    name = lambda *parts: plain_name(" ".join(p for p in parts if p is not None))
    want = {}
    for seq, person, first, last, employer in new:
        near = [
            (d, i) for i, f, l, department, deleted in users
            if not deleted and firm(employer) and firm(department) == firm(employer) and (d := distance(name(first, last), name(f, l))) <= 2
        ]
        if near:
            want[seq] = (person, min(near)[1], min(near)[0], len(near))
    got = new_account_lookalikes(
        spark.createDataFrame(new, "seq long, person_id string, firstname string, lastname string, organisation string"),
        spark.createDataFrame(users, "id long, firstname string, lastname string, department string, deleted int"),
    )
    assert {r.seq: tuple(r)[1:] for r in got.collect()} == want and len(want) > 20
    assert plain_name(" Zoë\t O'Hara ") == "zoe o'hara"
