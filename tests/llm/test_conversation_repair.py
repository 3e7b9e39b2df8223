"""Repairs of conversations against a full search, on small made-up turns."""

from __future__ import annotations

import hashlib
import random
from functools import cache

from panelindex.llm import conversation_repair as repair


def searched(codes: str) -> tuple[int, str]:
    """The least (cost, letters) over all repairs with at most two insertions in a row."""

    @cache
    def rest(at: int, last: str, inserted: int) -> tuple[float, str]:
        role, fault = codes[2 * at : 2 * at + 2] or "  "
        due = "a" if last == "u" else "u"
        ways = [(0, "")] if at == len(codes) // 2 and last in ("", "a") else []
        add = lambda cost, letter, then: ways.append((cost + then[0], letter + then[1]))
        if inserted < 2:
            add(2, "I", rest(at, due, inserted + 1))
        if at < len(codes) // 2:
            add(3, "D", rest(at + 1, last, 0))
            if fault not in "bd":
                add(2 + (fault == "t"), "R", rest(at + 1, due, 0))
                if role == due or (role == "s" and last == ""):
                    add(fault == "t", "K", rest(at + 1, role, 0))
        return min(ways, default=(float("inf"), ""))

    return rest(0, "", 0)


def test_auction_finds_the_first_of_the_cheapest_repairs():
    rnd = random.Random(3)
    for n in [*range(1, 8)] * 60:
        codes = "".join(rnd.choice("sua-") + rnd.choice("---tbd") for _ in range(n))
        steps = repair.cheapest(codes, repair.END_PRICES, repair.NOTHING)
        letters = "".join(s[0] for s in steps) + repair.END_EDITS[steps[-1][2]]
        cost = sum({"R": 2, "D": 3, "I": 2, "K": 0}[x] for x in letters) + sum(codes[2 * t + 1] == "t" for x, t, _ in steps if x in "KR")
        assert (cost, letters) == searched(codes), codes
        assert min(c + p for c, p in zip(repair.costs(codes)[0], repair.END_PRICES, strict=True) if c is not None) == cost


def test_conversations_are_repaired_whole_or_in_pieces(spark, monkeypatch):
    # made-up turns with faults
    rows = [
        (1, 0, "system", "Be kind."),
        (1, 1, "user", "Hi."),
        (1, 1, "user", "Hi."),
        (1, 3, "assistant", "Well"),
        (2, None, "assistant", " "),
        (2, 5, None, "Who?"),
        (3, 0, "user", None),
        (None, 1, "user", "A?"),
        (None, 2, "assistant", "B."),
    ]
    rows += [(4, k, "user" if k % 3 else "assistant", f"Turn {k}" + "." * (k % 7 > 0)) for k in range(40)]
    turns = spark.createDataFrame([(*r, "x") for r in rows], "conv_id long, turn long, role string, text string, codes string")
    whole = {r["conv_id"]: r for r in repair.repair_digests(repair.repaired(turns)).collect()}
    assert tuple(whole[1])[1:8] == (1, 0, 1, 1, 1, 4, "KKDK")
    assert tuple(whole[2])[1:] == (0, 1, 0, 0, 1, 6, "DD", hashlib.sha256(b"").hexdigest())
    assert whole[3]["audit"] == "D" and whole[None]["cost"] == 0
    assert whole[1]["repaired_sha256"] == hashlib.sha256(b"system:Be kind.\nuser:Hi.\nassistant:Well").hexdigest()
    monkeypatch.setattr(repair, "PIECE_TURNS", 3)
    pieces = repair.repaired(turns)
    assert pieces.where("conv_id = 4").count() > 9
    assert {r["conv_id"]: r for r in repair.repair_digests(pieces).collect()} == whole
    assert repair.repair_digests(repair.repaired(turns.limit(0))).count() == 0
