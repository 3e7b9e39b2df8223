"""Cheapest repair of the structure of damaged conversations.

A sound conversation is an optional system turn and then pairs of a user's and an assistant's turn. Turns
are kept, given the role that is due, or deleted, and empty turns are inserted. Blank turns and repeats
must go, and a truncated turn that stays costs a little. These choices make a lattice: a node for each number of
turns behind and each role that came last, with an arc for each edit.

The cheapest way through is found by auction (Bertsekas). Each node has a price, a lower bound of the cost
from there. A path grows along an arc that its last price pays for exactly; if there is none, that price rises to
what the best arc asks, and the path shrinks by a node. When the path arrives, its prices are exact, so
every arc of a cheapest way is tight. The path takes the first tight arc in the order of the edits' letters, so
of equally cheap repairs it is the one whose letters come first.

Long conversations are cut into pieces. The costs through each piece give the prices at their ends, from
the last to the first, and then each piece has an auction of its own.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructType

from panelindex.llm.stored import stored

#: Turns of a conversation that one auction deals with.
PIECE_TURNS = 64
KEEP, REROLE, DELETE, INSERT, TRUNCATED = 0, 2, 3, 2, 1
#: What came last: nothing, a system, a user's or an assistant's turn.
NOTHING, SYSTEM, USER, ASSISTANT = range(4)
#: What ends a conversation costs and takes in each state.
END_PRICES, END_EDITS = [0, 2 * INSERT, INSERT, 0], ["", "II", "I", ""]
_NUMBERS = ArrayType(IntegerType())
BLANKS = r"\x20\x09-\x0D"


def due(state: int) -> int:
    return ASSISTANT if state == USER else USER


def edits(code: str, state: int) -> Iterator[tuple[str, int, int, int]]:
    """(letter, cost, turns passed, new state) of each edit at a turn, by letter.

    `code` is the initial of the turn's role (or -) and its fault: b(lank), d(uplicate), t(runcated) or -.
    """
    role, fault = code
    yield "D", DELETE, 1, state
    yield "I", INSERT, 0, due(state)
    if fault not in "bd":
        more = TRUNCATED if fault == "t" else 0
        if role == "s" and state == NOTHING:
            yield "K", KEEP + more, 1, SYSTEM
        elif role == "ua"[due(state) == ASSISTANT]:
            yield "K", KEEP + more, 1, due(state)
        yield "R", REROLE + more, 1, due(state)


def cheapest(codes: str, prices: list[int], state: int) -> list[tuple[str, int, int]]:
    """(letter, turn, new state) of the cheapest edits, where `prices` gives the cost after the last turn by state.

    `codes` has two letters for each turn. Of equally cheap repairs it is the one whose letters come first.
    """
    turns = [codes[k : k + 2] for k in range(0, len(codes), 2)]
    price = [[min(prices)] * 4 for _ in turns] + [prices]
    for k in range(len(turns) - 1, 0, -1):  # every turn costs at least what its fault does
        price[k - 1] = [price[k][0] + {"b": DELETE, "d": DELETE, "t": TRUNCATED}.get(turns[k][1], 0)] * 4
    path: list[tuple[str, int, int]] = []
    at = 0
    while at < len(turns):
        best, arc = None, None
        for letter, cost, passed, then in edits(turns[at], state):
            asked = cost + price[at + passed][then]
            if best is None or asked < best:
                best, arc = asked, (letter, passed, then)
        if best > price[at][state]:
            price[at][state] = best
            if path:
                _, at, state = path.pop()
        else:
            path.append((arc[0], at, state))
            at, state = at + arc[1], arc[2]
    after = [s for _, _, s in path[1:]] + [state]
    return [(letter, turn, new) for (letter, turn, _), new in zip(path, after, strict=True)]


def costs(codes: str) -> list[list[int | None]]:
    """The least cost from each state before the turns to each state after them, None if there is no way."""
    after = [[0 if s == end else float("inf") for end in range(4)] for s in range(4)]
    for k in range(len(codes) - 2, -1, -2):
        ways = [[(cost, passed, then) for _, cost, passed, then in edits(codes[k : k + 2], s)] for s in range(4)]
        now = [[min(cost + after[then][end] for cost, passed, then in ways[s] if passed) for end in range(4)] for s in range(4)]
        for _ in range(2):  # two insertions lead back to the same state
            now = [[min([now[s][end], *(cost + now[then][end] for cost, passed, then in ways[s] if not passed)]) for end in range(4)] for s in range(4)]
        after = now
    return [[None if c == float("inf") else int(c) for c in row] for row in after]


@F.pandas_udf(ArrayType(_NUMBERS))
def _costs(codes: pd.Series) -> pd.Series:
    return codes.map(costs)


@F.pandas_udf(ArrayType(_NUMBERS))
def _prices(ways: pd.Series) -> pd.Series:
    """The prices after each piece of a conversation, from the costs through its pieces."""

    def backwards(pieces) -> list[list[int]]:
        out = [END_PRICES]
        for piece in list(pieces)[:0:-1]:
            out.append([min(int(c) + p for c, p in zip(row, out[-1], strict=True) if c is not None and c == c) for row in piece])
        return out[::-1]

    return ways.map(backwards)


@F.pandas_udf(_NUMBERS)
def _ends(codes: pd.Series, prices: pd.Series) -> pd.Series:
    """The state after the cheapest edits of a piece, for each state before it."""
    return pd.Series([[cheapest(c, list(map(int, p)), s)[-1][2] for s in range(4)] for c, p in zip(codes, prices, strict=True)])


@F.pandas_udf(StructType().add("letters", StringType()).add("turns", _NUMBERS).add("roles", ArrayType(StringType())))
def _edits(codes: pd.Series, prices: pd.Series, state: pd.Series, last: pd.Series) -> pd.DataFrame:
    """The edits of a piece: their letters, turns (-1 for inserted ones) and new roles (null if kept)."""
    rows = []
    for c, p, s, end in zip(codes, prices, state, last, strict=True):
        steps = cheapest(c, list(map(int, p)), int(s))
        s = steps[-1][2]
        for letter in END_EDITS[s] if end else "":
            s = due(s)
            steps.append((letter, -1, s))
        roles = [("user", "assistant")[new == ASSISTANT] if letter in "RI" else None for letter, _, new in steps]
        rows.append(("".join(x[0] for x in steps), [-1 if x[0] == "I" else x[1] for x in steps], roles))
    return pd.DataFrame(rows, columns=["letters", "turns", "roles"])


def _pieces(turns: DataFrame) -> DataFrame:
    """(conv_id, piece, turns, codes): the turns of each conversation in order, in pieces of bounded length.

    `piece` is the place of the piece's first turn among all turns.
    """
    said = F.regexp_replace("text", f"[{BLANKS}]+$", "")
    rows = turns.select("conv_id", "turn", F.coalesce("role", F.lit(" ")).alias("role"), F.coalesce("text", F.lit(" ")).alias("text"))
    rows = stored(rows.withColumns({"row": F.monotonically_increasing_id(), "same": F.sha2(F.col("text").cast("binary"), 256)}), "turns")
    order = F.struct(F.col("turn").isNotNull().alias("known"), "turn", "row")
    first = rows.groupBy("conv_id", "role", "same").agg(F.min(order)["row"].alias("row")).select("row", F.lit(True).alias("first"))
    fault = F.when(said == "", "b").when(F.col("first").isNull(), "d").when(~said.rlike("[.!?]$"), "t").otherwise("-")
    initial = F.when(F.substring("role", 1, 1).isin("s", "u", "a"), F.substring("role", 1, 1)).otherwise("-")
    rows = rows.join(first, "row", "left").select("conv_id", "turn", "row", "role", "text", F.concat(initial, fault).alias("code"))
    by = [F.col("conv_id"), F.col("turn").asc_nulls_first(), F.col("row")]
    # a long conversation lies in several partitions, which are in order
    rows = rows.repartitionByRange(*by).sortWithinPartitions(*by).withColumn("at", F.monotonically_increasing_id())
    turn = F.struct("at", "turn", "role", "text", "code")
    pieces = stored(rows, "ordered").groupBy("conv_id", F.floor(F.col("at") / PIECE_TURNS)).agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    return stored(pieces.select("conv_id", F.col("turns")[0]["at"].alias("piece"), "turns", F.array_join("turns.code", "").alias("codes")), "pieces")


def repaired(turns: DataFrame) -> DataFrame:
    """The cheapest repair of each conversation, in pieces: conv_id, piece, turns, edits, repaired.

    `turns` has conv_id, turn, role and text; other columns are ignored. Turns are taken by their numbers,
    those without one first, equal ones as they are stored. A null role or text is read as a space.
    `edits` has a letter for each K(ept), R(eroled), D(eleted) and I(nserted) turn, `repaired` the role and
    text of what is left, and `turns` the turns before, with their faults. Turns without a conv_id are one conversation.
    A piece's number is the place of its first turn among all turns; short conversations have one or two.
    """
    pieces = _pieces(turns)

    def chained(frame: DataFrame, value) -> DataFrame:
        """The values of a conversation's pieces in order, beside the numbers of the pieces."""
        own = frame.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("piece", value.alias("value")))).alias("own"))
        return own.where(F.size("own") > 1).select(F.col("own.piece").alias("piece"), F.col("own.value").alias("value"))

    def each(frame: DataFrame, name: str, value) -> DataFrame:
        return frame.select(F.explode(F.arrays_zip("piece", value.alias("value"))).alias("x")).select("x.piece", F.col("x.value").alias(name))

    numbers = pieces.groupBy("conv_id").agg(F.collect_list("piece").alias("piece")).where(F.size("piece") > 1)
    split = pieces.select("conv_id", "piece", "codes").join(numbers.select(F.explode("piece").alias("piece")), "piece")
    split = stored(split.withColumn("costs", _costs("codes")), "split")
    split = split.join(each(chained(split, F.col("costs")), "prices", _prices("value")), "piece")
    split = stored(split.select("conv_id", "piece", "prices", _ends("codes", "prices").alias("ends")), "split")
    begins = F.aggregate("value", F.array(F.lit(NOTHING)), lambda seen, ends: F.concat(seen, F.array(ends[F.element_at(seen, -1)])))
    state = F.slice(begins, F.lit(1), F.size("value"))
    states = chained(split, F.col("ends"))
    final = F.transform("piece", lambda p: p == F.element_at("piece", -1))
    split = split.select("piece", "prices").join(each(states, "at_start", F.arrays_zip(state.alias("state"), final.alias("final"))), "piece")
    split = split.select("piece", "prices", "at_start.*")

    end = F.array(*map(F.lit, END_PRICES))
    edit = _edits("codes", F.coalesce("prices", end), F.coalesce("state", F.lit(NOTHING)), F.coalesce("final", F.lit(True)))
    out = pieces.join(split, "piece", "left").withColumn("edit", edit)

    def turn_after(k):
        at = F.col("edit.turns")[k]
        own = F.when(at >= 0, F.col("turns")[F.greatest(at, F.lit(0))])
        return F.struct(F.substring("edit.letters", k + 1, F.lit(1)).alias("edit"), F.coalesce(F.col("edit.roles")[k], own["role"]).alias("role"), F.coalesce(own["text"], F.lit("")).alias("text"))

    after = F.filter(F.transform(F.sequence(F.lit(0), F.size("edit.turns") - 1), turn_after), lambda x: x["edit"] != "D")
    return out.select("conv_id", "piece", "turns", F.col("edit.letters").alias("edits"), after.alias("repaired"))


def repair_digests(pieces: DataFrame) -> DataFrame:
    """What was wrong with each conversation of `repaired`, what its repair costs, and a digest of the result.

    Columns: conv_id, gaps (numbers missing between the first and the last turn), blank, duplicate,
    truncated, illegal (neighbours whose roles can't follow each other), cost, audit (the edits' letters)
    and repaired_sha256. The digest takes a conversation as one row.
    """
    own = pieces.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("piece", "turns", "edits", "repaired"))).alias("own"))
    own = own.select("conv_id", F.flatten("own.turns").alias("turns"), F.array_join("own.edits", "").alias("audit"), F.flatten("own.repaired").alias("repaired"))
    own = own.withColumn("known", F.filter("turns.turn", lambda t: t.isNotNull()))
    faulty = lambda fault: F.size(F.filter("turns.code", lambda c: F.substring(c, 2, 1) == fault)).cast("long")
    initials = F.transform("turns.code", lambda c: F.substring(c, 1, 1))
    pairs = F.zip_with(F.slice(initials, F.lit(1), F.size("turns") - 1), F.slice(initials, F.lit(2), F.size("turns")), lambda a, b: F.concat(a, b))
    letters = lambda x: F.length("audit") - F.length(F.replace("audit", F.lit(x)))
    # a truncated turn costs unless it is deleted: the letters without insertions are those of the turns
    fates = F.split(F.replace("audit", F.lit("I")), "")
    stay = F.filter(F.zip_with("turns.code", fates, lambda c, e: (F.substring(c, 2, 1) == "t") & (e != "D")), lambda x: x)
    cost = letters("R") * REROLE + letters("D") * DELETE + letters("I") * INSERT + F.size(stay) * TRUNCATED
    gaps = F.coalesce(F.array_max("known") - F.array_min("known") + 1 - F.size(F.array_distinct("known")), F.lit(0))
    lines = F.array_join(F.transform("repaired", lambda x: F.concat(x["role"], F.lit(":"), x["text"])), "\n")
    return own.select(
        "conv_id",
        gaps.cast("long").alias("gaps"),
        faulty("b").alias("blank"),
        faulty("d").alias("duplicate"),
        faulty("t").alias("truncated"),
        F.size(F.filter(pairs, lambda p: ~p.isin("su", "ua", "au"))).cast("long").alias("illegal"),
        cost.cast("long").alias("cost"),
        "audit",
        F.sha2(lines.cast("binary"), 256).alias("repaired_sha256"),
    )
