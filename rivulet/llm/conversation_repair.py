"""Conversation repair: the cheapest edits that make a damaged conversation well formed.

A well-formed conversation is empty, or an optional system turn followed by pairs of a user's and an assistant's turn.
Rows may be kept, given another role, or deleted, and turns without text may be inserted. Each choice has a whole-number
cost and leads from one point of a lattice (rows read, role of the turn before) to another.

An auction finds the cheapest way. Every point has a price, never more than what the way from there to
the end costs. A path grows along the arc whose cost and further price are least; where a point's own price is lower
than that, the price rises and the path steps back. It ends at a point whose way is already known, and then every price
on it is exact. Starting from the last rows first, and with the least price of the next row, no path has far to go. An arc that costs just as much as the price falls
along it lies on a cheapest way, and following the first of these in alphabetical order gives one fixed answer.
"""

from __future__ import annotations

from functools import lru_cache

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DELETE, INSERT, KEEP, REROLE = "DIKR"
DELETE_COST, INSERT_COST, REROLE_COST, TRUNCATED_COST = 2, 5, 1, 5
BLANK, DUPLICATE, TRUNCATED, SOUND = "bdt-"
EDITS = "faults string, edits array<struct<edit:string,row:int,role:string>>"

# The role of the turn before: none yet, system, user or assistant. Each row says which roles may follow.
FOLLOWING = {"": "su", "s": "u", "u": "a", "a": "u"}
STATES = list(FOLLOWING)
ROLES = {"u": "user", "a": "assistant"}
COMPLETE = ("", "a")


def arcs(rows: str, faults: str) -> list[list[tuple[str, int, int]]]:
    """The arcs from each point, as edit, cost and next point, edits in alphabetical order. Point ``4 * row + state``;
    the last one is the end. ``rows`` holds each row's role by its initial, ``faults`` its fault."""
    points: list[list[tuple[str, int, int]]] = []
    end = 4 * (len(rows) + 1)
    for row in range(len(rows) + 1):
        for state in STATES:
            new = STATES.index(FOLLOWING[state][-1])  # the user or assistant whose turn it is
            found = [(INSERT, INSERT_COST, 4 * row + new)]
            if row < len(rows):
                found.insert(0, (DELETE, DELETE_COST, 4 * (row + 1) + STATES.index(state)))
                if faults[row] not in (BLANK, DUPLICATE):
                    extra = TRUNCATED_COST if faults[row] == TRUNCATED else 0
                    if rows[row] in FOLLOWING[state]:
                        found.append((KEEP, extra, 4 * (row + 1) + STATES.index(rows[row])))
                    found.append((REROLE, extra + REROLE_COST, 4 * (row + 1) + new))
            elif state in COMPLETE:
                found.insert(0, ("", 0, end))
            points.append(found)
    return points


def prices(points: list[list[tuple[str, int, int]]]) -> list[int]:
    """What the cheapest way from each point to the end costs, found by auction."""
    price, known = [0] * (len(points) + 1), [False] * len(points) + [True]
    for origin in reversed(range(len(points))):
        if origin % 4 == 3 and known[origin + 1]:  # every way from a row's points leads through those of the next row
            price[origin - 3:origin + 1] = [min(price[origin + 1:origin + 5])] * 4
        path = [origin]
        while not known[path[-1]]:
            at = path[-1]
            best, following = min((cost + price[to], to) for _, cost, to in points[at])
            if price[at] < best:
                price[at] = best
                if len(path) > 1:
                    path.pop()
            else:
                path.append(following)
        for at in path:
            known[at] = True
    return price


@lru_cache(maxsize=1 << 14)
def cheapest_edits(rows: str, faults: str) -> list[tuple[str, int | None, str | None]]:
    """The cheapest edits in order, each with its row and, where that changes, the role."""
    points = arcs(rows, faults)
    price = prices(points)
    at, edits = 0, []
    while at < len(points):
        edit, _, to = next(arc for arc in points[at] if price[at] == arc[1] + price[arc[2]])
        if edit:
            edits.append((edit, None if edit == INSERT else at // 4, ROLES[STATES[to % 4]] if edit in (INSERT, REROLE) else None))
        at = to
    return edits


def repaired_rows(initials: pd.Series, faults: pd.Series, same: pd.Series) -> pd.DataFrame:
    """For each conversation its rows' first faults, and the cheapest edits. ``same`` holds a hash of role and text."""
    found = []
    for roles, kinds, hashes in zip(initials, faults, same):
        seen: set[int] = set()
        marked = []
        for kind, value in zip(kinds, hashes):
            marked.append(DUPLICATE if kind != BLANK and value in seen else kind)
            seen.add(value)
        marked = "".join(marked)
        found.append((marked, [{"edit": e, "row": r, "role": n} for e, r, n in cheapest_edits(roles, marked)]))
    return pd.DataFrame(found, columns=["faults", "edits"])


def repair(turns: DataFrame) -> DataFrame:
    """One row for each conversation of ``turns`` (``conv_id, turn, role, text``).

    Returns ``conv_id``, its ``rows`` in order, the first fault of each in ``faults`` (b blank, d duplicate, t truncated, -
    none), the cheapest ``edits`` and ``repaired``, the turns that these make.

    Rows are ordered by turn (NULL first), then role and text. A NULL role or text is read as one blank. A row is a
    duplicate if its role and text occurred before, and truncated if its last character other than white space ends no
    sentence. Rows without a conversation id form one conversation.
    """
    value = lambda name: F.coalesce(F.col(name), F.lit(" ")).alias(name)
    whole = (turns.select("conv_id", F.struct("turn", value("role"), value("text")).alias("row"))
             .groupBy("conv_id").agg(F.array_sort(F.collect_list("row")).alias("rows")))

    def fault(text: Column) -> Column:
        left = F.rtrim(text, F.lit(" \t\n\x0b\f\r"))
        return F.when(left == "", BLANK).when(~F.right(left, F.lit(1)).isin(".", "!", "?"), TRUNCATED).otherwise(SOUND)

    initial = lambda row: F.when(row["role"].rlike("^[sua]"), F.left(row["role"], F.lit(1))).otherwise("-")
    done = whole.withColumn("found", F.pandas_udf(repaired_rows, EDITS)(
        F.array_join(F.transform("rows", initial), ""), F.array_join(F.transform("rows", lambda r: fault(r["text"])), ""),
        F.transform("rows", lambda r: F.xxhash64(r["role"], r["text"]))))

    def turn(edit: Column) -> Column:
        row = F.get("rows", edit["row"])
        return F.struct(F.coalesce(edit["role"], row["role"]).alias("role"), F.coalesce(row["text"], F.lit("")).alias("text"))

    return done.select("conv_id", "rows", "found.faults", "found.edits",
                       F.transform(F.filter("found.edits", lambda e: e["edit"] != DELETE), turn).alias("repaired"))


def repair_report(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """What was wrong with every conversation and what its repair took.

    ``conversations`` names all of them by ``conv_id``, so that those without rows are listed too, with zeros and no
    edits. ``gaps`` counts missing turn numbers, ``illegal`` neighbouring rows whose roles can't follow each other.
    """
    found = repair(turns)
    number = F.transform("rows", lambda r: r["turn"])
    gaps = F.array_max(number) - F.array_min(number) + 1 - F.size(F.array_distinct(F.array_compact(number)))
    initials = F.transform("rows", lambda r: F.left(r["role"], F.lit(1)))
    pairs = F.zip_with(F.slice(initials, 1, F.size("rows") - 1), F.slice(initials, 2, F.size("rows") - 1), lambda a, b: F.concat(a, b))
    faults = lambda kind: F.length("faults") - F.length(F.replace("faults", F.lit(kind), F.lit("")))
    edits = F.array_join(F.transform("edits", lambda e: e["edit"]), "")
    extra = lambda e: F.when((e["edit"] != DELETE) & (F.substring(F.col("faults"), e["row"] + 1, F.lit(1)) == TRUNCATED), TRUNCATED_COST).otherwise(0)
    own = lambda e: F.when(e["edit"] == DELETE, DELETE_COST).when(e["edit"] == INSERT, INSERT_COST).when(e["edit"] == REROLE, REROLE_COST).otherwise(0)
    counts = {"gaps": F.coalesce(gaps, F.lit(0)), "blank": faults(BLANK), "duplicate": faults(DUPLICATE), "truncated": faults(TRUNCATED),
              "illegal": F.size(F.filter(pairs, lambda p: ~p.isin("su", "ua", "au"))),
              "cost": F.aggregate("edits", F.lit(0), lambda total, e: total + own(e) + extra(e))}
    text = F.array_join(F.transform("repaired", lambda t: F.concat(t["role"], F.lit(":"), t["text"])), "\n")
    report = found.select(F.col("conv_id").alias("_conv_id"), *[n.cast("bigint").alias(c) for c, n in counts.items()],
                          edits.alias("audit"), F.sha2(text, 256).alias("repaired_sha256"))
    joined = conversations.select("conv_id").distinct().join(report, F.col("conv_id").eqNullSafe(F.col("_conv_id")), "left")
    return joined.select("conv_id", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in counts],
                         F.coalesce("audit", F.lit("")).alias("audit"),
                         F.coalesce("repaired_sha256", F.sha2(F.lit(""), 256)).alias("repaired_sha256"))
