"""Plain Python versions of text operators, which the jobs are compared with."""

import hashlib
import heapq
import re

MAY_FOLLOW = {"": "su", "s": "u", "u": "a", "a": "u"}
SPACE = " \t\n\x0b\f\r"


def row_faults(rows):
    """The first fault of each (role, text), in order."""
    seen, faults = set(), []
    for role, text in rows:
        left = text.rstrip(SPACE)
        faults.append("blank" if not left else "duplicate" if (role, text) in seen else "truncated" if left[-1] not in ".!?" else None)
        seen.add((role, text))
    return faults


def cheapest_repair(rows):
    """Cost, edits and turns of the cheapest repair, trying all of them in order of cost and then of their letters."""
    faults, waiting, passed = row_faults(rows), [(0, "", 0, "", ())], set()
    while True:
        cost, edits, at, last, turns = heapq.heappop(waiting)
        if (at, last) in passed:
            continue
        passed.add((at, last))
        if at == len(rows) and last in ("", "a"):
            return cost, edits, turns
        due = {"u": "user", "a": "assistant"}[MAY_FOLLOW[last][-1]]
        heapq.heappush(waiting, (cost + 5, edits + "I", at, due[0], (*turns, (due, ""))))
        if at < len(rows):
            role, text = rows[at]
            heapq.heappush(waiting, (cost + 2, edits + "D", at + 1, last, turns))
            if faults[at] in (None, "truncated"):
                extra = 5 if faults[at] else 0
                if role[:1] and role[0] in MAY_FOLLOW[last]:
                    heapq.heappush(waiting, (cost + extra, edits + "K", at + 1, role[0], (*turns, (role, text))))
                heapq.heappush(waiting, (cost + extra + 1, edits + "R", at + 1, due[0], (*turns, (due, text))))


def conversation_report(rows):
    """What ``repair_report`` says of one conversation, from its (turn, role, text)."""
    rows = sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1], r[2]))
    turns, texts = [r[0] for r in rows if r[0] is not None], [r[1:] for r in rows]
    faults = row_faults(texts)
    pairs = [a[0][:1] + b[0][:1] for a, b in zip(texts, texts[1:])]
    cost, audit, repaired = cheapest_repair(texts)
    digest = hashlib.sha256("\n".join(f"{r}:{t}" for r, t in repaired).encode()).hexdigest()
    return (max(turns) - min(turns) + 1 - len(set(turns)) if turns else 0, *(faults.count(f) for f in ("blank", "duplicate", "truncated")),
            sum(p not in ("su", "ua", "au") for p in pairs), cost, audit, digest)


def letter_runs(text):
    lower = lambda w: "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in w)
    return [lower(w) for w in re.findall("[A-Za-zÀ-ÿ]+", text or "")]


def spelling_forms(counts):
    """``word, n, n_near, form, form_n, root`` of every word, from how often each occurs."""
    words = {w: n for w, n in counts.items() if len(w) >= 7 and n >= 2}
    letters = sorted({c for w in words for c in w})

    def near(w):
        cut = {w[:i] + w[i + 1:] for i in range(len(w))}
        replaced = {w[:i] + c + w[i + 1:] for i in range(len(w)) for c in letters}
        longer = {w[:i] + c + w[i:] for i in range(len(w) + 1) for c in letters}
        return [v for v in (cut | replaced | longer) - {w} if v in words]

    found = {w: near(w) for w in words}
    best = {w: min(v, key=lambda v: (-words[v], v)) for w, v in found.items() if v}
    form = {w: v for w, v in best.items() if words[v] >= 10 * words[w]}

    def root(w):
        while w in form:
            w = form[w]
        return w

    return {(w, n, len(found[w]), form.get(w), words.get(form.get(w)), root(w)) for w, n in words.items()}
