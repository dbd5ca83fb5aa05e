import hashlib
import random
from functools import lru_cache

from feedsmith.llm import conversations

SCHEMA = "conv_id long, turn long, role string, text string"
FOLLOWS = {"": "su", "s": "u", "u": "a", "a": "u"}


def plain(turns):
    """Faults and repair of one conversation's turns, in order, by trying all edits from the first turn on."""
    seen, faults = set(), []
    for _, role, text in turns:
        last = text.rstrip(" \t\n\x0b\x0c\r")[-1:]
        faults.append("blank" if not last else "duplicate" if (role, text) in seen else "truncated" if last not in ".!?" else "")
        seen.add((role, text))

    @lru_cache(None)
    def best(i, state, inserted):
        ways = [(0, "")] if i == len(turns) and state in ("", "a") else []
        added = "a" if state == "u" else "u"

        def go(cost, edit, *to):
            found = best(*to)
            if found:
                ways.append((cost + found[0], edit + found[1]))

        if inserted < 3:
            go(2, "I", i, added, inserted + 1)
        if i < len(turns):
            go(3, "D", i + 1, state, 0)
            if faults[i] in ("", "truncated"):
                more = int(faults[i] == "truncated")
                go(2 + more, "R", i + 1, added, 0)
                if turns[i][1][:1] and turns[i][1][0] in FOLLOWS[state]:
                    go(more, "K", i + 1, turns[i][1][0], 0)
        return min(ways, default=None)

    cost, audit = best(0, "", 0)
    lines, i, state = [], 0, ""
    for edit in audit:
        role, text = ("", "") if edit == "I" else turns[i][1:]
        i += edit != "I"
        if edit != "D":
            role = role if edit == "K" else "assistant" if state == "u" else "user"
            state = role[0]
            lines.append(f"{role}:{text}")
    numbers = {t for t, _, _ in turns if t is not None}
    initials = [role[:1] for _, role, _ in turns]
    return (
        max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0,
        *(faults.count(f) for f in ("blank", "duplicate", "truncated")),
        sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:])),
        cost, audit, hashlib.sha256("\n".join(lines).encode()).hexdigest(),
    )


def test_repair_matches_trying_all_edits(spark):
    rng = random.Random(11)
    # Made-up turns with faults of every kind.
    roles = ["user", "assistant", "user", "assistant", "system", "tool", ""]
    texts = ["Yes.", "No!", "cut off", "", " \n", "Why? ", "…", "One.", "Two."]
    rows, want = [], {}
    for conv_id in range(500):
        turns = [(n * rng.choice([1, 1, 2]) if n else None, rng.choice(roles), rng.choice(texts)) for n in range(rng.randint(0, 9))]
        turns = sorted({t[0]: t for t in turns}.values(), key=lambda t: (t[0] is not None, t[0]))
        for i in rng.sample(range(len(turns)), len(turns) // 4):
            turns.insert(i, turns[i])
        turns.sort(key=lambda t: (t[0] is not None, t[0]))
        rows += [(conv_id, *t) for t in turns]
        want[conv_id] = plain(turns)
    rng.shuffle(rows)
    df = spark.createDataFrame(rows, SCHEMA).selectExpr("*", "1 AS fault", "2 AS count", "3 AS head", "4 AS symbols")
    ids = spark.range(500).selectExpr("id AS conv_id").union(spark.range(3).selectExpr("id"))
    got = {r.conv_id: tuple(r)[1:] for r in conversations.repair(df.repartition(4), ids).collect()}
    assert got == want


def test_long_conversation(spark):
    turns = [(n, ("user", "assistant")[n % 2 if n % 7 else 0], f"Turn {n}." if n % 5 else f"turn {n}") for n in range(20_000)]
    df = spark.createDataFrame([(None, *t) for t in turns], SCHEMA)
    (row,) = conversations.repair(df.repartition(6)).collect()
    edits, lines = row.audit, list(conversations.edited(((r, t) for _, r, t in turns), row.audit))
    assert len(edits) - edits.count("I") == len(turns) and (row.truncated, row.gaps) == (4000, 0)
    assert [line[0] for line in lines] == ["u", "a"] * (len(lines) // 2)
    assert row.repaired_sha256 == hashlib.sha256("\n".join(lines).encode()).hexdigest()


def test_no_turns(spark):
    df = spark.createDataFrame([], SCHEMA)
    assert conversations.repair(df).count() == 0
    (row,) = conversations.repair(df, spark.range(1).selectExpr("id AS conv_id")).collect()
    assert tuple(row) == (0, 0, 0, 0, 0, 0, 0, "", hashlib.sha256(b"").hexdigest())
