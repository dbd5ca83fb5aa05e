"""Repair of conversations whose turns are lost, empty, repeated, cut off or given to the wrong role.

Every turn becomes a symbol for its role and fault.  Re-Pair replaces frequent neighbours by new symbols, so that
sequences which many conversations share are written by a few rules.  Each rule has one min-plus transfer matrix: the least
cost of leading the conversation from one state to another over its turns, with the edits that do so as a rope.
Matrices are built bottom-up, once, and a conversation is the product of a few of them.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedsmith.session import stored

BLANKS = " \t\n\x0b\x0c\r"
ROLES = "sua"
#: Faults of a turn, in the order in which they count.
SOUND, TRUNCATED, BLANK, DUPLICATE = range(4)
#: States of a repaired conversation: nothing yet, after a system turn, after a user turn, after an assistant turn.
STATES = range(4)
ENDS = (0, 3)
#: State after a user or assistant turn that is put in each state.
ADDED = (2, 2, 3, 2)
REROLE, DELETE, INSERT, STAYS_TRUNCATED = 2, 3, 2, 1
#: Times that frequent neighbours are replaced, and pairs replaced each time.  They set how short sequences get, not the result.
ROUNDS, PAIRS = 6, 128
#: Characters for the symbols of turns and of rules.
TURN, RULE = 0x41, 0x100
#: Conversations whose repair a task remembers.
KNOWN = 50_000

Rope = str | tuple
Matrix = list[list[tuple[int, Rope] | None]]


def symbol(role: int, fault: int) -> str:
    """Character for a turn; ``role`` is its place in ``ROLES``, or 3 for any other role."""
    return chr(TURN + 4 * role + fault)


def precedes(a: Rope, b: Rope) -> bool:
    """Whether the text of one rope comes before that of another; parts that both share are passed over."""
    left, right = [a], [b]
    while left and right:
        x, y = left.pop(), right.pop()
        if x is y:
            continue
        if isinstance(x, str) and isinstance(y, str):
            n = min(len(x), len(y))
            if x[:n] != y[:n]:
                return x < y
            left += [x[n:]] if x[n:] else []
            right += [y[n:]] if y[n:] else []
            continue
        for stack, rope in ((left, x), (right, y)):
            stack += (rope,) if isinstance(rope, str) else rope[::-1]
    return bool(right) and not left


def rope_text(rope: Rope) -> str:
    parts, stack = [], [rope]
    while stack:
        top = stack.pop()
        if isinstance(top, str):
            parts.append(top)
        else:
            stack += top[::-1]
    return "".join(parts)


def joined(rows: Matrix, matrix: Matrix) -> Matrix:
    """Min-plus product; of equal costs, the edits that come first in ASCII order win."""
    out = []
    for row in rows:
        best = [None] * len(STATES)
        for way, onward in zip(row, matrix):
            for k, step in enumerate(onward) if way else ():
                if step:
                    cost, old = way[0] + step[0], best[k]
                    if old is None or cost < old[0]:
                        best[k] = cost, (way[1], step[1])
                    elif cost == old[0] and precedes((way[1], step[1]), old[1]):
                        best[k] = cost, (way[1], step[1])
        out.append(best)
    return out


def inserts() -> Matrix:
    """Costs and edits of getting from state to state by inserted turns alone."""
    out = [[None] * len(STATES) for _ in STATES]
    for start in STATES:
        state, n = start, 0
        while out[start][state] is None:
            out[start][state] = INSERT * n, "I" * n
            state, n = ADDED[state], n + 1
    return out


def turn_matrix(role: int, fault: int) -> Matrix:
    """Ways over one turn, with turns inserted before it where they help."""
    edits = [[None] * len(STATES) for _ in STATES]
    for state in STATES:
        edits[state][state] = DELETE, "D"
        if fault in (SOUND, TRUNCATED):
            extra = STAYS_TRUNCATED * (fault == TRUNCATED)
            edits[state][ADDED[state]] = REROLE + extra, "R"
            kept = role + 1
            if kept == ADDED[state] or (kept, state) == (1, 0):
                edits[state][kept] = extra, "K"
    return joined(inserts(), edits)


def matrices(rules: list[str]) -> dict[str, Matrix]:
    """Transfer matrix of every turn symbol and, from their two parts, of every rule."""
    found = {symbol(role, fault): turn_matrix(role, fault) for role in range(4) for fault in range(4)}
    for i, (a, b) in enumerate(rules):
        found[chr(RULE + i)] = joined(found[a], found[b])
    return found


def shortened(symbols: str, rules: list[str]) -> str:
    for i, pair in enumerate(rules):
        symbols = symbols.replace(pair, chr(RULE + i))
    return symbols


def cheapest_edits(symbols: str, known: dict[str, Matrix]) -> tuple[int, str]:
    """Cost and edits of the best repair of a shortened sequence."""
    ways = [[(0, ""), None, None, None]]
    for s in symbols:
        ways = joined(ways, known[s])
    best = None
    for way in (joined(ways, inserts())[0][end] for end in ENDS):
        if way and (best is None or way[0] < best[0] or way[0] == best[0] and precedes(way[1], best[1])):
            best = way
    return best[0], rope_text(best[1])


def frequent_pairs(runs: DataFrame, rounds: int = ROUNDS, pairs: int = PAIRS) -> list[str]:
    """Re-Pair rules for all sequences: rule i replaces two symbols by ``chr(RULE + i)``.

    Each round counts all neighbours and replaces the most frequent pairs that cannot overlap one another.
    """
    rules: list[str] = []
    for _ in range(rounds):

        def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for b in batches:
                text = shortened("\n".join(b.column(0).to_pylist()), rules)
                codes = np.frombuffer(text.encode("utf-32-le"), np.uint32).astype(np.int64)
                both = (codes[:-1] != 10) & (codes[1:] != 10)
                found, n = np.unique((codes[:-1] << 32 | codes[1:])[both], return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(n)], ["pair", "n"])

        counts = runs.select("symbols").mapInArrow(count, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n"))
        firsts, seconds, chosen = set(), set(), []
        for pair, _ in counts.where("n > 1").orderBy(F.desc("n"), "pair").limit(pairs).collect():
            a, b = chr(pair >> 32), chr(pair & 0xFFFFFFFF)
            if a not in seconds and b not in firsts:
                firsts.add(a)
                seconds.add(b)
                chosen.append(a + b)
        if not chosen:
            break
        rules += chosen
    return rules


def _turn_order(turns: DataFrame) -> DataFrame:
    """``turns`` in the columns and types that both passes sort by; turns of one number are ordered by role and text."""
    text, role = F.coalesce(F.col("text"), F.lit("")), F.coalesce(F.col("role"), F.lit(""))
    return turns.select(
        F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"), role.alias("role"),
        F.md5(text.cast("binary")).alias("digest"), text.alias("text"),
    )


ORDER = ["conv_id", "turn", "role", "digest"]


def symbol_runs(turns: DataFrame) -> DataFrame:
    """``(conv_id, part, symbols)``: the turns of each conversation as symbols, in parts that follow one another.

    Equal turns are counted before anything is sorted, and a long conversation is dealt over several tasks.
    """
    end = F.right(F.rtrim("text", F.lit(BLANKS)), F.lit(1))
    fault = F.when(end == "", BLANK).when(end.isin(".", "!", "?"), SOUND).otherwise(TRUNCATED)
    rows = _turn_order(turns).groupBy(*ORDER, fault.alias("fault")).count()
    place = F.struct(F.col("turn").isNotNull().alias("numbered"), F.col("turn").alias("turn"))
    rows = stored(rows.withColumn("place", place), "conversation-turns")
    first = rows.groupBy(F.col("conv_id").alias("c"), F.col("role").alias("r"), F.col("digest").alias("d")).agg(
        F.min("place").alias("first"), F.count("*").alias("places")
    ).where("places > 1")
    same = F.col("conv_id").eqNullSafe(F.col("c")) & (F.col("role") == F.col("r")) & (F.col("digest") == F.col("d"))
    seen = F.col("first").isNotNull() & ~F.col("place").eqNullSafe(F.col("first"))
    role = F.instr(F.lit(ROLES), F.left("role", F.lit(1)))
    role = F.when((F.col("role") == "") | (role == 0), 3).otherwise(role - 1)
    named = lambda fault: F.char(F.lit(TURN) + 4 * role + fault)
    repeat = F.when(F.col("fault") == BLANK, BLANK).otherwise(DUPLICATE)
    symbols = F.concat(
        named(F.when(seen, repeat).otherwise(F.col("fault"))), F.repeat(named(repeat), (F.col("count") - 1).cast("int"))
    )
    marked = rows.join(first, same, "left").select(*ORDER, symbols.alias("symbols"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId() << 32
        for b in batches:
            ids = b.column(0)
            keys = np.stack([ids.fill_null(0).to_numpy(), ids.is_null().to_numpy(zero_copy_only=False)])
            starts = [0, *(np.flatnonzero((keys[:, 1:] != keys[:, :-1]).any(0)) + 1).tolist()] if len(ids) else []
            turns = b.column(1).to_pylist()
            found = ["".join(turns[i:j]) for i, j in zip(starts, [*starts[1:], len(turns)])]
            parts = pa.array(range(part, part + len(found)), pa.int64())
            part += len(found)
            yield pa.RecordBatch.from_arrays([ids.take(pa.array(starts, pa.int64())), parts, pa.array(found, pa.string())], ["conv_id", "part", "symbols"])

    ordered = marked.repartitionByRange(*ORDER).sortWithinPartitions(*ORDER).select("conv_id", "symbols")
    return stored(ordered.mapInArrow(run, "conv_id long, part long, symbols string"), "conversation-symbols")


FOUND = "blank long, duplicate long, truncated long, illegal long, cost long, audit string"
RESULT = f"conv_id long, gaps long, {FOUND}, repaired_sha256 string"


def _faults(symbols: str) -> tuple[int, int, int, int]:
    count = lambda fault: sum(symbols.count(symbol(role, fault)) for role in range(4))
    roles = symbols.translate({ord(symbol(role, fault)): "suao"[role] for role in range(4) for fault in range(4)})
    illegal = max(len(roles) - 1, 0) - sum(roles.count(pair) for pair in ("su", "ua", "au"))
    return count(BLANK), count(DUPLICATE), count(TRUNCATED), illegal


def diagnose(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Faults of every conversation and the cheapest edits that repair it, as ``repair`` describes them."""
    runs = symbol_runs(turns)
    rules = frequent_pairs(runs)
    known = matrices(rules)
    if conversations is not None:
        ids = conversations.select(F.col("conv_id").cast("long").alias("conv_id")).distinct()
        runs = runs.unionByName(ids.select("conv_id", F.lit(-1).cast("long").alias("part"), F.lit("").alias("symbols")))
    parts = F.array_sort(F.collect_list(F.struct("part", "symbols")))
    whole = runs.groupBy("conv_id").agg(F.array_join(parts["symbols"], "").alias("symbols"))

    def solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        solved: dict[str, tuple] = {}
        for b in batches:
            rows = []
            for symbols in b.column(1).to_pylist():
                if symbols not in solved:
                    if len(solved) > KNOWN:
                        solved.clear()
                    solved[symbols] = *_faults(symbols), *cheapest_edits(shortened(symbols, rules), known)
                rows.append(solved[symbols])
            names = [c.split()[0] for c in FOUND.split(", ")]
            yield pa.RecordBatch.from_arrays([b.column(0), *map(pa.array, zip(*rows))], ["conv_id", *names])

    found = whole.mapInArrow(solve, f"conv_id long, {FOUND}")
    numbered = turns.select(F.col("conv_id").cast("long").alias("c"), F.col("turn").cast("long").alias("turn")).where("turn IS NOT NULL")
    numbered = numbered.groupBy("c", "turn").count().groupBy("c").agg((F.max("turn") - F.min("turn") + 1 - F.count("*")).alias("gaps"))
    return found.join(numbered, F.col("conv_id").eqNullSafe(F.col("c")), "left").select(
        "conv_id", F.coalesce("gaps", F.lit(0)).alias("gaps"), *(c.split()[0] for c in FOUND.split(", "))
    )


def edited(turns: Iterator[tuple[str, str]], audit: str) -> Iterator[str]:
    """The lines ``role:text`` of a conversation after the edits of ``audit``."""
    state = 0
    for edit in audit:
        role, text = (None, "") if edit == "I" else next(turns)
        if edit == "D":
            continue
        if edit == "K":
            state = ROLES.index(role[0]) + 1
        else:
            state = ADDED[state]
            role = "user" if state == 2 else "assistant"
        yield f"{role}:{text}"


def repair(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Repair conversations given as ``(conv_id, turn, role, text)``: a row per conversation.

    A repaired conversation is empty, or an optional system turn and then pairs of a user and an assistant turn.  Of all ways
    there, the cheapest wins: keeping a turn (K) is free, giving it to the user or assistant (R) costs 2, deleting it (D) 3,
    inserting an empty turn (I) 2, and every cut-off turn that stays 1 more.  ``audit`` lists the edits in order; of equally
    cheap ones the first in ASCII order is taken.  Blank and repeated turns are always deleted.

    Each turn has one fault at most: blank, duplicate (of an earlier turn's role and text), or truncated (its last character is
    no end of a sentence).  ``gaps`` counts missing turn numbers, ``illegal`` neighbours whose roles cannot follow one another.
    Turns without a number come first, and a null role or text is empty.  Conversations named in ``conversations`` that have
    no turns get a row of zeros.  ``repaired_sha256`` hashes the repaired ``role:text`` lines.  As a hash is made in order,
    one task reads all turns of a conversation, a few at a time.
    """
    found = diagnose(turns, conversations)
    columns = found.columns
    heads = found.select("conv_id", F.struct(*columns[1:]).alias("head"))
    rows = _turn_order(turns).unionByName(heads, allowMissingColumns=True)
    rows = rows.repartition("conv_id").sortWithinPartitions("conv_id", F.col("head").isNull(), *ORDER[1:]).select("conv_id", "head", "role", "text")

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def all_rows() -> Iterator[tuple]:
            for b in batches:
                for at in range(0, len(b), 1024):
                    yield from zip(*(c.to_pylist() for c in b.slice(at, 1024).columns))

        rows, out = all_rows(), []
        for conv_id, head, _, _ in rows:
            kept = len(head["audit"]) - head["audit"].count("I")
            hashed, between = hashlib.sha256(), b""
            for line in edited(_exactly(rows, kept), head["audit"]):
                hashed.update(between + line.encode())
                between = b"\n"
            out.append({"conv_id": conv_id, **head, "repaired_sha256": hashed.hexdigest()})
            if len(out) == 1024:
                yield pa.RecordBatch.from_pylist(out, RESULT_SCHEMA)
                out = []
        if out:
            yield pa.RecordBatch.from_pylist(out, RESULT_SCHEMA)

    return rows.mapInArrow(apply, RESULT)


def _exactly(rows: Iterator[tuple], n: int) -> Iterator[tuple[str, str]]:
    """Role and text of the next ``n`` rows."""
    for _ in range(n):
        _, _, role, text = next(rows)
        yield role, text


RESULT_SCHEMA = pa.schema([(c.split()[0], pa.string() if c.endswith("string") else pa.int64()) for c in RESULT.split(", ")])
