"""Find what is broken in conversations' structure, and the cheapest edits that mend it.

A conversation is right if its roles are nothing at all, or user and assistant in
turns, perhaps after one system turn. Each turn becomes a symbol of its role and
fault. The edits that lead a symbol from one state of the role grammar to another
form a small matrix of least costs, each with its edits; multiplying matrices, with
costs added and the cheaper way kept, gives the edits of a whole conversation.

Neighbouring symbols that occur together often are replaced by new symbols, for
several rounds, over all conversations (Re-Pair). A new symbol's matrix is the
product of its two parts', so it is worked out once and every conversation that
holds it shares it. Lists of edits are ropes: joining two takes one step, and
marks of their content tell where two of them part.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.llm.common import new_dir, rows, stored
from fleetlens.llm.turns import turn_key, turn_start, with_turnless

#: A symbol is one letter: role times four plus fault, from ``A`` on. Rules' symbols start higher.
ROLES, FAULTS = ("s", "u", "a", ""), ("", "blank", "duplicate", "truncated")
FIRST_RULE = 0x100
#: States: nothing yet, after a system, a user and an assistant turn. The first and last may end a conversation.
STEPS = {(0, "s"): 1, (0, "u"): 2, (1, "u"): 2, (2, "a"): 3, (3, "u"): 2}
MAY_END = (0, 3)
RULED, DELETED, INSERTED, TRUNCATED = 2, 3, 2, 1
PRIME, BASE = (1 << 61) - 1, 911382323
LEAF = 64


class Rope:
    """Edits as letters, put together from shared parts."""

    __slots__ = ("left", "mark", "right", "size", "text")

    def __init__(self, text: str | None, left: Rope | None = None, right: Rope | None = None):
        self.text, self.left, self.right = text, left, right
        if text is None:
            self.size = left.size + right.size
            self.mark = (left.mark * pow(BASE, right.size, PRIME) + right.mark) % PRIME
        else:
            self.size, self.mark = len(text), 0
            for c in text:
                self.mark = (self.mark * BASE + ord(c)) % PRIME

    def __add__(self, other: Rope) -> Rope:
        if not self.size or not other.size:
            return self if self.size else other
        if self.size + other.size <= LEAF and self.text is not None and other.text is not None:
            return Rope(self.text + other.text)
        return Rope(None, self, other)

    def __lt__(self, other: Rope) -> bool:
        """Whether these edits come first in the order of their letters; equal parts are skipped."""
        mine, others = [self], [other]
        while mine and others:
            a, b = mine.pop(), others.pop()
            if a.size == b.size and a.mark == b.mark:
                continue
            if a.text is not None and b.text is not None:
                n = min(a.size, b.size)
                if a.text[:n] != b.text[:n]:
                    return a.text < b.text
                mine += [Rope(a.text[n:])] if a.size > n else []
                others += [Rope(b.text[n:])] if b.size > n else []
            elif a.text is None and (b.text is not None or a.size >= b.size):
                mine += [a.right, a.left]
                others.append(b)
            else:
                mine.append(a)
                others += [b.right, b.left]
        return bool(others) and not mine

    def __str__(self) -> str:
        parts, todo = [], [self]
        while todo:
            rope = todo.pop()
            if rope.text is None:
                todo += [rope.right, rope.left]
            else:
                parts.append(rope.text)
        return "".join(parts)


#: From state to state: the least cost and its edits.
Matrix = dict[tuple[int, int], tuple[int, Rope]]


def _least(ways: Iterator[tuple[tuple[int, int], int, Rope]]) -> Matrix:
    best: Matrix = {}
    for at, cost, edits in ways:
        known = best.get(at)
        if known is None or cost < known[0] or (cost == known[0] and edits < known[1]):
            best[at] = cost, edits
    return best


def product(first: Matrix, second: Matrix) -> Matrix:
    """What it takes to go through both, one after the other."""
    return _least(((i, j), c + d, x + y) for (i, k), (c, x) in first.items() for (m, j), (d, y) in second.items() if k == m)


def _inserts() -> Matrix:
    """Turns put in between two others: never so many that a state comes up again."""
    one = {(i, j): (INSERTED, Rope("I")) for (i, role), j in STEPS.items() if role != "s"}
    none = {(i, i): (0, Rope("")) for i in range(4)}
    two = product(one, one)
    return _least((at, *way) for m in (none, one, two) for at, way in m.items())


def _symbol(letter: str) -> Matrix:
    """What a single turn may become, after any inserted ones."""
    role, fault = ROLES[(ord(letter) - 65) // 4], FAULTS[(ord(letter) - 65) % 4]
    ways = [((i, i), DELETED, Rope("D")) for i in range(4)]
    if fault in ("", "truncated"):
        more = TRUNCATED if fault else 0
        ways += [((i, j), more, Rope("K")) for (i, r), j in STEPS.items() if r == role]
        ways += [((i, j), more + RULED, Rope("R")) for (i, r), j in STEPS.items() if r != "s"]
    return product(_inserts(), _least(iter(ways)))


class Repairer:
    """Works out edits with a grammar; ``rules`` are pairs of symbols, each becoming the next free symbol."""

    def __init__(self, rules: tuple[str, ...], remembered: int = 100_000):
        self.rules, self.remembered = rules, remembered
        self.known: dict[str, tuple[int, str]] = {}
        self.matrices = {chr(65 + i): _symbol(chr(65 + i)) for i in range(16)}
        for i, (a, b) in enumerate(rules):
            self.matrices[chr(FIRST_RULE + i)] = product(self.matrices[a], self.matrices[b])
        self.end = _inserts()

    def shortened(self, symbols: str) -> str:
        for i, pair in enumerate(self.rules):
            if len(symbols) < 2:
                break
            symbols = symbols.replace(pair, chr(FIRST_RULE + i))
        return symbols

    def edits(self, symbols: str) -> tuple[int, str]:
        """The least cost, and of the edits that cost as much the first in the order of their letters."""
        if symbols not in self.known:
            if len(self.known) >= self.remembered:
                self.known.clear()
            way: Matrix = {(0, 0): (0, Rope(""))}
            for s in self.shortened(symbols):
                way = product(way, self.matrices[s])
            way = product(way, self.end)
            cost, rope = _least(((0, 0), *way[0, j]) for j in MAY_END if (0, j) in way)[0, 0]
            self.known[symbols] = cost, str(rope)
        return self.known[symbols]


@lru_cache(maxsize=2)
def _repairer(rules: tuple[str, ...]) -> Repairer:
    return Repairer(rules)


def learn_rules(sequences: DataFrame, rounds: int = 6, per_round: int = 48) -> tuple[str, ...]:
    """The most frequent neighbouring symbols of all sequences, several at a time."""
    rules: tuple[str, ...] = ()
    for _ in range(rounds):

        def pairs(batches: Iterator[pa.RecordBatch], rules: tuple[str, ...] = rules) -> Iterator[pa.RecordBatch]:
            grammar, seen = _repairer(rules), Counter()
            for (symbols,) in rows(batches, "symbols"):
                short = grammar.shortened(symbols)
                seen.update(a + b for a, b in zip(short, short[1:], strict=False))
            yield pa.record_batch([pa.array(list(seen), pa.string()), pa.array(list(seen.values()), pa.int64())], names=["pair", "n"])

        counts = sequences.select("symbols").mapInArrow(pairs, "pair string, n long").groupBy("pair").agg(F.sum("n").alias("n"))
        found = counts.filter("n > 1").orderBy(F.desc("n"), "pair").limit(per_round).collect()
        if not found:
            break
        rules += tuple(r.pair for r in found)
    return rules


def symbols(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """``conv_id, symbols, gaps`` of every conversation: a letter for each turn, and how many turn numbers are missing."""
    text, visible = F.coalesce("text", F.lit("")), r"[^\x20\x09-\x0D]"
    role = _role_number(F.col("role"))
    short = turns.filter("conv_id is not null").select(
        F.col("conv_id").cast("long"), F.col("turn").cast("long").alias("turn"), turn_start(F.col("role"), F.col("text")).alias("start"), turn_key(F.col("role"), F.col("text")).alias("key"), role.alias("role"),
        F.when(~text.rlike(visible), 1).when(~text.rlike(r"[.!?][\x20\x09-\x0D]*\z"), 3).otherwise(0).alias("fault"))
    dealt = with_turnless(short, conversations).repartition("conv_id")
    again = F.row_number().over(Window.partitionBy("conv_id", "key").orderBy(F.asc_nulls_first("turn"))) > 1
    fault = F.when((F.col("fault") != 1) & again, 2).otherwise(F.col("fault"))
    letter = F.char(F.lit(65) + 4 * F.col("role") + fault)
    lettered = dealt.select("conv_id", "turn", "start", "key", letter.alias("letter")).sortWithinPartitions("conv_id", F.asc_nulls_first("turn"), "start", "key")

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out: list[tuple] = []
        now, letters, numbers, first, last = None, [], 0, None, None
        row = lambda: (now, "".join(letters), last - first + 1 - numbers if numbers else 0)
        for conv_id, turn, letter in rows(batches, "conv_id", "turn", "letter"):
            if conv_id != now:
                if now is not None:
                    out.append(row())
                if len(out) >= 10_000:
                    yield _batch(out, SEQUENCES)
                    out = []
                now, letters, numbers, first, last = conv_id, [], 0, None, None
            if letter is not None:
                letters.append(letter)
            if turn is not None and turn != last:
                first, last, numbers = turn if first is None else first, turn, numbers + 1
        if now is not None:
            out.append(row())
        yield _batch(out, SEQUENCES)

    return lettered.mapInArrow(join, "conv_id long, symbols string, gaps long")


def _role_number(role: Column) -> Column:
    initial = F.substring(F.coalesce(role, F.lit("")), 1, 1)
    return F.when(initial == "s", 0).when(initial == "u", 1).when(initial == "a", 2).otherwise(3)


SEQUENCES = pa.schema([("conv_id", pa.int64()), ("symbols", pa.string()), ("gaps", pa.int64())])
AUDITS = pa.schema([("conv_id", pa.int64()), ("gaps", pa.int64()), *((f, pa.int64()) for f in (*FAULTS[1:], "illegal", "cost")), ("audit", pa.string())])
TURNS = pa.schema([("conv_id", pa.int64()), ("place", pa.int64()), ("edit", pa.string()), ("role", pa.string()), ("text", pa.string())])
LEGAL = {"su", "ua", "au"}


def _batch(out: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    columns = list(zip(*out, strict=True)) or [()] * len(schema)
    return pa.record_batch([pa.array(c, f.type) for c, f in zip(columns, schema, strict=True)], schema=schema)


def audit(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Faults and cheapest edits of every conversation of ``conv_id, turn, role, text``.

    Returns ``conv_id, gaps`` (missing turn numbers), how many turns are ``blank``,
    ``duplicate`` (role and text came before) or ``truncated`` (no end of a sentence),
    each counted once and in this order, ``illegal`` changes of role, the ``cost`` and
    the ``audit``. The latter has a letter for each edit in order: K keeps a turn, R
    gives it another role (2), D deletes it (3), I inserts an empty user or assistant
    turn (2). Blank and duplicate turns are deleted; a truncated one that stays costs 1.
    Of equally cheap edits those first in the alphabet are taken.

    Turns come by ``turn``, null first; those of one number by role and text. Null texts
    are blank, and null or unknown roles fit nowhere. Rows without ``conv_id`` belong to no
    conversation. ``conversations(conv_id)`` may name more of them, without turns.
    """
    sequences = stored(symbols(turns, conversations), new_dir(turns.sparkSession, "turn-symbols"))
    rules = learn_rules(sequences)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        repairer, out = _repairer(rules), []
        for conv_id, letters, gaps in rows(batches, "conv_id", "symbols", "gaps"):
            codes = [ord(c) - 65 for c in letters]
            faults = Counter(c % 4 for c in codes)
            illegal = sum(ROLES[a // 4] + ROLES[b // 4] not in LEGAL for a, b in zip(codes, codes[1:], strict=False))
            out.append((conv_id, gaps, faults[1], faults[2], faults[3], illegal, *repairer.edits(letters)))
            if len(out) >= 10_000:
                yield _batch(out, AUDITS)
                out = []
        yield _batch(out, AUDITS)

    schema = "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string"
    return sequences.mapInArrow(run, schema)


def repaired(turns: DataFrame, audits: DataFrame) -> DataFrame:
    """The turns that remain once each conversation's ``audit`` is carried out: ``conv_id, place, edit, role, text``.

    A conversation's turns stay together in one task, in order, and are read one after
    the other behind a row that holds the edits, so no conversation is held as a whole.
    """
    texts = turns.filter("conv_id is not null").select(F.col("conv_id").cast("long"), F.col("turn").cast("long").alias("turn"), turn_start(F.col("role"), F.col("text")).alias("start"), turn_key(F.col("role"), F.col("text")).alias("key"), "role", "text", F.lit(None).cast("string").alias("audit"))
    edits = audits.select("conv_id", "audit")
    both = texts.unionByName(edits, allowMissingColumns=True).withColumn("is_turn", F.col("audit").isNull())

    def carry_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out: list[tuple] = []
        now, todo, at, place, last, size = None, "", 0, 0, "", 0

        def add(edit: str, role: str, text: str) -> None:
            nonlocal place, last, size
            out.append((now, place, edit, role, text))
            place, last, size = place + 1, role[:1], size + len(text) + 50

        def insert() -> None:
            nonlocal at
            while at < len(todo) and todo[at] == "I":
                add("I", "assistant" if last == "u" else "user", "")
                at += 1

        for conv_id, edits, role, text in rows(batches, "conv_id", "audit", "role", "text"):
            if edits is not None:
                insert()
                now, todo, at, place, last = conv_id, edits, 0, 0, ""
                continue
            insert()
            edit, at = todo[at], at + 1
            if edit == "K":
                add("K", role or "", text or "")
            elif edit == "R":
                add("R", "assistant" if last == "u" else "user", text or "")
            if size > 1 << 24:
                yield _batch(out, TURNS)
                out, size = [], 0
        insert()
        yield _batch(out, TURNS)

    ordered = both.repartition("conv_id").sortWithinPartitions("conv_id", "is_turn", F.asc_nulls_first("turn"), "start", "key").select("conv_id", "audit", "role", "text")
    return ordered.mapInArrow(carry_out, "conv_id long, place long, edit string, role string, text string")
