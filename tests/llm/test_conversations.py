"""Operators on conversations, checked by plain Python over small chats made up for the tests."""

import itertools
import random
import re

import pytest
from pyspark.sql import functions as F

from fleetlens.llm import prefix_trie, queries, structure_repair

TURNS = "conv_id long, turn long, role string, text string, n_convs string"


def chats(seed: int, n: int) -> list[tuple]:
    """Made-up chats with few different turns, null fields, repeated rows and a long conversation."""
    draw = random.Random(seed)
    out = [(i, t, draw.choice(["user", "assistant"]), draw.choice("ab"), "x") for i in range(n) for t in range(draw.randint(1, 6))]
    out += [(n, None, None, None, "x"), (n, 0, "user", "a", "x"), (n, 0, "user", "a", "x"), (None, 0, "user", "a", "x")]
    return out + [(i, t, "user", "a" * (t % 3), "x") for i in (n + 1, n + 2) for t in range(300)]


def by_conversation(rows: list[tuple]) -> dict[int, list[tuple[str, str]]]:
    order = lambda r: (r[0], r[1] is not None, r[1] or 0, r[2] or "", r[3] or "")
    found = itertools.groupby(sorted((r for r in rows if r[0] is not None), key=order), key=lambda r: r[0])
    return {k: [(r[2] or "", r[3] or "") for r in turns] for k, turns in found}


@pytest.mark.parametrize("held", [4096, 7])
def test_shared_first_turns_match_brute_force(spark, monkeypatch, held):
    monkeypatch.setattr(prefix_trie, "CONVERSATIONS", held)
    given = chats(1, 60)
    whole = by_conversation(given) | {99: []}
    members: dict[tuple, list[int]] = {}
    for k, turns in sorted(whole.items()):
        for d in range(len(turns) + 1):
            members.setdefault(tuple(turns[:d]), []).append(k)
    leaves, saved, children = {}, {}, {n: 0 for n in members}
    for n in sorted(members, key=len, reverse=True):
        leaves[n] = leaves.get(n) or 1
        saved[n] = saved.get(n, 0) + (len(members[n]) - 1) * (len(n[-1][1]) if n else 0)
        if n:
            up = n[:-1]
            leaves[up], saved[up], children[up] = leaves.get(up, 0) + leaves[n], saved.get(up, 0) + saved[n], children[up] + 1
    expected = sorted((m[0], len(n), members[n[:-1]][0] if n else -1, len(m), children[n], leaves[n], saved[n], sorted(k for k in m if len(whole[k]) == len(n))) for n, m in members.items())
    nodes, ends = prefix_trie.trie(spark.createDataFrame(given, TURNS), spark.createDataFrame([(99,), (1,)], "conv_id long"))
    lists: dict[bytes, list[int]] = {}
    for r in ends.orderBy("conv_id").collect():
        lists.setdefault(bytes(r.node), []).extend(r.ends)
    got = [(r.conv_id, r.depth, -1 if r.parent_conv_id is None else r.parent_conv_id, r.n_convs, r.n_children, r.n_leaves, r.saved_chars, lists.get(bytes(r.node), [])) for r in nodes.collect()]
    assert sorted(got) == expected


def all_edits(roles: list[str], faults: list[str]) -> tuple[int, str]:
    """Try every way to keep, rename, delete and insert turns, with up to two inserted at each place."""
    best: list[tuple[int, str]] = []

    def go(at: int, cost: int, edits: str, now: str, put: int) -> None:
        if at == len(roles) and re.fullmatch("(s?(ua)+)?", now):
            best.append((cost, edits))
        if put < 2:
            for role in "ua":
                go(at, cost + 2, edits + "I", now + role, put + 1)
        if at < len(roles):
            go(at + 1, cost + 3, edits + "D", now, 0)
            if faults[at] in ("", "truncated"):
                more = faults[at] == "truncated"
                go(at + 1, cost + more, edits + "K", now + (roles[at] or "?"), 0)
                for role in "ua":
                    go(at + 1, cost + more + 2, edits + "R", now + role, 0)

    go(0, 0, "", "", 0)
    return min(best)


def test_edits_are_the_cheapest_with_and_without_a_grammar():
    draw = random.Random(4)
    grammars = structure_repair.Repairer(()), structure_repair.Repairer(("FJ", "JF", "ĀĀ", "EĂ"))
    for _ in range(120):
        codes = [draw.choice([0, 4, 4, 4, 5, 6, 7, 8, 8, 8, 11, 12]) for _ in range(draw.randint(0, 4))]
        letters = "".join(chr(65 + c) for c in codes)
        expected = all_edits([structure_repair.ROLES[c // 4] for c in codes], [structure_repair.FAULTS[c % 4] for c in codes])
        assert [g.edits(letters) for g in grammars] == [expected] * 2, letters


def test_a_long_sequence_is_edited_the_same_by_every_grammar():
    letters = "".join(random.Random(6).choices("AEEEIIIHFM", k=3000)) + "EI" * 2000
    plain = structure_repair.Repairer(()).edits(letters)
    assert structure_repair.Repairer(("EI", "ĀĀ", "āā", "IE", "FM")).edits(letters) == plain
    assert len(plain[1].replace("I", "")) == len(letters)


def test_faults_are_counted_and_mended(spark):
    """All turns are made up."""
    rows = [
        (1, 0, "user", "Hello.", "x"), (1, 1, "assistant", "Yes", "x"), (1, 1, "assistant", "Yes", "x"), (1, 4, "user", " \t", "x"), (1, 5, "user", "More?", "x"),
        (2, None, None, None, "x"), (3, 0, "system", "Be kind.", "x"), (3, 1, "assistant", "I am.", "x"), (None, 0, "user", "Lost.", "x"),
    ]
    df = spark.createDataFrame(rows, TURNS)
    audits = structure_repair.audit(df, spark.createDataFrame([(9,)], "conv_id long"))
    assert {r.conv_id: tuple(r)[1:] for r in audits.collect()} == {
        1: (2, 1, 1, 1, 2, 9, "KKDDKI"), 2: (0, 1, 0, 0, 0, 3, "D"), 3: (0, 0, 0, 0, 1, 2, "KIK"), 9: (0, 0, 0, 0, 0, 0, "")}
    turns = structure_repair.repaired(df, audits).orderBy("conv_id", "place").collect()
    assert [tuple(r) for r in turns] == [
        (1, 0, "K", "user", "Hello."), (1, 1, "K", "assistant", "Yes"), (1, 2, "K", "user", "More?"), (1, 3, "I", "assistant", ""),
        (3, 0, "K", "system", "Be kind."), (3, 1, "I", "user", ""), (3, 2, "K", "assistant", "I am.")]


def test_empty_tables_of_conversations(spark):
    none = spark.createDataFrame([], TURNS)
    assert queries.shared_first_turns(none, none).isEmpty() and queries.structure_repairs(none, none).isEmpty()


def test_a_very_long_turn_passes_through(spark):
    df = spark.createDataFrame([(1, 0, "user", "é" * 3_000_000 + "?", "x"), (1, 1, "assistant", "No.", "x")], TURNS)
    assert structure_repair.repaired(df, structure_repair.audit(df)).agg(F.max(F.length("text"))).first()[0] == 3_000_001
    assert prefix_trie.trie(df)[0].count() == 3
