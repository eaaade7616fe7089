"""Conversation repair against an exhaustive search on small made-up conversations."""

import hashlib
import heapq
import random

import pytest

from changeflow.llm import conversations as chat

SCHEMA = "conv_id long, turn long, role string, text string"
MADE_UP = random.Random(11)


def sound(initials: str) -> bool:
    rest = initials.removeprefix("s")
    return not initials or bool(rest) and rest == "ua" * (len(rest) // 2)


def faults_of(rows):
    """First fault of each turn, from the rules as stated."""
    seen, out = set(), []
    for role, text in rows:
        told = [c for c in text if c not in " \t\n\x0b\x0c\r"]
        out.append("blank" if not told else "duplicate" if (role, text) in seen else "truncated" if told[-1] not in ".!?" else "")
        seen.add((role, text))
    return out


def cheapest(rows):
    """Cost, edits and turns of the cheapest repair, by trying all edits in order of cost and initials."""
    faults = faults_of(rows)
    heap = [(0, "", 0, "", ())]
    done = set()
    while heap:
        cost, edits, at, initials, kept = heapq.heappop(heap)
        if at == len(rows) and sound(initials):
            return cost, edits, kept
        key = at, initials[-1:], len(initials) > 0
        if (key, edits) in done or len(edits) > 2 * len(rows) + 3:
            continue
        done.add((key, edits))
        follow = {"": "su", "s": "u", "u": "a", "a": "u"}[initials[-1:]]
        new = {"u": "user", "a": "assistant"}
        for role in new:
            if role in follow:
                heapq.heappush(heap, (cost + 3, edits + "I", at, initials + role, (*kept, (new[role], ""))))
        if at < len(rows):
            role, text = rows[at]
            heapq.heappush(heap, (cost + 4, edits + "D", at + 1, initials, kept))
            if faults[at] not in ("blank", "duplicate"):
                extra = 3 * (faults[at] == "truncated")
                if role[:1] in follow:
                    heapq.heappush(heap, (cost + extra, edits + "K", at + 1, initials + role[:1], (*kept, (role, text))))
                for other in new:
                    if other in follow:
                        heapq.heappush(heap, (cost + 3 + extra, edits + "R", at + 1, initials + other, (*kept, (new[other], text))))


def conversation(size):
    roles = ["user", "assistant", "user", "assistant", "system", "tool"]
    return [(MADE_UP.choice(roles[:4] if i else roles), MADE_UP.choice(["Yes.", "No", " ", "Why?", f"Answer {i}.", f"And {i}", ""]))
            for i in range(size)]


@pytest.mark.parametrize("page", [2, 32])
def test_repairs_equal_an_exhaustive_search(spark, monkeypatch, page):
    monkeypatch.setattr(chat, "PAGE", page)
    talks = {i: conversation(MADE_UP.randrange(1, 7)) for i in range(60)}
    rows = [(i, turn, role, text) for i, talk in talks.items() for turn, (role, text) in enumerate(talk)]
    MADE_UP.shuffle(rows)
    repaired = chat.repair_conversations(spark, spark.createDataFrame(rows, SCHEMA).repartition(4))
    assert repaired.count() > (80 if page == 2 else 0)  # conversations of several pages
    digests = dict(chat.text_digests(spark, repaired).collect())
    reports = {r.conv_id: r for r in chat.conversation_reports(repaired).collect()}
    assert reports.keys() == digests.keys() == talks.keys()
    for i, talk in talks.items():
        cost, edits, kept = cheapest(talk)
        report, faults = reports[i], faults_of(talk)
        assert (report.cost, report.audit) == (cost, edits), talk
        assert digests[i] == hashlib.sha256("\n".join(f"{r}:{t}" for r, t in kept).encode()).hexdigest()
        assert [report.blank, report.duplicate, report.truncated] == [faults.count(f) for f in ("blank", "duplicate", "truncated")]
        assert report.illegal == sum(a[0][0] + b[0][0] not in ("su", "ua", "au") for a, b in zip(talk, talk[1:]))
        assert report.gaps == 0


def test_odd_rows(spark):
    rows = [(1, None, "user", "Hi."), (1, 3, "assistant", "Yes."), (1, 9, None, None), (2, None, None, None),
            (3, 5, "user", "Same."), (3, 5, "user", "Same."), (3, 7, "assistant", "Ok.")]
    frame = spark.createDataFrame(rows, SCHEMA)
    found = {r.conv_id: r for r in chat.conversation_reports(chat.repair_conversations(spark, frame)).collect()}
    assert [(found[i].gaps, found[i].blank, found[i].duplicate, found[i].cost, found[i].audit) for i in (1, 2, 3)] == [
        (5, 1, 0, 4, "KKD"), (0, 1, 0, 4, "D"), (1, 0, 1, 4, "KDK")]
    assert not chat.conversation_reports(chat.repair_conversations(spark, frame.limit(0))).collect()
