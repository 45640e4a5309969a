"""Quotation linking on small conversations that are made up for these tests."""

import random
from collections import defaultdict
from itertools import groupby

import regex

from labelaudit.llm.chats import chats

SCHEMA = "conv_id long, turn long, role string, text string, place string"

THREAD = [
    (1, 0, "user", "Which  tea do you like?\nAnd how hot?", ""),
    (1, 1, "assistant", "Green tea.", ""),
    (1, 2, "user", "Thanks, I'll try it.", ""),
    (1, 3, "assistant", "Ann wrote:\n> and how HOT?\nEighty degrees.", ""),
    (1, 4, "user", "> > Which tea do you like?\n>  green tea.\n\nWhy green?\n", ""),
    (1, 5, "assistant", "> never said\nIt is mild.", ""),
    (1, 6, "user", "> Green tea.", ""),
]


def found(spark, rows):
    """Messages of each conversation in reply order."""
    out = defaultdict(list)
    for r in sorted(chats(spark.createDataFrame(rows, SCHEMA)).collect(), key=lambda r: r["place"]):
        out[r["conv"]].append(r)
    return out


def links(messages):
    return {r["turn"]: r["answers"] for r in messages if r["answers"] is not None}


def test_replies_follow_what_they_answer_and_quotations_go(spark):
    chat = found(spark, THREAD + THREAD[:2])[1]
    assert links(chat) == {3: 0, 4: 1, 6: 1}
    assert [r["turn"] for r in chat] == [0, 1, 2, 4, 5, 6, 3] and [r["place"] for r in chat] == list(range(7))
    assert "".join(r["chat"] for r in chat) == (
        "<|user|>\nWhich  tea do you like?\nAnd how hot?\n<|assistant|>\nGreen tea.\n"
        "<|user|>\nThanks, I'll try it.\n<|user|>\nWhy green?\n<|assistant|>\nIt is mild.\n<|assistant|>\nEighty degrees.\n")


def test_quotations_may_be_wrapped_anew_and_shortened(spark):
    said = "We walked along the river. Then it began to rain,\nso we went home early! Nobody minded."
    rows = [(1, 0, "user", said, ""), (1, 1, "user", "home", ""), (1, 2, "user", "Fine.", ""),
            (1, 3, "user", "> We walked along the\n> river. Then it began to rain, so we went\n> home\n> early! Nobody minded.\nGood.", ""),
            (1, 4, "user", "> Then it began\n> to rain, so we went\n> home\n> early!\nPity.", "")]
    assert links(found(spark, rows)[1]) == {3: 0, 4: 0}


def test_phrases_that_several_have_said_link_to_nobody(spark):
    rows = [(1, 0, "user", "Yes.", ""), (1, 1, "user", "> yes.\nSure?", ""), (1, 2, "user", "Yes. It is.", ""),
            (1, 3, "user", "> Yes.\nWhy?", ""), (1, 4, "user", "> Yes.\n> It is.\nHow?", "")]
    assert links(found(spark, rows)[1]) == {1: 0, 4: 2}


def plain_chat(messages):
    """(turn, answers, own text) of one conversation in reply order, message by message."""
    squeeze = lambda t: regex.sub(r"\s+", " ", t.lower()).strip()
    parsed = []
    for turn, role, text in set(messages):
        lines = [(regex.match(r"(\s*>[\s>]*)?", line)[0], line) for line in text.split("\n")]
        lines = [(marks.count(">"), line[len(marks):]) for marks, line in lines]
        passages = []
        for level, group in groupby(lines, key=lambda x: x[0]):
            group = [squeeze(line) for _, line in group]
            whole = squeeze(" ".join(group))
            passages.append((level, {p for p in [whole, *regex.split(r"(?<=[.!?]) ", whole), *group] if p}))
        parsed.append((turn is not None, turn or 0, role, "\n".join(line for level, line in lines if not level).strip(), passages))
    parsed.sort(key=lambda m: m[:4])
    said = defaultdict(set)
    for known, turn, _, _, passages in parsed:
        for piece in (p for level, pieces in passages if known and not level for p in pieces):
            said[piece].add(turn)
    answers = {}
    for known, turn, _, _, passages in parsed:
        for level, pieces in passages if known else []:
            who = [(len(p), [t for t in said[p] if t < turn]) for p in pieces if level]
            who = [(n, ts[0] if len(ts) == 1 else -1) for n, ts in who if ts]
            if who and max(who)[1] >= 0:
                answers[turn] = max(answers.get(turn, (-99, 0)), (-level, max(who)[1]))
    children, place = defaultdict(list), {}
    for i, (known, turn, *_) in enumerate(parsed):
        to = answers.get(turn, (0, None))[1] if known else None
        children[i - 1 if to is None else place[to]].append(i)
        if known:
            place.setdefault(turn, i)
    order, stack = [], [0]
    while stack:
        order.append(stack.pop())
        stack.extend(reversed(children[order[-1]]))
    return [(parsed[i][1] if parsed[i][0] else None, answers.get(parsed[i][1], (0, None))[1] if parsed[i][0] else None, parsed[i][3]) for i in order]


def test_links_and_order_equal_a_plain_version(spark):
    """Sparse, repeated and missing turns, quotations of any depth, and one conversation much longer than the others."""
    rng, rows = random.Random(3), [(99, 5_000_000, "user", "short", ""), (98, 7, "user", "sparse", "")]
    for conv, size in enumerate([700, *[rng.randrange(2, 40) for _ in range(30)]]):
        texts = []
        for i in range(size):
            own = " ".join(rng.choice(["Yes.", "No.", f"Say {i}.", f"I mean {i}!", f"so {rng.randrange(size)}"]) for _ in range(rng.randrange(1, 5)))
            quoted = []
            while texts and rng.random() < 0.4:
                words = rng.choice(texts).replace("\n", " ").split(" ")
                at = rng.randrange(len(words))
                lines = [" ".join(words[:at]), " ".join(words[at:])] if at else [" ".join(words)]
                quoted += [rng.choice(["> ", ">> "]) * rng.choice([1, 1, 2]) + line for line in lines[rng.randrange(len(lines)):]] + [""] * rng.randrange(2)
            texts.append(own)
            turn = None if i == 20 else i // 2 * 1_000 if i > 30 else i * 500
            rows.append((conv, turn, rng.choice(["user", "assistant"]), "\n".join([*quoted, own]), ""))
    got, n_links = found(spark, rows + rows[:50]), 0
    by_conv = defaultdict(list)
    for conv, turn, role, text, _ in rows:
        by_conv[conv].append((turn, role, text))
    for conv, messages in by_conv.items():
        want = plain_chat(messages)
        assert [(r["turn"], r["answers"], r["chat"].partition("|>\n")[2][:-1]) for r in got[conv]] == want
        n_links += sum(answers is not None for _, answers, _ in want)
    assert n_links > 200


def test_nulls_ties_long_texts_and_empty_table(spark):
    rows = [(None, 0, None, "hi", None), (None, 1, "user", None, None), (2, None, "user", "late?", None),
            (2, 0, "user", "b", None), (2, 0, "system", "a", None), (3, 0, "user", "> x\n" * 30_000, None)]
    got = found(spark, rows)
    assert sorted((r["turn"], r["place"], r["chat"]) for r in got[None]) == [(0, 0, "<|user|>\nhi\n"), (1, 0, "")]
    assert [r["role"] for r in got[2]] == ["user", "system", "user"]
    assert [r["chat"] for r in got[3]] == [""]
    assert chats(spark.createDataFrame([], SCHEMA)).count() == 0
