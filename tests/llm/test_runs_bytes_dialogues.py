"""Periodic runs, byte-level ids and dialogue repair against plain Python, on small made-up rows."""

import random
import re
from itertools import product

import numpy as np
import pytest

from spreadwatch.llm import byte_tokens, dialogue_repair, periodic_runs
from spreadwatch.llm.tokens import tokenizer_path

RANKS = tokenizer_path(name="byte_bpe_multi_50k.tiktoken")


def _all_runs(words, min_length, min_periods):
    found = {}
    for q in range(1, len(words)):
        i = q
        while i < len(words):
            j = i
            while j < len(words) and words[j] == words[j - q]:
                j += 1
            if j - i + q >= max(min_length, min_periods * q):
                found.setdefault((i - q, j - i + q), q)
            i = max(j, i + 1)
    return sorted(((s, n, q) for (s, n), q in found.items()), key=lambda r: (r[0], r[2]))


def test_runs_equal_those_of_all_periods():
    r = random.Random(1)
    for _ in range(3000):
        words = r.choices(range(r.choice([1, 2, 3, 5])), k=r.randint(0, 40))
        cycle = words[: r.randint(1, 9)]
        words += (cycle * 6)[: r.randint(0, 40)]
        for periods in (3, 4):
            expected = _all_runs(words, 6, periods)
            assert periodic_runs.find_runs(np.array(words, np.int64), 6, periods) == expected, words


def test_collapsed_documents(spark):
    texts = ["a b " * 5 + "end", None, "", " \n", "one", "x " * 100_000, "a b c a b c a b c", "é\té\né é é é"]
    rows = [(k, t, "clash", 7) for k, t in enumerate(texts)] + [(None, "z z z z z z", None, None), (4, "one", "clash", 7)]
    df = spark.createDataFrame(rows, "doc_id long, text string, runs string, n_words int")
    got = sorted((str(r.doc_id), r.n_words, [tuple(x) for x in r.runs], r.text) for r in periodic_runs.collapse_runs(df).collect())
    assert got == sorted([
        ("0", 11, [(0, 10, 2)], "a b end"), ("1", 0, [], ""), ("2", 0, [], ""), ("3", 0, [], ""), ("4", 1, [], "one"), ("4", 1, [], "one"),
        ("5", 100_000, [(0, 100_000, 1)], "x"), ("6", 9, [], "a b c a b c a b c"), ("7", 6, [(0, 6, 1)], "é"), ("None", 6, [(0, 6, 1)], "z"),
    ])
    report = {r.doc_id: r for r in periodic_runs.run_report(df).collect()}
    assert tuple(report[0])[1:6] == (1, 0, 10, 2, 5000) and tuple(report[1])[1:6] == (0, None, None, None, None)
    assert periodic_runs.run_report(df.limit(0)).count() == 0
    with pytest.raises(ValueError):
        periodic_runs.collapse_runs(df, min_periods=2)


@pytest.fixture(scope="module")
def whole_text_ids():
    import base64

    import tiktoken

    with open(RANKS, "rb") as lines:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}
    return tiktoken.Encoding("whole", pat_str=byte_tokens.PATTERN, mergeable_ranks=ranks, special_tokens={}).encode_ordinary


def test_ids_equal_those_of_whole_texts(whole_text_ids):
    r, encoder = random.Random(2), byte_tokens.byte_encoder(RANKS)
    pieces = ["a", "word", " ", "  ", "\n", "\t", "\xa0", "\x1c", "\x85", "　", "!", "'s", "'", "é", "日本", "12", "\r\n", "😀", "<|endoftext|>"]
    for _ in range(5000):
        text = "".join(r.choices(pieces, k=r.randint(0, 30)))
        ids = encoder.encode(text)
        assert ids.tolist() == whole_text_ids(text), repr(text)
        assert encoder.decode(ids) == text.encode()


def test_encoded_documents_decode_to_their_texts(spark):
    texts = ["It's 3 o'clock.", None, "", " " * 2_000_000 + "a", "x" * 300_000, "It's 3 o'clock."]
    df = spark.createDataFrame([(k, t, "clash") for k, t in enumerate(texts)], "doc_id long, text string, token_ids string")
    encoded = byte_tokens.encode_texts(df, RANKS)
    got = {r.doc_id: bytes(r.decoded).decode() for r in byte_tokens.decode_ids(encoded, RANKS).collect()}
    assert got == {k: t or "" for k, t in enumerate(texts)}
    assert encoded.filter("doc_id = 1").first().token_ids == []
    assert byte_tokens.decode_ids(byte_tokens.encode_texts(df.limit(0), RANKS), RANKS).count() == 0


def _cheapest(initials, faults):
    """Cost and initials of the best edits among all role sequences that could come out."""
    found = []
    for n in range(0, len(initials) // 2 + 2):
        for head in ("", "s"):
            target = head * (n > 0) + "ua" * n
            # ways[i]: best edits of the turns so far that give the first i roles
            ways = [(3 * i, "I" * i) if "s" not in target[:i] else None for i in range(len(target) + 1)]
            for initial, fault in zip(initials, faults):
                after = [w and (w[0] + 4, w[1] + "D") for w in ways]
                for i, role in enumerate(target):
                    if ways[i] and fault not in "bd":
                        extra = 3 * (fault == "t")
                        options = [(extra, "K")] * (initial == role) + [(extra + 3, "R")] * (role != "s")
                        after[i + 1] = min([(ways[i][0] + c, ways[i][1] + e) for c, e in options] + [after[i + 1]] * bool(after[i + 1]), default=after[i + 1])
                for i, role in enumerate(target):
                    if after[i] and role != "s":
                        after[i + 1] = min([(after[i][0] + 3, after[i][1] + "I")] + [after[i + 1]] * bool(after[i + 1]))
                ways = after
            found += [ways[-1]] * bool(ways[-1])
    return min(found)


def test_edits_are_the_cheapest_and_first_in_order():
    cases = [p for n in (1, 2, 3) for p in product(product("sua-", repeat=n), product("-bt", repeat=n))]
    r = random.Random(4)
    cases += [(r.choices("suua-", k=n), r.choices("---bdt", k=n)) for n in range(4, 12) for _ in range(60)]
    for initials, faults in cases:
        edits = dialogue_repair.block_edits("".join(initials), "".join(faults), "", None)
        assert (sum(e[2] for e in edits), "".join(e[1] for e in edits)) == _cheapest(initials, faults), (initials, faults)


def test_blocks_give_the_edits_of_the_whole(spark, monkeypatch):
    """A conversation of 3,000 made-up turns, cut into blocks of four."""
    monkeypatch.setattr(dialogue_repair, "BLOCK_BITS", 2)
    r = random.Random(5)
    turns = [(1, k, r.choice(["user", "assistant", "system"]), r.choice(["", "x"]) + f"{k}" + r.choice([".", "!", ""])) for k in range(3000)]
    edits = dialogue_repair.repair(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string"))
    faults = "".join("-" if t[-1] in ".!" else "t" for *_, t in turns)
    whole = dialogue_repair.block_edits("".join(t[2][0] for t in turns), faults, "", None)
    rows = edits.orderBy("place", "step").collect()
    assert [r.edit for r in rows] == [e[1] for e in whole]
    roles = "".join(r.role[0] for r in rows if r.role)
    assert re.fullmatch("(s?(ua)+)?", roles)


def test_odd_conversations(spark):
    rows = [
        (1, 0, "user", "Hi there.", "c"), (1, 1, "assistant", "Hello!", "c"),  # made-up turns, sound
        (2, None, None, None, None), (2, 5, "user", "Same.", None), (2, 5, "user", "Same.", None), (2, 9, "assistant", "cut off", None),
        (None, 0, "system", "Be brief.", None), (3, 0, "", " \n", None),
    ]
    df = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, place string")
    got = {r.conv_id: tuple(r)[1:8] for r in dialogue_repair.repair_report(df).collect()}
    assert got == {
        1: (0, 0, 0, 0, 0, 0, "KK"), 2: (3, 1, 1, 1, 2, 11, "DKDK"), None: (0, 0, 0, 0, 0, 4, "D"), 3: (0, 1, 0, 0, 0, 4, "D"),
    }
    assert dialogue_repair.repair_report(df.limit(0)).count() == 0
