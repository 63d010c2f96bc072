"""Periodic runs against a search that tries every stretch's period."""

import random

from pyspark.sql import functions as F

from tagsift.llm.periodic_runs import periodic_runs, runs_of, strongest

DICE = random.Random(9)


def brute_force(words):
    n, found = len(words), {}
    for q in range(1, n // 3 + 1):
        i = 0
        while i < n - q:
            if words[i] != words[i + q]:
                i += 1
                continue
            start = i
            while i < n - q and words[i] == words[i + q]:
                i += 1
            if i + q - start >= max(24, 3 * q):
                found.setdefault((start, i + q), q)
    return sorted(((a, b - a, q) for (a, b), q in found.items()), key=lambda r: (r[0], r[2]))


def collapsed(words, runs):
    return " ".join(w for i, w in enumerate(words) if not any(s + q <= i < s + n for s, n, q in runs))


def made_up(letters):
    """Words drawn at random, in which stretches come again and again."""
    words = []
    while len(words) < 150:
        part = DICE.choices(letters, k=DICE.randint(1, 12))
        words += (part * 30)[:DICE.randint(1, 50)] if DICE.random() < 0.5 else part
    return words


def test_runs_equal_brute_force():
    for k in range(400):
        words = made_up("ab" if k % 4 == 0 else "abcdefghij" if k % 2 else [f"w{i}" for i in range(90)])
        assert runs_of([w.encode() for w in words]) == brute_force(words)


def test_runs_within_runs_and_long_texts():
    inner = ["a"] * 30 + ["b"]
    assert runs_of([w.encode() for w in inner * 5]) == brute_force(inner * 5)
    assert runs_of([b"a"] * 200_000) == [(0, 200_000, 1)]
    period = [f"w{DICE.randrange(3000)}".encode() for _ in range(9000)]
    assert (5, 3 * 9000, 9000) in runs_of([b"start"] * 5 + period * 3 + [b"end"])


def test_column(spark):
    texts = [None, "", " \t\n", "one", "x " * 23, "x " * 24, "é ß\n" * 12, "<|endoftext|>" * 40, "a\x1cb c " * 20, "a\x1cb c " * 20] + [
        " ".join(made_up("abcd")) for _ in range(30)]
    frame = spark.createDataFrame([(k, t, "clash") for k, t in enumerate(texts)], "id long, text string, runs string").repartition(3)
    found = frame.select("id", "text", periodic_runs(F.col("text")).alias("f"))
    got = found.select("id", "text", "f", strongest(F.col("f.runs")).alias("top")).collect()
    assert len(got) == len(texts)
    for r in got:
        words = (r.text or "").encode().split()
        want = brute_force(words)
        assert [tuple(x) for x in r.f.runs] == want
        assert bytes(r.f.collapsed).decode() == collapsed([w.decode() for w in words], want)
        assert r.top == (max(want, key=lambda x: (x[1] / x[2], -x[0], -x[2])) if want else None)
    assert frame.limit(0).select(periodic_runs(F.col("text"))).count() == 0
