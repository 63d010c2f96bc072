"""Phrases, spellings and bursts of activity against plain-Python restatements, on made-up rows."""

import json
import math
import random
from collections import Counter, defaultdict

import pytest

from tagsift.operators.phrases import phrases
from tagsift.operators.spelling import spellings
from tagsift.operators.store import QuestionStore
from tagsift.streaming.bursts import BurstStream

DICE = random.Random(3)


def test_phrases(spark):
    rows = [(k, DICE.choices(["a", "b", "c", "d", ""], k=DICE.randint(0, 12)) + ["new", "york"] * (k % 3)) for k in range(60)]
    places, where = Counter(), defaultdict(set)
    for k, stems in rows:
        for pair in zip(stems, stems[1:]):
            places[pair] += 1
            where[pair].add(k)
    n, want = sum(places.values()), {}
    for (x, y), k in places.items():
        a, b = sum(c for p, c in places.items() if p[0] == x), sum(c for p, c in places.items() if p[1] == y)
        cells = [(k, a, b), (a - k, a, n - b), (b - k, n - a, b), (n - a - b + k, n - a, n - b)]
        score = 2 * sum(o * math.log(o * n / (r * c)) for o, r, c in cells if o)
        if len(where[x, y]) >= 2 and k * n > a * b and score >= 10.83:
            want[x, y] = (k, len(where[x, y]), pytest.approx(score))
    got = phrases(spark.createDataFrame(rows + [(99, None)], "question_id long, stems array<string>")).collect()
    assert {(r["first"], r.second): (r.occurrences, r.questions, r.score) for r in got} == want and ("new", "york") in want


def one_edit(a, b):
    edits = {a[:i] + a[i + 1:] for i in range(len(a))} | {a[:i] + a[i + 1] + a[i] + a[i + 2:] for i in range(len(a) - 1)}
    same = len(a) == len(b) and sum(x != y for x, y in zip(a, b)) == 1
    return a != b and (b in edits or same or a in {b[:i] + b[i + 1:] for i in range(len(b))})


def test_spellings(spark):
    long = "".join(DICE.choices("abcdef", k=60))
    words = {"".join(DICE.choices("abé", k=DICE.randint(3, 6))) for _ in range(150)} | {"😀x😁y", "😀xy😁", "a b c", "ab c", long}
    for word in [long, long[:40], long[:41], long[:39]]:
        for at in (0, 1, 18, 19, 20, 21, len(word) // 2, len(word) - 2):
            words |= {word[:at] + word[at + 1:], word[:at] + "z" + word[at:], word[:at] + word[at + 1] + word[at] + word[at + 2:], word}
    df = {w: DICE.choice([1, 1, 2, 3]) for w in sorted(words)}
    want = {}
    for w in words:
        near = [v for v in words if df[v] > 1 and one_edit(w, v)]
        if df[w] == 1 and len(w) >= 4 and near:
            best = min(near, key=lambda v: (-df[v], v))
            want[w] = (best, df[best], len(near))
    got = spellings(spark.createDataFrame(list(df.items()), "word string, df long")).collect()
    assert {r.word: (r.suggestion, r.df, r.candidates) for r in got} == want and len(got) == len(want) > 50


def test_bursts_equal_a_recount_whatever_lands_when(spark, tmp_path):
    hour = 3600
    polls = {k: [(q, DICE.choice([None, *range(0, 60 * 24 * hour, 7 * hour)]) if q else 24 * hour * (k % 9)) for q in range(4)] for k in range(40)}
    acts = {(q, t, k) for k, items in polls.items() for q, t in items if t is not None}
    want = set()
    for q in range(4):
        times = sorted({t for x, t, _ in acts if x == q})
        groups = []
        for t in times:
            groups.append([t]) if not groups or t - groups[-1][-1] >= 24 * hour else groups[-1].append(t)
        want |= {(q, g[0], g[-1], len(g), len({k for x, t, k in acts if x == q and t in g})) for g in groups}
    rows = [(k, None, json.dumps({"items": [{"question_id": q, "last_activity_date": t} for q, t in items]})) for k, items in polls.items()]
    DICE.shuffle(rows)
    job = BurstStream(spark, QuestionStore(spark, str(tmp_path / "s")))
    for part in (rows[:15], rows[15:38], rows[15:38], rows[30:]):
        job.process(spark.createDataFrame(part, "poll_id long, polled_at timestamp, payload string"))
    got = job.result().selectExpr("question_id", "unix_timestamp(started_at)", "unix_timestamp(ended_at)", "activities", "polls").collect()
    assert set(map(tuple, got)) == want and len(got) == len(want) > 10
