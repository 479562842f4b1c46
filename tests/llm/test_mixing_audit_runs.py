"""Source mixing, the filter audit and the run search against brute force. All texts are made up for the tests."""

import hashlib
import random
import re
from collections import Counter, defaultdict
from itertools import permutations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ridestream.llm import filter_audit, mixing, periodic_runs

SCHEMA = "doc_id long, text string, lang string, source string, size long, failures int, runs int, part string, number long"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def make(spark, rows):
    """Documents with columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, text, "en", source, 9, 9, 9, "x", 9) for i, text, source in rows], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def rows():
    draw = random.Random(5)
    words = [f"w{i}" for i in range(400)]
    texts = [None, "", " \t\n", "a b c\x1cd", "SHOUT " * 300, "one $ sign", "same " * 250]
    texts += [" ".join(draw.choices(words, k=draw.choice([3, 40, 220, 260]))) for _ in range(120)]
    texts += [texts[20], texts[20], None, " ".join(draw.choices(words, k=30_000))]
    sources = ["b", "a", None, "", "é", "B", "a", "a", "a"]
    out = [(3 * i, text, sources[i % len(sources)]) for i, text in enumerate(texts)]
    return out + [out[30], out[30], (None, texts[20], "a"), (-5, "tiny", "solo")]


def expected_targets(sizes: dict) -> dict:
    names = sorted((s for s in sizes if s is not None), key=lambda s: s.encode()) + [None] * (None in sizes)
    weight = {name: i % 3 + 1 for i, name in enumerate(names)}
    full, left, free = {}, sum(sizes.values()), set(names)
    while free:
        share = left / sum(weight[s] for s in free)
        over = {s for s in free if share * weight[s] > 3 * sizes[s]}
        if not over:
            break
        full |= {s: 3 * sizes[s] for s in over}
        left -= sum(3 * sizes[s] for s in over)
        free -= over
    return full | {s: share * weight[s] for s in free}


def test_the_mix_meets_its_targets(spark, rows):
    got = mixing.mix(make(spark, rows)).collect()
    assert sorted(map(str, (r.doc_id for r in got))) == sorted(str(i) for i, _, _ in rows)
    sizes = defaultdict(int)
    for _, text, source in rows:
        sizes[source] += len(WORD.findall(text or ""))
    targets, taken, longest = expected_targets(sizes), Counter(), Counter()
    for row in got:
        assert row.source_size == sizes[row.source] and row.target == pytest.approx(targets[row.source])
        assert 0 <= row.copies <= 3 and row.taken == row.copies * row["size"]
        taken[row.source] += row.taken
        longest[row.source] = max(longest[row.source], row["size"])
    for source, target in targets.items():
        assert abs(taken[source] - target) <= longest[source]
    again = mixing.mix(make(spark, rows[::-1])).collect()
    assert Counter(map(str, got)) == Counter(map(str, again))


def test_mixing_of_empty_tables(spark):
    assert mixing.mix(make(spark, [])).count() == 0
    only_empty = mixing.mix(make(spark, [(1, None, None), (2, "", "a")])).collect()
    assert [(r.target, r.taken) for r in only_empty] == [(0.0, 0)] * 2


def fails(text: str) -> set:
    words = WORD.findall(text)
    tests = {"A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words),
             "C": 100 * len(re.findall("[A-Z]", text)) > 2 * len(text), "D": bool(re.search("[#$%&*|]", text))}
    return {name for name, failed in tests.items() if failed}


def test_the_audit_equals_applying_every_order(spark, rows):
    labels = [(i, i % 2, i % 5 == 0) for i, _, _ in rows[::2] if i is not None]
    marks = spark.createDataFrame([(i, q, int(t)) for i, q, t in labels], "doc_id long, quality int, toxic int")
    good, toxic = {i for i, q, _ in labels if q}, {i for i, _, t in labels if t}
    got = {(r.part, r.filter_order, r.step): r for r in filter_audit.audit(make(spark, rows), marks).collect()}
    parts = defaultdict(list)
    for i, text, source in rows:
        earlier = i is not None and any(j is not None and j < i and (other or "") == (text or "") for j, other, _ in rows)
        parts[source or ""].append((i, fails(text or "") | ({"E"} if earlier else set())))
    assert len(got) == 600 * len(parts)
    for part, documents in parts.items():
        removals = Counter()
        for order in map("".join, permutations("ABCDE")):
            left = documents
            for step, name in enumerate(order, 1):
                gone = [d for d in left if name in d[1]]
                left = [d for d in left if name not in d[1]]
                removals[name] += len(gone)
                row = got[part, order, step]
                assert (row.kept, row.removed) == (len(left), len(gone))
                assert row.redundant == sum(name in f for _, f in documents) - len(gone)
                assert row.unique_fails == sum(f == {name} for _, f in documents)
                assert row.good_lost == sum(i in good for i, _ in gone) and row.toxic_lost == sum(i in toxic for i, _ in gone)
        assert all(row.shapley == removals[order[step - 1]] for (p, order, step), row in got.items() if p == part)
    assert filter_audit.audit(make(spark, []), marks).count() == 0


def brute_runs(words: list) -> list:
    """All runs by trying every period at every place."""
    found = {}
    for period in range(1, len(words) // 4 + 1):
        start = 0
        while start + period < len(words):
            stop = start
            while stop + period < len(words) and words[stop] == words[stop + period]:
                stop += 1
            if stop > start and stop + period - start >= max(6, 4 * period):
                found.setdefault((start, stop + period - start), period)
            start = max(stop, start + 1)
    return sorted((start, length, period) for (start, length), period in found.items())


@settings(max_examples=150, deadline=None)
@given(st.lists(st.tuples(st.lists(st.integers(0, 3), min_size=1, max_size=45), st.integers(1, 7), st.integers(0, 30)), max_size=4),
       st.lists(st.integers(0, 2), max_size=40))
def test_runs_equal_brute_force(parts, second):
    first = []
    for unit, times, rest in parts:
        first += unit * times + unit[:rest]
    got = periodic_runs.find_runs([np.array(s, np.int64) for s in (first, [], second)])
    want = [(0, *run) for run in brute_runs(first)] + [(2, *run) for run in brute_runs(second)]
    assert [tuple(row) for row in got.tolist()] == want


def test_run_report(spark, rows):
    draw = random.Random(2)
    unit = [f"u{draw.randrange(50)}" for _ in range(700)]
    planted = [" ".join(unit * 5 + unit[:99]), "x y z " * 9 + "end", "go " * 7 + "\x1c stop " + "no yes\n" * 6, "la " * 50_000]
    documents = rows + [(1000 + i, text, None) for i, text in enumerate(planted)]
    got = defaultdict(list)
    for row in periodic_runs.run_report(make(spark, documents)).collect():
        got[row.doc_id].append(row)
    for i, text, _ in documents:
        words = WORD.findall(text or "")
        runs = brute_runs(words) if len(words) < 5_000 else [(0, 50_000, 1)] if text.startswith("la") else []
        gone = {at for start, length, period in runs for at in range(start + period, start + length)}
        best = max(runs, key=lambda r: (r[1] / r[2], -r[0]), default=(None,) * 3)
        row = got[i].pop()
        assert (row.n_runs, row.start, row.length, row.period) == (len(runs), *best)
        assert row.exponent_milli == (1000 * best[1] // best[2] if runs else None)
        assert row.runs_sha256 == hashlib.sha256("".join(f"{a},{b},{c}\n" for a, b, c in runs).encode()).hexdigest()
        kept = " ".join(w for at, w in enumerate(words) if at not in gone)
        assert row.collapsed_sha256 == hashlib.sha256(kept.encode()).hexdigest()
    assert periodic_runs.run_report(make(spark, [])).count() == 0
