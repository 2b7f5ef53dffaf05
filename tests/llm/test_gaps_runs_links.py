"""Fill-in-the-middle, periodic runs and SimHash links against plain Python, on texts made up for the tests."""

import hashlib
import random
import re

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from ordermill.llm import fill_middle, repeats, simhash

WORD = re.compile(r"[^\x20\x09-\x0D]+")
UNIT = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_unit_tree_finds_every_cut():
    draw = random.Random(3)
    for _ in range(50):
        text = "".join(draw.choice(["a", "é", "🙂", " ", "\n", " ", "word"]) for _ in range(60))
        units = UNIT.findall(text)
        tree = fill_middle.UnitTree(text.encode(), block_bytes=draw.choice([1, 3, 8, 64]))
        assert tree.units == len(units) and tree.chars == len(text)
        assert [tree.chars_before(k) for k in range(len(units) + 1)] == [len("".join(units[:k])) for k in range(len(units) + 1)]


def test_texts_with_gaps(spark, odd_docs, no_docs):
    marked = [(100 + i, f"one two <{m}> three") for i, m in enumerate("PSM")]
    docs = odd_docs.select("doc_id", "text", F.lit("x").alias("N"), F.lit(1).alias("output")).unionByName(
        spark.createDataFrame([*marked, (None, "no key here"), *[(1000 + i, f"é {i} b c\n") for i in range(60)]], "doc_id long, text string"), allowMissingColumns=True
    )
    done = fill_middle.fill_in_middle(docs)
    assert done.columns == ["doc_id", "text", "n", "form", "prefix_chars", "middle_chars", "output"]
    forms = set()
    for r in done.withColumn("again", fill_middle.restored(F.col("output"), F.col("form"))).collect():
        text = r["text"] or ""
        units = UNIT.findall(text)
        digest = sha(f"42:{'' if r['doc_id'] is None else r['doc_id']}")
        a, b, chosen, order = (int(digest[8 * i : 8 * i + 8], 16) for i in range(4))
        low, high = sorted((a % (len(units) + 1), b % (len(units) + 1)))
        prefix, middle, suffix = ("".join(p) for p in (units[:low], units[low:high], units[high:]))
        if not text or re.search("<[PSM]>", text) or chosen % 100 >= 50:
            expected = ("plain", None, None, text)
        elif order % 100 < 80:
            expected = ("spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}")
        else:
            expected = ("psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}")
        assert (r["n"], r["again"]) == (len(units), text)
        assert (r["form"], r["prefix_chars"], r["middle_chars"], r["output"]) == expected
        forms.add(r["form"])
    assert forms == {"plain", "spm", "psm"}
    assert fill_middle.fill_in_middle(no_docs).count() == 0


def all_runs(words):
    """Runs by trying every period, smallest first."""
    found = []
    for period in range(1, len(words) // 4 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end - start + period
            inside = any(s <= start and start + length <= s + n and period % p == 0 for s, n, p in found)
            if end > start and length >= max(6, 4 * period) and not inside:
                found.append((start, length, period))
            start = max(end, start + 1)
    return sorted(found)


def test_runs_equal_brute_force(spark, odd_docs, no_docs):
    draw = random.Random(5)
    texts = [" ".join(draw.choice("ab" if i % 2 else "abc") for _ in range(draw.randint(0, 60))) for i in range(400)]
    texts += ["a " * 500, "x y z " * 40 + "end " + "x y z " * 40, "one\ttwo \n one two one two one two", "B b " * 9]
    for r in repeats.periodic_runs(spark.createDataFrame([(t, 1) for t in texts], "text string, Runs int")).collect():
        words = WORD.findall(r["text"])
        runs = all_runs(words)
        dropped = {i for start, length, period in runs for i in range(start + period, start + length)}
        assert [tuple(x) for x in r["runs"]] == runs
        assert r["collapsed"] == " ".join(w for i, w in enumerate(words) if i not in dropped)
    digests = repeats.run_digests(odd_docs).collect()
    assert len(digests) == odd_docs.count() and {r["n_runs"] for r in digests} == {0}
    assert all(r["start"] is None and r["runs_sha256"] == sha("") for r in digests)
    assert repeats.run_digests(no_docs).count() == 0


def plain_fingerprint(text):
    words = WORD.findall(re.sub("[A-Z]", lambda m: m.group().lower(), text or ""))
    shingles = [" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def test_fingerprints(odd_docs, no_docs):
    rows = simhash.near_duplicates(odd_docs).collect()
    assert len(rows) == odd_docs.count()
    texts = {r["doc_id"]: r["text"] for r in odd_docs.collect()}
    assert all(r["fingerprint"] == f"{plain_fingerprint(texts[r['doc_id']]):016x}" for r in rows)
    groups = {r["doc_id"]: r["component_id"] for r in rows}
    assert groups[0] == groups[1] == groups[2] == 0 and groups[3] == groups[4] == 3
    assert simhash.near_duplicates(no_docs).count() == 0


@pytest.mark.parametrize("distance, segments", [(4, 3), (4, 2), (3, 4)])
def test_all_links_are_followed(spark, distance, segments):
    # A dense cloud around one number, chains of small steps, and numbers far from all others.
    draw = np.random.default_rng(distance * segments)
    flip = lambda number, bits: number ^ sum(1 << int(b) for b in draw.choice(64, bits, replace=False))
    prints = {flip(0xF0F0_1234_5678_9ABC, int(draw.integers(0, 8))) for _ in range(300)}
    for _ in range(40):
        number = int(draw.integers(0, 1 << 63))
        for _ in range(5):
            number = flip(number, int(draw.integers(1, 7)))
            prints.add(number)
    prints = sorted(prints)
    parents = list(range(len(prints)))

    def top(i):
        while parents[i] != i:
            i = parents[i]
        return i

    for i, a in enumerate(prints):
        for j in range(i):
            if (a ^ prints[j]).bit_count() <= distance:
                parents[top(i)] = top(j)
    entries = spark.createDataFrame([(p - (1 << 64) if p >> 63 else p, 1) for p in prints], "print long, texts long")
    found = {r["print"] % (1 << 64): r["root"] for r in simhash.connected_prints(entries, distance, segments).collect()}
    pairs = {(top(i), found[p]) for i, p in enumerate(prints)}
    assert len(pairs) == len({a for a, _ in pairs}) == len({b for _, b in pairs}) and len(found) == len(prints)
