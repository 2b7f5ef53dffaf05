"""Each operator against plain Python or an exact round trip, on small texts made up for the tests."""

import math
import os
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from ordermill.llm import bpe, fingerprints, language, mixing, neardup, pitman_yor, quality, secrets, toxicity, urls
from ordermill.llm.columns import running_total

WORD = re.compile(r"[^\x20\x09-\x0D]+")
LOWER = {c: c + 32 for c in range(65, 91)}


def by_id(df, *columns):
    return {r["doc_id"]: tuple(r[c] for c in columns) if len(columns) > 1 else r[columns[0]] for r in df.collect()}


def test_running_total(spark):
    rows = spark.createDataFrame([(list(range(n)),) for n in (0, 1, 256, 700)], "a array<int>").select(running_total(F.col("a")).alias("t")).collect()
    assert [r["t"] for r in rows] == [np.cumsum(range(n)).tolist() for n in (0, 1, 256, 700)]


def test_language(spark, odd_docs, no_docs):
    samples = [("the cat and the dog were there", "en"), ("der Hund und die Katze waren dort", "de")] * 5
    model = language.train(spark.createDataFrame(samples, "text string, lang string"))
    found = by_id(language.identify(odd_docs, model), "lang_pred", "score")
    assert found[3][0] == "en" and found[8][0] == "de"
    assert all(found[i] == ("und", 0.0) for i in (0, 1, 2, 7))
    assert language.identify(odd_docs, language.train(no_docs)).where("lang_pred <> 'und'").count() == 0


def test_texts_stay_if_no_language_can_be_learnt(odd_docs):
    kept = language.determined(odd_docs.withColumn("lang", F.lit(None).cast("string")))
    assert kept.columns == odd_docs.columns and {r["doc_id"] for r in kept.collect()} == {3, 4, 5, 6, 8}


def test_chunked_encoding_equals_the_whole_and_decodes_again(odd_docs):
    from tokenizers import Tokenizer

    path = bpe.default_vocabulary()
    whole = Tokenizer.from_file(path)
    draw = np.random.default_rng(1)
    pieces = ["the ", "  ", "\n", "é", "🙂", "it's", "12", "x" * 40, "<|endoftext|>", " a", "\t", "..."]
    encoder = bpe.ChunkEncoder(bpe.vocabulary(path), bits=4)
    for _ in range(150):
        text = "".join(draw.choice(pieces, 80))
        assert encoder.encode(text).tolist() == whole.encode(text, add_special_tokens=False).ids
    assert encoder.reused > 0
    assert all((t or "") == d for t, d in by_id(bpe.tokenize(odd_docs, path), "text", "decoded_text").values())


def test_secrets(spark, odd_docs):
    # Invented credentials.
    text = 'é password: "abcdefghijkl" AKIAABCDEFGHIJKLMN ' + "0123456789abcdef" + " token=short"
    digests = [(f"{i * 7919:x}Q{i * 104729:X}z", True) for i in range(400)]
    model = secrets.train(spark.createDataFrame([*digests, *[("ordinaryidentifier", False)] * 50], "value string, is_random boolean"))
    docs = spark.createDataFrame([(1, text)], "doc_id long, text string")
    spans = by_id(secrets.scan(docs, model), "secrets")[1]
    assert [(s["kind"], text[s["start"] : s["end"]]) for s in spans if s["kind"] != "random"] == [
        ("assign", 'password: "abcdefghijkl'), ("access", "AKIAABCDEFGHIJKLMN"), ("hex", "0123456789abcdef")]
    assert secrets.redact(docs, model).first()["text"] == 'é <redacted>" <redacted> <redacted> token=short'
    assert secrets.redact(odd_docs, model).columns == odd_docs.columns
    assert secrets.scan(odd_docs, model).count() == odd_docs.count()


def test_quality_counts(spark, odd_docs, no_docs):
    texts = ["a b c a b c d", "x\ny\nx\n\n\nx", "a a a a a", "# a|b $", "a b c d e f"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for text, words, symbols, lines, repeats in by_id(quality.judge(docs, [0.0] * quality.BUCKETS), "text", "n_words", "n_symbols", "n_dup_lines", "n_repeat_words").values():
        found = WORD.findall(text)
        windows = Counter(zip(found, found[1:], found[2:]))
        covered = {i + k for i in range(len(found) - 2) if windows[tuple(found[i : i + 3])] > 1 for k in range(3)}
        full = [line for line in text.split("\n") if line]
        assert (words, symbols, lines, repeats) == (len(found), len(re.findall(r"[#*$%&|<>]", text)), len(full) - len(set(full)), len(covered))
    judged = quality.judge(odd_docs, quality.train(odd_docs.withColumn("trusted", F.lit(True))))
    assert judged.count() == odd_docs.count() and judged.columns.count("score") == 1
    assert quality.judge(no_docs, quality.train(no_docs.withColumn("trusted", F.lit(True)))).count() == 0


def test_fingerprints_recover_differences(spark):
    a, b = list(range(1, 200)), list(range(120, 400))
    mixed = lambda c: F.transform(c, lambda x: F.xxhash64(x))
    rows = spark.createDataFrame([(a, b), (a, a), ([], []), ([], b)], "a array<int>, b array<int>").select(mixed("a").alias("a"), mixed("b").alias("b"))
    for r in rows.select("a", "b", fingerprints.difference(fingerprints.sketched(F.col("a")), fingerprints.sketched(F.col("b"))).alias("d")).collect():
        assert sorted(r["d"]) == sorted(set(r["a"]) ^ set(r["b"]))


def test_only_parts_that_get_stuck_are_split(spark):
    # Both share all cells and their 24 lowest bits: whole sketches would need 4**13 parts to tell them apart.
    alike = [5 << 40, (5 << 40) + (1 << 25)]
    rows = spark.createDataFrame([(alike, [7])], "a array<bigint>, b array<bigint>")
    found = rows.select(fingerprints.difference(fingerprints.sketched(F.col("a")), fingerprints.sketched(F.col("b"))).alias("d")).first()["d"]
    assert sorted(found) == sorted([*alike, 7])


def test_an_edit_within_a_line_leaves_its_other_sentences_alike(spark):
    line = [f"This is sentence {i}." for i in range(20)]
    texts = spark.createDataFrame([(" ".join(line), " ".join(line[:10]) + " All else is new.")], "a string, b string")
    alike = fingerprints.likeness(*[fingerprints.sketched(fingerprints.paragraph_digests(F.col(c))) for c in "ab"])
    assert texts.select(alike.alias("l")).first()["l"] == pytest.approx(10 / 21)


def test_fingerprints_of_odd_texts(spark, odd_docs, no_docs):
    docs = odd_docs.withColumn("other", F.lit("One. Two.")).withColumn("Near_other", F.lit(5))
    done = fingerprints.compare(docs.withColumn("same", F.col("text")), "text", {"same": "same", "other": "other"})
    rows = done.collect()
    assert len(rows) == odd_docs.count() and {r["near_same"] for r in rows} == {1.0} and {r["near_other"] for r in rows} == {0.0}
    assert len({(r["text"] or "", r["fingerprint"]) for r in rows}) == len({r["fingerprint"] for r in rows}) == 7
    assert fingerprints.compare(no_docs, "text", {"lang": "lang"}).count() == 0


def test_mix(spark, odd_docs, no_docs):
    docs = spark.createDataFrame([(i, "abc"[min(i % 10, 2)], "w " * (20 + i % 7)) for i in range(2000)], "doc_id long, source string, text string")
    rows = mixing.mix(docs).collect()
    for source in "abc":
        own = [r for r in rows if r["source"] == source]
        assert abs(sum(r["taken"] for r in own) - own[0]["target"]) <= 2 * mixing.BLOCK
        assert own[0]["target"] <= 3 * own[0]["source_size"] and all(r["taken"] <= 3 * r["size"] for r in own)
    assert sorted(rows) == sorted(mixing.mix(docs).collect())
    assert mixing.mix(odd_docs).count() == odd_docs.count() and mixing.mix(no_docs).count() == 0


def test_the_pipeline_mixes_documents_without_a_key(spark, scratch):
    # Made-up texts of one source, so the mix takes each of them once.
    texts = [f"text{i} " * 50 for i in range(40)]
    spark.createDataFrame([(i if i < 10 else None, t, "s") for i, t in enumerate(texts)], "doc_id long, text string, source string").write.parquet(f"{scratch}/docs")
    mixed = corpus_pipeline.mix_sources(spark, spark.read.parquet(f"{scratch}/docs"), scratch)
    assert mixed.columns == ["doc_id", "text", "source"] and sorted(r["text"] for r in mixed.collect()) == sorted(texts)


def test_highest_quotients(spark):
    claims = [(1, 53.0), (2, 24.0), (3, 23.0), (4, 0.0)]
    quotas = Counter()
    for _ in range(17):
        quotas[max(claims, key=lambda c: (c[1] / (2 * quotas[c[0]] + 1), -c[0]))[0]] += 1
    found = mixing.apportion(spark.createDataFrame(claims, "place long, target double"), F.lit(17)).collect()
    assert {r["place"]: r["quota"] for r in found} == {p: quotas[p] for p, _ in claims}


def test_word_scores(odd_docs, no_docs):
    model = pitman_yor.train(odd_docs)
    scored = pitman_yor.score(odd_docs, model)
    rows = scored.collect()
    assert scored.columns == [c for c in odd_docs.columns if c != "score"] + ["n_tokens", "n_known", "base_score", "score", "perplexity"]
    assert len(rows) == odd_docs.count()  # a repeated row has a result of its own
    texts = [[w.translate(LOWER) for w in WORD.findall(r["text"] or "")] + [None] for r in rows]
    counts = Counter(w for text in texts for w in text)
    size = sum(counts.values()) + len(counts) + 1
    for row, text in zip(rows, texts):
        assert row["n_tokens"] == row["n_known"] == len(text)
        assert math.isclose(row["base_score"], sum(math.log10((counts[w] + 1) / size) for w in text), rel_tol=1e-9)
        assert row["score"] < 0
    unknown = pitman_yor.score(odd_docs, pitman_yor.train(no_docs)).collect()
    assert {r["n_known"] for r in unknown} == {0} and all(abs(r["score"]) < 1e-9 for r in unknown)  # one chance for all
    assert pitman_yor.score(no_docs, model).count() == 0


def test_words_are_scored_by_the_word_before(spark, monkeypatch):
    lines = ["red apple green pear"] * 20 + ["green apple"] * 2 + ["blue sky"]
    model = pitman_yor.train(spark.createDataFrame([(t,) for t in lines], "text string"))
    assert model.pairs.count() == 11 and model.words.count() == 7
    tests = spark.createDataFrame([(None, "red apple"), (None, "apple red"), (1, "red unseen"), (1, "new new")], "doc_id long, text string")
    scores = {r["text"]: r["score"] for r in pitman_yor.score(tests, model).collect()}
    assert scores["red apple"] > scores["apple red"] and scores["red apple"] > scores["red unseen"]
    # Scores are the same when nothing is broadcast and every pair meets the model in joins.
    monkeypatch.setattr(pitman_yor, "FREQUENT_WORDS", 0)
    monkeypatch.setattr(pitman_yor, "FREQUENT_PAIRS", 0)
    joined = {r["text"]: r["score"] for r in pitman_yor.score(tests, model).collect()}
    assert all(math.isclose(joined[t], s, rel_tol=1e-9) for t, s in scores.items())
    # The chances of all words after a given one, and that of an unseen one, add up to one.
    words, pairs = {r["word"]: r for r in model.words.collect()}, model.pairs.collect()
    for before, room in words.items():
        seen = sum(p["weight"] for p in pairs if p["before"] == before) / (pitman_yor.STRENGTH + room["count"])
        parent = [sum(w["chances"][s] for w in words.values()) + model.unseen[s] for s in range(pitman_yor.SAMPLES)]
        assert math.isclose(seen + np.mean([o * p for o, p in zip(room["opens"], parent)]), 1, rel_tol=1e-9)


def test_near_duplicates(spark, odd_docs, no_docs):
    classes = by_id(neardup.near_duplicates(odd_docs), "class_id")
    assert classes == {0: 0, 1: 1, 2: 2, 3: 3, 4: 3, 5: 5, 6: 5, 7: 7, 8: 8}
    assert neardup.without_near_duplicates(odd_docs).count() == 7
    assert neardup.near_duplicates(no_docs).count() == 0


def test_an_edited_copy_of_a_common_text_is_near(spark):
    # Made-up words. The text is common, so what the edit changes weighs much more than what stays.
    words = [f"w{i}" for i in range(60)]
    edited = " ".join([*words[:30], "edit", *words[31:]])
    texts = [" ".join(words)] * 100 + [edited] + [" ".join(f"x{i}y{j}" for j in range(60)) for i in range(100)]
    classes = by_id(neardup.near_duplicates(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")), "class_id")
    assert classes[100] == 0 and len(set(classes.values())) == 101


def test_every_pair_in_a_large_bucket_is_found(spark):
    # Made-up texts that share a template. Only the two texts of a pair are similar enough.
    template = [f"t{i}" for i in range(156)]
    own = lambda i: [f"p{i // 2}q{j}" for j in range(7)] + [f"d{i}e{j}" for j in range(17)]
    docs = spark.createDataFrame([(i, " ".join(template + own(i))) for i in range(600)], "doc_id long, text string")
    assert by_id(neardup.near_duplicates(docs), "class_id") == {i: i // 2 * 2 for i in range(600)}


def test_connected(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 140)]
    roots = {r["id"]: r["root"] for r in neardup.connected(spark.createDataFrame(links, "a long, b long")).collect()}
    assert len({roots[i] for i in range(41)}) == 1 and len({roots[i] for i in range(100, 140)}) == 1 and roots[0] != roots[100]


def test_urls(spark):
    pages = [(1, "https://WWW.Example.org/en/12?x=1"), (2, "http://a.com/fr/1#t"), (3, None), (4, "no host"), (5, "http://org"), (6, "http://example.org/de/")]
    docs = spark.createDataFrame(pages, "doc_id long, url string")
    found = by_id(urls.judge(docs, urls.train(docs.withColumn("verdict", F.lit(None).cast("string")))), "host", "path", "rule", "verdict")
    assert found == {1: ("www.example.org", "/en/12", "example.org/en/1", "block"), 2: ("a.com", "/fr/1", "com/fr/", "allow"), 3: ("", "", None, "allow"),
                     4: ("", "", None, "allow"), 5: ("org", "", None, "allow"), 6: ("example.org", "/de/", "org/", "allow")}


def test_toxicity_gradients_and_odd_texts(odd_docs):
    texts, labels = ["you awful thing", "a b", "hello world again " * 9], np.array([1, 0, 1.0])
    net = {k: v if k == "vocabulary" else v.astype(np.float64) for k, v in toxicity.new_network(np.zeros(0, np.uint64)).items()}
    layout = toxicity.lay_out(net, texts)
    numbers = toxicity.window_words(layout[3])[0]

    def loss():
        chance = toxicity.score_windows(net, toxicity.word_inputs(net, *layout[:3]), numbers)
        return -(labels * np.log(chance) + (1 - labels) * np.log(1 - chance)).mean()

    for name, gradient in toxicity.gradients(net, layout, numbers, labels).items():
        at = np.unravel_index(np.abs(gradient).argmax(), gradient.shape)
        before = net[name][at]
        net[name][at] = before + 1e-4
        above = loss()
        net[name][at] = before - 1e-4
        assert (above - loss()) / 2e-4 == pytest.approx(float(gradient[at]), rel=1e-3, abs=1e-6)
        net[name][at] = before
    scores = by_id(toxicity.judge(odd_docs, toxicity.fit([], np.zeros(0))), "score")
    assert len(scores) == 9 and all(0 <= s <= 1 for s in scores.values())


def test_held_out_accuracy(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    langs = language.document_languages(spark, folder).where("held_out").join(spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang"), "doc_id")
    assert langs.where("lang = lang_pred").count() > 0.98 * langs.count()
