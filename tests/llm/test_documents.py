"""Corpus operators against brute force, on small rows made up for the tests."""

import os
import random
import re
import textwrap
import time
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

import corpus_pipeline
from tagsift.llm import chunks, host_rules, licenses, packing, repeats, resampling, sentence_pieces, simhash, token_counts, toxicity
from tagsift.llm.components import components
from tagsift.llm.suffixes import repeated_starts, sort_suffixes
from tagsift.llm.tables import table

TOKENIZERS = os.environ["TOKENIZER_DIR"]
DICE = random.Random(5)
WORDS = ["".join(DICE.choices("abcdefgh", k=DICE.randint(2, 7))) for _ in range(400)]


def prose(n):
    return " ".join(DICE.choices(WORDS, k=n))


PASSAGE, LONG = prose(60), prose(9000)
ODD = [None, "", " \t\n", "one", "É ß ünï 日本語 😀 x́", "a  b   c \x1c d e f", "<|endoftext|> x<|startoftext|>", "q" * 900,
       "ab" * 300, PASSAGE, PASSAGE, prose(80) + "\n" + PASSAGE, PASSAGE + " " + prose(50), LONG, LONG + " end",
       "\n".join(["same line here"] * 5), "$$ ## && || << >> %% **", prose(30) + "  ", "don't STOP I'LL 12345 !!!", "<s> ▁x"]
ROWS = [(None if k == 3 else k, t, None if k % 5 == 0 else f"host{k % 3}", "clash", 1) for k, t in enumerate(ODD)]
SCHEMA = "doc_id long, text string, source string, score string, n_words int"  # the last two clash with results


@pytest.fixture(scope="module")
def docs(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("docs"))
    spark.createDataFrame(ROWS, SCHEMA).repartition(3).write.parquet(f"{path}/documents.parquet")
    return table(spark, path, "documents")


@pytest.fixture(scope="module")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)


def measures(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    often = Counter(windows)
    repeated = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(5)}
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text or ""), len(lines) - len(set(lines)), len(repeated))


def test_host_rules(docs, no_docs):
    got = host_rules.host_rules(docs, ("text", "score")).collect()
    assert len(got) == len(ODD)
    for r in got:
        m = measures(r.row.text)
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == m
        assert r.base_failed == (m[0] < 10 or 100 * m[4] > 20 * m[0])
        assert r.kept == (not r.base_failed and not r.host_broke)
    assert host_rules.host_rules(no_docs, ("doc_id",)).count() == 0


def test_bad_host_loses_only_documents_that_break_its_rule(spark):
    clean, junk = prose(30), " ".join(w + "###" for w in WORDS[:30])
    rows = [(k, f"{junk} {k}", "bad") for k in range(60)] + [(100, clean, "bad"), (101, junk, "good")]
    rows += [(k, prose(30), "good") for k in range(200, 260)]
    kept = {r.row.doc_id for r in host_rules.host_rules(
        spark.createDataFrame(rows, "doc_id long, text string, source string"), ("doc_id",)).where("kept").collect()}
    # Document 101 breaks the rule thirty times over, which no record excuses.
    assert kept == {100, *range(200, 260)}


def test_gross_breaches_are_rejected_when_every_host_has_a_few(spark):
    # The symbols are put into the words for this test.
    junk, slight = " ".join(w + "***" for w in WORDS[:30]), " ".join(WORDS[:30]) + " ** **"
    lines, letters = "\n".join([prose(12), prose(12)] + ["menu"] * 9), " ".join(DICE.choices("abcdefgh", k=40))
    texts = [junk, slight, lines, letters] + [None] * 36
    rows = [(k, t or prose(30), f"host{h}" if h else None) for h in range(8) for k, t in enumerate(texts, 100 * h)]
    got = {r.row.doc_id: r for r in host_rules.host_rules(
        spark.createDataFrame(rows, "doc_id long, text string, source string"), ("doc_id",)).collect()}
    assert {k: r.host_broke for k, r in got.items() if not r.kept} == {
        100 * h + k: [rule] for h in range(8) for k, rule in ((0, "symbols"), (2, "same_lines"), (3, "odd_words"))}


def simhash_of(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i:i + 4]) for i in range(len(words) - 3)] or [" ".join(words)] * bool(words)
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def linked(prints, radius=4):
    """Smallest id reachable, by comparing all pairs."""
    component = {i: i for i in prints}
    changed = True
    while changed:
        changed = False
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= radius and component[b] < component[a]:
                    component[a], changed = component[b], True
    return component


def test_simhash_groups(docs, no_docs):
    got = simhash.near_duplicates(docs).collect()
    prints = {k: simhash_of(t) for (k, *_), t in zip(ROWS, ODD) if k is not None}
    want = linked(prints)
    assert len(got) == len(ODD)
    for r in got:
        if r.doc_id is None:
            assert r.component_id is None
        else:
            assert (int(r.fingerprint, 16), r.component_id) == (prints[r.doc_id], want[r.doc_id])
    assert simhash.near_duplicates(no_docs).count() == 0


@pytest.mark.parametrize("limit", [1, 10, 4096])
def test_no_pair_within_the_radius_is_missed(spark, limit):
    seeds = [DICE.getrandbits(64) for _ in range(12)]
    prints = {k: seeds[k % 12] ^ sum(1 << b for b in DICE.sample(range(64), DICE.randint(0, 6))) for k in range(90)}
    prints = {k: v for k, v in prints.items() if v not in [prints[j] for j in range(k)]}
    rows = [(k, v - (1 << 64) if v >> 63 else v) for k, v in prints.items()]
    links = simhash.fingerprint_links(spark.createDataFrame(rows, "id long, fp long"), bucket_limit=limit)
    got = {r.node: r.component for r in components(links).collect()}
    assert {k: got.get(k, k) for k in prints} == linked(prints)


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(k, k + 1) for k in range(1, 60)] + [(100, 90), (5, 5)], "a long, b long")
    got = {r.node: r.component for r in components(links).collect()}
    assert got == {k: 1 for k in range(1, 61)} | {100: 90, 90: 90}


def test_one_copy_of_repeated_and_unnamed_rows_reaches_packing(spark):
    twice, unnamed, both, single = (prose(90) for _ in range(4))
    rows = [(1, twice), (1, twice), (None, unnamed), (None, unnamed), (None, both), (9, both), (5, both), (7, single), (7, prose(90))]
    left = spark.createDataFrame(rows, "doc_id long, text string").withColumn("n_chars", F.char_length("text").cast("long"))
    for stage in (corpus_pipeline.drop_near_duplicates, corpus_pipeline.drop_repeated_passages):
        left = stage(spark, left, "")
    assert Counter((r.doc_id, r.text) for r in left.collect()) == Counter(
        [(1, twice), (None, unnamed), (5, both), (7, single), rows[-1]])


def without_repeats(texts, size=200):
    often = Counter(t[i:i + size] for t in texts for i in range(len(t) - size + 1))
    out = []
    for t in texts:
        gone = np.zeros(len(t) + 1, bool)
        for i in range(len(t) - size + 1):
            if often[t[i:i + size]] > 1:
                gone[i:i + size] = True
        out.append((bytes(b for b, g in zip(t, gone) if not g), int(gone.sum()), int((np.diff(gone.astype(int)) == -1).sum())))
    return out


@pytest.mark.parametrize("group_bytes", [300, repeats.GROUP_BYTES])
def test_repeated_bytes(docs, no_docs, group_bytes):
    got = repeats.without_repeats(docs, group_bytes=group_bytes).collect()
    want = Counter(zip((t or "" for t in ODD), without_repeats([(t or "").encode() for t in ODD])))
    assert Counter((bytes(r.text).decode(), (bytes(r.kept), sum(s["last"] - s["first"] for s in r.removed), len(r.removed)))
                   for r in got) == want
    assert repeats.without_repeats(no_docs).count() == 0


def test_suffix_order():
    for _ in range(200):
        text = bytes(DICE.choices(b"aab", k=DICE.randint(1, 60)))
        starts = np.array(sorted(DICE.sample(range(len(text)), DICE.randint(1, len(text)))))
        assert sort_suffixes(text, starts, 99).tolist() == sorted(starts.tolist(), key=lambda i: text[i:] + b"\xff" * 9)
    text = b"x" * 30 + b"hello world 12345 hello world 12345"
    often = Counter(text[i:i + 12] for i in range(len(text) - 11))
    assert repeated_starts(text, np.arange(len(text) - 11), 12).tolist() == [
        i for i in range(len(text) - 11) if often[text[i:i + 12]] > 1]


def test_toxicity_catches_disguised_words_in_unseen_documents(spark, no_docs):
    # "grobnik" and "zlotter" are made up as insults for this test.
    rows, labels = [], []
    for k in range(400):
        bad = k % 4 == 0
        words = DICE.choices(WORDS, k=60)
        if bad:
            words[k % 50] = DICE.choice(["grobnik", "Grobniks", "zlotter"])
        rows.append((k, " ".join(words)))
        labels.append((k, int(bad)))
    rows += [(1000, prose(40) + " gr0bn1k " + prose(9)), (1001, prose(40) + " grоbnik!"), (1002, prose(50)), (1003, None), (1004, "")]
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    lexicon = toxicity.learn(frame, spark.createDataFrame(labels, "doc_id long, toxic int"))
    got = {r.doc_id: r.p for r in frame.select("doc_id", toxicity.toxicity(frame["text"], lexicon).alias("p")).collect()}
    assert {k for k, p in got.items() if p >= 0.5} == {k for k, bad in labels if bad} | {1000, 1001}
    excused = toxicity.Lexicon({" grobnik": 4.0}, frozenset({"grobnik soup"}))
    assert toxicity.evidence(toxicity.fold("a grobnik soup"), excused.automaton()) == 0
    assert toxicity.evidence(toxicity.fold("a grobnik"), excused.automaton()) > 0
    assert toxicity.learn(no_docs, spark.createDataFrame([], "doc_id long, toxic int")) == toxicity.Lexicon()


def test_evidence_equals_a_search_for_every_entry():
    # All words of this lexicon are made up.
    for _ in range(300):
        words = [DICE.choice(["grob", "grobnik", "zlot", "soup", "zlotter", "hat"]) for _ in range(DICE.randint(0, 25))]
        lexicon = toxicity.Lexicon({" grob": 1.0, " zlot": 2.0, " hat ": 4.0},
                                   frozenset(" ".join(DICE.choices(words or ["a"], k=2)) for _ in range(3)))
        excused = {i + k for i in range(len(words) - 1) for k in (0, 1) if " ".join(words[i:i + 2]) in lexicon.exceptions}
        want = sum(w for i, word in enumerate(words) for entry, w in lexicon.weights.items()
                   if f" {word} ".startswith(entry) and i not in excused)
        folded = toxicity.fold(" ".join(words))
        assert toxicity.evidence(folded, lexicon.automaton()) == pytest.approx(want / np.log2(2 + folded.count(" ") / 100))


def test_time_grows_with_the_text_only():
    lexicon = toxicity.Lexicon({" grob": 1.0}, frozenset({"grobnik soup"}))  # made-up words
    folded = toxicity.fold("grobnik soup grobnik hat " * 40_000)
    start = time.process_time()
    assert toxicity.evidence(folded, lexicon.automaton()) == pytest.approx(40_000 / np.log2(2 + folded.count(" ") / 100))
    assert len(toxicity._phrases(folded, lexicon.automaton())) == 4
    assert time.process_time() - start < 5


def test_memory_of_chunks_is_bounded_by_characters():
    known = chunks.Remembered(lambda new: [len(c) for c in new], limit=100, chars=5000)
    for k in range(50):
        words = [f"{k}-{i}" + "語" * (300 if i % 2 else 5) for i in range(40)]  # text without spaces, made up
        known.learn([words])
        assert [known[w] for w in words] == [len(w) for w in words]
        assert sum(len(w) for w in known if len(w) <= chunks.LONG_CHUNK) <= 5000 + sum(map(len, words))
        assert sum(len(w) > chunks.LONG_CHUNK for w in known) == 20 and len(known) <= 100 + len(words)


def test_packing(docs, no_docs):
    from tokenizers import Tokenizer
    path = f"{TOKENIZERS}/{packing.TOKENIZER_FILE}"
    cut = packing.pieces(docs, path)
    tokenizer = Tokenizer.from_file(path)
    want = Counter(tuple(tokenizer.encode(t or "", add_special_tokens=False).ids + [2]) for t in ODD if t != "one")
    parts = {}
    for r in sorted(cut.where("doc_id is not null").collect(), key=lambda r: (r.doc_id, r.piece)):
        ids = np.frombuffer(r.ids, "<u4").tolist()
        assert r.start == len(parts.setdefault(r.doc_id, [])) and len(ids) == r.length <= 1024
        assert r.piece == 0 or r.length == 1024
        parts[r.doc_id] += ids
    assert Counter(map(tuple, parts.values())) == want
    ends = {}
    rows = packing.pack(cut.drop("ids")).collect()
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == ends.get(r.sequence_id, 0)
        ends[r.sequence_id] = r.offset + r.length
    assert max(ends.values()) <= 1024 and len(ends) <= -(-sum(r.length for r in rows) // 1024) + 1
    assert packing.pack(packing.pieces(no_docs, path).drop("ids")).count() == 0


def test_sequence_plans_take_every_piece():
    for counts in ({5: 3}, {1024: 7, 600: 10, 424: 10}, {n: DICE.randint(1, 10**7) for n in DICE.sample(range(1, 1025), 300)}):
        plan = packing.plan_sequences(counts)
        taken = Counter()
        for config, copies in plan.items():
            assert sum(n * k for n, k in config) <= 1024
            taken.update({n: k * copies for n, k in config})
        assert taken == Counter(counts)
    assert sum(packing.plan_sequences({600: 10, 424: 10}).values()) == 10


def test_token_counts_and_pieces_equal_the_libraries(docs, no_docs):
    import sentencepiece
    from tokenizers import Tokenizer
    path = f"{TOKENIZERS}/{token_counts.TOKENIZER_FILE}"
    tokenizer = Tokenizer.from_file(path)
    for r in docs.select("text", token_counts.token_count(docs["text"], path).alias("n")).collect():
        assert r.n == len(tokenizer.encode(r.text or "", add_special_tokens=False).ids)
    path = f"{TOKENIZERS}/{sentence_pieces.MODEL_FILE}"
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    got = sentence_pieces.encoded(docs, path).collect()
    assert Counter(tuple(r.ids) for r in got) == Counter(tuple(model.encode(t or "")) for t in ODD)
    assert all(r.decodes for r in got)
    assert sentence_pieces.encoded(no_docs, path).count() == 0


def test_license_notices(spark, no_docs):
    rows = [(1, f"{prose(20)}\nReleased under the MIT License."), (2, "Licensed under CC BY-NC 4.0."), (3, None), (4, ""), (5, prose(40)),
            (6, "licensed under the apache license -- version 2.0"),
            (7, "Permission to use, copy, modify, and/or distribute this software for any purpose\nwith or without fee is hereby granted, "
                "provided that the above copyright\nnotice and this permission notice appear in all copies.")]
    got = licenses.license_notices(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {(r.doc_id, r.line, r.license) for r in got} == {
        (1, 1, "MIT"), (2, 0, "CC-BY-NC-4.0"), (6, 0, "Apache-2.0"), (7, -1, "ISC")}
    assert licenses.license_notices(no_docs).count() == 0


def test_license_notices_wrapped_inside_longer_texts(spark):
    # The code and the copyright lines are made up for the test.
    def comment(text, sign):
        return "\n".join(sign + x for x in textwrap.wrap(text, 70))

    code = "\n".join(f"{w} = {w}({k})" for k, w in enumerate(WORDS[:60]))
    gpl, mit = licenses.TEMPLATES["GPL-3.0-or-later"][0], licenses.TEMPLATES["MIT"][2]
    bsd2, bsd3 = licenses.TEMPLATES["BSD-2-Clause"][1], licenses.TEMPLATES["BSD-3-Clause"][2]
    rows = [(1, f"/*\n{comment(gpl, ' * ')}\n */\n{code}"), (2, f"MIT License\n\nCopyright (c) 2020 A. Person\n\n{comment(mit, '')}\n\n{prose(60)}"),
            (3, f"{code}\n{comment(bsd2, '# ')}\n{code}\n{comment(gpl, '# ')}"), (4, f"Copyright A. Person\n{comment(bsd3, '')}"),
            (5, f"{prose(30)} released under the MIT License. {prose(30)}"), (6, code), (7, "the software " * 200)]
    got = licenses.license_notices(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {(r.doc_id, r.line, r.license) for r in got} == {
        (1, 1, "GPL-3.0-or-later"), (2, 4, "MIT"), (3, 60, "BSD-2-Clause"), (4, 1, "BSD-3-Clause"), (5, 0, "MIT"),
        (3, 120 + len(textwrap.wrap(bsd2, 70)), "GPL-3.0-or-later")}
    assert len(got) == 6 and all(r.similarity == 1 for r in got)


def test_license_notices_of_full_texts(spark):
    def pairs(text):
        words = "".join(c if c.isalnum() else " " for c in text.lower()).split()
        return set(zip(words, words[1:]))

    texts = licenses.full_texts()
    # Without their opening, wrapped anew, with some words lost, or half of the text only.
    changed = {f"{name} {how}": text for name, full in texts.items() for how, text in {
        "whole": full, "no opening": full[900:], "wrapped": "\n".join(textwrap.wrap(full, 50)),
        "gaps": " ".join(w for k, w in enumerate(full.split()) if k % 29), "half": full[len(full) // 2:]}.items()}
    rows = [(k, text, name) for k, (name, text) in enumerate(changed.items())]
    got = licenses.license_notices(spark.createDataFrame([*rows, rows[0]], "doc_id long, text string, license string")).collect()
    copies = Counter((r.doc_id, r.license, round(r.similarity, 9)) for r in got if r.doc_id % 5 < 4)
    want = Counter()
    for k, text, name in [*rows, rows[0]]:
        own = pairs(text)
        similarity, best = max((2 * len(own & pairs(t)) / (len(own) + len(pairs(t))), x) for x, t in texts.items())
        if k % 5 < 4:
            assert similarity >= 0.8 and best == name.split(" ")[0]
            want[k, best, round(similarity, 9)] += 1
    assert copies == want and len(texts) == 7
    assert all(r.line == -1 for r in got if r.doc_id % 5 < 4) and all(r.line >= 0 for r in got if r.doc_id % 5 == 4)


def test_resampling_prefers_the_target(spark, docs, no_docs):
    rows = [(k, " ".join(DICE.choices(WORDS[:150] if k % 2 else WORDS[150:], k=40))) for k in range(300)]
    target = spark.createDataFrame([(k,) for k in range(1, 100, 2)], "doc_id long")
    got = resampling.resampled(spark.createDataFrame(rows, "doc_id long, text string"), target, share=0.25).collect()
    chosen = [r.doc_id for r in got if r.chosen]
    assert len(chosen) == 75 and all(k % 2 for k in chosen)
    assert resampling.resampled(docs, target).count() == len(ODD)


def test_resampling_weights_equal_a_plain_count(spark):
    rows = [(k, " ".join(DICE.choices(WORDS, k=DICE.randint(0, 30)))) for k in range(60)] + [(60, None), (7, "one more"), (None, "no id")]
    wanted = [3, 7, 7, 9, 60, 999, None]
    got = resampling.resampled(spark.createDataFrame(rows, "doc_id long, text string"),
                               spark.createDataFrame([(k,) for k in wanted], "doc_id long"), buckets=50).collect()
    raw, target = np.ones(50), np.ones(50)
    for k, text in rows:
        for b in resampling.buckets_of(text, 50):
            raw[b] += 1
            target[b] += k is not None and k in wanted
    ratio = np.log(target / target.sum()) - np.log(raw / raw.sum())
    assert sorted(r.log_weight for r in got) == pytest.approx(sorted(ratio[resampling.buckets_of(t, 50)].sum() for _, t in rows))


def test_resampling_no_documents(spark, no_docs):
    target = spark.createDataFrame([(1,)], "doc_id long")
    assert resampling.resampled(no_docs, target).count() == 0
