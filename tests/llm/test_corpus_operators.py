"""Corpus operators on small rows made up for the tests: brute force, round trips and odd rows."""

from __future__ import annotations

import hashlib
import math
import os
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from triageflow.llm import (
    byte_network,
    decontaminate,
    host_rules,
    jaccard_join,
    license_scan,
    line_dedup,
    pieces,
    repeated_text,
    suffix_tree,
    token_counts,
)

RNG = np.random.default_rng(5)
VOCABULARY = ["".join(RNG.choice(list("abcdefghij"), RNG.integers(2, 7))) for _ in range(400)]
SCHEMA = "doc_id bigint, text string, source string, score string, n_lines string, bands string"


def prose(words: int) -> str:
    return " ".join(RNG.choice(VOCABULARY, words))


PASSAGE = prose(120)
TEXTS = [
    PASSAGE,
    PASSAGE,
    prose(40) + "\n" + PASSAGE + "\n" + prose(30),
    PASSAGE.replace(" ", "  ", 1) + " end",
    "ab " * 400,
    "é" * 500,
    "",
    "   \n\n",
    None,
    "one",
    prose(3000),
    "All rights reserved. Licensed under CC BY-NC 4.0. cc by cc by",
]


@pytest.fixture(scope="module")
def docs(spark):
    """Nulls, a repeated row, a repeated id, empty and long texts, and columns named like results."""
    rows = [(i, t, f"host{i % 2}", "x", "y", "z") for i, t in enumerate(TEXTS)]
    rows += [rows[0], (3, "same id " + prose(20), None, None, None, None), (None, PASSAGE, "host0", None, None, None)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


def texts_of(docs):
    return [(r["doc_id"], r["text"]) for r in docs.collect()]


def test_host_rules_measure_whole_texts_and_shrink_small_hosts(spark, docs):
    assert host_rules.measure_text("a b c a b c\nx\nx\n \n# é".encode()) == (10, 10, 1, 1, 6)
    found = host_rules.apply_host_rules(docs)
    assert found.count() == docs.count()
    assert found.where("kept and base_failed").count() == 0
    good, bad = prose(60), "short"
    hosts = [("big", bad)] * 90 + [("big", good)] * 10 + [("fine", good)] * 200 + [("new", bad)]
    made = spark.createDataFrame([(i, t, h) for i, (h, t) in enumerate(hosts)], "doc_id bigint, text string, source string")
    verdicts = {r["host"]: r for r in host_rules.host_verdicts(host_rules.measure_documents(made)).collect()}
    assert verdicts["big"]["host_failed"] and not verdicts["fine"]["host_failed"]
    assert verdicts["new"]["rate_short"] < 1


@pytest.mark.parametrize("held", [suffix_tree.HELD, 10])
def test_suffix_tree_matches_brute_force_counts(docs, monkeypatch, held):
    monkeypatch.setattr(suffix_tree, "HELD", held)
    counts = suffix_tree.corpus_counts(docs)
    rows = suffix_tree.score_documents(docs.select("doc_id", "text", "score"), counts, suffix_tree.learn(counts)).collect()
    tokens = [[*(t or "").encode().lower().split(), b"\n"] for _, t in texts_of(docs)]
    known = Counter(w for words in tokens for w in words)
    total, size = sum(known.values()), len(known)
    expected = sorted(sum(math.log10((known[w] + 0.1) / (total + 0.1 * (size + 1))) for w in words) for words in tokens)
    assert np.allclose(sorted(r["base_score"] for r in rows), expected)
    assert all(r["n_known"] == r["n_tokens"] and r["train_tokens"] == total and r["score"] < 0 for r in rows)


def test_suffix_tree_gives_a_distribution(docs):
    counts = suffix_tree.corpus_counts(docs)
    tree = suffix_tree.learn(counts)
    unseen = 256 - (tree.logs.shape[1] - 1)
    sums = (10.0 ** tree.logs.astype(float)) @ np.append(np.ones(tree.logs.shape[1] - 1), unseen)
    assert np.allclose(sums, 1, atol=1e-3)


def test_license_places_match_brute_force(docs):
    found = license_scan.scan(docs).where("n_words > 5").select("doc_id", F.explode("places").alias("p")).select("doc_id", "p.*")
    places = [(license_scan.TEMPLATES[r["template"]].label, r["at"]) for r in found.where("doc_id = 11").collect()]
    assert sorted(places) == [("cc-by", 5), ("cc-by", 10), ("cc-by", 12), ("cc-by-nc", 5), ("reserved", 0)]
    assert license_scan.scan(docs).count() == docs.count()


def test_pieces_decode_to_the_same_text(docs):
    model = pieces.read_model(os.environ["TOKENIZER_DIR"])
    back = pieces.decode_documents(pieces.encode_documents(docs, model), model)
    assert back.where("not (text <=> decoded)").count() == 0 and back.count() == docs.count()
    tool = pieces.codec(model)
    for text in ("▁ a▁▁b  c\r\n\0 ", "  ", "𝄞x�"):
        assert tool.decode(tool.encode(text)) == text


def test_pieces_have_the_best_total_score():
    import sentencepiece

    model = pieces.read_model(os.environ["TOKENIZER_DIR"])
    tool, known = pieces.codec(model), sentencepiece.SentencePieceProcessor(model_proto=model)
    score = {known.id_to_piece(i): known.get_score(i) for i in range(259, known.get_piece_size())}
    for word in ("▁internationalisation", "▁thonwhre", "▁▁▁abc"):
        best = [0.0]
        for end in range(1, len(word) + 1):
            best.append(max(best[k] + score[word[k:end]] for k in range(end) if word[k:end] in score))
        assert math.isclose(sum(known.get_score(i) for i in tool.segment(word)), best[-1])


def test_leaks_with_edited_words_are_found(spark, docs):
    item = prose(40).split()
    edited = [*item[:7], "new", *item[8:20], *item[21:30], "more", *item[30:]]
    more = spark.createDataFrame(
        [(100, prose(50) + " " + " ".join(item) + " " + prose(5)), (101, prose(9) + " " + " ".join(edited)), (102, prose(500))],
        "doc_id bigint, text string",
    )
    items = spark.createDataFrame([(1, " ".join(item)), (2, "too short"), (3, None), (4, "")], "item_id bigint, text string")
    every = docs.select("doc_id", "text").unionByName(more)
    found = {r["doc_id"]: (r["item_id"], r["edits"]) for r in decontaminate.find_leaks(every, items).collect()}
    assert found == {100: (1, 0), 101: (1, 3)}
    assert decontaminate.drop_leaks(every, items).count() == every.count() - 2
    assert decontaminate.find_leaks(every, items.limit(0)).count() == 0


def test_items_with_a_fifth_of_their_words_edited_are_found(spark):
    sizes = [3, 5, 6, 9, 10, 14, 15, 20, 25, 40, 41, 75, 120]
    items, texts = [prose(n) for n in sizes], []
    for item in items:
        for kind in ("change", "lose", "add"):
            words = item.split()
            edits = len(words) // 5
            for k in reversed(range(edits)):  # evenly spread, so that the least stays whole
                at = (k + 1) * len(words) // (edits + 1) if kind != "add" else (2 * k + 1) * len(item.split()) // (2 * edits)
                words[at : at + (kind != "add")] = [] if kind == "lose" else ["edited"]
            texts.append(" ".join([prose(30), *words, prose(30)]))
    found = decontaminate.find_leaks(
        spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string"),
        spark.createDataFrame(list(enumerate(items)), "item_id int, text string"),
    )
    split = [[decontaminate.split_words(t.encode()) for t in some] for some in (items, texts)]
    expected = {(d, i): decontaminate.edit_distance(item, text) for i, item in enumerate(split[0]) for d, text in enumerate(split[1])}
    expected = {pair: n for pair, n in expected.items() if n <= len(split[0][pair[1]]) // 5}
    assert {(r["doc_id"], r["item_id"]): r["edits"] for r in found.collect()} == expected
    assert len(expected) >= len(texts)


@pytest.mark.parametrize("large_bucket", [repeated_text.LARGE_BUCKET, 0])
def test_repeated_text_matches_brute_force(docs, large_bucket):
    texts = texts_of(docs)
    seen = Counter((t or "").encode()[i : i + 400] for _, t in texts for i in range(len((t or "").encode()) - 399))
    expected = []
    for doc_id, text in texts:
        data = (text or "").encode()
        gone = np.zeros(len(data), bool)
        for i in range(len(data) - 399):
            if seen[data[i : i + 400]] > 1:
                gone[i : i + 400] = True
        kept = np.frombuffer(data, np.uint8)[~gone].tobytes()
        expected.append((str(doc_id), int(gone.sum()), hashlib.sha256(kept).hexdigest()))
    rows = repeated_text.remove_repeated_text(docs, large_bucket).select("doc_id", "n_removed", F.sha2("kept", 256).alias("h")).collect()
    assert sorted((str(r["doc_id"]), r["n_removed"], r["h"]) for r in rows) == sorted(expected)


@pytest.mark.parametrize("per_group", [1, 4096])
def test_token_counts_stitch_blocks(spark, monkeypatch, per_group):
    monkeypatch.setattr(token_counts, "BLOCKS_PER_GROUP", per_group)
    files, rows, expected = {"a": [1, 2, 9, 9, 3, 4, 5, 6, 7, 9, 8], "b": [9], "c": [1, 1, 1, 1, 9], "d": []}, [], []
    for name, tokens in files.items():
        rows += [(name, k, np.array(tokens[k * 2 : k * 2 + 2], "<u2").tobytes()) for k in range(-(-len(tokens) // 2) or 1)]
        start = number = 0
        for at, token in enumerate(tokens):
            if token == 9:
                expected.append((name, number, start, at - start, True))
                start, number = at + 1, number + 1
        if start < len(tokens):
            expected.append((name, number, start, len(tokens) - start, False))
    blocks = spark.createDataFrame(rows, "file string, block int, data binary")
    assert sorted(tuple(r) for r in token_counts.count_tokens(blocks, 9).collect()) == expected


def test_similar_documents_match_brute_force(docs):
    found = jaccard_join.similar_documents(docs).collect()
    sets = [set(jaccard_join.shingle_set((t or "").encode()).tolist()) for _, t in texts_of(docs)]
    links = [
        sum(1 for k, b in enumerate(sets) if k != i and a and len(a & b) >= 0.8 * len(a | b)) for i, a in enumerate(sets)
    ]
    assert sorted(r["n_links"] for r in found) == sorted(links)
    assert {r["class_id"] for r in found if r["doc_id"] in (0, 1, 3) and r["n_links"]} == {0}
    kept = [r["doc_id"] for r in jaccard_join.drop_similar(docs).collect()]
    assert kept.count(0) == 1 and 1 not in kept and {6, 7, 8, 10} <= set(kept)


def test_lines_seen_before_are_deleted(spark, docs):
    lines = [prose(20) for _ in range(6)]
    rows = [(1, "\n".join(lines[:4])), (2, "\n".join(["short", *lines[1:3], "tail"])), (3, lines[5]), (4, lines[5]), (5, "short\n\nshort")]
    found = line_dedup.drop_repeated_lines(spark.createDataFrame(rows, "doc_id bigint, text string"))
    assert {r["doc_id"]: r["text"] for r in found.collect()} == {
        1: rows[0][1], 2: "short\ntail", 3: lines[5], 4: "", 5: "short\n\nshort",
    }
    odd = line_dedup.drop_repeated_lines(docs)
    assert odd.count() == docs.count() and odd.where("text is null").count() == 1


def lines_left(spark, texts):
    """What is left of each text, and what a comparison of all runs with all earlier ones leaves."""
    found = line_dedup.drop_repeated_lines(spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")).collect()
    split, expected = [t.split("\n") for t in texts], []
    for doc, lines in enumerate(split):
        gone = set()
        for other in range(doc + 1):
            for start in range(len(lines)):
                for first in range(len(split[other]) if other < doc else start):
                    size = 0
                    while start + size < len(lines) and split[other][first + size : first + size + 1] == [lines[start + size]]:
                        size += 1
                    if sum(map(len, lines[start : start + size])) >= line_dedup.MIN_RUN:
                        gone.update(range(start, start + size))
        expected.append("\n".join(line for at, line in enumerate(lines) if at not in gone))
    return [r["text"] for r in sorted(found, key=lambda r: r["doc_id"])], expected


def test_long_runs_of_short_lines_are_deleted(spark):
    words = [f"word{k:04}" for k in range(100)]
    spaced = "\n\n".join(f"spaced line {k}" for k in range(20))
    found, expected = lines_left(spark, ["\n".join(words), "\n".join(["new", *words, "end"]), spaced, "new\n" + spaced])
    assert found == expected == ["\n".join(words), "new\nend", spaced, "new"]


def test_runs_are_found_past_lines_that_stood_elsewhere_first(spark):
    menu = ["Top", "Menu"]
    passages = [[f"opening words of passage {k}", *menu, f"words in the middle of {k}", *menu, f"closing words of {k}"] for k in range(30)]
    texts = ["\n".join(["first", *menu, "last"])]
    texts += ["\n".join(p) for p in passages] + ["\n".join([f"new {k}", *p, "end"]) for k, p in enumerate(passages)]
    found, expected = lines_left(spark, texts)
    assert found == expected == texts[:31] + [f"new {k}\nend" for k in range(30)]


def test_runs_of_two_or_three_short_lines_are_deleted(spark):
    runs = [[f"line {n} of run {k} ".ljust(35, "x") for n in range(2 + k % 2)] for k in range(30)]
    texts = ["\n".join(["before", *r, "after"]) for r in runs] + ["\n".join([f"new {k}", *r, "end"]) for k, r in enumerate(runs)]
    found, expected = lines_left(spark, texts)
    assert found == expected == texts[:30] + [f"new {k}\nend" for k in range(30)]


def test_network_learns_and_scores_odd_texts(spark, docs):
    good, bad = [prose(60).encode() for _ in range(120)], [prose(60).upper().encode() for _ in range(120)]
    net = byte_network.fit(good[:100] + bad[:100], np.repeat([1, 0], 100).astype(np.float32), epochs=6)
    scores = byte_network.score_texts(net, good[100:] + bad[100:])
    assert ((scores > 0.5) == np.repeat([True, False], 20)).mean() > 0.95
    found = byte_network.classify(docs, net)
    assert found.count() == docs.count() and found.where("score between 0 and 1").count() == docs.count()
    none = spark.createDataFrame([], "doc_id bigint, quality int")
    assert byte_network.train(docs, none).out.any() == np.False_


def test_empty_table(spark):
    empty = spark.createDataFrame([], SCHEMA)
    counts = suffix_tree.corpus_counts(empty)
    model = pieces.read_model(os.environ["TOKENIZER_DIR"])
    results = [
        host_rules.apply_host_rules(empty),
        suffix_tree.score_documents(empty, counts, suffix_tree.learn(counts)),
        license_scan.scan(empty),
        pieces.encode_documents(empty, model),
        repeated_text.remove_repeated_text(empty),
        jaccard_join.similar_documents(empty),
        line_dedup.drop_repeated_lines(empty),
        byte_network.classify(empty, byte_network.ByteNetwork.start()),
    ]
    assert [r.count() for r in results] == [0] * len(results)
