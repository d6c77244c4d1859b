"""Text operators against brute force and exact round trips, on small invented texts."""

from __future__ import annotations

import itertools
import random
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from claimsmith.llm import block_labeller, blocks, contamination, labelled, packing, personal_data, quality, similarity, tokens, url_filter, words
from claimsmith.llm.licenses import NOTICES, file_licences

SCHEMA = "doc_id long, text string, size long, node long"
FOLD = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def sentence(dice: random.Random, n: int) -> list[str]:
    return [f"w{dice.randrange(5000)}" for _ in range(n)]


def near_copies() -> list[str | None]:
    """Groups of texts with a few changed words, exact copies and odd rows."""
    dice, texts = random.Random(1), [None, "", " \t\n", "One two", "one TWO", "x " * 3000, "É é", "solo"]
    for _ in range(12):
        base = sentence(dice, dice.choice([6, 40, 120]))
        for _ in range(dice.choice([1, 3, 8])):
            changed = base.copy()
            for _ in range(dice.choice([0, 1, 2])):
                changed[dice.randrange(len(changed))] = f"c{dice.randrange(10**6)}"
            texts.append(" ".join(changed))
    return texts


def shingle_set(text: str | None) -> frozenset:
    own = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(FOLD))
    return frozenset(tuple(own[i : i + 5]) for i in range(len(own) - 4)) if len(own) >= 5 else frozenset([tuple(own)] if own else [])


def test_similarity_classes_equal_brute_force(spark):
    texts = near_copies()
    sets, group = [shingle_set(t) for t in texts], list(range(len(texts)))
    linked = 0
    for a, b in itertools.combinations(range(len(texts)), 2):
        common = len(sets[a] & sets[b])
        if sets[a] and sets[b] and 100 * common >= 80 * (len(sets[a]) + len(sets[b]) - common):
            linked += sets[a] != sets[b]
            low, high = sorted((group[a], group[b]))
            group = [low if g == high else g for g in group]
    assert linked > 10  # links between different texts, not only copies
    frame = spark.createDataFrame([(i, t, 0, 0) for i, t in enumerate(texts)], SCHEMA)
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in similarity.similarity_classes(frame).collect()}
    assert got == {i: (len(sets[i]), group[i]) for i in range(len(texts))}
    assert {r.doc_id for r in similarity.first_of_each_class(frame).collect()} == {i for i, g in enumerate(group) if g == i}


def test_every_text_under_a_repeated_id_is_judged_alone(spark):
    dice = random.Random(6)
    copied, unique, other, another = (" ".join(sentence(dice, 40)) for _ in range(4))
    rows = [(3, copied), (5, copied + " more"), (5, unique), (5, other), (5, other), (8, other), (9, another), (9, None), (9, None), (None, copied)]
    kept = similarity.first_of_each_class(spark.createDataFrame([(i, t, 0, 0) for i, t in rows], SCHEMA)).collect()
    assert sorted((str(r.doc_id), str(r.text)) for r in kept) == sorted((str(i), str(t)) for i, t in [(3, copied), (5, unique), (5, other), (9, another), (9, None), (None, copied)])


def test_similarity_of_an_empty_table(spark):
    assert similarity.similarity_classes(spark.createDataFrame([], SCHEMA)).count() == 0


def test_contamination_equals_brute_force(spark):
    dice = random.Random(2)
    items = [" ".join(sentence(dice, n)) for n in (5, 14, 30, 70, 200)] + [None, "", "two words"]
    texts = [" ".join(sentence(dice, before) + [item or ""] + sentence(dice, 300)) for item in items for before in (0, 7, 2000)]
    texts += [None, "", "two words", items[2].upper(), " ".join(items[3].split()[:30])]
    expected = {(d, i) for d, t in enumerate(texts) for i, q in enumerate(items)
                if shingle_set(q) and len(shingle_set(q) & shingle_set(t)) >= 0.8 * len(shingle_set(q))}
    documents = spark.createDataFrame([(i, t, 0, 0) for i, t in enumerate(texts)], SCHEMA)
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    assert {(r.doc_id, r.item_id) for r in contamination.contaminated(documents, benchmark).collect()} == expected
    kept = {r.doc_id for r in contamination.without_contaminated(documents, benchmark).collect()}
    assert kept == set(range(len(texts))) - {d for d, _ in expected}


# Invented contact data for the test.
PERSONAL = ["mail a.b@x.example.com, c@d", "10.0.0.1.2.3.4.5 999.1.1.1", "card 4111 1111 1111 1111 and 4111 1111 1111 1112", "call +44 (0)20 7946 0958 now",
            "a@b.c_d@e.f", None, "", "@@ a@ @b.c", "9" * 5000, "+1 " * 500, "é +49 30 1234567 é"]


def test_personal_data_equals_the_plain_patterns():
    def plain(text: str) -> set:
        def digits(s):
            return re.sub("[^0-9]", "", s)

        rules = {"email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda s: True),
                 "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda s: all(int(p) <= 255 for p in s.split("."))),
                 "card": (r"[0-9]([\x20-]?[0-9])+", lambda s: 12 <= len(digits(s)) <= 19 and personal_data.luhn_valid(digits(s))),
                 "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda s: 9 <= len(digits(s)) <= 15)}
        return {(m.start(), m.end(), kind) for kind, (rule, valid) in rules.items() for m in re.finditer(rule, text) if valid(m.group())}

    for text in PERSONAL:
        found = {s[:3] for s in personal_data.find_spans(text) if s.kind in personal_data.BASE_KINDS}
        assert found == plain(text or ""), text
    assert personal_data.masked_text(PERSONAL[2], personal_data.find_spans(PERSONAL[2])) == "card [CARD] and 4111 1111 1111 1112"


ODD_TEXTS = [None, "", " ", "\n\n a  b \n ", "a<|endoftext|>b", "it's I'LL they're", "x\u00a0 y\u00a0\n z", "é\tü\r\n\r\n x", "日本語\u3000テスト", "1234 56!!!", "word " * 3000]


def test_token_ids_and_counts_equal_the_library():
    path = tokens.vocabulary_path()
    own, library = tokens.segment_tokenizer(path), Tokenizer.from_file(path)
    column = pa.array(ODD_TEXTS)
    expected = [library.encode(t or "", add_special_tokens=False).ids for t in ODD_TEXTS]
    assert [list(i) for i in own.ids(column)] == expected
    assert own.counts(column).tolist() == [len(i) for i in expected]


def test_packing_keeps_every_token_once(spark):
    frame = spark.createDataFrame([(i, t, 0, 0) for i, t in enumerate(ODD_TEXTS * 3)], SCHEMA)
    rows = packing.packed_sequences(frame, capacity=64).collect()
    library = Tokenizer.from_file(tokens.vocabulary_path())
    for i, text in enumerate(ODD_TEXTS * 3):
        ids = [*library.encode(text or "", add_special_tokens=False).ids, 0]
        own = sorted((r for r in rows if r.doc_id == i), key=lambda r: r.piece)
        assert sum(r.length for r in own) == len(ids) and all(r.length == 64 for r in own[1:])
        for r in own:
            assert r.ids_crc32 == zlib.crc32(np.array(ids[r.start : r.start + r.length], "<u4").tobytes())
    by_sequence = {}
    for r in rows:
        by_sequence.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for places in by_sequence.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 64
    assert len(by_sequence) <= -(-sum(r.length for r in rows) // 64) + 1


def test_quality_counts_equal_plain_python():
    texts = ["a b c a b c d", "x\nx\n\n \nx y\nx", "###$ é <|>", None, "", "one", "p q r s\np q r s"]
    (chunk,) = words.chunks(pa.array(texts), fold_case=False)
    got = quality.rule_counts(chunk)
    for k, text in enumerate(t or "" for t in texts):
        own = re.findall(r"[^\x20\x09-\x0D]+", text)
        threes = [tuple(own[i : i + 3]) for i in range(len(own) - 2)]
        lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        repeated = {i + j for i, w in enumerate(threes) if threes.count(w) > 1 for j in range(3)}
        expected = [len(own), sum(map(len, own)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(repeated)]
        assert [int(got[c][k]) for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")] == expected, text


def test_quality_classifier_on_unseen_rows():
    dice = random.Random(4)
    good = [" ".join(sentence(dice, 80)) for _ in range(200)]
    texts = good + [" ".join(w.upper() + "!!" for w in t.split()) for t in good]
    labels = np.repeat([1.0, 0.0], 200)
    order = np.random.default_rng(1).permutation(400)
    model = quality.fit_quality(pa.array([texts[i] for i in order[:300]]), labels[order[:300]])
    (chunk,) = words.chunks(pa.array([texts[i] for i in order[300:]]), fold_case=False)
    assert ((model.probability(chunk) >= 0.5) == (labels[order[300:]] > 0)).mean() >= 0.95


def test_calibration_of_separable_scores_is_finite_and_rising():
    slope, shift = labelled.calibration(np.array([-50.0, -40, 40, 50]), np.array([0.0, 0, 1, 1]))
    assert 0 < slope < 10 and abs(shift) < 10


def test_far_containers_of_a_block_count():
    inner = '<div class="a b c d e f g h i j k l m n o p">'
    model = block_labeller.BlockLabeller()
    scores = [model.run(block_labeller._Inputs([blocks.page_blocks(f'<div class="{name}">{inner}Text.</div></div>')]))[0][0] for name in ("comments", "article")]
    assert scores[0] != scores[1]


def test_text_after_a_self_closed_drawing_stays():
    page = '<p><svg class="icon"/>One</p><svg><path d="x"/>left out</svg><p>Two <svg />three</p>'
    assert [b.text for b in blocks.page_blocks(page)] == ["One", "Two three"]


def test_labeller_finds_unseen_articles():
    model, dice = block_labeller.train_labeller(), random.Random(77)
    pages = [block_labeller.composed_page(dice) for _ in range(200)]
    parsed = [blocks.page_blocks(page) for page, _ in pages]
    found = ["\n".join(b.text for b, main in zip(own, chosen, strict=True) if main) for own, chosen in zip(parsed, model.label(parsed), strict=True)]
    assert np.mean([a == b for a, (_, b) in zip(found, pages, strict=True)]) >= 0.9


@pytest.mark.parametrize(("url", "host", "path", "rule"), [
    ("http://A.Example.COM/en/x?y", "a.example.com", "/en/x", "example.com/en/"), ("https://www.example.com/en/", "www.example.com", "/en/", "www.example.com/en/"),
    ("x://b.net/es/1#t", "b.net", "/es/1", "net/es/"), ("x://com", "com", "", None), ("x://notcom/", "notcom", "/", None), ("no scheme", "", "", None), (None, "", "", None)])
def test_url_parts_and_rules(spark, url, host, path, rule):
    pages = spark.createDataFrame([(1, url)], "page_id long, url string")
    row = url_filter.url_verdicts(pages, url_filter.labelled_urls(pages)).first()
    assert (row.host, row.path, row.rule) == (host, path, rule)
    assert row.verdict == url_filter.RULES.get(rule, "allow")


def test_every_host_has_its_entropy(spark):
    hosts = ["example.com", "www.site.org", "www.ththst.example.com", "a.b.c.d.example.co.uk", "localhost", ""]
    urls = spark.createDataFrame([(f"http://{host}/x", host, "/x") for host in hosts], "url string, host string, path string")
    for row in url_filter.with_features(urls, None).collect():
        letters = row.host.replace(".", "")
        shares = [letters.count(c) / len(letters) for c in set(letters)]
        assert row.entropy == pytest.approx(-sum(p * np.log2(p) for p in shares))
        assert row.vowel_ratio == pytest.approx(sum(c in "aeiou" for c in letters) / max(len(letters), 1))
        assert row.longest_label == max(map(len, row.host.split(".")))


def test_licences_come_from_the_file_or_the_nearest_folder(spark):
    files = [("a/LICENSE", "Released under the MIT License."), ("a/b/LICENSE", "Licensed under the Apache License, Version 2.0."), ("a/x.py", "code"), ("a/b/c/y.py", None),
             ("a/b/z.py", "text\nThis work is licensed under the GNU General Public License, version 3.\n"), ("q/n.py", ""), (None, "MIT License")]
    got = {r.path: (r.licence, r.source) for r in file_licences(spark.createDataFrame(files, "path string, text string")).collect()}
    assert got == {"a/LICENSE": ("MIT", "own"), "a/b/LICENSE": ("Apache-2.0", "own"), "a/x.py": ("MIT", "folder"), "a/b/c/y.py": ("Apache-2.0", "folder"),
                   "a/b/z.py": ("GPL-3.0", "own"), "q/n.py": (None, None)}


def test_neighbouring_licences_and_versions_are_told_apart(spark):
    wrapped = """/* This program is free software; you can redistribute it and/or modify
 * it under the terms of the GNU General Public License as published by
 * the Free Software Foundation; either version {} of the License, or
 * (at your option) any later version.
 *
 * It comes without any warranty. */"""
    clauses = "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:\n\n1. Keep this list.\n"
    third = "\nNeither the name of the Example Club nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission.\n"
    stated = {
        "licensed under the GNU General Public License, version 2": "GPL-2.0", "licensed under the GNU General Public License, version 3": "GPL-3.0",
        "licensed under the GNU Affero General Public License, version 3": "AGPL-3.0", "licensed under the GNU Lesser General Public License, version 2.1": "LGPL-2.1",
        "licensed under the GNU Lesser General Public License, version 3": "LGPL-3.0", "This work is licensed under the GNU General Public License.": "GPL-1.0-or-later",
        "Licensed under the GPLv2.": "GPL-2.0", wrapped.format(2): "GPL-2.0", wrapped.format(3): "GPL-3.0",
        "Released under the BSD 2-Clause License.": "BSD-2-Clause", "Released under the BSD 3-Clause License.": "BSD-3-Clause", clauses: "BSD-2-Clause", clauses + third: "BSD-3-Clause",
        "Released under the ISC License.": "ISC", "Released under the MIT License.": "MIT", "Licensed under the Apache License, Version 1.1": "Apache-1.1", "Licensed under the Apache License, Version 2.0": "Apache-2.0",
        "Licensed under the Mozilla Public License, version 1.1": "MPL-1.1", "Licensed under the Mozilla Public License, v2.0": "MPL-2.0",
        "Licensed under CC BY-SA 3.0.": "CC-BY-SA-3.0", "Licensed under CC BY-SA 4.0.": "CC-BY-SA-4.0", "Licensed under CC BY 4.0.": "CC-BY-4.0", "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
        "Licensed under the Example License, Version 2.0.": None}
    files = spark.createDataFrame([(f"{k}/x.txt", text) for k, text in enumerate(stated)], "path string, text string")
    got = {int(r.path.split("/")[0]): r.licence for r in file_licences(files).collect()}
    assert {text: got[k] for k, text in enumerate(stated)} == stated


def test_every_usual_notice_gives_its_own_licence(spark):
    notices = [(f"{name}/{k}/x.txt", text) for name, own in NOTICES.items() for k, text in enumerate(own)]
    found = file_licences(spark.createDataFrame(notices, "path string, text string")).collect()
    assert [r.path for r in found if r.licence != r.path.split("/")[0]] == []
