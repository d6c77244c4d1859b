"""Trained filters on rows that they have not seen.  All texts, URLs and numbers are made up for the tests."""

from __future__ import annotations

import random
import zlib
from pathlib import Path
from urllib.parse import unquote, urlparse

import numpy as np
import pytest
from pyspark.sql import functions as F

from claimsmith.llm import labelled, personal_data, toxicity, url_filter

INSULTS = ["you grotty plonker", "total muppet brain", "shut it numbskull", "grotty numbskull muppet"]


def test_toxic_texts_are_found_among_unseen_rows(spark):
    dice, texts = random.Random(8), []
    for k in range(900):
        own = [f"w{dice.randrange(400)}" for _ in range(dice.randrange(5, 60))]
        if k % 3 == 0:
            own.insert(dice.randrange(len(own)), dice.choice(INSULTS))
        texts.append((k, " ".join(own), int(k % 3 == 0)))
    odd = [(1000, None), (1001, ""), (1002, " \n"), (1003, "w1 " * 50_000), (1004, "w2 " * 50_000 + INSULTS[0]), (None, "w3")]
    documents = spark.createDataFrame([(k, text) for k, text, _ in texts] + odd, "doc_id long, text string")
    labels = spark.createDataFrame([(k, toxic) for k, _, toxic in texts], "doc_id long, toxic int")
    rows = toxicity.toxicity_scores(documents, labels).collect()
    got = {r.doc_id: r for r in rows}
    assert len(rows) == len(texts) + len(odd) and all(0 <= r.score <= 1 for r in rows)
    held = [(k, toxic) for k, _, toxic in texts if zlib.crc32(str(k).encode()) % 5 == 0]
    assert all(got[k].held_out for k, _ in held) and sum(r.held_out for r in rows if (r.doc_id or 1000) < 1000) == len(held)
    assert sum(got[k].predicted == toxic for k, toxic in held) >= 0.95 * len(held)
    assert [got[k].predicted for k in (1000, 1001, 1002, 1003, 1004)] == [0, 0, 0, 0, 1]


def test_toxicity_without_labels_or_rows(spark):
    documents = spark.createDataFrame([(1, "a text"), (2, None)], "doc_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    assert [r.predicted for r in toxicity.toxicity_scores(documents, labels).collect()] == [0, 0]
    assert toxicity.toxicity_scores(documents.limit(0), labels).count() == 0


def test_every_labelled_text_is_learnt_from(spark, monkeypatch):
    """Insults are learnt where all texts are long, also when the texts are dealt into several groups."""
    monkeypatch.setattr(labelled, "GROUP_BYTES", 2 << 20)
    dice = random.Random(3)
    texts = [(k, " ".join([f"w{dice.randrange(400)}" for _ in range(6000)] + [INSULTS[k % len(INSULTS)]] * (k % 2)), k % 2) for k in range(240)]
    short = [(1000, "w1 w2 " + INSULTS[1]), (1001, "w1 w2 w3 w4")]
    documents = spark.createDataFrame([(k, text) for k, text, _ in texts] + short, "doc_id long, text string")
    labels = spark.createDataFrame([(k, toxic) for k, _, toxic in texts], "doc_id long, toxic int")
    got = {r.doc_id: r.predicted for r in toxicity.toxicity_scores(documents, labels).collect()}
    assert [got[k] for k in (1000, 1001)] == [1, 0]
    with labelled.labelled_texts(documents, labels, "toxic") as known:
        assert known.groups > 1 and known.total(lambda column, marks: np.array([len(marks), marks.sum()]), 2).tolist() == [known.others + known.marked, known.marked]


def test_groups_of_labelled_texts_are_whole_and_stay_in_place(spark, monkeypatch):
    monkeypatch.setattr(labelled, "GROUP_BYTES", 2_000)
    documents = spark.createDataFrame([(k, f"text {k} " * 10) for k in range(200)], "doc_id long, text string")
    labels = spark.createDataFrame([(k, k % 2) for k in range(0, 200, 2)] + [(1, 1)], "doc_id long, toxic int")
    with labelled.labelled_texts(documents, labels, "toxic") as known:
        assert known.groups > 1 and known.rows.count() == 101
        # Every group is in one file, and the mean is that of the groups' numbers.
        files = known.rows.select("group", F.input_file_name().alias("file")).distinct().collect()
        assert len(files) == len({r.group for r in files}) == len({r.file for r in files})
        sizes = [r["count"] for r in known.rows.where("not calibrates").groupBy("group").count().collect()]
        mean = known.average(lambda texts, marks: np.array([len(texts), marks.sum()], float), 2)
        assert mean.tolist() == pytest.approx([sum(sizes) / len(sizes), known.marked / len(sizes)])


def test_trees_judge_hosts_that_no_label_names(spark):
    dice = random.Random(9)

    def url(unwanted: bool) -> tuple[str, str, str]:
        if unwanted:
            host = "".join(dice.choice("bcdfghjkq0123456789") for _ in range(22)) + ".example.org"
            path = "/" + "".join(dice.choice("0123456789") for _ in range(12)) + f"?a={dice.randrange(99)}&b=1&c=2"
        else:
            host, path = "".join(dice.choice(["ba", "lo", "mi", "ne"]) for _ in range(4)) + ".example.org", f"/news/{dice.choice(['one', 'two'])}"
        return f"http://{host}{path}", host, path.split("?")[0]

    known = [(*url(k % 2 == 1), float(k % 2)) for k in range(600)]
    labelled = spark.createDataFrame(known, "url string, host string, path string, label double")
    unseen = [url(k % 2 == 1)[0] for k in range(200)]
    pages = spark.createDataFrame([*enumerate(unseen), (500, None), (501, "")], "page_id long, url string")
    got = {r.page_id: r.verdict for r in url_filter.url_verdicts(pages, labelled).collect()}
    assert len(got) == 202
    assert sum(got[k] == ("block" if k % 2 else "allow") for k in range(200)) >= 190


@pytest.mark.parametrize(("text", "kinds"), [
    ("transfer to GB82 WEST 1234 5698 7654 32 today", ["iban"]),  # the usual textbook number
    ("transfer to GB83 WEST 1234 5698 7654 32 today", []),  # wrong check digits
    ("code GB82WEST12345698765432", ["iban"]),
    ("social security 123-45-6789", ["ssn"]),
    ("part number 123-45-6789", []),  # nothing near it speaks for a person's number
    ("social security 000-45-6789", [])])
def test_checksums_and_context_decide_on_added_spans(text, kinds):
    assert [s.kind for s in personal_data.find_spans(text) if s.kind not in personal_data.BASE_KINDS] == kinds


def test_context_raises_a_score():
    alone, named = (personal_data.find_spans(text)[0].score for text in ("see 10.0.0.1", "server 10.0.0.1"))
    assert named > alone


def test_stored_labelled_texts_take_little_disk(spark):
    dice = random.Random(5)
    texts = [(k, " ".join(f"w{dice.randrange(400)}" for _ in range(500)), k % 2) for k in range(600)]
    documents = spark.createDataFrame([(k, text) for k, text, _ in texts], "doc_id long, text string")
    labels = spark.createDataFrame([(k, good) for k, _, good in texts], "doc_id long, quality int")
    with labelled.labelled_texts(documents, labels, "quality") as known:
        assert known.rows.count() == len(texts)
        taken = sum(Path(unquote(urlparse(file).path)).stat().st_size for file in known.rows.inputFiles())
    assert taken < 0.5 * sum(len(text) for _, text, _ in texts)
