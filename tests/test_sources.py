"""Readers and writers: round trips through files the tests write themselves.

All inputs here are made up for the tests.
"""

import os
import random
import tempfile

from corpusloom.operators.terms import word_count
from corpusloom.sources.corpus import read_labeled_corpus, read_line_corpus
from corpusloom.sources.sinks import read_term_counts, write_term_counts, write_topic_report


def _write(path, text):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as f:
        f.write(text)


def test_line_corpus_keeps_blank_lines_and_order(spark):
    root = tempfile.mkdtemp(prefix="lines-")
    _write(f"{root}/a.txt", "first line\n\nthird, line\n")
    _write(f"{root}/b.txt", "only line")
    docs = read_line_corpus(spark, f"{root}/*.txt").orderBy("doc_id").collect()
    assert [d["text"] for d in docs] == ["first line", "", "third, line", "only line"]
    assert [d["doc_id"] for d in docs] == [0, 1, 2, 3]
    assert [d["line_no"] for d in docs] == [1, 2, 3, 1]


def test_lines_get_the_same_ids_however_files_are_split(spark, tmp_path):
    texts = {"a": "é line\r\n\nlast\n" * 200, "b": "x\ry\n", "c": "", "d": "no end " * 300 + "\n\n"}
    for name, text in texts.items():
        (tmp_path / f"{name}.txt").write_bytes(text.encode())
    want = [line.removesuffix("\r") for text in texts.values() for line in text.split("\n")[: text.count("\n")]]
    setting = "spark.sql.files.maxPartitionBytes"
    usual = spark.conf.get(setting)
    try:
        for size in ("97b", "1000b", usual):
            spark.conf.set(setting, size)
            found = read_line_corpus(spark, f"{tmp_path}/*.txt").orderBy("doc_id").collect()
            assert [r.doc_id for r in found] == list(range(len(want)))
            assert [r.text for r in found] == want
            assert [r.line_no for r in found] == [*range(1, 601), 1, 1, 2]
    finally:
        spark.conf.set(setting, usual)


def test_topic_report_lists_terms_by_rank(spark, tmp_path):
    rows = [(t, r, f"w{t}{r}", 1 / r) for t in range(3) for r in range(1, 40)]
    random.Random(1).shuffle(rows)
    write_topic_report(spark.createDataFrame(rows, "topic int, rank int, term string, weight double"), f"{tmp_path}/topics")
    lines = [r.value for r in spark.read.text(f"{tmp_path}/topics").collect()]
    for topic in range(3):
        own = [x for x in lines if x.startswith(f"TOPIC_{topic};")]
        assert own == [f"TOPIC_{topic};w{topic}{r};{1 / r!r}" for r in range(1, 40)]
    assert len(lines) == len(rows)


def test_labeled_corpus_category_from_folder(spark):
    root = tempfile.mkdtemp(prefix="labelled-")
    _write(f"{root}/Heart Failure/1.txt", "a note\nover two lines")
    _write(f"{root}/A+B/2", "plus sign folder")
    rows = {r["category"]: r["text"] for r in read_labeled_corpus(spark, f"{root}/*/*").collect()}
    assert rows == {"Heart Failure": "a note\nover two lines", "A+B": "plus sign folder"}


def test_term_counts_round_trip(spark):
    lines = spark.createDataFrame([(1, "a (b,c) a"), (2, ""), (3, "x,y")], "line_id long, text string")
    counts = word_count(lines)
    out = tempfile.mkdtemp(prefix="counts-") + "/out"
    write_term_counts(counts, out)
    back = read_term_counts(spark, out)
    assert sorted(back.collect()) == sorted(counts.collect())
