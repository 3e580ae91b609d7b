"""Repeated passages, quoted messages and the whole pipeline."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from reviscope.llm import language, line_dedup, quotes


def plain_repeats(rows: list[tuple], least: int) -> dict:
    """Lines left of each text, by comparing every run of lines with all earlier ones."""
    lines = {key: [(i, x.strip()) for i, x in enumerate(t.split("\n")) if x.split()] for key, t in rows}
    first, gone = {}, {key: set() for key in lines}
    for key in sorted(lines):
        own = lines[key]
        for a in range(len(own)):
            for b in range(a + 1, len(own) + 1):
                if sum(len(x.split()) for _, x in own[a:b]) >= least:
                    run = tuple(x for _, x in own[a:b])
                    where = first.setdefault(run, (key, own[b - 1][0]))
                    gone[key] |= {i for i in range(own[a][0], own[b - 1][0] + 1) if where[0] != key or i > where[1]}
    return {key: "\n".join(x for i, x in enumerate(t.split("\n")) if i not in gone[key]) for key, t in rows}


def test_repeated_runs_go(spark):
    rng = random.Random(5)
    lines = [" ".join(f"l{k}w{i}" for i in range(rng.randint(1, 12))) for k in range(14)]
    rows = [(i, "\n".join(rng.choices([*lines, ""], k=rng.randint(0, 12)))) for i in range(60)]
    cleaned = line_dedup.drop_repeats(spark.createDataFrame(rows, "doc_id long, text string"), least=15)
    assert {r.doc_id: r.text for r in cleaned.collect()} == plain_repeats(rows, 15)


def plain_passages(texts: list[str], least: int) -> list[list[str]]:
    """Words left of each text, by comparing every ``least`` words with all earlier ones."""
    first, left = {}, []
    for key, text in enumerate(texts):
        words, gone = text.split(), set()
        for a in range(len(words) - least + 1):
            where = first.setdefault(tuple(words[a:a + least]), (key, a + least))
            gone |= {i for i in range(a, a + least) if where[0] != key or i >= where[1]}
        left.append([w for i, w in enumerate(words) if i not in gone])
    return left


def test_passages_within_lines_go(spark):
    """Made-up texts that share passages with other line breaks, some of them barely too short."""
    rng = random.Random(7)
    shared = [[f"s{k}é{i}" for i in range(30)] for k in range(6)]
    texts = []
    for key in range(80):
        words = []
        for part in range(rng.randint(0, 5)):
            a = rng.randint(0, 18)
            words += [f"own{key}_{part}_{i}" for i in range(rng.randint(1, 9))]
            words += rng.choice(shared)[a:a + rng.randint(10, 16)] * rng.choice([1, 1, 1, 3])
        # Each line has a word of its own, so that no whole line repeats.
        texts.append("".join(w + (f" line{key}x{i}\n" if rng.random() < 0.02 else rng.choice([" ", "  ", "\t"]))
                             for i, w in enumerate(words)))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r for r in line_dedup.drop_repeats(docs, least=12).collect()}
    want = plain_passages(texts, 12)
    assert [got[i].text.split() for i in range(len(texts))] == want
    assert [bool(got[i].removed_lines) for i in range(len(texts))] == [w != t.split() for w, t in zip(want, texts)]


def test_passages_end_at_deleted_lines(spark):
    """Made-up texts: deleting lines doesn't make what stood around them a passage; lines keep their numbers."""
    a, b, c = (" ".join(f"{x}{i}" for i in range(8)) for x in "abc")
    long = " ".join(f"p{i}" for i in range(10))
    rows = [(1, long), (2, f"{a}\n{long}\n{b}"), (3, f"x {a} {b} y"), (4, f"{long}\n\nx {b} y\nz {a} {b} {c}")]
    got = line_dedup.drop_repeats(spark.createDataFrame(rows, "doc_id long, text string"), least=10).orderBy("doc_id").collect()
    assert [(r.text, r.removed_lines) for r in got] == [
        (long, []), (f"{a}\n{b}", [1]), (rows[2][1], []), (f"\nx {b} y\nz {c}", [0, 3])]


def test_texts_are_not_stored_between_steps(spark, monkeypatch):
    """Made-up texts: what is written while searching holds hashes and places, not another copy of the texts."""
    tables, stored = [], line_dedup.stored
    monkeypatch.setattr(line_dedup, "stored", lambda df, name: tables.append(df.columns) or stored(df, name))
    shared = " ".join(f"p{i}" for i in range(12))
    docs = spark.createDataFrame([(1, f"a {shared}"), (2, f"b {shared} c")], "doc_id long, text string")
    assert sorted(r.text for r in line_dedup.drop_repeats(docs, least=10).collect()) == [f"a {shared}", "b c"]
    assert tables and not any("text" in columns for columns in tables)


def test_known_passages_of_the_documents_go(spark, sf001):
    """Pairs of documents that share 54 to 59 words within lines."""
    docs = spark.read.parquet(f"{sf001}/documents.parquet").filter("doc_id IN (39, 900, 471, 654, 85, 676)")
    changed = line_dedup.drop_repeats(docs).filter("size(removed_lines) > 0")
    assert sorted(r.doc_id for r in changed.collect()) == [654, 676, 900]


def test_passages_and_clean_texts(spark):
    """Made-up texts: a long line shared by many, a short one too, and rows with nulls and repeats."""
    long, short = " ".join(f"p{i}" for i in range(51)), "a short line that many share"
    rows = [(i, f"own {i}\n{long}\n{short}\nend {i}", None) for i in range(40)]
    rows += [(None, None, 1), (None, long, 2), (100, "", 3), (100, "", 3), (101, short, 4)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, repeats int")
    left = line_dedup.drop_repeats(docs)
    assert left.columns == [*docs.columns, "removed_lines"]
    assert sorted(r.repeats or 0 for r in left.collect()) == sorted(r[2] or 0 for r in rows)
    got = sorted(((r.doc_id, r.text) for r in left.collect()), key=repr)
    # The row without an id comes first; document 0 then has the first run of both lines.
    want = [(i, f"own {i}\n" + f"{short}\n" * (i == 0) + f"end {i}") for i in range(40)]
    want += [(None, None), (None, long), (100, ""), (100, ""), (101, short)]
    assert got == sorted(want, key=repr)


def test_conversations_from_quotes(spark):
    """Made-up mails: nested quotes, one that skips a missing message, one that quotes nothing known."""
    rows = [
        (1, "Shall we meet on Friday?\nBring the plan."), (2, "Yes, at nine.\nOn Monday A wrote:\n> Shall we meet on  friday?\n> Bring the plan."),
        (3, "Good.\n> Yes, at nine.\n>> Shall we meet on Friday?"), (4, "Thanks\n> a lost answer\n> > Bring the plan."),
        (5, "Hello\n> never written"), (6, None), (6, None), (None, "> Good."), (7, "Late\n\n> Good.")]
    got = quotes.link_conversations(spark.createDataFrame(rows, "message_id long, text string")).collect()
    assert [(r.conversation_id, r.depth, r.message_id, r.parent_id, r.text) for r in got] == [
        (None, 0, None, None, ""), (1, 0, 1, None, "Shall we meet on Friday?\nBring the plan."),
        (1, 1, 2, 1, "Yes, at nine."), (1, 2, 3, 2, "Good."), (1, 1, 4, 1, "Thanks"), (1, 3, 7, 3, "Late\n"),
        (5, 0, 5, None, "Hello"), (6, 0, 6, None, ""), (6, 0, 6, None, "")]


def test_common_turns_keep_conversations_apart(spark):
    """Made-up mails: the same short turns in many conversations, and a shared line longer than the others."""
    footer = "this long line stands below the messages of many people"
    rows = []
    for c in range(0, 400, 10):
        first = "Hello" if c % 20 else f"Question {c}?"
        rows += [(c, first), (c + 1, f"Yes.\n> {first}"), (c + 2, f"Thanks.\n> Yes.\n>> {first}"),
                 (c + 3, f"Bye {c}\n{footer}\n> Thanks.\n>> Yes.")]
    # These quote messages that others followed: all of one, and a part of another.
    rows += [(1000, f"Late\n> Bye 40\n> {footer}"), (1001, f"Later\n> Bye 60\n> {footer}\n> and a line of nobody"),
             (1002, "Last\n> Yes.\n>> Question 80?")]
    got = quotes.link_conversations(spark.createDataFrame(rows, "message_id long, text string")).collect()
    want = {i: (i - i % 10, i - 1 if i % 10 else None) for i, _ in rows if i < 1000}
    want |= {1000: (40, 43), 1001: (60, 63), 1002: (80, 81)}
    assert {r.message_id: (r.conversation_id, r.parent_id) for r in got} == want


def test_attributions_need_a_quote(spark):
    """Made-up mails: a line that introduces a quote goes, one that only looks like it stays."""
    rows = [(1, "On Tuesday the board wrote:\nno change"), (2, "Ja\nAm 3. Mai schrieb A:\n> no change"),
            (3, "Si\nIl giorno 3 A ha scritto:\n> Ja")]
    got = quotes.link_conversations(spark.createDataFrame(rows, "message_id long, text string")).collect()
    assert [(r.depth, r.text) for r in got] == [(0, rows[0][1]), (1, "Ja"), (2, "Si")]


def test_pipeline_keeps_unlabelled_texts(spark, sf001):
    """Without labels every text with a letter stays; with labels nearly every text of a known language does."""
    from corpus_pipeline import keep_languages
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    worded = docs.filter(F.col("text").rlike(r"\p{L}"))
    assert keep_languages(spark, docs.withColumn("lang", F.lit(None).cast("string")), sf001).count() == worded.count()
    kept = keep_languages(spark, docs, sf001)
    assert kept.join(worded, "doc_id", "left_anti").count() == 0
    assert kept.filter("lang IS NOT NULL").count() >= 0.995 * worded.filter("lang IS NOT NULL").count()


def test_texts_that_score_low_go(spark, sf001, monkeypatch):
    """The limit decides: above all scores it rejects every text, at zero none with a letter."""
    import corpus_pipeline
    docs = spark.read.parquet(f"{sf001}/documents.parquet").limit(300)
    network = language.fit_language(docs)
    assert 0 < network.least < 1
    monkeypatch.setattr(corpus_pipeline, "fit_language", lambda _: network)
    counts = []
    for network.least in (0.0, 0.9, 1.1):
        counts.append(corpus_pipeline.keep_languages(spark, docs, sf001).count())
    assert counts[0] > counts[1] > counts[2] == 0


def test_repeated_lines_stage_keeps_other_columns(spark):
    from corpus_pipeline import remove_repeated_lines
    docs = spark.createDataFrame([(1, "a b", 5, "x"), (2, "c", 6, "y")], "doc_id long, text string, removed_lines int, repeats string")
    assert sorted(map(tuple, remove_repeated_lines(spark, docs, "").collect())) == [(1, "a b", 5, "x"), (2, "c", 6, "y")]


def test_long_reply_chain(spark):
    rows = [(i, f"line number {i}\n> line number {i - 1}") for i in range(70)]
    got = quotes.link_conversations(spark.createDataFrame(rows, "message_id long, text string")).collect()
    assert [(r.conversation_id, r.depth) for r in got] == [(0, i) for i in range(70)]
