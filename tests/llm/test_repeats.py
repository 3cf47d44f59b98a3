"""Removed passages against a plain search over all windows."""

import random

import pytest

from sluice.llm import repeats


def plain(rows):
    """(id, words, removed, kept) by definition; rows are in order and their ids differ."""
    seen, out = {}, []
    for i, text in sorted(rows):
        words = (text or "").encode().split()
        gone = set()
        for s in range(len(words) - 19):
            if seen.setdefault(tuple(words[s:s + 20]), (i, s)) != (i, s):
                gone.update(range(s, s + 20))
        kept = b" ".join(w for k, w in enumerate(words) if k not in gone).decode()
        out.append((i, len(words), len(gone), kept))
    return out


def made_up_rows():
    rng = random.Random(4)
    word = lambda: "".join(rng.choice("abcé") for _ in range(rng.randint(1, 3)))
    text = lambda n: [word() for _ in range(n)]
    passage, long = text(60), text(400)
    texts = [text(100) + passage + text(30), text(5) + passage[10:45] + text(50), long, long, long[:200] + ["new"] + long[200:],
             long[37:90], passage[:19], passage[:20], ["a"] * 70, ["a"] * 25, [], passage * 3, text(19), long[::-1]]
    texts += [text(3) + passage[20:50] + text(8) for _ in range(30)]
    rng.shuffle(texts)
    return [(i * 7, rng.choice([" ", "\n", " \t"]).join(t)) for i, t in enumerate(texts)] + [(1, None), (2, "")]


@pytest.mark.parametrize("frequent,at_once", [(2000, 100_000), (3, 2)])
def test_same_as_plain_search(spark, monkeypatch, frequent, at_once):
    monkeypatch.setattr(repeats, "FREQUENT", frequent)  # 3: most recurring windows are sent one by one
    monkeypatch.setattr(repeats, "SEGMENTS_AT_ONCE", at_once)
    rows = made_up_rows()
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, content string").repartition(5)
    assert sorted(map(tuple, repeats.without_repeats(docs).collect())) == plain(rows)


def test_repeated_rows_are_one_document(spark):
    text = " ".join(map(str, range(30)))
    docs = spark.createDataFrame([(1, text), (1, text), (2, text)], "doc_id long, text string")
    assert sorted((r.doc_id, r.n_removed) for r in repeats.without_repeats(docs).collect()) == [(1, 0), (1, 0), (2, 30)]
    assert repeats.without_repeats(docs.limit(0)).count() == 0


@pytest.mark.parametrize("frequent", [2000, 1])
def test_rows_without_id_come_last(spark, monkeypatch, frequent):
    monkeypatch.setattr(repeats, "FREQUENT", frequent)
    text = " ".join(map(str, range(30)))
    rows = [(None, text + " end"), (5, "start " + text), (None, "other " + text), (None, None), (9, text)]
    for parts in (1, 4):
        docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(parts)
        got = [(r.doc_id, r.n_removed, r.kept) for r in repeats.without_repeats(docs).collect()]
        assert sorted(got, key=repr) == sorted([(None, 30, "end"), (5, 0, "start " + text), (None, 30, "other"),
                                                (None, 0, ""), (9, 30, "")], key=repr)


@pytest.mark.parametrize("most_letters", [repeats.MOST_LETTERS, 64])
def test_more_different_words_than_letters(most_letters):
    n = 60_000 if most_letters == repeats.MOST_LETTERS else 60
    passage = [f"p{i}" for i in range(25)]
    texts = [" ".join([f"{i}.{k}" for k in range(25)] + passage * (i in (3, n - 1))) for i in range(n)]
    found = repeats._find([((False, i), 0, 0, 0) for i in range(n)], [t.encode() for t in texts], most_letters)
    assert [(place[0][1], offset) for place, offset in found] == [(n - 1, 25 + i) for i in range(6)]
