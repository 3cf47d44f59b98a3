"""Quality counts, licence phrases and boilerplate lines against plain computations; the texts are made up."""

import os
import random
import re
from collections import Counter, defaultdict

from sluice.llm import boilerplate, licenses, quality

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def test_quality_counts(spark):
    rng = random.Random(1)
    texts = [None, "", "\n\n", "one", "a b c a b c a b", "é#| x\x0by\n x \n x \n\n"]
    texts += [" ".join(rng.choice(["a", "b", "ccc", "é$", "\n", "d e"]) for _ in range(n)) for n in (5, 30, 60, 200) for _ in range(8)]
    docs = spark.createDataFrame([(i // 2, "x" if i % 3 else None, t, i) for i, t in enumerate(texts)],
                                 "doc_id long, lang string, text string, n_words int")
    wanted = []
    for i, t in enumerate(texts):
        t = t or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", t)
        windows = Counter(zip(words, words[1:], words[2:]))
        repeated = {i + k for i in range(len(words) - 2) if windows[tuple(words[i:i + 3])] > 1 for k in range(3)}
        lines = t.split("\n")
        again = sum(line in lines[:k] and bool(re.search(r"[^\x20\x09-\x0D]", line)) for k, line in enumerate(lines))
        wanted.append((i // 2, len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", t)), again, len(repeated),
                       len(words) < 50 or 100 * len(repeated) > 50 * len(words)))
    got = quality.verdicts(docs, MODEL).collect()
    assert sorted(tuple(r[:7]) for r in got) == sorted(wanted)
    assert not any(r.kept and r.base_failed for r in got)
    assert quality.keep_good(docs, MODEL).columns == docs.columns
    assert quality.verdicts(docs.limit(0), MODEL).count() == 0


def test_copies_leave_the_bands_of_a_language_alone(spark):
    rng = random.Random(3)
    plain, rare = "the people of this town have seen many good days".split(), "xylograph quokka zeugma fjordic".split()
    text = lambda share: [rng.choice(rare if rng.random() < share else plain) + rng.choice("abcdefgh") for _ in range(300)]
    clean = [(i, "en", " ".join(text(i / 120))) for i in range(60)]
    one = text(.2)
    copies = [(1000 + i, "en", " ".join(one)) for i in range(100)]
    for i in range(100):  # each with a few words changed
        own = one.copy()
        for at in rng.sample(range(300), 6):
            own[at] = rng.choice(plain) + str(i)
        copies.append((2000 + i, "en", " ".join(own)))

    def kept(rows):
        docs = spark.createDataFrame(rows, "doc_id long, lang string, text string")
        return {r.doc_id for r in quality.verdicts(docs, MODEL).collect() if r.kept}

    alone = kept(clean)
    assert len(alone) > 50
    assert alone <= kept(clean + copies)


def test_license_phrases_and_edited_notices(spark):
    texts = ["The MIT-License; mit license mit\nlicense", "permit license", None, "Apache  License and General Public License",
             "Permision is hereby granted, free of charge, to any persons obtaining a copy", "nothing here"]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, found string")
    got = {r.doc_id: r for r in licenses.summary(docs).collect()}
    assert tuple(got[0][1:6]) == (7, 3, 1, 5, "mit")
    assert tuple(got[1][1:8]) == (2, 0, None, None, "", "", 0.0)
    assert got[2].n_words == 0 and got[5].labels == ""
    assert (got[3].first_word, got[3].last_word, got[3].base_labels) == (0, 3, "apache,gpl")
    assert (got[4].base_labels, got[4].labels) == ("", "mit") and .9 < got[4].score < 1
    assert licenses.summary(docs.limit(0)).count() == 0


def test_boilerplate_lines(spark):
    rng = random.Random(2)
    lines = [f"line number {i} of text" for i in range(40)] + ["", "short", "two words"]
    rows = [(i // 2, "\n".join(rng.choice(lines[:1 + i % 43]) for _ in range(rng.randint(0, 6))), f"site{rng.randrange(14)}")
            for i in range(300)] + [(1, None, "site1"), (2, lines[0], None)]
    sites = defaultdict(set)
    for _, text, site in rows:
        for line in (text or "").split("\n"):
            if site:
                sites[line].add(site)
    shared = {line for line, own in sites.items() if len(own) >= 10 and len(line.split()) > 2}
    wanted = [(i, None if t is None else "\n".join(x for x in t.split("\n") if x not in shared)) for i, t, _ in rows]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    got = [(r.doc_id, r.text) for r in boilerplate.without_boilerplate(docs).collect()]
    assert shared and len(shared) < 40
    assert sorted(got, key=repr) == sorted(wanted, key=repr)
    assert boilerplate.without_boilerplate(docs.limit(0)).count() == 0


def test_boilerplate_in_tables_with_any_column_names(spark):
    line = "all rights of this page reserved"
    rows = [(i, f"s{i}", f"own text {i}\n{line}", "x", [i], 1.5) for i in range(12)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string, doc string, lines_gone array<long>, `a.b` double")
    got = boilerplate.without_boilerplate(docs)
    assert got.columns == [*docs.columns, "lines_removed"]
    assert sorted(map(tuple, got.collect())) == [(*r[:2], f"own text {r[0]}", *r[3:], 1) for r in rows]


def test_documents_are_not_shuffled_by_language(spark):
    docs = spark.createDataFrame([(1, "en", "a b c")], "doc_id long, lang string, text string")
    plan = quality.keep_good(docs, MODEL)._jdf.queryExecution().executedPlan().toString()
    assert "Exchange hashpartitioning" not in plan and "BroadcastHashJoin" in plan
