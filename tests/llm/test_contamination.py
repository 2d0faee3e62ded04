"""Shared windows equal those of a brute-force search over all windows."""

import random
import re

from custodia.llm import contamination as c


def brute(docs, items, window=10):
    word = re.compile(c.WORD)
    low = lambda t: word.findall(re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    out = []
    for doc_id, text in docs:
        own, hit, found = low(text), set(), set()
        for item, passage in items:
            w = low(passage)
            n = min(window, len(w))
            if not w or item is None:
                continue
            known = {tuple(w[i : i + n]) for i in range(len(w) - n + 1)}
            for i in range(len(own) - n + 1):
                if tuple(own[i : i + n]) in known:
                    hit |= set(range(i, i + n))
                    found.add(str(item))
        out.append((doc_id, len(own), len(hit), sorted(found)))
    return out


def test_matches_brute_force(spark):
    rng = random.Random(4)
    vocabulary = ["a", "The", "of", "é", "x1", "word", "is", "B", "to", "naïve", "Übung"] + [f"w{i}" for i in range(80)]
    items = [(i, " ".join(rng.choices(vocabulary, k=n))) for i, n in enumerate([1, 3, 5, 6, 7, 9, 10, 11, 12, 25, 40, 80] * 2)]
    items += [(50, None), (51, ""), (52, "..."), (None, "w1 w2 w3"), (9, items[9][1]), (60, "go go go go go go go go go go go go")]
    docs = [(0, None), (1, ""), (2, "?!"), (3, "go " * 300), (3, "go " * 9), (None, items[10][1]), (None, items[10][1])]
    for i in range(10, 130):
        text = rng.choices(vocabulary[6:], k=rng.choice([2, 8, 30, 200]))
        for _ in range(rng.randint(0, 2)):
            passage = rng.choice(items[:24])[1].split()
            a = rng.randint(0, len(passage) - 1)
            at = rng.randrange(len(text))
            text[at:at] = passage[a : a + rng.randint(1, 30)]
        docs.append((i, rng.choice([" ", "\n", ", ", "--"]).join(text)))
    got = c.contamination(
        spark.createDataFrame([(i, t, 1) for i, t in docs], "doc_id long, text string, n_hit int"),
        spark.createDataFrame(items, "item_id long, text string"),
    ).collect()
    assert sorted(((r.doc_id, r.n_words, r.n_hit, r.item_ids) for r in got), key=repr) == sorted(brute(docs, items), key=repr)


def test_clean_documents_stay_whole(spark):
    passage = "one two three four five six seven eight nine ten eleven"
    docs = spark.createDataFrame([(1, "clean text", "a"), (2, f"so {passage} so", "b"), (None, None, "c")], "doc_id long, text string, key string")
    items = spark.createDataFrame([(7, passage)], "item_id long, text string")
    assert sorted(r.key for r in c.without_contaminated(docs, items).collect()) == ["a", "c"]
    assert c.without_contaminated(docs, items.limit(0)).count() == 3
    assert c.contamination(docs.limit(0), items).count() == 0


def test_short_items_must_fill_a_document(spark):
    docs = spark.createDataFrame([(1, "and they said yes to all of it"), (2, "Yes!"), (3, "what is it called then")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "yes"), (2, "what is it called")], "item_id long, text string")
    assert [r.doc_id for r in c.without_contaminated(docs, items).collect()] == [1]
