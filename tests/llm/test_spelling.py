import random
from collections import Counter

from recordflow.llm import spelling


def one_edit(word, letters):
    cuts = [(word[:i], word[i:]) for i in range(len(word) + 1)]
    found = {a + b[1:] for a, b in cuts if b} | {a + c + b for a, b in cuts for c in letters}
    return found | {a + c + b[1:] for a, b in cuts if b for c in letters} - {word}


def plain_variants(counts, ratio):
    letters, forms, near = set("".join(counts)), {}, {}
    for word, n in counts.items():
        close = [w for w in one_edit(word, letters) - {word} if w in counts]
        near[word] = len(close)
        best = min(((-counts[w], w) for w in close), default=None)
        forms[word] = best[1] if best and -best[0] >= ratio * n else None
    rows = set()
    for word, n in counts.items():
        root = word
        while forms[root]:
            root = forms[root]
        rows.add((word, forms[word], root, n, near[word], counts[forms[word]] if forms[word] else None))
    return rows


def test_variants_match_plain_python(spark):
    rng = random.Random(2)
    counts = {"".join(rng.choices("abé🎉", k=rng.randint(1, 6))): 5 ** rng.randint(0, 12) + rng.randint(0, 1) for _ in range(1500)}
    counts |= {"aaaaaa": 7, "aaaaa": 40, "aaaa": 300, "lonely word": 3}
    words = spark.createDataFrame(list(counts.items()), "word string, n bigint")
    for ratio in (5, 2):
        got = [tuple(r) for r in spelling.variants(words, ratio).collect()]
        assert len(got) == len(counts) and set(got) == plain_variants(counts, ratio)


def test_frequent_words(spark):
    rows = ["abcdef"] * 5 + ["abcdeg"] * 4 + ["short"] * 9 + [None] * 9 + ["éééééé"] * 6 + [""] * 9
    words = spark.createDataFrame([(w, 1) for w in rows], "word string, n int")
    assert Counter({r.word: r.n for r in spelling.frequent_words(words).collect()}) == {"abcdef": 5, "éééééé": 6}
    assert spelling.variants(spelling.frequent_words(words.where("false"))).count() == 0
