import random
import zlib
from collections import Counter

from odd_rows import ROWS, odd_documents
from weftgraph.llm import spelling


def one_edit(a: str, b: str) -> bool:
    if abs(len(a) - len(b)) > 1 or a == b:
        return False
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    long, short = (a, b) if len(a) > len(b) else (b, a)
    return any(long[:i] + long[i + 1:] == short for i in range(len(long)))


def expected(counts: dict, ratio: int = 10) -> dict:
    near = {w: [x for x in counts if one_edit(w, x)] for w in counts}
    forms = {}
    for word, n in counts.items():
        best = min(near[word], key=lambda x: (-counts[x], x), default=None)
        forms[word] = best if best and counts[best] >= ratio * n else None
    def root(word):
        return root(forms[word]) if forms[word] else word
    return {w: (forms[w], root(w), counts[w], len(near[w]), counts.get(forms[w])) for w in counts}


def rows(df) -> dict:
    found = df.collect()
    assert len(found) == len({r["word"] for r in found})
    return {r["word"]: tuple(r)[1:] for r in found}


def test_variants_equal_all_pairs(spark):
    draw = random.Random(11)
    words = set()
    for alphabet, longest in (("ab", 9), ("aé", 6), ("abcdefgh", 12), ("aÖ😀", 7)):
        for _ in range(120):
            word = "".join(draw.choices(alphabet, k=draw.randint(4, longest)))
            at = draw.randrange(len(word))
            words |= {word, word[:at] + draw.choice(alphabet) + word[at:], word[:at] + draw.choice(alphabet) + word[at + 1:]}
    counts = {w: draw.choice((2, 3, 20, 30, 200, 300, 5000)) for w in words}
    df = spark.createDataFrame(list(counts.items()), "word string, n long").repartition(5)
    got = rows(spelling.variants(df))
    assert got == expected(counts)
    assert any(root != form for form, root, *_ in got.values() if form)


def test_words_of_documents(spark):
    texts = [(i, "Tomorrow tomorrow, über-ÜBERALL überall Straßenbahn! short x1tomorrow_tomorrow") for i in range(60)]
    got = {r["word"]: r["n"] for r in spelling.document_words(
        spark.createDataFrame([(*t, 1) for t in texts], "doc_id long, text string, n int")).collect()}
    counts = Counter()
    for i, _ in texts:
        for word, n in {"tomorrow": 4, "Überall": 1, "überall": 1, "straßenbahn": 1}.items():
            h = zlib.crc32(f"{i}:{word}".encode())
            counts[word if h % 31 else word[:h % len(word)] + word[h % len(word) + 1:]] += n
    assert got == {w: n for w, n in counts.items() if n > 1 and len(w) > 6}


def test_odd_rows(spark):
    docs = odd_documents(spark, "word", "n")
    got = rows(spelling.variants(spelling.document_words(docs, shortest=4)))
    counts = Counter()
    for doc_id, text, *_ in ROWS:
        for word in "".join(c if c.isalpha() else " " for c in text or "").split():
            if len(word) > 3:
                counts[spelling.misspelled(doc_id, word, 31)] += 1
    assert got == expected({w: n for w, n in counts.items() if n > 1 and len(w) > 3})
    assert spelling.variants(spelling.document_words(docs.limit(0))).isEmpty()
