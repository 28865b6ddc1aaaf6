"""Spelling variants and the filter audit, against brute force over made-up documents."""

import itertools
import random
import re
import zlib
from collections import Counter

from tests.helpers import normalize
from tests.llm.samples import ASCII_LOWER, documents, empty, prose
from vidlake.llm import filter_audit as A
from vidlake.llm import spelling as S


def rows(df):
    return normalize([tuple(r) for r in df.collect()])


def one_edit(a, b):
    """Whether one inserted, deleted or replaced code point tells the words apart."""
    if len(a) > len(b):
        a, b = b, a
    if a == b or len(b) - len(a) > 1:
        return False
    i = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[i:] == b[i + 1 :] or a[i + 1 :] == b[i + 1 :] and len(a) == len(b)


def brute_variants(counts, times=10):
    near = {w: [v for v in counts if one_edit(w, v)] for w in counts}
    form = {}
    for w, n in counts.items():
        best = min(near[w], key=lambda v: (-counts[v], v), default=None)
        form[w] = best if best is not None and counts[best] >= times * n else None
    out = []
    for w, n in counts.items():
        root = w
        while form[root]:
            root = form[root]
        out.append((w, form[w], root, n, len(near[w]), counts[form[w]] if form[w] else None))
    return normalize(out)


def brute_words(pairs):
    counts = Counter()
    for doc_id, text in pairs:
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            run = run.translate(ASCII_LOWER)
            crc = zlib.crc32(f"{'null' if doc_id is None else doc_id}:{run}".encode())
            if crc % 31 == 0:
                run = run[: crc % len(run)] + run[crc % len(run) + 1 :]
            counts[run] += 1
    return {w: n for w, n in counts.items() if len(w) >= 7 and n >= 2}


def test_words_of_documents(spark):
    rng = random.Random(4)
    words = ["".join(rng.choice(["ver", "ß", "É", "lo", "mi", "stra", "ne"]) for _ in range(rng.randint(1, 5))) for _ in range(60)]
    made = [" ".join(rng.choices(words, k=400)) + "日本 x÷y " + prose(i) for i in range(12)] + [None, ""]
    docs = documents(spark, made)
    want = brute_words([(r.doc_id, r.text) for r in docs.collect()])
    assert {r.word: r.n for r in S.count_words(docs).collect()} == want
    assert rows(S.spelling_variants(S.count_words(docs))) == brute_variants(want)


def test_variants_equal_brute_force(spark):
    rng = random.Random(9)
    counts = {}
    # Few letters, so that words share most bigrams, repeat them and have many near words.
    for _ in range(900):
        word = "".join(rng.choice("abé") for _ in range(rng.randint(7, 9)))
        counts[word] = int(10 ** rng.uniform(0.4, 4))
    counts |= {"aaaaaaa": 3, "aaaaaaaa": 40, "aaaaaaab": 40, "aaaaaaaab": 500}
    words = spark.createDataFrame(list(counts.items()), "word string, n long")
    assert rows(S.spelling_variants(words)) == brute_variants(counts)
    assert S.spelling_variants(words.limit(0)).isEmpty()


def test_no_near_pair_is_missed_among_random_words():
    rng = random.Random(2)
    words = ["".join(rng.choice("abcd") for _ in range(rng.randint(7, 9))) for _ in range(300)]
    rank = {g: i for i, g in enumerate(sorted({w[i : i + 2] for w in words for i in range(len(w) - 1)}, key=lambda g: zlib.crc32(g.encode())))}
    for word in words:
        prefix, pivots = S.prefix_and_pivots(word, rank)
        assert len(pivots) == 2 and pivots[1] - pivots[0] >= 2 and set(pivots) <= set(prefix)
        disjoint = [p for p in itertools.combinations(prefix, 2) if p[1] - p[0] >= 2]
        cost = {p: sum(rank[word[i : i + 2]] for i in p) for p in disjoint}
        assert cost[tuple(pivots)] == min(cost.values())


def brute_audit(docs, labels):
    """Apply the filters one after another, for every part and order."""
    first = {}
    for r in docs:
        if r.doc_id is not None:
            first[r.text or ""] = min(first.get(r.text or "", r.doc_id), r.doc_id)
    fails = []
    for r in docs:
        text = r.text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        failed = "A" * (len(words) < 200) + "B" * (100 * len(set(words)) < 50 * len(words))
        failed += "C" * (100 * len(re.findall("[A-Z]", text)) > 2 * len(text)) + "D" * bool(re.search(r"[#$%&*|]", text))
        failed += "E" * (r.doc_id is not None and first[text] < r.doc_id)
        fails.append((r.source or "", set(failed), *labels.get(r.doc_id, (0, 0))))
    out, total = [], Counter()
    for part in {f[0] for f in fails}:
        own = [f for f in fails if f[0] == part]
        for order in itertools.permutations("ABCDE"):
            left = own
            for step, f in enumerate(order, 1):
                lost = [d for d in left if f in d[1]]
                gone_before = sum(f in d[1] for d in own) - len(lost)
                left = [d for d in left if f not in d[1]]
                total[part, f] += len(lost)
                out.append([part, "".join(order), step, len(left), len(lost), gone_before, sum(d[1] == {f} for d in own), sum(d[2] for d in lost), sum(d[3] for d in lost)])
    return normalize([(*r, total[r[0], r[1][r[2] - 1]]) for r in out])


def test_audit_equals_applying_the_filters(spark):
    from pyspark.sql import functions as F

    docs = documents(spark).unionByName(documents(spark, [prose(s, 260) for s in range(6)] + ["WORD " * 5]))
    labels = {i: (i % 2, int(i % 3 == 0)) for i in range(0, 18, 2)}
    table = spark.createDataFrame([(i, *v) for i, v in labels.items()], "doc_id long, quality int, toxic int")
    given = docs.select("doc_id", "text", F.coalesce("source", F.lit("")).alias("part"))
    got = A.audit(A.with_labels(A.failed_filters(given), table))
    assert rows(got) == brute_audit(docs.collect(), labels)
    nothing = empty(spark).select("doc_id", "text", F.lit("").alias("part"))
    assert A.audit(A.with_labels(A.failed_filters(nothing), table)).isEmpty()


def test_every_order_is_one_path():
    reaching, leaving = A.paths(5)
    assert reaching[-1] == leaving[0] == 120
    assert all(sum(reaching[s] * leaving[s] for s in range(32) if s.bit_count() == size) == 120 for size in range(6))
