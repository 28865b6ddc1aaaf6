"""Operators with one right answer, against brute force on small tables."""

import collections
import re
import zlib

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.samples import ASCII_LOWER, SPACES, documents, empty, prose
from vidlake.llm import mixing, near_duplicates, packing, quality_rules, repeated_lines, sharding, vector_search
from vidlake.llm.text import word_count

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def rows(df):
    return [r.asDict() for r in df.collect()]


# Shared lines


def line_key(line):
    return line.strip(SPACES).translate(ASCII_LOWER)


def test_shared_lines_stay_in_the_largest_document(spark):
    docs = documents(spark).where("doc_id is not null").dropDuplicates(["doc_id"])
    source = {r["doc_id"]: r["text"] or "" for r in rows(docs)}
    holders = collections.defaultdict(set)
    for i, text in source.items():
        for line in text.split("\n"):
            if len(line_key(line)) >= 20:
                holders[line_key(line)].add(i)
    got = {r["doc_id"]: r for r in rows(repeated_lines.drop_shared_lines(docs))}
    assert got.keys() == source.keys()
    dropped = 0
    for i, text in source.items():
        lines = text.split("\n")
        kept = [x for x in lines if len(holders[line_key(x)]) < 3 or max(holders[line_key(x)]) == i]
        assert got[i]["text"] == "\n".join(kept)
        assert (got[i]["n_lines"], got[i]["n_dropped"]) == (len(lines), len(lines) - len(kept))
        dropped += len(lines) - len(kept)
    assert dropped == 3


def test_shared_lines_keep_columns_nulls_and_repeats(spark):
    docs = documents(spark)
    out = repeated_lines.drop_shared_lines(docs)
    assert out.columns == [*docs.columns, "n_lines", "n_dropped"]
    assert out.count() == docs.count()
    assert repeated_lines.drop_shared_lines(empty(spark)).count() == 0


def test_short_keys_count_code_points():
    assert repeated_lines.line_key("é".encode() * 19, 20) is None
    assert repeated_lines.line_key("é".encode() * 20, 20) is not None
    assert repeated_lines.line_key(b"  ABCDEFGHIJKLMNOPQRSTUVWXYZ \r", 20) == repeated_lines.line_key(b"abcdefghijklmnopqrstuvwxyz", 20)


# Quality rules


def test_measures_match_brute_force(spark):
    docs = documents(spark).where("doc_id is not null").dropDuplicates(["doc_id"])
    for r in rows(quality_rules.apply_cascade(docs)):
        text = r["text"] or ""
        words = WORD.findall(text)
        windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
        count = collections.Counter(windows)
        covered = {j for i, w in enumerate(windows) if count[w] > 1 for j in range(i, i + 5)}
        lines = [x for x in text.split("\n") if WORD.search(x)]
        want = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered))
        assert want == tuple(r[m] for m in quality_rules.MEASURES), r["doc_id"]
        assert r["base_failed"] == (len(words) < 10 or 100 * len(covered) > 20 * len(words))
        assert not (r["base_failed"] and r["kept"])


def test_rules_keep_prose_and_reject_junk(spark):
    judged = {r["doc_id"]: r["kept"] for r in rows(quality_rules.apply_cascade(documents(spark, [prose(1), prose(2).upper(), prose(3).replace(" ", " ### ")])))}
    assert judged == {0: True, 1: False, 2: False}
    assert quality_rules.apply_cascade(empty(spark)).count() == 0


def test_rules_keep_scripts_without_case(spark):
    korean = "오늘 아침 KBS 뉴스는 서울의 날씨가 맑고 바람이 약하다고 전했다 그래서 많은 사람들이 공원으로 나갔다"
    arabic = "ذهب الولد إلى المدرسة في الصباح ثم عاد إلى البيت مع أصدقائه بعد الظهر وقرأ كتابا جديدا"
    digits = " ".join(str(1000 + i) for i in range(30))
    judged = {r["doc_id"]: r["kept"] for r in rows(quality_rules.apply_cascade(documents(spark, [korean, arabic, digits, prose(2).upper() + " 1º 語"])))}
    assert judged == {0: True, 1: True, 2: False, 3: False}


def test_order_of_rules_does_not_change_verdicts(spark):
    docs = documents(spark)
    rules = quality_rules.default_rules()
    one = quality_rules.apply_cascade(docs, rules).select("doc_id", "text", "kept")
    other = quality_rules.apply_cascade(docs, rules[::-1], sample_rows=1).select("doc_id", "text", "kept")
    assert one.exceptAll(other).count() == 0


def test_costly_rule_runs_after_a_cheap_one_that_rejects_as_much(spark):
    docs = documents(spark, [prose(i, 300) for i in range(300)])
    cheap = quality_rules.Rule("cheap", F.col("n_words") > 0)
    costly = quality_rules.Rule("costly", F.regexp_count(F.sha2(F.repeat("text", F.lit(20)), 512), F.lit("[0-9a-f]")) > 0)
    for rules in [costly, cheap], [cheap, costly]:
        assert [r.name for r in quality_rules.order_by_rejection_per_cost(docs, rules)] == ["cheap", "costly"]


def test_rule_sample_does_not_grow_with_partitions(spark):
    docs = documents(spark, [prose(i % 9, 12) for i in range(3000)]).repartition(60)
    measured = spark.sparkContext.accumulator(0)

    def passed(batches):
        for batch in batches:
            measured.add(batch.num_rows)
            yield batch

    seen = []
    original = quality_rules.measure
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(quality_rules, "measure", lambda rows: seen.append(1) or original(rows.mapInArrow(passed, rows.schema)))
        quality_rules.order_by_rejection_per_cost(docs, quality_rules.default_rules(), sample_rows=100)
    assert seen == [1] and 50 < measured.value < 200


# Near-duplicates


def simhash(text):
    words = WORD.findall(text.translate(ASCII_LOWER))
    shingles = [" ".join(words[i : i + 4]) for i in range(len(words) - 3)] or ([" ".join(words)] if words else [])
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def brute_groups(prints, bits=4):
    """Smallest index reachable by links of few differing bits."""
    root = list(range(len(prints)))
    changed = True
    while changed:
        changed = False
        for i, a in enumerate(prints):
            for j, b in enumerate(prints):
                if (a ^ b).bit_count() <= bits and root[j] < root[i]:
                    root[i], changed = root[j], True
    return root


def test_fingerprints_and_groups_match_brute_force(spark):
    docs = documents(spark).where("doc_id is not null").dropDuplicates(["doc_id"]).orderBy("doc_id")
    source = [r["text"] or "" for r in rows(docs)]
    got = {r["doc_id"]: r for r in rows(near_duplicates.near_duplicate_groups(docs))}
    prints = [simhash(t) for t in source]
    assert [got[i]["print"] % (1 << 64) for i in range(len(source))] == prints
    assert [got[i]["component_id"] for i in range(len(source))] == brute_groups(prints)


@pytest.mark.parametrize("chunk", [2048, 8])
def test_links_connect_every_close_pair(spark, chunk):
    rng = np.random.default_rng(5)
    centres = rng.integers(0, 1 << 63, 4, dtype=np.int64)
    points = {int(c) ^ sum(1 << int(b) for b in rng.choice(63, rng.integers(0, 5), replace=False)) for c in centres for _ in range(60)}
    points = sorted(points | {int(x) for x in rng.integers(0, 1 << 63, 50, dtype=np.int64)} | {0, 1, -1, (1 << 62) - 1})
    prints = spark.createDataFrame([(p,) for p in points], "print long")
    near_duplicates.ensure_checkpoint_dir(spark)
    roots = {r["node"]: r["root"] for r in rows(near_duplicates.components(near_duplicates.fingerprint_links(prints, 4, chunk)))}
    want = brute_groups([p % (1 << 64) for p in points])
    assert [roots.get(p, p) for p in points] == [points[i] for i in want]


def test_long_chains_become_one_component(spark):
    near_duplicates.ensure_checkpoint_dir(spark)
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 101)], "u long, v long")
    assert {r["node"]: r["root"] for r in rows(near_duplicates.components(links))} == {**{i: 0 for i in range(1, 41)}, 101: 100}


def test_one_of_each_group_stays(spark):
    docs = documents(spark)
    kept = near_duplicates.keep_one_of_each_group(docs)
    assert kept.columns == docs.columns
    ids = [r["doc_id"] for r in rows(kept) if r["doc_id"] is not None]
    assert 0 in ids and 1 not in ids and 5 in ids and 6 not in ids  # empty texts, exact copies
    assert near_duplicates.keep_one_of_each_group(empty(spark)).count() == 0


# Mixing


def brute_targets(sizes, weights=(1, 2, 3), most=3):
    """Share the total by weight, cut at the cap, and reshare what is over until none is above."""
    weight = {s: weights[i % len(weights)] for i, s in enumerate(sizes)}
    target, free, left = dict.fromkeys(sizes, 0.0), set(sizes), float(sum(sizes.values()))
    while free:
        total = sum(weight[s] for s in free)
        over = {s for s in free if left * weight[s] / total > most * sizes[s]}
        if not over:
            return target | {s: left * weight[s] / total for s in free}
        for s in over:
            target[s] = most * sizes[s]
        left, free = left - sum(target[s] for s in over), free - over
    return target


def test_mix_meets_targets(spark):
    # Source c is too small for its weight, so its cap binds.
    data = [(i, s, 50 + i % 200) for i, s in enumerate(["a"] * 3000 + ["b"] * 500 + ["c"] * 100 + [None] * 1500)]
    out = rows(mixing.plan_mix(spark.createDataFrame(data, "doc_id long, source string, size long")))
    source = {i: s for i, s, _ in data}
    sizes = {s: sum(n for _, t, n in data if t == s) for s in ("a", "b", "c", None)}
    taken, target = collections.Counter(), {}
    for r in out:
        assert 0 <= r["copies"] <= 3 and r["source_size"] == sizes[source[r["doc_id"]]]
        taken[source[r["doc_id"]]] += r["copies"] * r["size"]
        target[source[r["doc_id"]]] = r["target"]
    assert len(out) == len(data) and target == pytest.approx(brute_targets(sizes))
    assert target["c"] == 3 * sizes["c"]
    for s in sizes:
        assert taken[s] == pytest.approx(target[s], rel=0.02)


def test_mix_is_stable_and_keeps_columns(spark):
    docs = documents(spark)
    one, two = mixing.mix_documents(docs), mixing.mix_documents(docs.repartition(5))
    assert one.columns == docs.columns
    assert one.exceptAll(two).count() == 0 and two.exceptAll(one).count() == 0
    assert mixing.mix_documents(empty(spark)).count() == 0
    sized = docs.select("doc_id", "source", word_count(docs["text"]).alias("size"))
    assert mixing.plan_mix(sized).count() == docs.count()


# Sharding


def test_shards_are_even_and_slots_gapless(spark):
    docs = spark.range(1003).withColumnRenamed("id", "doc_id")
    got = rows(sharding.shuffle_into_shards(docs, shards=16))
    slots = collections.defaultdict(list)
    for r in got:
        slots[r["shard"]].append(r["slot"])
    assert len(slots) == 16 and {len(s) for s in slots.values()} == {62, 63}
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    again = {r["doc_id"]: r for r in rows(sharding.shuffle_into_shards(docs.repartition(7), shards=16))}
    assert all(again[r["doc_id"]] == r for r in got)
    # Neighbours in the input are spread over the shards.
    assert len({r["shard"] for r in got if r["doc_id"] < 100}) == 16


def test_shards_with_many_blocks_nulls_and_no_rows(spark):
    got = sharding.shuffle_into_shards(documents(spark), shards=3, rows_per_block=1, least_blocks=100)
    assert sorted(r["count"] for r in rows(got.groupBy("shard").count())) == [7, 7, 7]
    assert sharding.shuffle_into_shards(empty(spark)).count() == 0


def test_communication_matrix_has_exact_sums():
    matrix = sharding.communication_matrix([5, 0, 2 * 10**9, 7], [10**9 + 4, 3, 10**9 + 5], seed=1)
    assert matrix.sum(axis=1).tolist() == [5, 0, 2 * 10**9, 7]
    assert matrix.sum(axis=0).tolist() == [10**9 + 4, 3, 10**9 + 5]
    assert (matrix >= 0).all()


# Vector search


def test_search_matches_brute_force(spark):
    rng = np.random.default_rng(3)
    vectors = rng.integers(-40, 40, (700, 12))
    vectors[100:140] = vectors[0]  # ties
    data = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(900, [1, 2]), (901, [3, 4])]
    table = spark.createDataFrame(data, "id long, vector array<long>")
    got = collections.defaultdict(list)
    for r in rows(vector_search.search(table, table.where("id % 50 = 0"), k=5)):
        got[r["query_id"]].append((r["rank"], r["vec_id"], r["score"]))
    scores = vectors @ vectors.T
    for q in range(0, 700, 50):
        order = [i for i in np.lexsort((np.arange(700), -scores[q])) if i != q][:5]
        assert sorted(got[q]) == [(n + 1, i, scores[q, i]) for n, i in enumerate(order)]
    assert got[900] == [(1, 901, 11)]


def test_search_of_small_and_empty_tables(spark):
    none = spark.createDataFrame([], "id long, vector array<long>")
    assert vector_search.search(none, none).count() == 0
    one = spark.createDataFrame([(100, [1, 2])], "id long, vector array<long>")
    assert vector_search.search(one, one).count() == 0


# Packing


@pytest.fixture(scope="module")
def tokenizer():
    from tokenizers import Tokenizer

    return Tokenizer.from_file(packing.default_tokenizer())


def test_pieces_hold_the_tokenizers_ids(spark, tokenizer):
    docs = documents(spark).where("doc_id is not null").dropDuplicates(["doc_id"])
    pieces = rows(packing.pack(packing.token_pieces(docs, packing.default_tokenizer(), with_ids=True)))
    by_document, sequences = collections.defaultdict(dict), collections.defaultdict(dict)
    for p in pieces:
        by_document[p["doc_id"]][p["start"]] = p["ids"]
        sequences[p["sequence_id"]][p["offset"]] = p["length"]
        assert len(p["ids"]) == p["length"] and zlib.crc32(np.array(p["ids"], "<u4").tobytes()) == p["ids_crc32"]
    for r in rows(docs):
        ids = tokenizer.encode(r["text"] or "", add_special_tokens=False).ids + [2]
        assert [i for _, part in sorted(by_document[r["doc_id"]].items()) for i in part] == ids
    for parts in sequences.values():
        end = 0
        for offset, length in sorted(parts.items()):
            assert offset == end
            end += length
        assert end <= 4096


def test_packed_sequences_hold_their_tokens(spark, tokenizer):
    docs = documents(spark).where("doc_id is not null")
    packed = rows(corpus_pipeline.pack_sequences(spark, docs.union(docs), ""))
    by_document = collections.defaultdict(list)
    for p in packed:
        ids = np.frombuffer(p["short_ids"], "<u2")
        assert len(ids) == p["length"] and zlib.crc32(ids.astype("<u4").tobytes()) == p["ids_crc32"]
        by_document[p["doc_id"]].append((p["start"], ids.tolist()))
    for doc_id, text in {(r["doc_id"], r["text"]) for r in rows(docs)}:
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [2]
        copies = sum(start == 0 for start, _ in by_document[doc_id])
        assert [i for _, part in sorted(by_document[doc_id])[::copies] for i in part] == ids
        assert sum(len(part) for _, part in by_document[doc_id]) == copies * len(ids)


def test_encoder_agrees_on_unusual_words(tokenizer):
    import pyarrow as pa

    odd = ["Don't, stop. it's.", "É, ÉCOLE. ΣΑΣ.", "<|endoftext|> <|ENDOFTEXT|>. x<|endoftext|>.", None, "", " \n\t x", "é, café.", "½, ²³. 12,", "ﬁ. İ, İs. क़,", ",, ., .", "日本語."]
    ids, starts = packing.WordEncoder(tokenizer, most_words=3).encode(pa.array(odd))
    for text, a, b in zip(odd, starts, starts[1:]):
        assert ids[a:b].tolist() == tokenizer.encode(text or "", add_special_tokens=False).ids + [2]


def test_plans_need_few_sequences():
    sizes, demand = np.array([3, 5, 9, 20, 32]), np.array([400, 300, 200, 100, 17])
    plan = packing.cutting_plan(sizes, demand, 32)
    placed = sum(pattern * times for pattern, times in plan)
    assert (placed >= demand).all() and all(pattern @ sizes <= 32 for pattern, _ in plan)
    assert sum(times for _, times in plan) <= 1.02 * (sizes @ demand) / 32 + len(sizes)


def test_packing_repeated_rows_and_empty_tables(spark):
    docs = documents(spark)
    packed = packing.pack(packing.token_pieces(docs.union(docs), packing.default_tokenizer()))
    assert packed.selectExpr("sum(length)").first()[0] == 2 * packing.token_pieces(docs, packing.default_tokenizer()).selectExpr("sum(length)").first()[0]
    assert packing.pack(packing.token_pieces(empty(spark), packing.default_tokenizer())).count() == 0
