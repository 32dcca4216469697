"""The operators on document tables against plain restatements, odd rows included."""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from harborcast.llm import (decontaminate, jaccard_join, language_model, mixing, quality_rules, repeated_passages, sharding,
                            toxicity)
from harborcast.llm.words import buffers, shingle_hashes, word_hashes
from tests.llm.helpers import LOWER, TEXTS, corpus, words


def test_quality_measures(spark):
    rows = {r.doc_id: r for r in quality_rules.judge(corpus(spark)).collect()}
    assert len(rows) == len(TEXTS)
    for i, text in enumerate(TEXTS):
        w, lines = words(text, lower=False), [x for x in (text or "").split("\n") if words(x)]
        windows = defaultdict(list)
        for k in range(len(w) - 7):
            windows[tuple(w[k:k + 8])].append(k)
        repeated = {j for at in windows.values() if len(at) > 1 for k in at for j in range(k, k + 8)}
        r = rows[i]
        assert (r.n_words, r.word_chars, r.n_dup_lines, r.n_repeat_words) == (
            len(w), sum(map(len, w)), len(lines) - len(set(lines)), len(repeated))
        assert r.n_symbols == sum(c in "#*$%&|<>" for c in text or "")
        assert r.base_failed == (len(w) < 20 or 100 * len(repeated) > 30 * len(w)) and not (r.base_failed and r.kept)


def test_maps_of_large_sets_tell_them_apart(spark):
    numbers = np.random.default_rng(7).integers(0, 1 << 62, 6900, dtype=np.uint64)
    for a, b in ((numbers[:4000], numbers[2500:6800]), (numbers[:4000], numbers[3000:]), (numbers[:500], numbers[400:2500])):
        maps = spark.createDataFrame([(jaccard_join._odd_slots(a).tolist(), jaccard_join._odd_slots(b).tolist(), len(a), len(b))],
                                     "odd array<long>, odd_b array<long>, n int, m int")
        apart = jaccard_join._apart("odd", "odd_b")
        found, similar = maps.select(apart, jaccard_join._may_be_similar(apart, 75)).first()
        assert found <= len(np.setxor1d(a, b)) and not similar


def test_similar_groups(spark):
    sets = [frozenset(tuple(w[k:k + 5]) for k in range(max(1, len(w) - 4))) if (w := words(t)) else frozenset() for t in TEXTS]
    group = list(range(len(TEXTS)))
    for _ in TEXTS:
        for a, s in enumerate(sets):
            for b, t in enumerate(sets):
                if s and t and 100 * len(s & t) >= 75 * len(s | t):
                    group[a] = group[b] = min(group[a], group[b])
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard_join.similar_groups(corpus(spark)).collect()}
    assert got == {i: (len(s), group[i]) for i, s in enumerate(sets)}


def test_benchmark_leaks(spark):
    items = spark.createDataFrame([("b", " ".join(f"w{i}" for i in range(100, 115))), ("a", "one, TWO"), ("a", "one, TWO"), ("c", None), (None, "lazy")],
                                  "item_id string, text string")
    got = {r.doc_id: (r.n_hit, r["items"]) for r in decontaminate.find_leaks(corpus(spark), items).collect()}
    assert got[15] == (15, ["b"]) and got[4] == got[5] == (2, ["a"]) and got[6] == (1, []) and got[0] == got[1] == (0, [])


def check_passages(spark, texts):
    got = {r.doc_id: r for r in repeated_passages.remove_repeats(corpus(spark, texts)).collect()}
    seen = set()
    for i, text in enumerate(texts):
        data = (text or "").encode()
        gone = set()
        for p in range(len(data) - 99):
            if data[p:p + 100] in seen:
                gone.update(range(p, p + 100))
            seen.add(data[p:p + 100])
        assert bytes(got[i].kept) == bytes(b for p, b in enumerate(data) if p not in gone)
        assert (got[i].n_bytes, got[i].n_removed, got[i].n_spans) == (len(data), len(gone), sum(p - 1 not in gone for p in gone))


def test_repeated_passages(spark):
    check_passages(spark, TEXTS)


def test_passages_repeated_inside_a_text_at_any_distance(spark):
    # Made-up lines of 60 to 110 bytes, each standing six times in a row.
    check_passages(spark, [("".join(Random(n).choices("abcdefgh ", k=n - 1)) + "\n") * 6 for n in range(60, 111)])


def test_one_of_several_equal_rows_keeps_its_passages(spark):
    # Made-up texts that share a passage in their middle.
    a, b, c, d, e, shared = ("".join(Random(n).choices("abcdefgh ", k=300)) for n in range(6))
    rows = [(5, a + shared + b)] * 2 + [(9, c + shared[50:] + d)] + [(None, e + shared[:200])] * 2
    got = repeated_passages.remove_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert Counter((r.doc_id, bytes(r.kept).decode()) for r in got) == Counter(
        [(5, a + shared + b), (5, ""), (9, c + d), (None, e), (None, "")])


def test_language_model(spark):
    docs = corpus(spark).select("doc_id", "text").withColumnRenamed("doc_id", "id")
    model = language_model.train(docs.where("id % 3 > 0"))
    tokens = {i: [*words(t), None] for i, t in enumerate(TEXTS)}
    alone = Counter(w for i, x in tokens.items() if i % 3 for w in x)
    pairs = Counter(p for i, x in tokens.items() if i % 3 for p in zip([None, *x], x))
    size = alone.total() + len(alone) + 1
    for r in language_model.score(docs, model).collect():
        x = tokens[r.id]
        assert (r.n_tokens, r.n_known) == (len(x), sum(w in alone for w in x))
        assert r.base_score == pytest.approx(sum(math.log10((alone[w] + 1) / size) for w in x))
        smooth = [(pairs[p] + language_model.PRIOR * (alone[p[1]] + 1) / size) / (alone[p[0]] + language_model.PRIOR) for p in zip([None, *x], x)]
        assert r.score == pytest.approx(sum(map(math.log10, smooth)), abs=2e-4 * len(x))


def test_mixture_meets_targets(spark):
    docs = corpus(spark, [f"{'word ' * (1 + 7 * i % 90)}" for i in range(400)] + [None, ""])
    rows = mixing.mix_sources(docs).collect()
    again = mixing.mix_sources(docs.repartition(7)).collect()
    assert sorted((r.doc_id, r.copies) for r in rows) == sorted((r.doc_id, r.copies) for r in again) and len(rows) == 402
    by_source = defaultdict(list)
    for r in rows:
        by_source[r.source].append(r)
        assert 0 <= r.copies <= mixing.MOST_COPIES
    assert sum(own[0].target for own in by_source.values()) == pytest.approx(sum(r.size for r in rows))
    for own in by_source.values():
        assert sum(r.copies * r.size for r in own) == pytest.approx(own[0].target, rel=0.01)


def test_shards(spark):
    names = sharding.shard_names(8)
    before, after = sharding.fill_slots(names, 1009), sharding.fill_slots(names[:-1], 1009)
    shares = Counter(before)
    assert max(shares.values()) - min(shares.values()) <= 1
    assert sum(a != b for a, b in zip(before, after) if a != 7) < 0.2 * len(before)
    placed = sharding.assign_shards(corpus(spark).withColumnRenamed("source", "shard"), "doc_id", names).collect()
    assert len(placed) == len(TEXTS) and {r.shard for r in placed} <= set(names)


def test_toxicity_on_unseen_texts(spark):
    # Made-up insults and harmless words.
    def text(i: int, grade: int) -> str:
        return " ".join(f"calm{(i * k) % 50}" for k in range(1, 30)) + " you fool" * (grade > 0) + " vile scum" * (grade > 1)

    graded = spark.createDataFrame([(i, text(i, i % 3), i % 3) for i in range(600)], "doc_id long, text string, grade int")
    model = toxicity.train(graded.where("doc_id < 400"))
    held = graded.where("doc_id >= 400").withColumnRenamed("grade", "truth")
    found = toxicity.grade(held, model).join(held.select("doc_id", "truth"), "doc_id").collect()
    assert sum(r.grade == r.truth for r in found) > 0.95 * len(found)
    assert toxicity.grade(corpus(spark, [None, ""]), model).where("grade = 0").count() == 2


def test_toxicity_in_each_language(spark, data_root):
    """Held-out labels of the stored corpus: harm is found in every language, and harmless texts are left alone."""
    docs, labels = (spark.read.parquet(f"{data_root}/sf0.1/{name}.parquet") for name in ("documents", "labels"))
    graded = docs.join(labels.withColumn("grade", toxicity.severity_grade()), "doc_id").select("doc_id", "text", "lang", "grade")
    model = toxicity.train(graded.where("doc_id % 5 <> 0"), toxicity.TOXIC)
    assert len(model.thresholds) == 2 and model.thresholds[0] < model.thresholds[1]
    held = graded.where("doc_id % 5 = 0")
    rows = toxicity.grade(held, model).join(held.select("doc_id", "lang", "grade").withColumnRenamed("grade", "truth"), "doc_id").toPandas()
    toxic = rows[rows.truth == toxicity.TOXIC]
    found = (toxic.toxicity >= 0.5).groupby(toxic.lang).agg(["mean", "size"])
    assert (toxic.toxicity >= 0.5).mean() >= 0.9 and (found["mean"][found["size"] >= 10] >= 0.8).all() and (found["mean"] >= 0.5).all()
    assert (rows[rows.truth < toxicity.TOXIC].toxicity >= 0.5).mean() < 0.01
    assert toxic.severity.mean() > 1 > 3 * rows[rows.truth < toxicity.TOXIC].severity.mean()


@pytest.mark.parametrize("n", range(11))
def test_shingles_of_short_pieces(n):
    """Texts of every length alone in a piece, and between others, have equal shingles."""
    text = " ".join("abcdefghijk"[:n])
    alone, ends = shingle_hashes(*word_hashes(*buffers(pa.array([text]))), 5)
    among, bounds = shingle_hashes(*word_hashes(*buffers(pa.array(["x y", text, None, "p q r s t u"]))), 5)
    assert ends.tolist() == [0, max(n - 4, min(n, 1))] and alone.tolist() == among[bounds[1]:bounds[2]].tolist()


def test_groups_of_rows_without_an_id_of_their_own(spark):
    """Rows without an id, or that share one, keep their links; a group is named by its smallest id."""
    copy, other = TEXTS[6], " ".join("abcdefgh")
    rows = [(None, copy), (7, copy), (7, other), (3, other), (None, "alone in the world"), (9, None)]
    got = jaccard_join.similar_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(((r.doc_id, r.n_shingles, r.component_id) for r in got if r.n_shingles > 1), key=str) == [
        (3, 4, 3), (7, 20, 7), (7, 4, 3), (None, 20, 7)]
    assert sorted((r.n_shingles, r.doc_id, r.component_id is None) for r in got if r.n_shingles < 2) == [(0, 9, False), (1, None, False)]


def test_leaks_in_random_texts(spark):
    """Whole results against a plain search, for texts that share an id or have none."""
    draw = Random(3)

    def some(n: int) -> str:
        return " ".join(draw.choices("abc", k=n))

    items = [(f"i{i % 25}", some(draw.choice([0, 1, 3, 6, 9, 10, 11, 14]))) for i in range(30)]
    docs = [(draw.choice([None, 1, 2, i]), some(draw.choice([0, 2, 9, 10, 12, 200]))) for i in range(60)]
    want = []
    for i, text in docs:
        w, hit, found = text.split(), set(), set()
        for name, item in items:
            x = item.split()
            size = min(len(x), 10)
            windows = {tuple(x[k:k + size]) for k in range(len(x) - size + 1)} if x else set()
            for at in range(len(w) - size + 1):
                if tuple(w[at:at + size]) in windows:
                    hit.update(range(at, at + size))
                    found.add(name)
        want.append((i, len(w), len(hit), sorted(found)))
    got = decontaminate.find_leaks(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id string, text string"))
    assert sorted((tuple(r) for r in got.collect()), key=str) == sorted(want, key=str)


def test_short_tables(spark):
    one = corpus(spark, ["a b c"])
    assert jaccard_join.similar_groups(one).first()[:] == (0, 1, 0)
    assert [r.n_hit for r in decontaminate.find_leaks(one, corpus(spark, ["b"]), item_id="doc_id").collect()] == [1]


def test_empty_table(spark):
    none = corpus(spark, [])
    assert quality_rules.judge(none).isEmpty() and jaccard_join.similar_groups(none).isEmpty() and mixing.mix_sources(none).isEmpty()
    assert repeated_passages.remove_repeats(none).isEmpty() and decontaminate.find_leaks(none, corpus(spark), item_id="doc_id").isEmpty()
    assert language_model.train(none.select("text"))["total"] == 0 and LOWER
