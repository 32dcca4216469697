"""The pipeline's stages on documents that share an id or have none."""

from __future__ import annotations

from collections import Counter

import corpus_pipeline
from harborcast.llm.tables import key_rows
from tests.llm.helpers import COPY

#: Made-up texts, none of which is similar to another.
OWN = [" ".join(f"{c}{i}" for i in range(30)) for c in "abcd"]


def table_of(spark, rows):
    return spark.createDataFrame([(i, t, "web") for i, t in rows], "doc_id long, text string, source string")


def left(docs):
    return Counter((r.doc_id, r.text) for r in docs.collect())


def test_keys_are_distinct_and_stay(spark):
    rows = [(1, "a"), (1, "a"), (1, "b"), (None, "a"), (None, "c"), (7, "d"), (-3, None), (None, None)]
    keyed = [{(r.row_key, r.doc_id, r.text) for r in key_rows(table_of(spark, x).repartition(n)).collect()} for x, n in ((rows, 1), (rows[::-1], 5))]
    assert keyed[0] == keyed[1] and Counter((i, t) for _, i, t in keyed[0]) == Counter(rows)
    keys = sorted(k for k, _, _ in keyed[0])
    assert keys == [-3, 1, 7, 8, 9, 10, 12, 13] and {(k, i) for k, i, _ in keyed[0]} >= {(-3, -3), (1, 1), (7, 7)}


def test_one_of_each_group_of_copies_stays(spark):
    docs = table_of(spark, [(1, COPY), (1, COPY), (1, OWN[0]), (None, OWN[1]), (None, OWN[1]), (None, OWN[2]), (2, OWN[3])])
    assert left(corpus_pipeline.drop_near_copies(spark, docs, "")) == Counter(
        [(1, COPY), (1, OWN[0]), (None, OWN[1]), (None, OWN[2]), (2, OWN[3])])


def test_leaks_are_found_in_each_row(spark, workdir):
    spark.createDataFrame([("x", OWN[0])], "item_id string, text string").write.parquet(f"{workdir}/benchmark.parquet")
    docs = table_of(spark, [(1, OWN[0]), (1, OWN[1]), (None, OWN[0]), (None, OWN[2]), (2, OWN[3])])
    assert left(corpus_pipeline.drop_benchmark_leaks(spark, docs, workdir)) == Counter([(1, OWN[1]), (None, OWN[2]), (2, OWN[3])])


def test_mixing_takes_each_row_by_itself(spark):
    rows = [(1, OWN[0])] * 4 + [(None, OWN[1])] * 2 + [(2, OWN[2])]
    assert left(corpus_pipeline.mix_to_weights(spark, table_of(spark, rows), "")) == Counter(rows)


def test_other_columns_keep_their_values(spark, workdir):
    """Columns named like those that the operators use inside, beside repeated and missing ids."""
    names = ["row_key", "content", "part", "first", "copies", "copy", "place", "before", "row", "a.b", "id", "n", "own", "node"]
    rows = [(i, t, "web", *[f"{t}-{name}" for name in names]) for i, t in ((1, OWN[0]), (1, OWN[1]), (None, OWN[2]))]
    docs = spark.createDataFrame(rows, ["doc_id", "text", "source", *names])
    spark.createDataFrame([("x", "nowhere")], "item_id string, text string").write.parquet(f"{workdir}/benchmark.parquet")
    for stage in (corpus_pipeline.drop_near_copies, corpus_pipeline.drop_benchmark_leaks, corpus_pipeline.mix_to_weights):
        left = stage(spark, docs, workdir)
        assert left.columns == docs.columns and Counter(map(tuple, left.collect())) == Counter(rows)
