"""Which lines count as one JSON object or as an edge; the lines are made up, some broken on purpose."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from grapheval.functions.columns import one_json_object
from grapheval.operators.pagerank import hub_sources
from grapheval.operators.ranking import top_ranked
from grapheval.operators.runs import setting_recommendation
from grapheval.session import ScratchSpace
from grapheval.sources.edge_lines import BadEdgeLines, edges, require_no_bad_lines
from grapheval.sources.event_log import parse_events
from grapheval.streaming.incremental_components import current_labels, merge_batch, rejected_lines


@pytest.mark.parametrize("line, good", [
    ('{"Event":"a"}', True), ('  {"Event":"a"}\t\r', True), ("{}", True),
    ('{"a":1}{"b":2}', False), ('{"a":1} x}', False), ("{'a':1}", False), ('{"a":NaN}', False),
    ('{"a":1},{"b":2}', False), ("[1]", False), ("5", False), ('{"a":', False), ("", False),
    ('{"a":1,"a":2}', True), ('{"a":{"b":1,"b":[2]}}', True), ('{"a":1}],[{"b":2}', False), ('{"a":1}},{"b":{"c":2}', False), ('{"a":1},"_":{"b":2}', False),
])
def test_one_json_object(spark, line, good):
    row = spark.createDataFrame([(line,)], "value string").select(one_json_object(F.col("value")).alias("ok")).first()
    assert row.ok is good


def test_a_very_long_string_is_json_too(spark):
    line = F.concat(F.lit('{"a":"'), F.repeat(F.lit("x"), F.col("id").cast("int")), F.lit('"}'))
    assert spark.range(40_000_000, 40_000_001).select(one_json_object(line).alias("ok")).first().ok is True


def test_a_line_separator_after_an_id_is_not_trimmed(spark):
    lines = spark.createDataFrame([(1, "g", "f", 1, "1 2\u0085"), (2, "h", "f", 1, "1 2 \r")], "line_id long, graph string, file string, line_no long, value string")
    assert [r.graph for r in edges(lines).collect()] == ["h"]


def test_edges_match_each_line_once_per_id(spark):
    lines = spark.createDataFrame([(1, "g", "f", 1, " 1\t2 x"), (2, "g", "f", 2, "-9223372036854775808 +03")], "line_id long, graph string, file string, line_no long, value string")
    found = edges(lines)
    assert [(r.src, r.dst) for r in found.orderBy("line_id").collect()] == [(1, 2), (-9223372036854775808, 3)]
    assert found._jdf.queryExecution().optimizedPlan().toString().count("regexp_extract(value") <= 4  # twice an id: text and test for none


def test_a_source_gets_as_many_salts_as_it_needs(spark):
    weighted = spark.range(3000).select(F.lit("g").alias("graph"), F.lit(1).alias("src"), F.col("id").alias("dst"))
    table, count = hub_sources(weighted, ScratchSpace(spark, "salts"), threshold=10)
    assert count == 1 and table.first().salts == 300


def test_every_bad_line_is_listed(spark):
    rows = [(i, "g", "f", i, f"{i} x") for i in range(25)]
    lines = spark.createDataFrame(rows, "line_id long, graph string, file string, line_no long, value string")
    with pytest.raises(BadEdgeLines) as failure:
        require_no_bad_lines(lines)
    assert spark.read.parquet(failure.value.table).count() == 25


def test_near_equal_ranks_are_ordered_by_vertex(spark):
    rows = [("g", 9, 2.0), ("g", 4, 2.0 * (1 - 2e-10)), ("g", 7, 1.0), ("g", 1, 1.0 - 1e-10), ("g", 3, 0.5)]
    ranks = spark.createDataFrame(rows, "graph string, vertexId long, rank double")
    assert [r.vertexId for r in top_ranked(ranks, 3).orderBy("position").collect()] == [4, 9, 1]


def test_settings_compete_within_their_own_workload(spark):
    schema = "algorithm string, dataset string, factor string, runs long, mean_s double, change_pct double"
    rows = [(None, "LJ", "a", 1, 5.0, None), ("LJ", None, "b", 1, 4.0, None), ("CC", "LJ", "a", 2, 9.0, 0.0), ("CC", "LJ", "b", 1, 8.0, -11.0)]
    memory = spark.createDataFrame([], "app_name string, factor string, runs long, mean_s double, change_pct double")
    got = setting_recommendation(spark.createDataFrame(rows, schema), memory).collect()
    assert [(r.algorithm, r.dataset, r.recommended, r.settings) for r in got] == [("CC", "LJ", "b", 2)]


def test_a_batch_with_a_bad_line_changes_nothing(spark, tmp_out):
    os.makedirs(f"{tmp_out}/labels/batch_id=0/_temporary")  # as a stopped first write leaves it
    schema = "line_id long, graph string, file string, line_no long, value string"
    merge_batch(spark.createDataFrame([(1, "g", "first", 1, "1 2"), (3, "h", "first", 1, "3 4")], schema), tmp_out, 0)
    before = {("g", 1, 1), ("g", 2, 1), ("h", 3, 3), ("h", 4, 3)}
    merge_batch(spark.createDataFrame([(4, "h", "good", 1, "4 5"), (5, "g", "bad", 1, "2 x")], schema), tmp_out, 1)
    assert {tuple(r) for r in current_labels(spark, tmp_out, False).collect()} == before
    assert [r.value for r in rejected_lines(spark, tmp_out).collect()] == ["2 x"]
    merge_batch(spark.createDataFrame([(4, "h", "good", 1, "4 5")], schema), tmp_out, 2)
    assert {tuple(r) for r in current_labels(spark, tmp_out).collect()} == {("h", 3, 3), ("h", 4, 3), ("h", 5, 3)}


def test_files_merged_together_are_rejected_one_by_one(spark, tmp_out):
    schema = "line_id long, graph string, file string, line_no long, value string"
    batch = [(1, "g", "first", 1, "1 2"), (2, "g", "second", 1, "2 x"), (3, "h", "first", 1, "3 4"), (4, "h", "second", 1, "4 5")]
    merge_batch(spark.createDataFrame(batch, schema), tmp_out, 0, each_file=True)
    assert {tuple(r) for r in current_labels(spark, tmp_out, False).collect()} == {("g", 1, 1), ("g", 2, 1), ("h", 3, 3), ("h", 4, 3), ("h", 5, 3)}
    assert [r.value for r in rejected_lines(spark, tmp_out).collect()] == ["2 x"]
