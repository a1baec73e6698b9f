"""Edge lists and logs as text files with names made up for the test."""

from __future__ import annotations

import os

from grapheval.sources import edge_lines as el
from grapheval.sources import event_log as ev


def test_file_names_stay_as_they_are(spark, tmp_out):
    names = ["my graph 100%.txt", "a+b é%20.txt"]
    for name in names:
        with open(os.path.join(tmp_out, name), "w", encoding="utf-8") as f:
            f.write("1 2\n3 4\r\n5 6")
    edges = el.read_edge_text(spark, tmp_out, "g").collect()
    assert sorted((os.path.basename(r.file), r.line_no, r.value) for r in edges) == sorted((n, i, v) for n in names for i, v in enumerate(["1 2", "3 4", "5 6"], 1))
    assert {r.log_id for r in ev.read_event_log_files(spark, tmp_out).collect()} == set(names)


def test_names_are_cut_from_paths_without_a_pattern(spark, tmp_out):
    """A pattern for the end of a path takes time with the square of its length, on every line."""
    folder = f"{tmp_out}/{'long' * 50}/eventlog_v2_made-up"
    os.makedirs(folder)
    with open(f"{folder}/events_1_made-up", "w") as out:
        out.write('{"Event":"A"}\n')
    lines = ev.read_event_log_files(spark, folder)
    assert [(r.log_id, r.file, r.line_no) for r in lines.collect()] == [("eventlog_v2_made-up", "events_1_made-up", 1)]
    assert "regexp_extract(" not in lines._jdf.queryExecution().optimizedPlan().toString()
