"""Storage readers and the JSON Lines sink on small files the tests write."""

from __future__ import annotations

import json
import os

from seriesmill.operators import population as pop
from seriesmill.sources.json_files import count_json_lines, scan_json_document, sink_json


def test_json_document_and_sink(spark, scratch_dir):
    doc = {
        "annotations": {"dataset_link": "https://data.example.org/"},
        "page": {"limit": 0},
        "columns": ["Year", "Population"],
        "data": [{"Year": 2013, "Population": 100}, {"Year": "2014", "Population": 200.7}, {"Year": "n/a"}],
    }
    path = os.path.join(scratch_dir, "population.json")
    with open(path, "w") as fh:
        json.dump(doc, fh, indent=2)
    parsed = scan_json_document(spark, path)
    rows = pop.project_population(pop.explode_records(parsed, "data", keep=()), keep=())
    assert [tuple(r) for r in rows.collect()] == [(2013, 100), (2014, 200), (None, None)]
    out = os.path.join(scratch_dir, "out")
    sink_json(rows, out, single_file=True)
    parts = [f for f in os.listdir(out) if f.startswith("part-")]
    assert len(parts) == 1
    with open(os.path.join(out, parts[0])) as fh:
        lines = [json.loads(line) for line in fh]
    assert lines == [{"year": 2013, "population": 100}, {"year": 2014, "population": 200}, {}]
    assert count_json_lines(spark, out) == 3
    sink_json(rows.where("year = 2013"), out)
    assert count_json_lines(spark, out) == 1
