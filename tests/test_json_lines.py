"""Reading JSON-lines exports; the lines are made up for the test."""

from __future__ import annotations

from ratewise.sources.tables import read_json_lines


def test_rows_and_broken_lines(spark, tmp_path):
    lines = [
        r'{"stars": 4, "review_id": "r1", "text": "caf\u00e9 \"x\"\nnext \ud83c\udf55", "date": null}',
        "",
        '{"review_id": "r2',
        '{"review_id": "r3", "stars": "many"}',
        "{}",
    ]
    (tmp_path / "reviews.json").write_text("\n".join(lines), encoding="utf-8")
    rows, broken = read_json_lines(spark, str(tmp_path / "reviews.json"), "reviews")
    found = {r["review_id"]: r for r in rows.collect()}
    assert found.keys() == {"r1", None}
    assert (found["r1"]["stars"], found["r1"]["text"], found["r1"]["date"]) == (4.0, 'caf\u00e9 "x"\nnext \U0001f355', None)
    assert [r["line"] for r in broken.collect()] == lines[2:4]
