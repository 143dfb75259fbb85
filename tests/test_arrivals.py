"""Files that arrive in a folder: numbered log lines, and feeds that return under the same names."""

from __future__ import annotations

import datetime as dt
import io
import re

import pytest

from feedlens.sources.log_files import lines_in_block, number_lines, read_log_lines
from feedlens.sources.tables import small_table
from feedlens.streaming.arrivals import NOTE, ArchivedFeeds, Arrivals, stream_log_lines

# Made up for the test: every kind of line end, a byte order mark, bad bytes, empty lines and a last line without end.
LOGS = {"a.log": b"one\r\ntwo\rthree\n\n\tfour  \r\r\nlast", "_b.log": b"\xef\xbb\xbfmarked\nbad \xff\xfe byte\n",
        "c": b"\n", "empty.log": b"", ".d.log": "Prüfung – 件数".encode() * 50}


def lines_of(content: bytes) -> list[str]:
    lines = re.split(rb"\r\n|\r|\n", content)
    return [x.decode("utf-8", "replace") for x in (lines if lines[-1] else lines[:-1])]


WANTED = {(n.removesuffix(".log"), i): x for n, c in LOGS.items() for i, x in enumerate(lines_of(c), start=1)}


@pytest.mark.parametrize("read_bytes", [1, 2, 3, 7, 100])
def test_every_line_belongs_to_one_block(read_bytes):
    for content in LOGS.values():
        for size in range(1, min(len(content), 40) + 1):
            got = [line for start in range(0, len(content), size) for some in
                   lines_in_block(io.BytesIO(content), start, min(start + size, len(content)), read_bytes) for line in some]
            assert [x.decode("utf-8", "replace") for x in got] == lines_of(content), (content, size)


def write_logs(folder, names) -> None:
    folder.mkdir(exist_ok=True)
    for name in names:
        (folder / name).write_bytes(LOGS[name])


def test_lines_of_all_files_are_numbered(spark, tmp_path):
    write_logs(tmp_path / "logs", LOGS)
    rows = read_log_lines(spark, str(tmp_path / "logs")).collect()
    assert {(r.log_id, r.line_no): r.line for r in rows} == WANTED and len(rows) == len(WANTED)
    files = [(str(tmp_path / "logs" / n), len(c)) for n, c in LOGS.items()]
    rows = number_lines(spark, files, block_bytes=5).collect()
    assert {(r.log_id, r.line_no): r.line for r in rows} == WANTED and len(rows) == len(WANTED)


def test_log_stream_goes_on_after_a_restart(spark, tmp_path):
    folder, root = tmp_path / "logs", str(tmp_path / "state")
    for names in (["a.log", "c"], [], ["_b.log", "empty.log", ".d.log"]):
        write_logs(folder, names)
        rows = stream_log_lines(spark, str(folder), root).collect()
    assert {(r.log_id, r.line_no): r.line for r in rows} == WANTED and len(rows) == len(WANTED)


def test_notes_of_files_are_made_without_python_workers(spark, tmp_path):
    def steps(df) -> str:
        return df._jdf.queryExecution().toRdd().toDebugString()

    time = dt.datetime(2026, 1, 2, 3, 4, 5, 678901)
    rows = [("a", None, 1, time), ("b", None, None, None)]
    schema = "path string, name string, size int, modified timestamp_ntz"
    assert "PythonRDD" in steps(spark.createDataFrame(rows, schema))
    for some in (rows, []):
        table = small_table(spark, some, schema)
        assert "PythonRDD" not in steps(table)
        assert [tuple(r) for r in table.collect()] == some and table.schema == spark.createDataFrame(some, schema).schema
    arrivals = Arrivals(spark, str(tmp_path), str(tmp_path / "state"), names_return=True)
    assert "PythonRDD" not in steps(arrivals.read("notes", NOTE))


def feeds(spark, tmp_path) -> ArchivedFeeds:
    tables = {"people": "id int, name string", "places": "place string"}
    return ArchivedFeeds(spark, str(tmp_path / "landing"), str(tmp_path / "archive"), tables, str(tmp_path / "state"))


def test_returning_names_are_loaded_and_archived_once(spark, tmp_path, monkeypatch):
    landing = tmp_path / "landing"
    landing.mkdir()
    (landing / "people.csv").write_text("name,id\nAnn,1\n\"B\nob\",2\n")
    (landing / "other.csv").write_text("x\n1\n")
    feeds(spark, tmp_path).run()
    (landing / "people.csv").write_text("id,name\n3,Cem\n")
    (landing / "places.txt").write_text("place\textra\nUlm\t1\n")
    # A run that stops between load and move, as after a crash.
    with monkeypatch.context() as crash:
        crash.setattr(ArchivedFeeds, "_archive_loaded", lambda self: None)
        feeds(spark, tmp_path).run()
    assert (landing / "people.csv").exists()
    last = feeds(spark, tmp_path)
    last.run()
    last.run()
    assert sorted(tuple(r)[:2] for r in last.table("people").collect()) == [(1, "Ann"), (2, "B\nob"), (3, "Cem")]
    assert [r.place for r in last.table("places").collect()] == ["Ulm"]
    assert [f.name for f in landing.iterdir()] == ["other.csv"]
    archived = sorted(p.read_text() for p in (tmp_path / "archive" / "people").glob("*/people.csv"))
    assert archived == ["id,name\n3,Cem\n", "name,id\nAnn,1\n\"B\nob\",2\n"]


def test_a_load_that_was_not_recorded_is_repeated_in_place(spark, tmp_path, monkeypatch):
    landing = tmp_path / "landing"
    landing.mkdir()
    (landing / "people.csv").write_text("id,name\n1,Ann\n")
    load = ArchivedFeeds._load

    def broken(self, files, number):
        load(self, files, number)
        raise OSError("made up for the test")

    with monkeypatch.context() as crash:
        crash.setattr(ArchivedFeeds, "_load", broken)
        with pytest.raises(Exception):
            feeds(spark, tmp_path).run()
    again = feeds(spark, tmp_path)
    again.run()
    assert [r.name for r in again.table("people").collect()] == ["Ann"]
    assert list(landing.iterdir()) == []
