import os

import pytest
from pyspark.sql import functions as F

from tidemark.session import run_folder
from tidemark.sinks.commits import CommitLog
from tidemark.sinks.keyed import KeyedTable
from tidemark.sinks.storage import VersionedTable, list_names

SCHEMA = "doc string, id string, note string"


@pytest.fixture
def table(spark):
    schema = spark.createDataFrame([], SCHEMA).schema
    table = KeyedTable(spark, f"{run_folder(spark, 'keyed-test')}/table", schema, "doc", "id")
    table.write(spark.createDataFrame([(f"d{i % 20}", f"r{i}", "0") for i in range(60)] + [(None, "r60", "0")], SCHEMA))
    return table


def change(spark, table, *rows):
    return table.apply(spark.createDataFrame(rows, SCHEMA + ", action string"))


def notes(frame):
    rows = frame.collect()
    assert len({r.id for r in rows}) == len(rows)
    return {r.id: (r.doc, r.note) for r in rows}


def rows_written(spark, table):
    folder = f"{table.root}/v{table.current_version():08d}"
    return spark.read.parquet(folder).count()


def test_a_change_writes_only_its_rows(spark, table):
    before, layout = notes(table.read()), table.layout(table.current_version())
    assert change(spark, table, ("d1", "r1", "1", "update"), ("d99", "new", "1", "insert")) == 2
    assert rows_written(spark, table) == 2
    assert notes(table.read()) == before | {"r1": ("d1", "1"), "new": ("d99", "1")}
    after = table.layout(table.current_version())
    touched = {b for b in after if after[b] != layout.get(b)}
    assert touched == set(table.buckets_of(table.read().where("note = '1'")))
    actions = {r.id: r.action for r in table.read_actions().collect()}
    assert actions == dict.fromkeys(before, "keep") | {"r1": "update", "new": "insert"}


def test_the_newest_change_counts_and_full_buckets_are_written_anew(spark, table):
    wanted = notes(table.read())
    for turn in range(table.MOST_CHANGES + 3):
        change(spark, table, ("d1", "r1", f"{turn}", "update"), (None, "r60", f"{turn}", "update"))
        wanted |= {"r1": ("d1", f"{turn}"), "r60": (None, f"{turn}")}
        assert notes(table.read()) == wanted
    assert max(len(parts) for parts in table.layout(table.current_version()).values()) <= table.MOST_CHANGES + 1


def test_rows_of_some_keys_are_found_without_the_driver(spark, table, capsys):
    change(spark, table, ("d1", "r1", "1", "update"), ("d2", "r2", "1", "update"), ("d1", "r21", None, "delete"))
    change(spark, table, ("d1", "r1", "2", "update"), ("d99", "new", "2", "insert"))
    keys = spark.createDataFrame([("d1",), ("d1",), ("d99",), ("none",), (None,)], "doc string")
    rows = table.rows_of(keys)
    assert rows.columns == ["doc", "id", "note"]
    assert notes(rows) == {"r1": ("d1", "2"), "r41": ("d1", "0"), "new": ("d99", "2")}
    capsys.readouterr()
    rows.explain()
    assert "Broadcast" not in capsys.readouterr().out


def test_a_row_can_move_to_another_key_or_go(spark, table):
    wanted = notes(table.read())
    assert change(spark, table, ("d1", "r1", None, "delete"), ("d7", "r1", "moved", "insert"), ("d2", "r2", None, "delete")) == 1
    del wanted["r2"]
    assert notes(table.read()) == wanted | {"r1": ("d7", "moved")}


def test_a_table_can_begin_with_changes(spark):
    table = KeyedTable(spark, f"{run_folder(spark, 'keyed-test')}/table", spark.createDataFrame([], SCHEMA).schema, "doc", "id")
    assert table.read().count() == 0
    assert change(spark, table, ("d1", "r1", "1", "insert"), ("d2", "r2", None, "delete")) == 1
    assert notes(table.read()) == {"r1": ("d1", "1")} and table.read_actions().first().action == "insert"


def test_no_changes_leave_no_files(spark, table):
    names = list_names(spark, table.root)
    assert change(spark, table) == 0
    assert list_names(spark, table.root) == names and table.read_actions().where("action != 'keep'").count() == 0


def test_tables_change_together_or_not_at_all(spark, table):
    state = VersionedTable(spark, f"{table.root}-state", spark.createDataFrame([], "at long").schema)
    state.write(spark.range(1).select(F.col("id").alias("at")))
    log = CommitLog(spark, f"{table.root}-commits", {"table": table, "state": state})
    log.commit()

    def run(stop=False):
        with log.run("a load"):
            change(spark, table, ("d1", "r1", "1", "update"))
            if stop:
                raise RuntimeError("stopped")
            state.write(spark.range(1).select((F.col("id") + 1).alias("at")))

    def seen(log):
        return notes(log.tables["table"].read())["r1"][1], log.tables["state"].read().first().at

    with pytest.raises(RuntimeError):
        run(stop=True)
    assert seen(log) == ("0", 0) and not log.finished("a load")
    run()
    assert seen(log) == ("1", 1) and log.finished("a load") and not log.finished("another")
    # Another reader finds the same, whatever a stopped run wrote meanwhile.
    change(spark, table, ("d1", "r1", "2", "update"))
    again = CommitLog(spark, log.root, {
        "table": KeyedTable(spark, table.root, table.schema, "doc", "id"), "state": VersionedTable(spark, state.root, state.schema)})
    assert seen(again) == ("1", 1)


def test_old_folders_of_a_stream_are_removed(spark, table):
    table.keep_versions = 2
    log = CommitLog(spark, f"{table.root}-commits", {"table": table})
    for turn in range(table.MOST_CHANGES * 2 + 4):
        with log.run():
            change(spark, table, ("d1", "r1", f"{turn}", "update"))
    assert notes(table.read())["r1"] == ("d1", f"{turn}")
    bucket = f"bucket={table.buckets_of(table.read().where('id = \'r1\''))[0]}"
    root = table.root.removeprefix("file:")
    held = [v for v in os.listdir(root) if bucket in os.listdir(f"{root}/{v}")]
    assert len(held) <= table.MOST_CHANGES + 3


def test_the_last_changes_are_read_without_the_other_rows(spark, table):
    assert table.last_changes().count() == 0
    change(spark, table, ("d1", "r1", "1", "update"), ("d99", "new", "1", "insert"), ("d2", "r2", None, "delete"))
    got = table.last_changes()
    assert {(r.id, r.action) for r in got.collect()} == {("r1", "update"), ("new", "insert")}
    assert all(f"/v{table.current_version():08d}/" in file for file in got.inputFiles())
    change(spark, table)
    assert table.last_changes().count() == 0


def test_stamps_of_a_table_with_many_changes_are_read_without_a_shuffle(spark, table, capsys):
    change(spark, table, ("d1", "r1", "1", "update"), ("d2", "r2", "1", "update"))
    change(spark, table, ("d1", "r1", "2", "update"), ("d99", "new", "2", "insert"))
    found = table.read_with_past(["id", "note"], table.buckets_of(table.read()))
    assert {r.id: r.note for r in found.groupBy("id").agg(F.max("note").alias("note")).collect()} == {
        key: note for key, (_, note) in notes(table.read()).items()}
    assert sorted(r.note for r in found.where("id = 'r1'").collect()) == ["0", "1", "2"]
    capsys.readouterr()
    found.explain()
    assert "Exchange" not in capsys.readouterr().out


def test_buckets_are_found_however_many_rows_share_one(spark, table):
    rows = spark.range(0, 3_000, 1, 4).select(F.when(F.col("id") < 2_990, "d1").otherwise(F.concat(F.lit("d"), "id")).alias("doc"))
    wanted = sorted({r[0] for r in rows.select(table.bucket(F.col("doc"))).collect()})
    assert 1 < len(wanted) and table.buckets_of(rows) == wanted
    assert table.buckets_of(rows.limit(5)) == [rows.limit(1).select(table.bucket(F.col("doc"))).first()[0]]
    assert table.buckets_of(rows.limit(0)) == []
