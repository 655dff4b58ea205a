from types import SimpleNamespace

import pytest

from scorewright import InputError, runtime
from scorewright.functions import sql
from scorewright.sources import storage
from scorewright.sources.tables import read_table, write_table


def test_scratch_paths_are_unique_and_under_shared_dir(spark):
    first_path, second_path = (runtime.new_scratch_path(spark, "job") for _ in range(2))
    assert first_path != second_path
    assert first_path.startswith(runtime.get_shared_dir(spark))


def test_scratch_tables_are_removed_even_after_a_failure(spark):
    with pytest.raises(OSError), runtime.ScratchDirectory(spark, "job") as scratch:
        (data_file,) = scratch.table(spark.range(3).coalesce(1)).inputFiles()
        assert storage.is_file(spark, data_file)
        raise OSError("made-up outage")
    assert not storage.is_file(spark, data_file)


def test_cluster_requires_configured_shared_dir():
    def make_fake_session(conf):
        context = SimpleNamespace(
            master="yarn",
            getCheckpointDir=lambda: None,
            setCheckpointDir=lambda path: None,
        )
        return SimpleNamespace(conf=conf, sparkContext=context)

    assert (
        runtime.get_shared_dir(make_fake_session({"spark.checkpoint.dir": "hdfs:/s/"}))
        == "hdfs:/s"
    )
    with pytest.raises(InputError, match="spark.checkpoint.dir"):
        runtime.get_shared_dir(make_fake_session({}))


def test_oversized_settings_table_is_rejected_instead_of_truncated(spark):
    assert len(runtime.collect_settings(spark.range(3), "forms", 3)) == 3
    with pytest.raises(InputError, match="at most 3 forms"):
        runtime.collect_settings(spark.range(4), "forms", 3)


def test_literals_round_trip_through_sql_parser(spark):
    strings = [
        "it's",
        "back\\slash\\",
        "${spark.app.name}",
        "line\nbreak",
        "100%_",
        "é😀",
        "",
    ]
    numbers = [0.1, -1e-300, 5e-324, 1.7976931348623157e308, float("inf")]
    expressions = [
        sql.string_array(strings),
        sql.array(map(sql.double, numbers), "DOUBLE"),
    ]
    assert list(spark.range(1).selectExpr(*expressions).first()) == [strings, numbers]


def test_journal_ignores_uncommitted_record(spark, tmp_path):
    journal = storage.Journal(spark, str(tmp_path))
    assert journal.latest() is None
    for number in range(1, 6):
        journal.append({"number": number})
        assert journal.latest() == {"number": number}
    # Simulate a partial write left by a crash.
    (tmp_path / "00000006.json.draft").write_text('{"num')
    assert journal.latest() == {"number": 5}
    journal.append({"number": 6})
    assert journal.latest() == {"number": 6}


def test_write_table_overwrites_partial_output_but_not_unrelated_files(spark, tmp_path):
    (tmp_path / "table/_temporary").mkdir(parents=True)
    (tmp_path / "table/part-0.parquet").write_text("made-up remains of a stopped write")
    assert write_table(spark.range(3), str(tmp_path / "table")).count() == 3
    (tmp_path / "notes.txt").write_text("keep me")
    for non_table_path in (tmp_path, tmp_path / "notes.txt"):
        with pytest.raises(InputError, match="will not replace"):
            write_table(spark.range(3), str(non_table_path))
    assert (tmp_path / "notes.txt").read_text() == "keep me"


def test_read_table_accepts_name_or_path_and_lowercases_columns(spark, folder):
    df = spark.sql("SELECT 1 AS Row_ID")
    df.createOrReplaceTempView("mixed_case")
    df.write.parquet(f"{folder}/rows")
    assert read_table(spark, "mixed_case").columns == ["row_id"]
    assert read_table(spark, f"{folder}/rows").columns == ["row_id"]
    for invalid_source in (
        "no_such_table",
        f"{folder}/none",
        "",
        spark.sql("SELECT 1 AS a, 2 AS A"),
    ):
        with pytest.raises(InputError):
            read_table(spark, invalid_source)
