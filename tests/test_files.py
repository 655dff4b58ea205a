"""All file contents in these tests are synthetic, including the deliberately malformed lines."""

import csv
import random
from datetime import date

import pytest
from pyspark.sql.types import StructType

from scorewright import InputError, Roles, runtime
from scorewright.plans import uploads
from scorewright.sources import delimited, line_archive, prepared
from scorewright.sources.tables import create_small_dataframe
from tests.rows import values

ROLES = Roles("y", "id")


def archive(spark, dataset="dev", **files):
    rows = [
        (file_name, line_no, dataset, line)
        for file_name, lines in files.items()
        for line_no, line in enumerate(lines, start=1)
    ]
    schema = "file_name string, line_no bigint, dataset string, line_text string"
    return create_small_dataframe(spark, rows[::-1], schema)


def write(path, *lines):
    path.write_text("".join(f"{line}\n" for line in lines))
    return str(path)


def test_unparseable_fields_become_null_without_dropping_the_row(spark, tmp_path):
    path = write(
        tmp_path / "upload.txt",
        "Text;ID;Count;Ratio;Flag;Day",
        '" a;""b"" ";1;+7;-1.5e2;TRUE;2024-02-29',
        "#x;2;0.5;N/A;yes;2023-02-29",
        '"";3; 7;1d;1;2024-2-1',
        " \t",
        "",
        "c:\\;4;2147483648",
        "x;5;1;.5;false;2024-01-01;extra",
    )
    ddl = "id int, text string, count int, ratio double, flag boolean, day date"
    assert values(
        delimited.read_delimited(spark, path, ";", StructType.fromDDL(ddl))
    ) == [
        (1, ' a;"b" ', 7, -150.0, True, date(2024, 2, 29)),
        (2, "#x", None, None, None, None),
        (3, None, None, None, None, None),
        (4, "c:\\", None, None, None, None),
        (5, "x", 1, 0.5, False, date(2024, 1, 1)),
    ]


def test_quoting_matches_python_csv_module(spark, tmp_path):
    rng = random.Random(0)

    def random_field():
        return "".join(rng.choices("ab ,\"\\'é#\t", k=rng.randrange(6))) or None

    rows = [
        (f"{row_id:03}", random_field(), random_field(), "1") for row_id in range(400)
    ]
    with open(tmp_path / "quoted.csv", "w", newline="", encoding="utf-8") as file:
        csv.writer(file, lineterminator="\n").writerows([("id", "a", "b", "y"), *rows])
    lines_df = archive(
        spark, quoted=(tmp_path / "quoted.csv").read_text("utf-8").splitlines()
    )
    assert values(delimited.read_fields(spark, str(tmp_path))) == rows
    assert values(line_archive.parse_lines_by_dataset(lines_df)["dev"]) == rows
    assert line_archive.find_invalid_lines(lines_df, "y").count() == 0


def test_single_nonconforming_value_changes_inferred_type(spark, tmp_path):
    path = write(
        tmp_path / "upload.csv",
        "a,b,c,d,e,f,g,h,i",
        "1,1,1,1,2024-01-01,true,true,,2024-01-01",
        "-2,3000000000,NaN,N/A,2024-01-02,FALSE,1,,2024-01-01 10:30:00",
    )
    types = [dtype for _, dtype in delimited.read_delimited(spark, path).dtypes]
    assert (
        types
        == "int bigint double string date boolean string string timestamp_ntz".split()
    )


def test_rejects_missing_files_and_columns(spark, tmp_path):
    with pytest.raises(InputError, match="cannot read"):
        delimited.read_delimited(spark, str(tmp_path / "none.csv"))
    path = write(tmp_path / "upload.csv", "a", "1")
    with pytest.raises(InputError, match="lacks the columns b"):
        delimited.read_delimited(spark, path, ",", StructType.fromDDL("a int, b int"))


def test_each_file_is_parsed_with_its_own_header(spark, tmp_path, setting):
    setting("spark.sql.files.maxPartitionBytes", 64)
    (upload_dir := tmp_path / "uploads").mkdir()
    write(upload_dir / "first.csv", "\ufeffa,b", *["1,0.0", "+1,-0.0"] * 20)
    write(upload_dir / "50% + more.csv", " ", 'B,"c,d",A', "2,x,3,extra", "NaN")
    write(upload_dir / "bare.csv", "a")
    report_df = uploads.merge_folder(spark, str(upload_dir), f"{tmp_path}/merged")
    assert values(
        report_df, "file_name", "ordinal", "column_name", *report_df.columns[3:]
    ) == [
        ("50% + more.csv", 1, "b", "double", 2, 2, 2),
        ("50% + more.csv", 2, "c,d", "string", 2, 1, 1),
        ("50% + more.csv", 3, "a", "int", 2, 1, 1),
        ("bare.csv", 1, "a", "int", 0, 0, 0),
        ("first.csv", 1, "a", "int", 40, 40, 1),
        ("first.csv", 2, "b", "double", 40, 40, 1),
    ]
    fields_df = delimited.read_fields(spark, str(upload_dir)).filter(
        "b IN ('2', 'NaN')"
    )
    assert values(fields_df) == [(None, "NaN", None), ("3", "2", "x")]


def test_rejects_archived_dataset_with_inconsistent_headers(spark):
    with pytest.raises(InputError, match="different headers"):
        line_archive.read_headers(archive(spark, first=["a,b"], second=["b,a"]), ",")


def test_large_file_is_restored_in_chunks_with_repeated_header(
    spark, setting, tmp_path
):
    setting(runtime.SLICE_ROWS_CONF, 4)
    lines_df = archive(
        spark, "a b/c", long=["n", *map(str, range(9))], only_header=["n"]
    )
    paths = line_archive.restore_files(lines_df, str(tmp_path / "files"))
    chunks = sorted(path.read_text().split() for path in tmp_path.rglob("*.txt"))
    assert chunks == [["n"], list("n012"), list("n3456"), list("n78")]
    assert delimited.read_fields(spark, paths["a b/c"]).count() == 9


def test_invalid_lines_report_first_failed_check(spark):
    lines = [
        "Note,Y",
        '"a,b",1',
        " ",
        "a",
        "a,1,",
        "a,",
        'a,""',
        "a,1.0",
        'a,"0"',
        '5" pipe,2',
    ]
    invalid_df = line_archive.find_invalid_lines(archive(spark, upload=lines), "y")
    assert values(invalid_df, "line_no", "problem", "field_count") == [
        (3, "blank", 0),
        (4, "too_few_fields", 1),
        (5, "too_many_fields", 3),
        (6, "no_target", 2),
        (7, "no_target", 2),
        (8, "bad_target", 2),
        (10, "bad_target", 2),
    ]


@pytest.mark.parametrize("archived", [False, True])
def test_prepared_lines_require_exactly_one_number_per_column(
    spark, tmp_path, archived
):
    valid = ["9007199254740993|2.5|1.0|-1E-3", "2|3|0|4", "2|3|0|4"]
    invalid = [
        "3|1|0",
        "4|1|0|",
        "5|1|0|2|3",
        "6|1|0|2|",
        "7|NaN|0|2",
        '8|"1"|0|2',
        "9|1 1||2",
    ]
    lines = ["ID|b|y|a", *valid, *invalid]
    if archived:
        files = prepared.PreparedFiles.from_archive(
            archive(spark, part=lines), "dev", ROLES
        )
    else:
        files = prepared.PreparedFiles.open(
            spark, write(tmp_path / "part.txt", *lines), ROLES
        )
    assert values(files.vectors()) == [(2, 0, [4, 3])] * 2 + [
        (2**53 + 1, 1, [-0.001, 2.5])
    ]
    assert files.vectors().count() == 3
    assert values(files.line_counts()) == [(3, len(invalid))]


def test_prepared_datasets_must_have_the_same_features(spark, tmp_path):
    paths = {
        "train": write(tmp_path / "train.txt", "id|y|a|b"),
        "test": write(tmp_path / "test.txt", "id|y|a"),
    }
    with pytest.raises(InputError, match="dataset 'test' lacks the columns b"):
        prepared.open_datasets(spark, paths, ROLES)
