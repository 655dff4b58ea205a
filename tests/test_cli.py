from scorewright.cli import main
from scorewright.config import DATASETS
from scorewright.sources.delimited import write_delimited
from tests.rows import customers, make_toy_bundle, values

ROLE_ARGS = "--target LEFT --key id --identifiers owner"


def run(command):
    assert main(command.split()) == 0


def test_merge_refresh_explain_and_export(spark, folder, capsys):
    write_delimited(customers(spark, 300), f"{folder}/upload", ";")
    make_toy_bundle().save(spark, f"{folder}/old")
    table_path = f"{folder}/table"
    role_args = f"{ROLE_ARGS} file_name"
    run(f"merge --files {folder}/upload --delimiter ; --output {table_path}")
    run(
        f"refresh --bundle {folder}/old --dev {table_path} --recent {table_path} {role_args} --output {folder}"
    )
    run(f"log --output {folder}/candidate")
    assert "publish" in capsys.readouterr().out
    run(f"export-models --build {folder}/candidate --output {folder}/export")
    input_args = f"--table {table_path} --typical {table_path} --key ID"
    run(f"explain --bundle {folder}/live {input_args} --output {folder}/reasons")
    assert ("calls",) in values(spark.read.parquet(f"{folder}/reasons"), "variable")


def test_deep_network_trains_and_scores_on_exported_files(spark, folder):
    customers(spark, 300).write.parquet(f"{folder}/table")
    run(f"export --dev {folder}/table {ROLE_ARGS} --output {folder}/files")
    dataset_args = " ".join(
        f"--{name} {folder}/files/dataset={name}" for name in DATASETS
    )
    run(f"deep-build {dataset_args} {ROLE_ARGS} --output {folder}/deep")
    run(
        f"deep-score --bundle {folder}/deep/bundle --files {folder}/files/dataset=oot1 --key id"
        f" --output {folder}/scored"
    )
    assert spark.read.parquet(f"{folder}/scored/scores").count() == 294


def test_input_error_prints_message_instead_of_traceback(spark, folder, capsys):
    assert main(f"validate --table nowhere --output {folder}".split()) == 2
    assert "cannot read table 'nowhere'" in capsys.readouterr().err
