import json
import os
import signal

import pytest

from lakehaul import Run, StateFolder
from lakehaul.cli import main
from tests.support import read_tree, write_tree


@pytest.fixture
def lakehaul(spark, capsys):
    def run_cli(*args, exit_code=0):
        assert main([str(arg) for arg in args]) == exit_code
        return capsys.readouterr().out

    return run_cli


def test_cli_workflow_end_to_end(lakehaul, tmp_path):
    source = write_tree(
        tmp_path / "source", {"a.pdf": b"abc", "b.tmp": b"", "sub/c.pdf": b""}
    )
    bucket = tmp_path / "bucket"
    state_dir = tmp_path / "state"
    options_file = tmp_path / "options"
    options_file.write_text(f"--bucket={bucket}\n--state={state_dir}\n")
    upload_args = ("upload", f"@{options_file}", source, "--exclude", "*.tmp")

    assert "sub/c.pdf" not in lakehaul(*upload_args, "--dry-run")
    assert "2\t0 B\tsub/c.pdf" in lakehaul(*upload_args, "--dry-run", "-r", "--probe")

    # Force one upload to fail by creating an object with the same name as its parent directory.
    write_tree(bucket / "objects", {"sub": b""})
    assert "--resume" in lakehaul(*upload_args, "-r", exit_code=1)
    assert read_tree(bucket / "objects") == {"a.pdf": b"abc", "sub": b""}
    assert "\t50.0\t" in lakehaul("status", state_dir)
    assert lakehaul("ls", "-b", bucket, "--max", 1).endswith("\t3 B\ta.pdf\n")
    assert lakehaul("logs", state_dir / "logs").startswith("1\t")
    assert (
        json.loads(lakehaul("logs", state_dir / "logs", 1, "-n", 1, "--json"))[
            "failed_files"
        ]
        == 1
    )

    lakehaul("cleanup", f"@{options_file}", "--all")
    assert "\t50.0\t" not in lakehaul("status", state_dir)
    lakehaul("upload", f"@{options_file}", tmp_path / "gone", exit_code=1)


def test_read_only_commands_succeed_before_first_upload(lakehaul, tmp_path):
    assert "session_id" in lakehaul("status", tmp_path / "state")
    assert lakehaul("logs", tmp_path / "state/logs") == ""
    assert lakehaul("ls", "-b", tmp_path / "bucket") == ""


def test_report_prints_to_stdout_or_writes_parquet(
    spark, lakehaul, awkward_dir, tmp_path
):
    assert "largest_key" in lakehaul("report", "dry_run_report", awkward_dir)
    lakehaul("report", "dry_run_report", awkward_dir, "--out", tmp_path / "out")
    assert spark.read.parquet(str(tmp_path / "out")).count() == 4


def test_report_saves_artifacts_to_keep_directory(lakehaul, awkward_dir, tmp_path):
    lakehaul(
        "report",
        "export_logs_json",
        awkward_dir,
        "--keep",
        tmp_path / "logs",
        "--out",
        tmp_path / "out",
    )
    assert list(tmp_path.glob("logs/*.log"))
    lakehaul(
        "report",
        "run_summary",
        awkward_dir,
        "--keep",
        tmp_path / "nothing",
        exit_code=1,
    )


def test_status_prints_every_session(spark, lakehaul, tmp_path):
    sessions_df = spark.range(150).selectExpr(
        "string(id) AS session_id", "'k' AS object_key"
    )
    StateFolder(spark, tmp_path).open_sessions(sessions_df, sessions_df.limit(1))
    assert len(lakehaul("status", tmp_path).splitlines()) == 1 + 150


def test_non_utf8_paths_fail_upload_and_verify(lakehaul, tmp_path):
    source = write_tree(
        tmp_path / "source", {"a.pdf": b"abc", os.fsdecode(b"caf\xe9/b.pdf"): b""}
    )
    job_args = (source, "-r", "--include", "*.pdf", "-b", tmp_path / "bucket")
    assert "not valid UTF-8" in lakehaul(
        "upload", *job_args, "--state", tmp_path / "state", exit_code=1
    )
    assert lakehaul("verify", *job_args, exit_code=1).endswith(
        "ok\t1\nunreadable\t1\nunreadable\tcaf\\xe9/\n"
    )


def test_sigint_cancels_run_gracefully_and_finish_completes_it(
    lakehaul, tmp_path, monkeypatch
):
    source = write_tree(tmp_path / "source", {"a": b"abc"})
    state_dir = tmp_path / "state"
    original_send = Run._send

    def send_with_sigint(*args):
        signal.raise_signal(signal.SIGINT)
        return original_send(*args)

    with monkeypatch.context() as patch:
        patch.setattr(Run, "_send", send_with_sigint)
        output = lakehaul(
            "upload",
            source,
            "-b",
            tmp_path / "bucket",
            "--state",
            state_dir,
            exit_code=1,
        )
    assert "Cancelled by user" in output and "--resume" in output
    lakehaul("finish", source, "--state", state_dir)
    repair_args = (
        "repair",
        source,
        "-b",
        tmp_path / "bucket",
        "--state",
        state_dir,
        "--findings",
        tmp_path / "found",
    )
    assert lakehaul(*repair_args) == "Nothing to send.\nfinding\tcount\nok\t1\n"
