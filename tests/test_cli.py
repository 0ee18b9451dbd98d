"""End-to-end CLI tests, from response files to stored reports."""

import pytest

from marketlake.cli import main
from marketlake.schemas import BRONZE
from marketlake.sources.store import TableStore
from tests.support import payload, sorted_tuples


def test_run_exit_code_reflects_outcome(spark, tmp_path, root, capsys):
    command = [
        "run",
        str(tmp_path),
        root,
        "--responses-from",
        "main",
        "--clock",
        "2025-04-01",
    ]
    (tmp_path / "page-1.json").write_text(f"[{payload('alpha')}]")
    assert main(command) == 0
    assert "run 1: 1 of 1 quotes valid" in capsys.readouterr().out
    (tmp_path / "page-2.json").write_text(f"[{payload('beta', price=0)}]")
    assert main(command) == 3
    (tmp_path / "page-3.json").write_text("[]")
    assert main([*command, "--require-pages"]) == 4


def test_stream_ingests_response_files(spark, tmp_path, root):
    (tmp_path / "page-1.json").write_text(f"[{payload('alpha', 1)}]")
    (tmp_path / "page-2.json").write_text(f"[{payload('alpha', 2)}]")
    assert main(["stream", str(tmp_path), root, "--responses-from", "main"]) == 0
    bronze_df = TableStore(spark, root).read(BRONZE)
    assert sorted_tuples(bronze_df, "coin_id", "current_price") == [("alpha", 2)]


def test_query_writes_result(spark, odd, tmp_path, capsys):
    assert main(["list"]) == 0
    assert "stage_backlog" in capsys.readouterr().out
    assert (
        main(["query", "stage_backlog", odd, "--output", str(tmp_path / "result")]) == 0
    )
    assert spark.read.parquet(str(tmp_path / "result")).count() == 4
    with pytest.raises(SystemExit):
        main(["query", "no_such_query", odd])
