"""Jobs started from the command line write to their warehouse and print their counters."""

import ast
import tempfile

import pytest

from nodepulse import __main__ as command_line


@pytest.fixture()
def run(spark, monkeypatch, capsys, sf0001):
    monkeypatch.setattr(command_line, "build_session", lambda **_: spark)
    root = tempfile.mkdtemp(prefix="nodepulse-cli-")

    def call(*args):
        command_line.main([args[0], sf0001, root, *args[1:]])
        return ast.literal_eval(capsys.readouterr().out.strip().splitlines()[-1])

    return call


def test_jobs_report_what_they_stored(run, spark, sf0001):
    leads, records = (spark.read.parquet(f"{sf0001}/{name}.parquet") for name in ("leads", "bp_records"))
    assert run("run-leads") == {"rows": leads.count()}
    assert 0 < run("run-reconcile")["SI"] <= records.count() * 2
    assert run("run-cpu", "--as-of", "2026-03-02 11:00:00")["rows"] > 0
    assert run("run-period", "--since", "2026-03-02 11:00:00", "--as-of", "2026-03-02 11:15:00") == {
        "node_health": 3, "cpu": 3, "traffic": 3, "errors": 3
    }


def test_period_needs_a_start(run):
    with pytest.raises(SystemExit):
        run("run-period")
