"""Tests for the CLI commands, chained as an operator would run them."""

from __future__ import annotations

from datetime import date

import pytest

from broadsheet import cli
from broadsheet.plans.newsletter.writing import NewsUnavailable
from broadsheet.sources.web import make_http_fetcher
from broadsheet.streaming.ingestion import MessageLog
from broadsheet.streaming.topic import Monitor
from tests.odd_rows import make_article_row, record, make_request_row
from tests.support import write_files


@pytest.fixture
def command(spark, capsys):
    def run(name, **options):
        flags = (
            f"--{option.replace('_', '-')}={value}" for option, value in options.items()
        )
        cli.main([name, *flags], spark)
        return capsys.readouterr().out

    return run


@pytest.mark.parametrize(
    "arguments", ["monitor --out=o", "load --bucket=b --out=o --model=m"]
)
def test_rejects_missing_required_options(arguments):
    with pytest.raises(SystemExit):
        cli.main(arguments.split())


def test_maintenance_commands_print_summaries(inputs, out, command):
    for name in ("page_fetches", "model_calls", "reply_chunks", "newsletter_issues"):
        inputs.deliver(name, [])
    inputs.deliver("news", [make_article_row("T", "2025-05-01", origin="")])
    inputs.deliver("newsletter_requests", [make_request_row(None, None)])
    # Simulate a corrupt file with synthetic data.
    write_files(f"{out}/bucket", {f"processed/{'0' * 64}.html": b"cut"})

    assert "quarantined" in command("repair", bucket=f"{out}/bucket", data=inputs.dir)
    assert "unknown" in command("outlets", data=inputs.dir, out=out)
    assert "fallback" in command("release", data=inputs.dir, out=out)


def test_monitor_refresh_interval_defaults_to_five_seconds(spark, out, monkeypatch):
    intervals = []
    monkeypatch.setattr(
        Monitor, "watch", lambda _, seconds: intervals.append(seconds) or []
    )
    cli.main(["show-monitor", f"--out={out}", "--refresh"], spark)
    assert intervals == [5]


def test_newsletter_requires_news_table(out, command):
    with pytest.raises(NewsUnavailable):
        command("newsletter", news=out, out=out)


def test_monitor_and_report_commands_print_results(inputs, out, command):
    inputs.deliver("topic_messages", [record(1, "2025-03-03 10:20:30", b"hello")])
    assert "10:20:30" in command("monitor", data=inputs.dir, out=out)
    function_path = "plans.monitor.messages.message_decode"
    assert "hello" in command("report", function=function_path, data=inputs.dir)
