"""The command line lists every bound query."""

from tradestat.__main__ import available, main


def test_lists_queries(capsys):
    assert main(["--list"]) == 0
    listed = [line.split()[0] for line in capsys.readouterr().out.splitlines()]
    assert listed == available()
    for name in ("transactions_per_year", "all_reports_run", "merge_trade_revisions", "read_trades"):
        assert name in listed
