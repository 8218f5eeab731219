"""The command-line runner lists every job with a description."""

from salesmart import catalog
from salesmart.__main__ import jobs, main


def test_every_job_is_listed_and_described(capsys):
    names = jobs()
    assert {"clean_orders", "full_refresh", "monthly_revenue", "top_customers"} <= set(names)
    assert "star" not in names
    assert all((getattr(catalog, n).__doc__ or "").strip() for n in names)
    assert main(["--list"]) == 0
    out = capsys.readouterr().out.splitlines()
    assert len(out) == len(names)
