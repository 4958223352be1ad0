from quarterdeck.__main__ import jobs, main


def test_job_registry_lists_jobs_not_readers():
    names = jobs()
    assert {"quarterly_summary", "silver_financials", "paged_scan", "failure_risk_model"} <= set(names)
    assert not {"filings", "api_pages", "landing_lines"} & set(names)
    assert all(fn.__doc__ for fn in names.values())


def test_list_prints_one_line_per_job(capsys):
    assert main(["--list"]) == 0
    out = capsys.readouterr().out.strip().splitlines()
    assert len(out) == len(jobs())
