"""Jobs: each loads the store tables of one folder and runs a report (``jobs``), or runs
a group of reports and stores them under the reporting date (``report_runs``)."""
