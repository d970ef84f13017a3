"""Jobs that compose the operators and write their results: the warehouse load,
the forecasting run, the dashboard extracts, the full run and the incremental load."""
