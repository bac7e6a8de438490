WITH fact AS {fct_trips} FROM {run_report}
