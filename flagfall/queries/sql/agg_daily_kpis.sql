WITH fact AS {fct_trips} FROM {daily_figures}
