"""The jobs, one module per subject: settlements, trades, calendars, prices,
volumes and download requests.  Each function maps DataFrames to a DataFrame;
only the ``load_*``/``store_*`` functions write."""
