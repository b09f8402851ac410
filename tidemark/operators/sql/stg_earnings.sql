SELECT symbol, report_date, actual_eps, consensus_eps, surprise_pct FROM raw_earnings
