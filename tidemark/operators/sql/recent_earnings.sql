-- needs: fct_earnings
SELECT date AS report_date, symbol, round_even(surprise_pct * 100, 0) / 100 AS surprise_pct,
       actual_eps AS eps_actual, consensus_eps AS eps_estimate
FROM fct_earnings
ORDER BY date DESC, symbol ASC
LIMIT 160
