-- needs: current_bars
SELECT symbol, 'ok' AS status,
       list(ts ORDER BY ts) AS t, list(open ORDER BY ts) AS o, list(high ORDER BY ts) AS h,
       list(low ORDER BY ts) AS l, list(close ORDER BY ts) AS c, list(volume ORDER BY ts) AS v
FROM current_bars GROUP BY symbol
