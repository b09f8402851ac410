WITH cur AS (
  SELECT * FROM raw_earnings
  WHERE symbol IS NOT NULL AND report_date IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY symbol, report_date ORDER BY load_ts DESC) = 1
)
SELECT symbol, report_date AS date, actual_eps, consensus_eps,
       CASE WHEN surprise_pct IS NOT NULL THEN surprise_pct
            WHEN actual_eps IS NOT NULL AND consensus_eps IS NOT NULL AND consensus_eps <> 0
              THEN (actual_eps - consensus_eps) / consensus_eps * 100 END AS surprise_pct
FROM cur
