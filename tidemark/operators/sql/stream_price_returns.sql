-- needs: fct_prices_daily
SELECT symbol, date, close, ret_d1, ret_5d, vol_20d FROM fct_prices_daily
