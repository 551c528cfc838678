-- uses: spending_trend
SELECT username, month_start, spend FROM spending_trend
