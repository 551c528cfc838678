-- uses: savings_trend
SELECT username, month_start, savings FROM savings_trend
