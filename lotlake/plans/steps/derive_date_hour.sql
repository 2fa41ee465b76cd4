-- uses: clean_web_logs
SELECT timestamp, date, hour FROM clean_web_logs
