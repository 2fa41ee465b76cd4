-- uses: clean_web_logs
SELECT status, status_category FROM clean_web_logs
