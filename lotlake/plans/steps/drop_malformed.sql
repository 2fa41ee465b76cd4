-- uses: parse_log_lines
SELECT * FROM parse_log_lines WHERE timestamp IS NOT NULL AND ip IS NOT NULL AND status IS NOT NULL
