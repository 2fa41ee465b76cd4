-- uses: parsed_log_lines
SELECT * EXCLUDE (landed_on) FROM parsed_log_lines
