-- uses: clean_web_logs
SELECT user_agent, platform, os_device, browser_engine, browser FROM clean_web_logs
