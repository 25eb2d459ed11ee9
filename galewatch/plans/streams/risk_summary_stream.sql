SELECT * EXCLUDE (messages) FROM risk_summary_restart
