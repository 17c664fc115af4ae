SELECT * FROM signal_log
