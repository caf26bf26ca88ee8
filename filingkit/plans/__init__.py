"""Jobs and reports: functions of (spark, data_dir) that read the stored
tables and return one result DataFrame each."""
