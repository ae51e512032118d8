"""Jobs: functions of (spark, base folder of landed tables, parameters) returning DataFrames."""
