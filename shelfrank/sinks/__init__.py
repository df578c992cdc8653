"""Writers: the day-partitioned fact table, report folders and delimited report files."""
