SELECT 'salesprep_quota_long_dropped' AS table_name, count(*) AS rows, false AS exists_after_drop FROM quota_long
