SELECT * FROM quota_long
