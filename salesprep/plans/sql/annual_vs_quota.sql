SELECT * FROM annual_vs_quota
