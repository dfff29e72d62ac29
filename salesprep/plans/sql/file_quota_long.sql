SELECT region, '2014' AS year, CAST(y2014 AS BIGINT) AS quota FROM region_quota
UNION ALL SELECT region, '2015', CAST(y2015 AS BIGINT) FROM region_quota
UNION ALL SELECT region, '2016', CAST(y2016 AS BIGINT) FROM region_quota
UNION ALL SELECT region, '2017', CAST(y2017 AS BIGINT) FROM region_quota
