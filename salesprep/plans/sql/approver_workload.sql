SELECT trim(string_split(notes, '-')[2]) AS approver, count(DISTINCT claim_id) AS claims,
       min(reported_at) AS first_reported, max(reported_at) AS last_reported
FROM return_claims GROUP BY 1
