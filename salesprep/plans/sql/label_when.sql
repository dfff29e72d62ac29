SELECT claim_id, return_reason, CASE WHEN return_reason IS NOT NULL THEN 'Yes' ELSE 'No' END AS returned FROM return_claims
