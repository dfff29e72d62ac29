SELECT claim_id, return_reason, return_reason IS NOT NULL AS returned FROM return_claims
