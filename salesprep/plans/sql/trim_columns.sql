SELECT claim_id, string_split(notes, '-')[2] AS approver_raw, trim(string_split(notes, '-')[2]) AS approver FROM return_claims
