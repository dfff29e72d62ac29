SELECT claim_id, notes, string_split(notes, '-')[1] AS return_notes, trim(string_split(notes, '-')[2]) AS approver
FROM return_claims
