-- uses: dim_account_upsert
SELECT * EXCLUDE (LastChangeID), false AS IsDeleted, LastChangeID FROM dim_account_upsert
UNION ALL
SELECT account_id, NULL, NULL, NULL, NULL, NULL, true, change_id FROM _latest_changes WHERE op = 'D'
