-- uses: typed_crm
SELECT * EXCLUDE (quarantined, place) FROM typed_crm WHERE place = 1 AND NOT quarantined
