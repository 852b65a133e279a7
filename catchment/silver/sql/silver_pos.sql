-- uses: screened_pos
SELECT * EXCLUDE (quarantined) FROM screened_pos WHERE NOT quarantined
