SELECT * EXCLUDE (voided) FROM {{winning_corrections}} WHERE NOT voided
