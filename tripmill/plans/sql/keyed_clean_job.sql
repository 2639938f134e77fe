WITH trips AS {{delivered_trips}} SELECT * FROM {{enriched_clean_trips}}
