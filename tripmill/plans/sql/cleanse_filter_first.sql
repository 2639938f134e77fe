WITH trips AS {{valid_trips}} SELECT * FROM {{clean_trips}}
