SELECT * FROM {{clean_by_file}}
